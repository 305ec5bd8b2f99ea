"""Spark session and input directory fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from tallyhouse.operators.timeline import MIN_ROWS_SETTING, SHARES_SETTING
from tallyhouse.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

MAX_CONCURRENT_TESTS = 5


@pytest.fixture(scope="session")
def base_spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-XX:+UseParallelGC -Dderby.stream.error.file={spark_dir / 'derby.log'}"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Fail the tests of any job that performs an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(base_spark):
    return base_spark


@pytest.fixture(scope="session")
def slicing_spark(base_spark):
    """Return a session that treats keys with only a few dozen rows as hot and slices them."""
    session = base_spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "24")
    session.conf.set(SHARES_SETTING, "200")
    return session


def create_low_partition_session(spark):
    """Create a session with few shuffle partitions, to suit many small stages or state stores."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def narrow_spark(base_spark):
    return create_low_partition_session(base_spark)


@pytest.fixture(params=["spark", "slicing_spark"])
def either_spark(request):
    """Run a test with and without hot-key slicing."""
    return request.getfixturevalue(request.param)


def get_sample_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def small_dir() -> Path:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> Path:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> Path:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[("spark", "medium_dir"), ("slicing_spark", "awkward_dir")], ids="-".join
)
def sample(request):
    """Run a test on the sample data, and on edge-case data with hot-key slicing."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run all selected cases of a test parametrized by ``name`` concurrently, reporting each one.

    Query planning dominates small Spark jobs, so running several at once is much faster.
    """

    def run_case(check, name, *args):
        test_func = request.node.function
        if test_func not in finished_cases:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            case_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_TESTS) as pool:
                finished_cases[test_func] = {
                    case_name: pool.submit(check, case_name, *args)
                    for case_name in case_names
                }
        finished_cases[test_func][name].result()

    return run_case


@pytest.fixture(scope="session")
def independent_results(request, base_spark, tmp_path_factory):
    """Run all selected tests marked ``independent`` concurrently, each in its own Spark session."""

    def resolve_argument(item, name):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "spark":
            return create_low_partition_session(base_spark)
        if name == "tmp_path":
            return tmp_path_factory.mktemp("case")
        return params[name] if name in params else request.getfixturevalue(name)

    marked_items = [
        item for item in request.session.items if item.get_closest_marker("independent")
    ]
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_TESTS) as pool:
        return {
            item: pool.submit(
                item.function,
                *(
                    resolve_argument(item, name)
                    for name in signature(item.function).parameters
                ),
            )
            for item in sorted(
                marked_items, key=lambda item: not item.get_closest_marker("lengthy")
            )
        }


def pytest_collection_modifyitems(items):
    for item in items:
        if item.get_closest_marker("independent"):
            item.fixturenames.append("independent_results")


def pytest_pyfunc_call(pyfuncitem):
    if pyfuncitem.get_closest_marker("independent"):
        pyfuncitem.funcargs["independent_results"][pyfuncitem].result()
        return True
    return None
