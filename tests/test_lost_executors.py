"""Jobs return the same rows under repeated simulated executor loss."""

from contextlib import contextmanager
from itertools import count
from threading import Event, Thread

import pytest

from tallyhouse.catalog import discover_entry_points
from tests.comparing import assert_same_rows, run_sql_definition


def lose_shuffle_output(spark):
    """Unregister all shuffle output to simulate an executor failure."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def repeated_losses(spark):
    """Drop shuffle output with exponential backoff, so that every stage eventually completes."""
    stop_event = Event()

    def inject_failures():
        for attempt in count(1):
            if stop_event.wait(0.05 * 1.12**attempt):
                return
            lose_shuffle_output(spark)

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_lost_shuffle_output_triggers_recomputation(spark):
    shuffled_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    initial_rows = shuffled_df.collect()
    assert shuffled_df.collect() == initial_rows
    lose_shuffle_output(spark)
    assert shuffled_df.collect() != initial_rows


@pytest.mark.parametrize("name", ["settle_trades_in_order"])
def test_results_survive_lost_shuffle_output(slicing_spark, awkward_dir, name):
    with repeated_losses(slicing_spark):
        result = discover_entry_points()[name](
            slicing_spark, str(awkward_dir)
        ).toArrow()
    assert_same_rows(result, run_sql_definition(name, awkward_dir))
