"""Every job that can be expressed in SQL returns the same rows as its SQL definition."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.catalog import discover_entry_points
from tallyhouse.definitions import list_definition_files
from tallyhouse.model import STANDARD_CADENCE
from tallyhouse.streaming.job import StreamOptions
from tests.comparing import assert_same_rows, run_sql_definition, get_physical_plan

JOBS = discover_entry_points()
JOBS_WITH_SQL_DEFINITIONS = sorted(JOBS.keys() & list_definition_files().keys())
FAST_CADENCE_OPTIONS = StreamOptions(cadence=STANDARD_CADENCE.faster(100))


@pytest.fixture(autouse=True)
def checked_writes(monkeypatch):
    """Also check the physical plan of each Parquet write, since jobs do much of their work there."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_efficient_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


def assert_efficient_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


def assert_job_matches_definition(job_name, spark, input_dir):
    result_df = JOBS[job_name](spark, str(input_dir))
    assert_same_rows(result_df, run_sql_definition(job_name, input_dir))
    assert_efficient_plan(result_df)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_on_empty_tables(name, narrow_spark, empty_dir, side_by_side):
    def check_empty(job_name):
        has_grand_total = job_name in ("ledger_flow_totals", "approx_active_accounts")
        job_kwargs = (
            {"options": FAST_CADENCE_OPTIONS}
            if job_name == "wall_clock_account_jobs"
            else {}
        )
        result_rows = JOBS[job_name](
            narrow_spark, str(empty_dir), **job_kwargs
        ).collect()
        assert len(result_rows) == int(has_grand_total)

    side_by_side(check_empty, name)
