"""Helpers for comparing query results with their SQL definitions and with each other."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_sql_definition
from tallyhouse.sources.inputs import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
# The reference SQL sums doubles, so its results can be off by a few ULPs of the largest term.
ABSOLUTE_TOLERANCE = 1e-6


def connect_duckdb(input_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the input directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = input_dir / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
    return connection


def run_sql_definition(name: str, input_dir) -> pa.Table:
    """Run the named SQL definition in DuckDB against the input directory."""
    with connect_duckdb(input_dir) as connection:
        return pa.table(connection.sql(build_sql_definition(name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the full, formatted physical plan of a DataFrame."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal within floating-point tolerance."""

    def to_approx(value):
        return (
            pytest.approx(value, RELATIVE_TOLERANCE, 1e-7)
            if type(value) is float
            else value
        )

    assert [tuple(map(to_approx, row)) for row in actual] == expected


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    assert actual.is_null().equals(expected.is_null()), f"{name} differs in its nulls"
    if pa.types.is_floating(actual.type):
        max_magnitude = pc.max(pc.abs(expected)).as_py() or 0
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=RELATIVE_TOLERANCE,
            atol=min(ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE * max(max_magnitude, 1)),
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null().to_numpy(), expected.drop_null().to_numpy(), err_msg=name
        )
