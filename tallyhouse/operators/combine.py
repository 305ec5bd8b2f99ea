"""Unions of DataFrames with different schemas, subtotals, and global aggregates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lit

from tallyhouse.functions.clock import to_epoch_millis
from tallyhouse.functions.columns import alias_columns


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_column: str, **dfs: DataFrame) -> DataFrame:
    """Apply :func:`union_by_name`, recording each DataFrame's name in ``tag_column``."""
    return union_by_name(
        *(df.withColumn(tag_column, lit(name)) for name, df in dfs.items())
    )


def with_subtotals(
    df: DataFrame, by: tuple[str, str], grains: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate over the cube of two non-null columns: by both, the first, the second, and overall.

    ``grains`` labels these four levels in the ``grain`` column. The grand total row is returned
    even for empty input.
    """
    placeholder = df.sparkSession.range(1).drop("id")
    grain = lit(list(grains))[grouping_id()].alias("grain")
    return (
        union_by_name(df, placeholder)
        .cube(*by)
        .agg(grain, count(by[0]).alias("_rows"), *alias_columns(aggregates))
        .where((col("_rows") > 0) | (col("grain") == grains[-1]))
        .select("grain", *by, *aggregates)
    )


def max_timestamp_millis(*dfs: DataFrame) -> Column:
    """Return the maximum ``ts`` across DataFrames in epoch milliseconds, as a scalar subquery."""
    return (
        union_by_name(*(df.select("ts") for df in dfs))
        .agg(to_epoch_millis(F.max("ts")))
        .scalar()
    )
