"""Resample irregular changes into regular time series.

These operators sort at most one row per key and period, so the work per task is bounded by the
time span, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lead, least, lit, sequence

from tallyhouse.functions.clock import sequence_or_null

# Explode long ranges in chunks to avoid building a huge array in a single row.
_STEPS_PER_CHUNK = 4096


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column, step: int
) -> DataFrame:
    """Repeat each row for ``output_col`` = ``start, start + step, ...`` up to ``end`` inclusive."""
    chunk_span = step * _STEPS_PER_CHUNK
    chunk_end = least("_last", col("_piece") + (chunk_span - step))
    return (
        df.withColumns({"_first": start, "_last": end})
        .withColumn(
            "_piece", explode(sequence_or_null(col("_first"), col("_last"), chunk_span))
        )
        .withColumn(
            output_col, explode(sequence("_piece", chunk_end, lit(step).cast("bigint")))
        )
        .drop("_first", "_last", "_piece")
    )


def last_valid_period(
    key: Sequence[str], period_col: str, step: int, end: Column
) -> Column:
    """Return a row's last valid period: the one before the key's next row, capped at ``end``."""
    return least(
        lead(period_col).over(Window.partitionBy(*key).orderBy(period_col)) - step, end
    )


def forward_fill_periods(
    df: DataFrame, key: Sequence[str], period_col: str, step: int, end: Column
) -> DataFrame:
    """Forward-fill missing periods up to ``end``, giving one row per key and period.

    The added ``is_quiet`` column flags the filled rows.
    """
    return (
        explode_range(
            df,
            "_period",
            col(period_col),
            last_valid_period(key, period_col, step, end),
            step,
        )
        .withColumn("is_quiet", col("_period") > col(period_col))
        .drop(period_col)
        .withColumnRenamed("_period", period_col)
    )
