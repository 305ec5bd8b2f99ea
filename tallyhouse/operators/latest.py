"""Select the first or last row per key, using partial aggregation to reduce hot keys pre-shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

BY_SEQ = ("seq",)
BY_TIME = ("ts", "seq")


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Return the latest row per key. Rows that tie on ``order`` must be exact duplicates."""
    return _select_row_per_key(df, key, order, max_by)


def earliest(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Return the earliest row per key. Rows that tie on ``order`` must be exact duplicates."""
    return _select_row_per_key(df, key, order, min_by)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    grouped = df.groupBy(*key)
    if len(order) == 1:
        # Aggregating numeric columns separately allows a hash aggregate; a struct forces a sort.
        return grouped.agg(
            *(agg_func(name, order[0]).alias(name) for name in value_cols)
        )
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("chosen")
    return grouped.agg(selected_row).select(*key, "chosen.*")
