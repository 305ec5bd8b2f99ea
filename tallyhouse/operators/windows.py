"""Downsample logs to one record per tumbling window or per session window.

Sessionization takes two steps. Rows are first aggregated into time buckets as wide as the gap,
since rows in one bucket always belong to the same session. That step uses partial aggregation and
spreads a hot key across its buckets. Only the buckets, at most one per key and gap interval, are
then sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, max_by

from tallyhouse.functions.clock import (
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
    window_end,
)
from tallyhouse.functions.money import Exact, to_exact
from tallyhouse.operators.latest import get_latest_rows


def throttle(log: DataFrame, key: Sequence[str], window_ms: int) -> DataFrame:
    """Return the highest-seq record per key and epoch-aligned window, timestamped at window end."""
    return get_latest_rows(log.withColumn("ts", window_end(window_ms)), [*key, "ts"])


def debounce(log: DataFrame, key: Sequence[str], gap_ms: int) -> DataFrame:
    """Return each session's highest-seq record, timestamped ``gap_ms`` after its last record.

    A session continues while a key's records are at most ``gap_ms`` apart.
    """
    value_cols = [name for name in log.columns if name not in (*key, "ts")]
    latest_values = [max_by(name, "seq").alias(name) for name in value_cols]
    bucket_window = Window.partitionBy(*key).orderBy("_cell")
    is_new_session = col("_first") - lag("_last").over(bucket_window) > gap_ms
    return (
        _aggregate_time_buckets(log, key, gap_ms, latest_values)
        .withColumn("_opens", is_new_session)
        .withColumn("_burst", count_if("_opens").over(bucket_window))
        .groupBy(*key, "_burst")
        .agg(from_epoch_millis(F.max("_last") + gap_ms).alias("ts"), *latest_values)
        .drop("_burst")
    )


def debounced_sums(
    changes: DataFrame,
    key: Sequence[str],
    subkey: Sequence[str],
    sum_filters: dict[str, Column],
    gap_ms: int,
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Sum the latest amounts of a key's subkeys at the end of each session of changes.

    :param changes: rows with ``ts`` and an ``amount`` that replaces the subkey's previous one. They
        come from :func:`throttle` or :func:`debounce`, so the time span bounds the rows per subkey.
    :param subkey: the columns that identify an item within a key, such as a user's stock.
    :param sum_filters: maps each output column to the condition selecting the subkeys to sum.
    :return: a row per key and session with :class:`Exact` sums, timestamped one gap after its end.
    """
    subkey_window = Window.partitionBy(*key, *subkey).orderBy(*order)
    amounts = changes.withColumn("amount", to_exact("amount").stored())
    amounts = amounts.withColumn("_replaced", lag("amount").over(subkey_window))
    delta = Exact.of("amount") - Exact.of("_replaced")
    delta_sums = [
        delta.where(condition).sum().alias(name)
        for name, condition in sum_filters.items()
    ]
    bucket_window = Window.partitionBy(*key).orderBy("_cell")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    session_continues = lead("_first").over(bucket_window) - col("_last") <= gap_ms
    return (
        _aggregate_time_buckets(amounts, key, gap_ms, delta_sums)
        .select(
            *key,
            from_epoch_millis(col("_last") + gap_ms).alias("ts"),
            *(Exact.of(name).sum(running_window).alias(name) for name in sum_filters),
            session_continues.eqNullSafe(True).alias("_goes_on"),
        )
        .where(~col("_goes_on"))
        .drop("_goes_on")
    )


def _aggregate_time_buckets(
    df: DataFrame, key: Sequence[str], bucket_ms: int, aggregates: list[Column]
) -> DataFrame:
    return df.groupBy(*key, floor_to(to_epoch_millis(), bucket_ms).alias("_cell")).agg(
        F.min(to_epoch_millis()).alias("_first"),
        F.max(to_epoch_millis()).alias("_last"),
        *aggregates,
    )
