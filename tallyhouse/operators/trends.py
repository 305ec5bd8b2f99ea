"""Per-user trends: one point per record, plus periodic ticks that forward-fill the latest value.

Ticks occur every ``tick_ms`` after a user's first record. A tick takes the value of the highest-seq
record so far, and is skipped if their times are equal. Its output timestamp is floored to a
``tick_ms`` boundary. If a record lies exactly on that boundary, the tick replaces its point.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    when,
)

from tallyhouse.functions.clock import ceil_to, floor_to, to_epoch_millis
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.operators.series import explode_range, last_valid_period
from tallyhouse.session import shuffle_partitions

POINTS_PER_TASK = 1_000_000


def estimate_task_count(
    records: DataFrame, tick_ms: int, first_ms: Column, last_ms: Column
) -> int | None:
    """Estimate the tasks needed for the trend points in a time range, or None if one is enough.

    By default, Spark sizes tasks by the input records, which may be far fewer than their ticks.
    """
    ticks_per_user = greatest(F.max(last_ms) - F.min(first_ms), lit(0)) / tick_ms
    (num_points,) = records.agg(
        approx_count_distinct("uid") * ticks_per_user + count("*")
    ).first()
    if num_points <= POINTS_PER_TASK:
        return None
    return max(
        ceil(num_points / POINTS_PER_TASK), shuffle_partitions(records.sparkSession)
    )


def compute_trend_points(
    records: DataFrame,
    tick_ms: int,
    until_ms: Column,
    memory: DataFrame | None = None,
    after_ms: Column | None = None,
    is_thinned: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per ``uid`` and ``ts`` (epoch milliseconds), with its ``value``.

    Timestamp conflicts are resolved before ticks are expanded, so ticks are never shuffled.

    :param records: rows of ``uid``, ``ts``, ``seq`` and a non-null ``value``.
    :param until_ms: the time of the last possible tick.
    :param memory: state for incremental runs: each user's ``first_ms`` and highest-seq record.
    :param after_ms: for incremental runs, the time up to which ticks were already written.
    :param is_thinned: whether records are downsampled by time window, so each user fits in a task.
    :param tasks: the number of tasks that expand the ticks; see :func:`estimate_task_count`.
    """
    records = records.select("uid", "ts", "seq", "value")
    is_on_boundary = pmod(to_epoch_millis(), tick_ms) == 0
    known = records.withColumns(
        {"first_ms": to_epoch_millis(), "wants_stamp": is_on_boundary}
    )
    if memory is not None:
        known = union_by_name(known, memory)
    origin = F.min("first_ms")
    if is_thinned:
        known = _repartition_by_user(known, tasks)
        known = known.withColumn("origin", origin.over(Window.partitionBy("uid")))
    else:
        known = lookup_join(
            known, known.groupBy("uid").agg(origin.alias("origin")), ["uid"]
        )
        records = get_latest_rows(records, ["uid", "ts"])

    runs = _tick_runs(known, tick_ms, until_ms, None if is_thinned else tasks)
    aligned_points = _expand_tick_runs(runs, tick_ms, after_ms)
    unaligned_points = records.where(~is_on_boundary).select(
        "uid", to_epoch_millis().alias("ts"), "value"
    )
    return union_by_name(aligned_points, unaligned_points)


def _repartition_by_user(df: DataFrame, tasks: int | None) -> DataFrame:
    return df.repartition(tasks, "uid") if tasks else df


def _tick_runs(
    known: DataFrame, tick_ms: int, until_ms: Column, tasks: int | None
) -> DataFrame:
    """Build runs from the first ``tick`` after new records to the ``last_tick`` before the next.

    ``held`` is the run's forward-filled value, and ``fires`` is whether its first tick is emitted.
    ``rival`` is the value of a conflicting record at the first tick's output timestamp.
    """
    next_tick = col("origin") + ceil_to(to_epoch_millis() - col("origin"), tick_ms)
    runs = known.groupBy("uid", next_tick.alias("tick")).agg(
        F.max("seq").alias("seq"),
        max_by(to_epoch_millis(), "seq").alias("changed_at"),
        max_by("value", "seq").alias("value"),
        max_by("value", when(col("wants_stamp"), col("seq"))).alias("rival"),
    )
    running_window = (
        Window.partitionBy("uid")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tick, until = col("tick"), col("until")
    return (
        _repartition_by_user(runs, tasks)
        .withColumn("until", until_ms)
        .withColumns(
            {
                "held": max_by("value", "seq").over(running_window),
                "fires": (max_by("changed_at", "seq").over(running_window) != tick)
                & (tick <= until),
                "last_tick": last_valid_period(["uid"], "tick", tick_ms, until),
            }
        )
    )


def _expand_tick_runs(
    runs: DataFrame, tick_ms: int, after_ms: Column | None
) -> DataFrame:
    """Explode runs into ticks, keeping the conflicting record where a first tick is skipped."""
    tick = col("tick")
    keep_record = ~col("fires") & isnotnull("rival")
    start = when(col("fires") | keep_record, tick).otherwise(tick + tick_ms)
    if after_ms is not None:
        start = greatest(start, tick + ceil_to(after_ms + 1 - tick, tick_ms))
    end = greatest("last_tick", when(keep_record, tick))
    value = when(keep_record & (col("time") == tick), col("rival")).otherwise(
        col("held")
    )
    return explode_range(runs, "time", start, end, tick_ms).select(
        "uid", floor_to(col("time"), tick_ms).alias("ts"), value.alias("value")
    )
