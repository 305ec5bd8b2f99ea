"""Find runs of consecutive rows with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.changelog import deduplicate_records
from tallyhouse.operators.timeline import Timeline, previous_non_null, running_max


def find_runs(
    log: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    state: Column,
    **aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of a key's deduplicated records with equal non-null ``state``.

    The result has the key, ``first_seq``, ``started_at``, ``ended_at``, ``records`` and the given
    aggregates over the run's records. A run ends at the time of the next record, if there is one.
    A record's time is the running maximum of ``ts``, so durations are never negative.
    """
    value_cols = [name for name in log.columns if name not in key]
    flagged = Timeline.fit(log, key, order).apart(
        log.withColumn("_state", state), _with_state_changes
    )

    # Each record is used up to twice: as a member of its own run and to close the previous run.
    is_member = col("_is_member")
    ends_run = col("_turns") & col("_before._state").isNotNull()
    first_seq = when(is_member & col("_turns"), col("seq")).otherwise(col("_last_turn"))
    return (
        flagged.withColumn("_is_member", explode(array(lit(True), lit(False))))
        .where(when(is_member, col("_state").isNotNull()).otherwise(ends_run))
        .withColumn("first_seq", first_seq)
        .withColumns({name: when(is_member, col(name)) for name in value_cols})
        .groupBy(*key, "first_seq")
        .agg(
            F.min("_time").alias("started_at"),
            F.max(when(~is_member, col("_time"))).alias("ended_at"),
            count_if(is_member).alias("records"),
            *alias_columns(aggregates),
        )
    )


def _with_state_changes(timeline: Timeline, log: DataFrame) -> DataFrame:
    """Deduplicate records, flag state changes and add the ``seq`` of the previous change."""
    flagged = timeline.scan(
        deduplicate_records(log, timeline.key),
        seeds_from=log,
        _before=previous_non_null(struct("_state")),
        _time=running_max(col("ts")),
    ).withColumn("_turns", ~col("_state").eqNullSafe(col("_before._state")))
    return timeline.scan(
        flagged, _last_turn=previous_non_null(when(col("_turns"), col("seq")))
    )
