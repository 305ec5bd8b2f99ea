"""Keyed changelog operators: current state, retract streams, no-op deletes and lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.functions.clock import to_epoch_millis
from tallyhouse.model import Entity
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import BY_SEQ, get_latest_rows
from tallyhouse.operators.timeline import Timeline, previous_non_null, running_max

MAX_BROADCAST_KEYS = 1_000_000


def deduplicate_records(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate redelivered records by key and ``seq``."""
    return log.dropDuplicates([*key, "seq"])


def filter_upserts(log: DataFrame) -> DataFrame:
    """Drop delete records, so that each key retains its last upserted value."""
    return log.where(~col("is_delete"))


def get_current_rows(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record by ``seq`` for each key, unless that record is a delete."""
    records = log.select(*entity.fields, "seq", "ts", "is_delete")
    return filter_upserts(get_latest_rows(records, entity.key)).drop("is_delete")


def filter_newer_rows(
    df: DataFrame, known: DataFrame, key: Sequence[str], seq: str = "seq"
) -> DataFrame:
    """Return the rows whose key is missing from ``known`` or has a lower ``seq`` there."""
    known = known.select(*key, col("seq").alias("_known"))
    is_newer = isnull("_known") | (col(seq) > col("_known"))
    return lookup_join(df, known, key, "left").where(is_newer).select(*df.columns)


def to_retract_stream(log: DataFrame, entity: Entity) -> DataFrame:
    """Convert a log to add and retract messages, so consumers can maintain sums incrementally.

    Each record retracts the row it replaces, and an upsert also adds the new row, so deleting a
    missing key emits nothing. A message has the ``seq`` of its row, and the ``cause_seq`` and
    ``ts`` of the record that triggered it.
    """
    row = struct(*entity.values, "seq", "is_delete")
    records = Timeline.fit(log, entity.key, BY_SEQ).scan(
        deduplicate_records(log, entity.key),
        seeds_from=log,
        replaced=previous_non_null(row),
    )
    messages = array(
        col("replaced").withField("is_add", lit(False)),
        row.withField("is_add", lit(True)),
    )
    return filter_upserts(
        records.select(
            *entity.key, col("seq").alias("cause_seq"), "ts", inline(messages)
        )
    ).select(*entity.key, "cause_seq", "is_add", *entity.values, "seq", "ts")


def get_latest_messages(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest message by ``seq`` for each key, preferring the retraction on a tie."""
    flagged = messages.withColumn("_withdrawn", ~col("is_add"))
    return get_latest_rows(flagged, key, ("seq", "_withdrawn")).drop("_withdrawn")


def drop_noop_deletes(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop deletes where the key's previous record by ``seq`` is missing or is also a delete.

    If the deletes are few enough to broadcast, only the records for their keys are sorted.
    """
    deletes, history = log.where("is_delete"), log
    if (n_deletes := deletes.count()) == 0:
        return log
    if n_deletes <= MAX_BROADCAST_KEYS:
        deleted_keys = broadcast(deletes.select(xxhash64(*key).alias("_deleted")))
        history = log.join(deleted_keys, xxhash64(*key) == col("_deleted"), "left_semi")
    previous_state = {"_was_live": ~col("is_delete")}
    flagged_deletes = join_as_of(
        deletes, history, key, previous_state, order=BY_SEQ, strict=True
    )
    return filter_upserts(log).unionByName(
        flagged_deletes.where("_was_live").drop("_was_live")
    )


def with_lateness(
    records: DataFrame, partition_by: Sequence[str], log: DataFrame
) -> DataFrame:
    """Add ``late_ms`` to a log's deduplicated records: the lag behind the running maximum ``ts``.

    Within a partition, ties on ``seq`` are ordered by ``ts``, so tied records are never late
    relative to each other.
    """
    return (
        Timeline.fit(log, partition_by, ("seq", "ts"))
        .scan(records, seeds_from=log, _newest=running_max(to_epoch_millis()))
        .withColumn("late_ms", col("_newest") - to_epoch_millis())
        .drop("_newest")
    )
