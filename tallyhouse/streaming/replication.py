"""Replicate change data capture (CDC) events to keyed logs and mirrors of the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.model import SOURCE_ENTITIES, SOURCE_FIELDS, Entity
from tallyhouse.operators.combine import union_with_tag
from tallyhouse.operators.latest import BY_SEQ
from tallyhouse.session import cached, concurrently
from tallyhouse.sources.change_events import to_entity_log, interpret
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from tallyhouse.streaming.replays import replay

SEQS_PER_RANGE = 1 << 16
ROW_IMAGES = ("before_row", "after_row")

SEEN_EVENTS = Table("seen_events", "seq bigint")
INVALID_EVENTS = Table("invalid_events", f"{SCHEMAS['change_feed']}, reason string")


def mirror_table(entity: Entity) -> Table:
    """Return an entity's mirror table. It keeps tombstones so stale records cannot restore keys."""
    return Table(entity.topic, entity.log_schema, entity.key, BY_SEQ)


class ReplicationJob(StreamJob):
    """Appends each valid change event once to its table's log and quarantines invalid events.

    Events are deduplicated by ``seq`` regardless of how late they arrive. The lookup is limited to
    the batch's ``seq`` range, so Parquet statistics prune the scan to the most recent files.
    """

    name = "replication"
    reads = ("change_feed",)
    is_stateful = False

    def unseen(self, store: Store, batch: DataFrame) -> DataFrame:
        """Deduplicate events within the batch and against all previous batches."""
        events = batch
        if store.has(SEEN_EVENTS):
            in_seq_range = col("seq").between(
                *batch.agg(F.min("seq"), F.max("seq")).first()
            )
            events = events.join(
                store.read(SEEN_EVENTS).where(in_seq_range), "seq", "left_anti"
            )
        # Partition by seq range so that each log file holds contiguous offsets.
        # Duplicates land in the same partition, so distinct() needs no extra shuffle.
        events = events.withColumn("stretch", floor(col("seq") / SEQS_PER_RANGE))
        return events.repartition("stretch").distinct().drop("stretch")

    def merge(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        # Row images are stored only for invalid events.
        images = {name: when(all_not_null("reason"), col(name)) for name in ROW_IMAGES}
        with cached(interpret(self.unseen(store, batch)).withColumns(images)) as events:
            # Materialize the cache with one write, or concurrent writes would recompute partitions.
            store.upsert(SEEN_EVENTS, events)
            concurrently(
                self.spark,
                partial(
                    store.upsert, INVALID_EVENTS, events.where(all_not_null("reason"))
                ),
                *(
                    partial(
                        self.topic(entity).append,
                        batch_id,
                        to_entity_log(events, entity),
                    )
                    for entity in SOURCE_ENTITIES
                ),
            )

    def invalid_events(self) -> DataFrame:
        """Return the quarantined events, each with its rejection ``reason``."""
        return self.store().read(INVALID_EVENTS)

    def result(self) -> DataFrame:
        logs = {entity.topic: self.topic(entity).read() for entity in SOURCE_ENTITIES}
        rows = union_with_tag("source_table", **logs)
        return rows.select("source_table", "seq", "ts", "is_delete", *SOURCE_FIELDS)


class MirrorJob(StreamJob):
    """Upserts change events into mirrors of the four source tables."""

    name = "mirror"
    reads = ("change_feed",)
    is_stateful = False

    def merge(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        events = interpret(batch)
        logs = {
            mirror_table(entity): to_entity_log(events, entity)
            for entity in SOURCE_ENTITIES
        }
        store.upsert_all({table: table.newest(log) for table, log in logs.items()})

    def result(self) -> DataFrame:
        store = self.store()
        tables = {
            entity.topic: store.read(mirror_table(entity)) for entity in SOURCE_ENTITIES
        }
        rows = union_with_tag("source_table", **tables)
        return rows.select("source_table", "seq", "ts", *SOURCE_FIELDS)


def replicate_source_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Replicate CDC events into four keyed JSON logs, quarantining invalid events."""
    return replay([ReplicationJob], spark, input_dir, output_dir, options)


def mirror_source_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Keep mirrors of the four source tables in sync by merging their CDC events."""
    return replay([MirrorJob], spark, input_dir, output_dir, options)
