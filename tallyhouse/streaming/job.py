"""Base class and options for streaming jobs: output folder, checkpointing and three run modes."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import STANDARD_CADENCE, Cadence, Entity
from tallyhouse.session import (
    MOUNTED_CHECKPOINT_SETTINGS,
    STATE_SETTINGS,
    cached,
    concurrently,
    overridden,
    shuffle_partitions,
)
from tallyhouse.sources import files
from tallyhouse.sources.database import Database
from tallyhouse.sources.editions import current_version_dir
from tallyhouse.sources.inputs import InputStreams, Tables
from tallyhouse.sources.kafka import Kafka
from tallyhouse.sources.logs import Topic
from tallyhouse.sources.scratch import output_folder
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming import steps
from tallyhouse.streaming.state import hash_bucket, apply_stateful_step

TRIGGER = "10 seconds"
POLL_SECONDS = 0.1
BUCKETS_PER_PARTITION = 4

# A query copies the session config on startup, so only one job may override it at a time.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Time semantics, state sizing and additional sinks for a streaming job.

    :param lateness_ms: how far a record may lag the latest record of earlier micro-batches.
        Results are delayed by this long, and late records are excluded until they are backfilled.
        By default there is no cutoff, and windows close only when the input ends.
    :param is_replay: the input is complete and ``lateness_ms`` holds for each feed, so the
        watermark follows the slowest feed. Otherwise it follows the fastest, so an idle feed does
        not block progress.
    :param files_per_batch: maximum files per micro-batch. Defaults to all available files.
    :param wall_clock: use processing time, which keeps advancing while inputs are idle.
    :param state_buckets: number of state buckets; a batch loads only the buckets that it touches.
        Fixed when the job first starts. Defaults to four per shuffle partition.
    :param state_partitions: number of tasks per stateful step, all of which run and commit in every
        batch. Fixed when the job first starts. Defaults to the session's shuffle partitions.
    :param names: name overrides for input tables, logs and published tables, keyed by default name.
    :param database: also upsert the asset, profit and trend tables into this database.
    :param kafka: also send the JSON log records to this cluster.
    """

    lateness_ms: int | None = None
    is_replay: bool = False
    files_per_batch: int | None = None
    wall_clock: bool = False
    cadence: Cadence = STANDARD_CADENCE
    state_buckets: int | None = None
    state_partitions: int | None = field(default=None, kw_only=True)
    names: Mapping[str, str] = field(default_factory=dict)
    database: Database | None = None
    kafka: Kafka | None = None


DEFAULT_OPTIONS = StreamOptions()


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and output in ``<output folder>/<name>``.

    Job state lives in Spark's state store. Each batch's results are committed with its batch ID, so
    a batch that Spark retries after a restart is skipped. A new instance with the same output
    folder resumes where the previous one stopped.
    """

    name: ClassVar[str]
    # The constructor's input streams: input tables by name, upstream job logs by entity.
    reads: ClassVar[Sequence[str | Entity]]
    needs_event_time: ClassVar[bool] = False
    closes_windows: ClassVar[bool] = False
    is_stateful: ClassVar[bool] = True
    output_mode: ClassVar[str] = "append"

    _stopping: StreamingQuery | None = None
    _is_paused = False

    def __init__(
        self,
        records: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        if options.wall_clock and self.needs_event_time:
            raise ValueError(
                f"{self.name} goes by its records' own times, not by the wall clock"
            )
        self.spark = records.sparkSession
        self.records = records
        self.output_dir = current_version_dir(
            self.spark, output_folder(self.spark, output_dir)
        )
        self.folder = f"{self.output_dir}/{self.name}"
        self.options = options

    @classmethod
    def reading(
        cls,
        inputs: Tables,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> Self:
        """Create the job from the streams listed in ``reads``."""
        output_dir = current_version_dir(
            inputs.spark, output_folder(inputs.spark, output_dir)
        )
        folder = f"{output_dir}/{cls.name}"

        def read_stream(source: str | Entity) -> DataFrame:
            if isinstance(source, Entity):
                return Topic(
                    inputs.spark, output_dir, source.renamed(options.names)
                ).stream(folder)
            return inputs.read_by(folder).table(source)

        return cls(*map(read_stream, cls.reads), output_dir, options)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> Self:
        """Create a job that streams the files in ``input_dir``."""
        inputs = InputStreams(
            spark, input_dir, options.files_per_batch, names=options.names
        )
        return cls.reading(inputs, output_dir, options)

    def source(self) -> DataFrame:
        """Return the streaming DataFrame to write."""
        return self.records

    @abstractmethod
    def merge(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's changes to the store and any logs, without committing."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: str = TRIGGER) -> StreamingQuery:
        """Run continuously until the returned query is passed to :meth:`stop`."""
        return self._start(processingTime=every)

    def stop(self, query: StreamingQuery) -> None:
        """Stop gracefully after the current batch. Interrupting a batch is safe but wastes work."""
        self._is_paused, self._stopping = False, query
        while (
            query.isActive and query.status["isTriggerActive"] and not self._is_paused
        ):
            time.sleep(POLL_SECONDS)
        query.stop()

    def catch_up(self) -> StreamingQuery:
        """Process available data, leaving incomplete windows open, and return the stopped query."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def finish(self) -> DataFrame:
        """Process available data, finalize any windows, and return the result."""
        self.catch_up()
        return self.result()

    def store(self) -> Store:
        """Open the job's tables as of its last committed batch."""
        return Store.open(self.spark, f"{self.folder}/tables", self.options.names)

    def unused_folders(self) -> list[str]:
        """List folders the job no longer needs, which a retention job may delete."""
        return self.store().unused_folders()

    @cached_property
    def buckets(self) -> int:
        """The number of state buckets, fixed when the job first starts."""
        default = BUCKETS_PER_PARTITION * shuffle_partitions(self.spark)
        requested = self.options.state_buckets or default
        return int(
            files.get_or_create_text(
                self.spark, self.folder, "state_buckets", str(requested)
            )
        )

    def bucket(self, *key: Column | str) -> Column:
        """Hash a key to its state bucket."""
        return hash_bucket(self.buckets, *key)

    def replacements(self, records: DataFrame, key: Sequence[str]) -> DataFrame:
        """Emit the previous record and any newer one for each key in a batch.

        ``is_stored`` flags the previous record, and ``is_current`` the highest ``seq`` so far.
        """
        return apply_stateful_step(
            records,
            self.bucket(*key),
            partial(steps.replace_records, key=list(key)),
            f"{records.schema.toDDL()}, is_stored boolean, is_current boolean",
            combine=partial(steps.newest, key=key),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if it is already committed."""
        store = self.store()
        with ExitStack() as stack:
            if self.is_stateful:
                # Evaluating a batch advances the state, so materialize it once even if it is skipped.
                stack.enter_context(cached(batch)).write.format("noop").mode(
                    "append"
                ).save()
            if batch_id > store.notes.get("batch", -1):
                self.merge(store, batch, batch_id)
                store.notes["batch"] = batch_id
                store.commit()
        while self._stopping and self._stopping.isActive:
            self._is_paused = True
            time.sleep(POLL_SECONDS)

    def topic(self, entity: Entity) -> Topic:
        """Return the JSON log to which this job writes an entity's changes."""
        renamed_entity = entity.renamed(self.options.names)
        return Topic(self.spark, self.output_dir, renamed_entity, self.options.kafka)

    def publish(self, store: Store, table: Table, df: DataFrame, internal: str) -> None:
        """Upsert results into the store and, if one is configured, the database.

        The ``internal`` column is omitted from the database. The database write precedes the
        commit, so a failure between the two repeats the same upsert on restart.
        """
        stored_df = store.upsert(table, df)
        if database := self.options.database:
            target = table.without(internal).renamed(self.options.names)
            database.create_table(target)
            database.upsert(target, stored_df)

    def settings(self) -> dict[str, str]:
        """Return the session config overrides that the query needs."""
        settings = dict(STATE_SETTINGS)
        if files.is_local_path(self.spark, self.folder):
            for name, value in MOUNTED_CHECKPOINT_SETTINGS.items():
                settings[name] = self.spark.conf.get(name, None) or value
        if self.options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(
                self.options.state_partitions
            )
        return settings

    def _start(self, **trigger) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoint"
        if self.store().commits and not files.exists(self.spark, checkpoint):
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint; new batches would pass for old ones"
            )
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        with _start_lock, overridden(self.spark, self.settings()):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def running(
    jobs: Sequence[StreamJob], every: str = TRIGGER
) -> Iterator[list[StreamingQuery]]:
    """Start jobs on entering the context and stop them on exit.

    Each event-time job processes its backlog first, so that no job runs ahead of its upstream
    logs.
    """
    queries = []
    try:
        for job in jobs:
            if not job.options.wall_clock:
                job.catch_up()
            queries.append(job.start(every))
        yield queries
    finally:
        if queries:
            stop_tasks = (partial(job.stop, query) for job, query in zip(jobs, queries))
            concurrently(jobs[0].spark, *stop_tasks)


def await_condition(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> None:
    """Block until a condition holds, raising if any query terminates first."""
    while not until():
        for query in queries:
            if not query.isActive:
                raise query.exception() or RuntimeError("a job was stopped")
        time.sleep(POLL_SECONDS)
