"""Event-time streaming jobs driven by Spark's watermark.

A job's feeds are buffered in the state store until the watermark passes them, so its results are
independent of arrival order and micro-batch boundaries. Records that arrive behind the watermark
are written to the job's late records table.
"""

import logging
import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.clock import (
    DAY,
    END_OF_TIME,
    MINUTE,
    SECOND,
    from_epoch_millis,
    shift_timestamp,
    window_end,
)
from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.combine import union_by_name, union_with_tag
from tallyhouse.sources import files
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming import steps
from tallyhouse.streaming.job import DEFAULT_OPTIONS, TRIGGER, StreamJob, StreamOptions
from tallyhouse.streaming.state import with_event_time, apply_stateful_step

# With this delay, only the end-of-input marker advances the watermark past any record.
_UNBOUNDED_LATENESS = END_OF_TIME // 2
# Description prefix, in query progress, of the rate source that drives the wall clock.
_CLOCK_SOURCE = "RateStream"

logger = logging.getLogger(__name__)


def _epoch_ms(iso_timestamp: str | None) -> int:
    return (
        round(datetime.fromisoformat(iso_timestamp).timestamp() * SECOND)
        if iso_timestamp
        else 0
    )


class EventTimeJob(StreamJob):
    """Processes named feeds in event-time order, regardless of arrival order."""

    closes_windows = True
    # Feeds written by an upstream event-time job. They arrive in order and need no watermark delay.
    punctual_feeds: ClassVar[Sequence[str]] = ()

    def __init__(
        self,
        feeds: dict[str, DataFrame],
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        """:param feeds: pre-filtered, as pushdown of a later filter would drop the end marker."""
        super().__init__(union_with_tag("feed", **feeds), output_dir, options)
        self.feeds = feeds
        self.late_table = Table(
            "late_records", self.records.schema.toNullable().toDDL()
        )

    @abstractmethod
    def plan(self, **feeds: DataFrame) -> DataFrame:
        """Build the output stream from the watermarked feeds."""

    @abstractmethod
    def write(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch of the output stream."""

    def reach_ms(self) -> int:
        """Return how long after its event time a record can still produce output."""
        return 0

    def record_key(self, feed: str) -> list[str]:
        """Return the key columns within which ``seq`` orders record versions."""
        columns = self.feeds[feed].columns
        return (
            ["id"]
            if "id" in columns
            else [col for col in ("uid", "stock_id") if col in columns]
        )

    def delay_ms(self, feed: str) -> int:
        """Return the watermark delay for a feed.

        Feeds in ``punctual_feeds`` were already delayed upstream, so the job's other feeds use
        twice the allowed lateness plus a minute. They then advance the watermark only while the
        upstream feed is idle.
        """
        lateness = self.options.lateness_ms
        if self.options.wall_clock:
            return 1
        if feed in self.punctual_feeds and (
            lateness is not None or self.options.is_replay
        ):
            return 0
        if lateness is None:
            return _UNBOUNDED_LATENESS
        extend_delay = self.punctual_feeds and not self.options.is_replay
        return min(
            _UNBOUNDED_LATENESS, 2 * lateness + MINUTE if extend_delay else lateness + 1
        )

    @property
    def is_never_late(self) -> bool:
        """Whether every record is guaranteed to arrive ahead of the watermark."""
        return self.options.is_replay or self.options.wall_clock

    def late_records(self) -> DataFrame:
        """Return records beyond the allowed lateness. Results may omit them until a merge."""
        return self.store().read(self.late_table)

    def watermark(self, query: StreamingQuery) -> int:
        """Return the event time, in epoch ms, up to which a running query has written results."""
        iso_timestamp = query.lastProgress and query.lastProgress.eventTime.get(
            "watermark"
        )
        return _epoch_ms(iso_timestamp) - self._calendar_shift()

    def last_look(self, query: StreamingQuery) -> int:
        """Return the trigger time, in epoch ms, of a running query's last completed batch."""
        progress = query.lastProgress
        return _epoch_ms(progress and progress.timestamp)

    def last_arrival(self, query: StreamingQuery) -> int:
        """Return an upper bound, in epoch ms, on a running wall-clock query's record timestamps."""
        batches = query.recentProgress
        for batch in reversed(batches):
            feeds = [
                src
                for src in batch.sources
                if not src.description.startswith(_CLOCK_SOURCE)
            ]
            if "max" in batch.eventTime and any(
                src.startOffset != src.endOffset for src in feeds
            ):
                return _epoch_ms(batch.eventTime["max"]) - self._calendar_shift()
        return _epoch_ms(batches[0].timestamp)

    def with_memory(
        self, cells: DataFrame, key: str, order: str, **values
    ) -> DataFrame:
        """Aggregate rows by key and ``ts``, and emit them with every key's latest prior row.

        See :func:`steps.recall`. ``last_ts`` holds the original event times. If no aggregate
        ``values`` are given, the last row by ``order`` is kept, and rows are buffered in blocks
        rather than individually.
        """
        horizon_df = with_event_time(cells.select("ts", "last_ts"), window_end(DAY))
        time_aggs = {"first_ts": F.min("last_ts"), "last_ts": F.max("last_ts")}
        if values:
            input_df = (
                union_by_name(cells, horizon_df)
                .groupBy(key, "ts")
                .agg(*alias_columns(time_aggs | values))
            )
        else:
            daily_bounds_df = horizon_df.groupBy("ts").agg(*alias_columns(time_aggs))
            input_df = union_by_name(
                cells.withColumn("first_ts", F.col("last_ts")), daily_bounds_df
            )
        all_buckets = sequence(lit(0), lit(self.buckets - 1))
        buckets = when(isnull(key), all_buckets).otherwise(array(self.bucket(key)))
        return apply_stateful_step(
            input_df.withColumn("bucket", explode(buckets)),
            F.col("bucket"),
            partial(steps.recall, key=key, order=order, are_due=bool(values)),
            f"{input_df.schema.toDDL()}, is_memory boolean, until timestamp, has_ended boolean",
            timed=True,
        )

    def source(self) -> DataFrame:
        feeds = {name: self._timed(name) for name in self.feeds}
        output_df = self._in_real_time(self.plan(**feeds)).withColumn(
            "is_late", lit(False)
        )
        if self.is_never_late:
            return output_df
        records = union_with_tag("feed", **feeds)
        late_df = apply_stateful_step(
            records, self.bucket("ts"), steps.overdue, records.schema, timed=True
        )
        late_df = self._in_real_time(late_df).select(struct("*").alias("late_record"))
        return union_by_name(output_df, late_df.withColumn("is_late", lit(True)))

    def merge(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        n_rows, n_late = batch_df.agg(count("*"), count_if("is_late")).first()
        if n_late:
            logger.warning("%s set %d late records aside", self.name, n_late)
            store.upsert(
                self.late_table, batch_df.where("is_late").select("late_record.*")
            )
        if n_rows > n_late:
            self.write(
                store,
                batch_df.where("not is_late").drop("is_late", "late_record"),
                batch_id,
            )

    def start(self, trigger_interval: str = TRIGGER) -> StreamingQuery:
        if self.options.lateness_ms is None and not self.options.wall_clock:
            raise ValueError(
                f"to run live, {self.name} needs an allowed lateness or the wall clock"
            )
        return super().start(trigger_interval)

    def finish(self) -> DataFrame:
        if self.options.files_per_batch:
            # Drain pending files first so the end-of-input marker is not processed before them.
            self.catch_up()
        # Always write a new marker: after a restart, Spark closes pending windows only in a batch
        # with data. Some sources run just one batch, so closing the windows takes a second run.
        for _ in range(2):
            files.write_text_atomically(
                self.spark, f"{self.folder}/input_end", files.unique_name("end"), "."
            )
            if (
                self.watermark(self.catch_up()) + self._calendar_shift()
                >= _UNBOUNDED_LATENESS
            ):
                break
        return self.result()

    def settings(self) -> dict[str, str]:
        policy = "min" if self.options.is_replay else "max"
        return super().settings() | {
            "spark.sql.streaming.multipleWatermarkPolicy": policy,
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }

    def _timed(self, feed: str) -> DataFrame:
        """Return a feed with a watermark that :meth:`finish` can advance past all records."""
        records = self.feeds[feed]
        offset_ms = self._calendar_shift()
        files.make_folder(self.spark, f"{self.folder}/input_end")
        end_marker_df = self.spark.readStream.text(f"{self.folder}/input_end")
        clock_df = end_marker_df.select(
            from_epoch_millis(END_OF_TIME - offset_ms).alias("ts")
        )
        if self.options.wall_clock:
            # This is the micro-batch timestamp, which Spark restores when it retries a batch.
            now = current_timestamp().alias("ts")
            records = self._news(feed).withColumn("ts", now)
            rate_df = (
                self.spark.readStream.format("rate").option("numPartitions", 1).load()
            )
            clock_df = union_by_name(clock_df, rate_df.select(now))
        watermarked_df = (
            union_by_name(records.withColumn("is_record", lit(True)), clock_df)
            .withColumn("ts", shift_timestamp(offset_ms))
            .withWatermark("ts", f"{self.delay_ms(feed)} milliseconds")
        )
        # Referencing event time blocks filter pushdown, so clock rows still advance the watermark.
        return watermarked_df.where(
            coalesce("is_record", F.col("ts") > from_epoch_millis(END_OF_TIME))
        ).drop("is_record")

    def _news(self, feed: str) -> DataFrame:
        """Drop duplicate and stale records, which would look new when timestamped on arrival."""
        records = self.feeds[feed].drop("ts")
        versions = self.replacements(records, self.record_key(feed))
        return versions.where(~F.col("is_stored")).select(*records.columns)

    def _calendar_shift(self) -> int:
        """Return the offset, in milliseconds, added to event time inside a query.

        Spark's watermark starts at 1970 and drops anything older, so event time is shifted
        centuries ahead, by a multiple of every window duration.
        """
        period = math.lcm(MINUTE, *astuple(self.options.cadence))
        return END_OF_TIME // 4 // period * period

    def _in_real_time(self, df: DataFrame) -> DataFrame:
        ts_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        return df.withColumns(
            {
                name: shift_timestamp(-self._calendar_shift(), name)
                for name in ts_columns
            }
        )
