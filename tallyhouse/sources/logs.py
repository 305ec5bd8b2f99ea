"""File-based, append-only logs that pass data between streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, regexp_extract, split

from tallyhouse.model import Entity
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.sources import files
from tallyhouse.sources.inputs import LOG_TABLES, RECORD_SCHEMA, Tables, empty_dataframe
from tallyhouse.sources.kafka import Kafka
from tallyhouse.sources.records import decode_trusted, encode

BATCH, COMPACTED = "batch", "compacted"
# Precedes a writer's first micro-batch and holds the rows that existed before the writer started.
INITIAL_BATCH = -1
_NO_BATCH = INITIAL_BATCH - 1


@dataclass(frozen=True)
class BatchLog:
    """A Parquet log with one directory per micro-batch. Writes are atomic and idempotent.

    A ``compacted-N`` directory supersedes all batches up to and including N, which are then no
    longer part of the log.
    """

    spark: SparkSession
    folder: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        return self._read(self._write_once(BATCH, batch_id, df))

    def read(self) -> DataFrame:
        """Read the current contents of the log."""
        return self._read(*self._parts().values())

    def stream(self, reader_dir: str | None = None) -> DataFrame:
        """Read the log as a stream, starting from the latest compaction.

        :param reader_dir: directory where the reader's starting position is persisted, so that
            it does not reprocess a later compaction as new data after a restart.
        """
        files.make_folder(self.spark, self.folder)
        start_id = max(self._numbers(COMPACTED), default=_NO_BATCH)
        if reader_dir:
            log_name = self.folder.rpartition("/")[2]
            start_id = int(
                files.get_or_create_text(
                    self.spark, f"{reader_dir}/starts", log_name, str(start_id)
                )
            )
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        segment = element_at(split("_metadata.file_path", "/"), -2)
        is_newer = (
            regexp_extract(segment, f"^{BATCH}-(.*)", 1).try_cast("bigint") > start_id
        )
        return reader.parquet(self.folder).where(
            is_newer | (segment == _name(COMPACTED, start_id))
        )

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
        """Compact the log with ``compact_fn`` and return the row counts before and after.

        The result is committed atomically, so concurrent writers and readers are unaffected.
        """
        segments = self._parts()
        if not segments:
            return 0, 0
        df = self._read(*segments.values())
        return (
            df.count(),
            self._read(
                self._write_once(COMPACTED, max(segments), compact_fn(df))
            ).count(),
        )

    def unused_folders(self) -> list[str]:
        """List superseded directories, which a retention job may delete once readers are past them.

        The latest batch is always excluded, because a writer needs it to detect a replayed batch.
        """
        batch_ids = self._numbers(BATCH)[:-1]
        compacted_ids = self._numbers(COMPACTED)
        superseded = [
            self._path(BATCH, i)
            for i in batch_ids
            if i <= max(compacted_ids, default=_NO_BATCH)
        ]
        return superseded + [self._path(COMPACTED, i) for i in compacted_ids[:-1]]

    def _parts(self) -> dict[int, str]:
        """Return the paths of the active log segments, keyed by the last batch ID in each."""
        segments = {i: self._path(COMPACTED, i) for i in self._numbers(COMPACTED)[-1:]}
        start_id = max(segments, default=_NO_BATCH)
        return segments | {
            i: self._path(BATCH, i) for i in self._numbers(BATCH) if i > start_id
        }

    def _numbers(self, prefix: str) -> list[int]:
        names = files.list_names(self.spark, self.folder)
        return [
            int(name.removeprefix(f"{prefix}-"))
            for name in names
            if name.startswith(prefix)
        ]

    def _path(self, prefix: str, batch_id: int) -> str:
        return f"{self.folder}/{_name(prefix, batch_id)}"

    def _write_once(self, prefix: str, batch_id: int, df: DataFrame) -> str:
        path = self._path(prefix, batch_id)
        if not files.exists(self.spark, path):
            staging_path = f"{self.folder}/_drafts/{files.unique_name(prefix)}"
            df.write.parquet(staging_path)
            files.publish(self.spark, staging_path, path)
        return path

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )


@dataclass(frozen=True)
class Topic:
    """An entity's changelog of JSON records, stored in ``<output_dir>/logs/<topic>``."""

    spark: SparkSession
    output_dir: str
    entity: Entity
    copy_to: Kafka | None = None

    @property
    def records(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.output_dir}/logs/{self.entity.topic}", RECORD_SCHEMA
        )

    def append(self, batch_id: int, log: DataFrame) -> DataFrame:
        """Write a changelog batch unless it is already committed, and return the stored rows."""
        stored_df = self.records.append(batch_id, _in_order(encode(log, self.entity)))
        if self.copy_to:
            self.copy_to.send(stored_df)
        return decode_trusted(stored_df, self.entity)

    def read(self) -> DataFrame:
        """Read the current contents of the changelog."""
        return decode_trusted(self.records.read(), self.entity)

    def stream(self, reader_dir: str | None = None) -> DataFrame:
        """Read the changelog as a stream; see :meth:`BatchLog.stream`."""
        return decode_trusted(self.records.stream(reader_dir), self.entity)

    def compact(self) -> tuple[int, int]:
        """Keep the latest record per key, byte for byte, and return the counts before and after."""
        return self.records.compact(
            lambda log: _in_order(get_latest_rows(log, ["record_key"], ["log_offset"]))
        )


@dataclass(frozen=True)
class ReplicatedStreams(Tables):
    """Streaming source that reads the four source changelogs from their replication directory."""

    output_dir: str
    reader_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        entity = LOG_TABLES[name].renamed(self.names)
        return Topic(self.spark, self.output_dir, entity).stream(self.reader_dir)

    def read_by(self, reader_dir: str) -> Self:
        return replace(self, reader_dir=reader_dir)


def _name(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:010d}"


def _in_order(records_df: DataFrame) -> DataFrame:
    return records_df.sortWithinPartitions("log_partition", "log_offset")
