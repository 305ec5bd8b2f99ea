"""Parquet tables with upserts and atomic multi-table commits.

Plain Parquet has neither ``MERGE`` nor transactions. Every write goes to a new folder, and a small
numbered JSON manifest lists the folders that make up each table. Publishing the manifest is the
commit, so a failed job never exposes partial writes. Tables are merge-on-read: an upsert writes
only the changed rows, and reads take the latest row per key. Assumes a single writer at a time.
"""

import json
from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.session import concurrently
from tallyhouse.sources import files
from tallyhouse.sources.inputs import empty_dataframe

# Number of same-generation folders that are compacted into one folder of the next generation.
MERGE_FACTOR = 8

_COMMIT = "_commit"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    Without a ``key`` the table is append-only. With one, the row with the highest ``version`` wins,
    and ties go to the last write. If the schema has ``is_delete``, a row that sets it is a
    tombstone for its key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def without(self, column: str) -> "Table":
        """Return an unpartitioned copy of this definition with ``column`` dropped."""
        fields = (f for f in StructType.fromDDL(self.schema) if f.name != column)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        return Table(self.name, schema, self.key, self.version)

    def renamed(self, names: Mapping[str, str]) -> "Table":
        """Return a copy with the name override from ``names`` applied, if there is one."""
        return replace(self, name=names.get(self.name, self.name))

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest version."""
        return get_latest_rows(df.select(*self.columns), self.key, self.version)


@dataclass
class Store:
    """A snapshot of the tables under one folder at the latest commit, plus uncommitted writes.

    ``notes`` is small JSON metadata committed with the tables, such as a job's progress.
    ``names`` maps default table names to the overrides used in storage.
    """

    spark: SparkSession
    folder: str
    commits: int = 0
    parts: dict[str, list[dict]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ) -> "Store":
        commits = _count_commits(spark, folder)
        if not commits:
            return cls(spark, folder, names=names or {})
        manifest = json.loads(
            files.read_text(spark, f"{folder}/_commits/{commits}.json")
        )
        return cls(
            spark, folder, commits, manifest["parts"], manifest["notes"], names or {}
        )

    def commit(self) -> None:
        """Atomically publish all writes since the last commit."""
        manifest = json.dumps({"parts": self.parts, "notes": self.notes})
        filename = f"{self.commits + 1}.json"
        files.write_text_atomically(
            self.spark, f"{self.folder}/_commits", filename, manifest
        )
        self.commits += 1

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return self._name(table) in self.parts

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        with_deletes: bool = False,
    ) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``matching``."""
        df = self._merged(table, self.parts.get(self._name(table), []), matching).drop(
            _COMMIT
        )
        if table.key and "is_delete" in df.columns and not with_deletes:
            return df.where(~col("is_delete")).drop("is_delete")
        return df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` (at most one row per key) and return the stored rows."""
        self.parts[self._name(table)] = [
            self._write(table, self._stamped(df), generation=None)
        ]
        return self.read(table)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df`` (at most one row per key) and return the upserted rows as stored."""
        new_part = self._write(table, self._stamped(df), generation=0)
        parts = [*self.parts.get(self._name(table), []), new_part]
        generation = 0
        while [part["generation"] for part in parts[-MERGE_FACTOR:]] == [
            generation
        ] * MERGE_FACTOR:
            generation += 1
            compacted_df = self._merged(table, parts[-MERGE_FACTOR:])
            parts[-MERGE_FACTOR:] = [self._write(table, compacted_df, generation)]
        self.parts[self._name(table)] = parts
        return self._merged(table, [new_part]).drop(_COMMIT)

    def replace_all(self, contents: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
        """:meth:`replace` several tables concurrently."""
        return self._write_all(self.replace, contents)

    def upsert_all(self, updates: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
        """:meth:`upsert` into several tables concurrently."""
        return self._write_all(self.upsert, updates)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders that a retention job may delete."""
        return [
            path
            for table_name, parts in sorted(self.parts.items())
            for path in self.committed_folders(
                f"{self.folder}/{table_name}",
                other_than=[part["name"] for part in parts],
            )
        ]

    def new_folder_name(self) -> str:
        """Generate a unique folder name prefixed with the next commit number."""
        return files.unique_name(f"{self.commits + 1:08d}")

    def committed_folders(self, parent: str, other_than: Container[str]) -> list[str]:
        """List commit-numbered folders under ``parent``, except those in ``other_than``.

        Folders numbered after the latest commit are skipped, as their writes may be in progress.
        """
        return [
            f"{parent}/{name}"
            for name in files.list_names(self.spark, parent)
            if name not in other_than and int(name.split("-")[0]) <= self.commits
        ]

    def _name(self, table: Table) -> str:
        return table.renamed(self.names).name

    def _write_all(
        self, write: Callable, dfs: dict[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        write_tasks = (partial(write, table, dfs[table]) for table in dfs)
        return dict(zip(dfs, concurrently(self.spark, *write_tasks)))

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_COMMIT, lit(self.commits + 1))

    def _empty(self, table: Table) -> DataFrame:
        return empty_dataframe(self.spark, f"{table.schema}, {_COMMIT} bigint")

    def _write(self, table: Table, df: DataFrame, generation: int | None) -> dict:
        name = self.new_folder_name()
        df = df.to(self._empty(table).schema)
        if table.partition_by:
            # The writer sorts by partition anyway. Also sorting by key lets key filters skip pages.
            df = df.sortWithinPartitions(*table.partition_by, *table.key[:1])
        writer = df.write.partitionBy(*table.partition_by)
        writer.parquet(f"{self.folder}/{self._name(table)}/{name}")
        return {"name": name, "generation": generation}

    def _merged(
        self, table: Table, parts: list[dict], matching: DataFrame | None = None
    ) -> DataFrame:
        empty_df = self._empty(table)
        if not parts:
            return empty_df
        read = self.spark.read.schema(empty_df.schema).parquet
        folders = [
            f"{self.folder}/{self._name(table)}/{part['name']}" for part in parts
        ]
        # Spark discovers partitions under only one root at a time.
        df = (
            union_by_name(*map(read, folders)) if table.partition_by else read(*folders)
        )
        if matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
        if table.key and len(parts) > 1:
            dedup_key = dict.fromkeys(table.key + table.partition_by)
            df = get_latest_rows(df, list(dedup_key), (*table.version, _COMMIT))
        return df.select(*empty_df.columns)


def _count_commits(spark: SparkSession, folder: str) -> int:
    """Count commits by exponential search, avoiding a directory listing.

    Relies on commits being numbered from 1 without gaps.
    """
    count, stride = 0, 1
    while stride:
        if files.exists(spark, f"{folder}/_commits/{count + stride}.json"):
            count, stride = count + stride, stride * 2
        else:
            stride //= 2
    return count
