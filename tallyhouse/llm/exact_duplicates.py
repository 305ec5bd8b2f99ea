"""Exact deduplication using an extendible hash index on shared storage.

See Fagin et al., "Extendible Hashing" (1979). A directory maps the leading bits of a text's hash
key to a bucket. A bucket over capacity splits on its next bit, doubling the directory if its local
depth exceeds the global depth. One task processes each bucket's key range: it chains texts with the
same key, resolves collisions by comparing bytes, and writes the bucket's page. Texts are never
treated as duplicates based on their hash alone.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    shiftright,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import numbers, owners, run_offsets
from tallyhouse.llm.batches import ROW_BYTES, Batches, Columns, map_slices
from tallyhouse.llm.corpus import (
    WRITE_SETTINGS,
    drop_null_doc_ids,
    stored,
    select_texts,
    sum_column,
)
from tallyhouse.session import overridden, shuffle_partitions
from tallyhouse.sources.files import write_text_atomically, read_text
from tallyhouse.sources.scratch import output_folder

KEY_BITS = 63
BUCKET_BYTES = 8 << 20
# Caps the directory at 4 million slots since it is broadcast. Buckets overflow beyond this depth.
MAX_DEPTH = 22
COMBINE_BYTES = 16 << 20

_ENTRY_SCHEMA = "key long, text binary, n_bytes long, keep_id long, group_size long, doc_ids array<long>"
_PAGE_SCHEMA = (
    "bucket int, key long, link int, text binary, n_bytes long, text_sha256 string, "
    "keep_id long, group_size long, arrivals array<long>"
)


@dataclass(frozen=True)
class Directory:
    """A hash directory holding the bucket's local depth for each of its ``2 ** depth`` slots."""

    local_depths: tuple[int, ...] = (0,)
    key_bits: int = KEY_BITS

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def slot(self, depth: int) -> Column:
        """Return the leading ``depth`` bits of the ``key`` column."""
        return shiftright("key", self.key_bits - depth)

    def buckets(self) -> np.ndarray:
        """Return each slot's bucket id: a leading 1 bit followed by the bucket's key prefix."""
        slots = np.arange(1 << self.depth, 2 << self.depth)
        return slots >> (self.depth - np.array(self.local_depths))

    def grown(self, range_sizes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits ``capacity`` or covers one key range of ``range_sizes``."""
        depths = np.array(self.local_depths)
        offsets = run_offsets(self.buckets())
        bucket_sizes = np.add.reduceat(
            range_sizes.reshape(len(depths), -1).sum(axis=1), offsets[:-1]
        )
        should_split = (bucket_sizes > capacity)[owners(offsets)] & (
            1 << depths < len(range_sizes)
        )
        if not should_split.any():
            return self
        depths += should_split
        if depths.max() > self.depth:
            depths = np.repeat(depths, 2)
        return Directory(tuple(depths.tolist()), self.key_bits).grown(
            range_sizes, capacity
        )


@dataclass(frozen=True)
class TextIndex:
    """A persisted index: ``directory.json`` and Parquet ``pages`` with a row per distinct text."""

    directory: Directory
    pages: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "TextIndex":
        metadata = json.loads(read_text(spark, f"{index_dir}/directory.json"))
        directory = Directory(tuple(metadata["local_depths"]), metadata["key_bits"])
        return cls(
            directory, spark.read.schema(_PAGE_SCHEMA).parquet(f"{index_dir}/pages")
        )


def find_exact_duplicates(
    documents: DataFrame,
    index_dir: str | None = None,
    existing_index: TextIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group identical texts and return ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    The largest ``doc_id`` in each group is kept. Null texts are treated as empty, and texts are
    compared in full regardless of length. Duplicate rows are each counted and get the same result.
    Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input produces
    empty output.

    :param index_dir: a new directory for the index; defaults to one under the scratch directory.
    :param existing_index: an index to extend, whose documents count towards the groups. It is not
        modified.
    """
    spark = documents.sparkSession
    output_dir = output_folder(spark, index_dir)
    directory = (
        existing_index.directory if existing_index else Directory(key_bits=key_bits)
    )
    preaggregate = partial(_preaggregate_duplicates, key_bits=directory.key_bits)
    partial_groups = map_slices(
        select_texts(drop_null_doc_ids(documents)),
        preaggregate,
        _ENTRY_SCHEMA,
        COMBINE_BYTES,
    )
    partial_groups = stored(
        partial_groups.withColumn("arrival", monotonically_increasing_id())
    )
    entries = partial_groups.withColumn("arrivals", array("arrival")).drop(
        "doc_ids", "arrival"
    )
    if existing_index:
        existing_entries = existing_index.pages.withColumn(
            "arrivals", array().cast("array<long>")
        )
        entries = entries.unionByName(existing_entries.select(*entries.columns))

    directory = directory.grown(
        _key_range_sizes(entries, directory, bucket_bytes), bucket_bytes
    )
    with overridden(spark, WRITE_SETTINGS):
        _build_pages(entries, directory).write.parquet(f"{output_dir}/pages")
    write_text_atomically(
        spark, output_dir, "directory.json", json.dumps(asdict(directory))
    )

    groups = TextIndex.open(spark, output_dir).pages.withColumn(
        "arrival", explode("arrivals")
    )
    members = partial_groups.select("arrival", "doc_ids").join(groups, "arrival")
    is_kept = col("doc_id") == col("keep_id")
    return members.withColumn("doc_id", explode("doc_ids")).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _preaggregate_duplicates(batches: Batches, key_bits: int) -> Iterator[Columns]:
    """Aggregate each batch to one row per distinct text, so duplicates cannot skew the shuffle."""
    for batch in batches:
        texts, doc_ids = batch["text"], numbers(batch["doc_id"])
        hashes = np.fromiter(
            (xxh3_64_intdigest(text.as_buffer()) for text in texts), np.uint64
        )
        keys = (hashes >> np.uint64(64 - key_bits)).astype(np.int64)
        order, offsets, _ = _build_collision_chains(keys, texts)
        first_indices = order[offsets[:-1]]
        yield {
            "key": keys[first_indices],
            "text": texts.take(first_indices),
            "n_bytes": pc.binary_length(texts).take(first_indices),
            "keep_id": np.maximum.reduceat(doc_ids[order], offsets[:-1]),
            "group_size": np.diff(offsets),
            "doc_ids": pa.LargeListArray.from_arrays(offsets, doc_ids[order]),
        }


def _key_range_sizes(
    entries: DataFrame, directory: Directory, capacity: int
) -> np.ndarray:
    """Estimate the bytes in each equal-width key range, using a few ranges per full bucket."""
    key_sizes = entries.groupBy("key").agg((F.max("n_bytes") + ROW_BYTES).alias("load"))
    required_depth = (
        sum_column(entries, col("n_bytes") + ROW_BYTES) // capacity
    ).bit_length() + 2
    depth = min(max(required_depth, directory.depth), MAX_DEPTH, directory.key_bits)
    slot_totals = key_sizes.groupBy(directory.slot(depth)).sum("load").toArrow()
    range_sizes = np.zeros(1 << depth, np.int64)
    range_sizes[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    return range_sizes


def _build_pages(entries: DataFrame, directory: Directory) -> DataFrame:
    buckets = directory.buckets()
    slot_lookup = pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
    bucketed_entries = entries.withColumn("slot", directory.slot(directory.depth)).join(
        broadcast(entries.sparkSession.createDataFrame(slot_lookup)), "slot"
    )
    partitioned_entries = bucketed_entries.drop("slot").repartition(
        shuffle_partitions(entries.sparkSession), "bucket"
    )
    return map_slices(
        partitioned_entries.sortWithinPartitions("key"), _merge_key_range, _PAGE_SCHEMA
    )


def _merge_key_range(batches: Batches) -> Iterator[Columns]:
    """Merge entries sorted by key, buffering only the last key's chain between batches."""

    def to_page_columns(merged: pa.RecordBatch, chain_positions: np.ndarray) -> Columns:
        digests = [sha256(text.as_buffer()).hexdigest() for text in merged["text"]]
        return dict(
            zip(merged.column_names, merged.columns),
            link=chain_positions,
            text_sha256=digests,
        )

    pending = None
    for batch in batches:
        merged, chain_positions = _merge_entries(
            batch if pending is None else pa.concat_batches([pending, batch])
        )
        last_chain_start = len(merged) - 1 - chain_positions[-1]
        pending = merged[last_chain_start:]
        yield to_page_columns(
            merged[:last_chain_start], chain_positions[:last_chain_start]
        )
    if pending is not None:
        yield to_page_columns(pending, np.arange(len(pending)))


def _merge_entries(entries: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one merged entry per distinct text, and each entry's collision chain position."""
    order, offsets, chain_positions = _build_collision_chains(
        numbers(entries["key"]), entries["text"]
    )
    starts = offsets[:-1]
    partial_group_ids = entries["arrivals"].take(order)
    first_entries = entries.take(order[starts])
    merged = dict(
        zip(first_entries.column_names, first_entries.columns),
        keep_id=np.maximum.reduceat(numbers(entries["keep_id"])[order], starts),
        group_size=np.add.reduceat(numbers(entries["group_size"])[order], starts),
        arrivals=pa.ListArray.from_arrays(
            partial_group_ids.offsets.take(offsets), partial_group_ids.values
        ),
    )
    return pa.record_batch(merged, entries.schema), chain_positions


def _build_collision_chains(
    keys: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sort order that groups identical texts, the group offsets and chain positions.

    All chains are traversed together: a text that differs from the current entry in its chain
    advances to the next position.
    """
    chain_positions = np.zeros(len(keys), np.int32)
    unresolved = np.argsort(keys, kind="stable")
    while len(unresolved):
        chain_offsets = run_offsets(keys[unresolved])
        candidates = unresolved[chain_offsets[owners(chain_offsets)]]
        unresolved, candidates = (
            unresolved[unresolved != candidates],
            candidates[unresolved != candidates],
        )
        unresolved = unresolved[
            numbers(pc.not_equal(texts.take(unresolved), texts.take(candidates)))
        ]
        chain_positions[unresolved] += 1
    order = np.lexsort((chain_positions, keys))
    offsets = run_offsets(keys[order], chain_positions[order])
    return order, offsets, chain_positions[order[offsets[:-1]]]
