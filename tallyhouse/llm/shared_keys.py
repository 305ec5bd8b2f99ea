"""Find records with duplicate keys among a very large number of small records.

Indexes generate hundreds of records per document, and nearly all of their keys are unique. Records
are therefore shuffled as packed binary blocks, and only those with a duplicate key become rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import numbers, concat_ranges, run_offsets, splitmix64
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    rebatch_arrays,
    map_groups,
    map_slices,
)
from tallyhouse.session import shuffle_partitions

CELL_RECORDS = 1 << 19


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    fields: Sequence[str],
    estimated_records: int,
) -> DataFrame:
    """Return all records whose key (the first field) occurs at least twice.

    To limit skew, each batch sends at most three records per key to that key's hash bucket. A key
    with more is already a known duplicate, so all but two of its records are salted and sent
    together to another bucket.

    :param df: must have ``doc_id``, the sort key that makes task retries produce the same blocks.
    :param extract_records: returns one array of 64-bit integers per field for a batch.
    :param estimated_records: approximate total number of records.
    """
    n_buckets = max(
        2 * shuffle_partitions(df.sparkSession), estimated_records // CELL_RECORDS
    )

    def partition_records(batches: Batches) -> Iterator[Columns]:
        record_arrays = (
            np.stack(extract_records(batch), 1, dtype=np.int64, casting="unsafe")
            for batch in batches
        )
        for records in rebatch_arrays(record_arrays, CELL_RECORDS):
            buckets = _hash_to_cells(records[:, 0], n_buckets)
            order = np.argsort(buckets)
            starts = run_offsets(buckets[order])[:-1]
            blocks = np.split(records.take(order, axis=0), starts[1:])
            yield {
                "cell": buckets[order[starts]],
                "block": [_pack(block) for block in blocks],
            }

    def select_duplicates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            records = _unpack(numbers(batch["block"]), len(fields))
            order, run_lengths = _sorted_runs(records[:, 0])
            yield dict(
                zip(fields, records[order[np.repeat(run_lengths > 1, run_lengths)]].T)
            )

    blocks = map_slices(
        df.sortWithinPartitions("doc_id"), partition_records, "cell long, block binary"
    )
    return map_groups(
        blocks,
        ["cell"],
        select_duplicates,
        ", ".join(f"{name} long" for name in fields),
    )


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.ascontiguousarray(keys)
    order = np.argsort(keys)
    return order, np.diff(run_offsets(keys[order]))


def _hash_to_cells(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    order, run_lengths = _sorted_runs(keys)
    hot_key_indices = np.sort(order[np.repeat(run_lengths >= 4, run_lengths)])
    hot_key_indices = hot_key_indices[np.argsort(keys[hot_key_indices], kind="stable")]
    salted_indices = hot_key_indices[
        concat_ranges(0, run_lengths[run_lengths >= 4]) >= 2
    ]
    hashes = splitmix64(keys)
    hashes[salted_indices] ^= hashes.sum()
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _pack(records: np.ndarray) -> bytes:
    """Serialize records as byte planes so that shuffle compression can remove the runs of zeros."""
    return records.view(np.uint8).T.tobytes()


def _unpack(blocks: Iterable[bytes], n_fields: int) -> np.ndarray:
    planes = [
        np.frombuffer(block, np.uint8).reshape(8 * n_fields, -1) for block in blocks
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(np.int64)
