"""Helpers for running NumPy kernels on size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    numbers,
    lengths_to_offsets,
    split_row_ranges,
    run_offsets,
)
from tallyhouse.session import shuffle_partitions

# Kernels use tens of bytes of memory per byte of text, and run fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 20
ROW_BYTES = 64

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]
Kernel = Callable[[Batches], Iterable[Columns]]


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to each partition in slices of at most ``slice_bytes``.

    A row that exceeds the limit gets its own slice.
    """

    def split(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in split_row_ranges(_byte_offsets(batch), slice_bytes):
                yield batch[start:end]

    return _run(df, lambda batches: kernel(split(batches)), schema)


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by integer columns and apply a kernel to slices of whole groups in key order.

    Unlike ``applyInArrow``, this handles many small groups per call. The caller must bound the
    group size.
    """

    def split(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, key):
            offsets = group_offsets(batch, key)
            for start, end in split_row_ranges(
                _byte_offsets(batch)[offsets], slice_bytes
            ):
                yield batch[offsets[start] : offsets[end]]

    shuffled = df.repartition(shuffle_partitions(df.sparkSession), *key)
    return _run(
        shuffled.sortWithinPartitions(*key),
        lambda batches: kernel(split(batches)),
        schema,
    )


def group_offsets(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the group offsets of a batch sorted by ``key``."""
    return run_offsets(*(numbers(batch[name]) for name in key))


def rebatch_arrays(arrays: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``min_rows`` rows.

    The last batch may be smaller, but no batch is empty.
    """
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += len(array)
        if n_rows >= min_rows:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)


def _run(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(values: np.ndarray | pa.Array | list, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(
                [to_arrow(columns[f.name], f.type) for f in fields], fields
            )

    return df.mapInArrow(apply_kernel, schema)


def _byte_offsets(batch: pa.RecordBatch) -> np.ndarray:
    row_sizes = np.full(len(batch), ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.binary(),
            pa.large_binary(),
            pa.string(),
            pa.large_string(),
        ):
            row_sizes += numbers(pc.binary_length(column).fill_null(0))
    return lengths_to_offsets(row_sizes)


def _align_batches_to_groups(batches: Batches, key: Sequence[str]) -> Batches:
    """Realign sorted batches so that no group spans a batch boundary."""
    buffer = []
    for batch in filter(len, batches):
        tail_start = group_offsets(batch, key)[-2]
        if tail_start:
            yield (
                pa.concat_batches([*buffer, batch[:tail_start]])
                if buffer
                else batch[:tail_start]
            )
            buffer = []
        buffer.append(batch[tail_start:])
    if buffer:
        yield pa.concat_batches(buffer)
