"""Exact substring deduplication at the byte level, using suffix arrays built column by column.

Column-wise construction (see :mod:`tallyhouse.llm.collection_bwt`) takes one iteration per symbol
of the longest string, so it runs on short passages rather than whole documents. Passages with the
same anchor go into the same collection, which therefore contains every occurrence of its windows. A
suffix starts a duplicate if its longest common prefix (LCP) with an adjacent suffix in the suffix
array is at least one window long.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
    owners,
    split_row_ranges,
    row_counts,
)
from tallyhouse.llm.batches import Batches, Columns, group_offsets, map_groups
from tallyhouse.llm.collection_bwt import (
    COLUMNS_PER_PASS,
    StringCollection,
    build_transforms,
)
from tallyhouse.llm.passages import find_passages
from tallyhouse.llm.windows import Windows
from tallyhouse.sources.scratch import scratch_folder

WINDOW_BYTES = 200
ANCHOR_BYTES = 1 << 20
# Every iteration scans the whole collection, so keep it small enough to fit in the CPU cache.
COLLECTION_BYTES = 1 << 18
FILE_BYTES = 32 << 20


def remove_repeated_bytes(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
    columns_per_pass: int = COLUMNS_PER_PASS,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every occurrence of each duplicated substring of at least ``window_bytes`` bytes.

    Returns ``doc_id, kept_bytes, n_bytes, n_removed, removed, n_spans`` for each row.

    A byte is removed if it is in a window of ``window_bytes`` bytes that also occurs elsewhere in
    the input, including at an overlapping position in the same text. ``removed`` lists the maximal
    removed ranges. These may split a multi-byte character, so ``kept_bytes`` is binary.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as
    separate occurrences. Rows with a null ``doc_id`` are dropped, other columns are ignored, and
    empty input produces empty output.

    :param work_dir: directory for the tasks' sequential files; defaults to the shared scratch folder.
    """
    passages = find_passages(
        documents, Windows.of(window_bytes, in_words=False), anchor_bytes
    )
    kernel = partial(
        _find_repeats,
        window_bytes=window_bytes,
        columns_per_pass=columns_per_pass,
        work_dir=work_dir or scratch_folder(documents.sparkSession, "transforms"),
    )
    distinct_passages = passages.distinct.select("anchor", "digest", "text", "copies")
    schema = "digest binary, low long, high long"
    spans = passages.locate(
        map_groups(distinct_passages, ["anchor"], kernel, schema, FILE_BYTES)
    )
    deduplicated = passages.cut_out(
        spans, _remove_bytes, "kept_bytes binary, n_bytes long, n_removed long"
    )
    return deduplicated.withColumn("n_spans", size("removed").cast("long"))


def _find_repeats(
    batches: Batches, window_bytes: int, columns_per_pass: int, work_dir: str
) -> Iterator[Columns]:
    for batch in batches:
        # If every passage of an anchor is duplicated, so are all its windows: skip the suffix array.
        anchor_offsets = group_offsets(batch, ["anchor"])
        needs_search = (
            np.minimum.reduceat(numbers(batch["copies"]), anchor_offsets[:-1]) == 1
        )[owners(anchor_offsets)]
        duplicates, batch = batch.filter(~needs_search), batch.filter(needs_search)
        lengths = numbers(pc.binary_length(duplicates["text"]))
        yield {
            "digest": duplicates["digest"],
            "low": np.zeros_like(lengths),
            "high": lengths,
        }
        if not len(batch):
            continue

        anchor_offsets = group_offsets(batch, ["anchor"])
        bounds = split_row_ranges(
            to_bytes_and_offsets(batch["text"])[1][anchor_offsets], COLLECTION_BYTES
        )
        chunks = [
            batch[anchor_offsets[start] : anchor_offsets[end]] for start, end in bounds
        ]
        collections = [
            StringCollection(*to_bytes_and_offsets(chunk["text"]), window_bytes)
            for chunk in chunks
        ]
        transforms = build_transforms(collections, work_dir, columns_per_pass)
        for (bwt, lcp), collection, chunk in zip(transforms, collections, chunks):
            yield _repeated_ranges(chunk, collection, bwt, lcp)


def _repeated_ranges(
    passages: pa.RecordBatch,
    collection: StringCollection,
    bwt: np.ndarray,
    lcp: np.ndarray,
) -> Columns:
    """Return the byte ranges covered by consecutive duplicate windows in each passage."""
    window_bytes = collection.depth
    n_copies = numbers(passages["copies"])
    is_duplicate = np.maximum(lcp[:-1], lcp[1:]) >= window_bytes
    # One row per passage and one column per window, padded with a zero column on each side.
    mask = np.zeros(
        (len(passages), collection.lengths.max() - window_bytes + 3), np.int8
    )
    for length, string_ids, ranks in collection.suffix_ranks(bwt):
        if length >= window_bytes:
            starts = collection.lengths[string_ids] - length
            mask[string_ids, starts + 1] = is_duplicate[ranks] | (
                n_copies[string_ids] > 1
            )
    string_ids, edges = np.nonzero(np.diff(mask))
    return {
        "digest": passages["digest"].take(string_ids[::2]),
        "low": edges[::2],
        "high": edges[1::2] - 1 + window_bytes,
    }


def _remove_bytes(texts: pa.Array, is_removed: np.ndarray) -> Columns:
    data, offsets = to_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets)
    n_removed = row_counts(is_removed, offsets)
    kept_bytes = to_binary_array(
        data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
    )
    return {"kept_bytes": kept_bytes, "n_bytes": n_bytes, "n_removed": n_removed}
