"""Passage extraction and span removal shared by the two substring deduplication operators.

A full corpus is too large to index on one machine, and shuffling each suffix with its context would
multiply the data by the window length. Passages (see :mod:`tallyhouse.llm.windows`) total about
three times the text size, and identical windows always fall in passages with the same anchor.
Anchors that occur once can therefore be dropped, and identical passages deduplicated before
indexing, without missing any repeated window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    lit,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import coverage_mask, to_bytes_and_offsets, numbers
from tallyhouse.llm.batches import Batches, Columns, map_slices
from tallyhouse.llm.corpus import drop_null_doc_ids, stored, select_texts, sum_column
from tallyhouse.llm.shared_keys import find_duplicate_key_records
from tallyhouse.llm.windows import PassageSpans, Windows
from tallyhouse.operators.joins import lookup_join

# The version is a hash of the text, which distinguishes different texts with the same doc_id.
DOCUMENT_KEY = ["doc_id", "version"]
SPANS_TYPE = "array<struct<start: long, end: long>>"
_OCCURRENCE_SCHEMA = (
    "doc_id long, version long, start long, anchor long, digest binary, text binary"
)


@dataclass(frozen=True)
class Passages:
    """A corpus, its passages that may contain a repeated window, and their locations.

    ``distinct`` has columns ``anchor, anchor_length, digest, text, n_bytes, copies, first_doc``.
    ``places`` has the ``DOCUMENT_KEY``, ``start`` and ``digest`` of each occurrence.
    """

    texts: DataFrame
    distinct: DataFrame
    places: DataFrame

    def locate(self, repeats: DataFrame) -> DataFrame:
        """Map passage ranges ``low, high`` to text offsets ``start, end``, joining on ``digest``."""
        start, end = (col("start") + col(bound) for bound in ("low", "high"))
        return lookup_join(self.places, repeats, ["digest"]).withColumns(
            {"start": start, "end": end}
        )

    def cut_out(self, spans: DataFrame, trim_fn: Callable, schema: str) -> DataFrame:
        """Return each text's ``doc_id``, the output of ``trim_fn``, and merged ``removed`` spans.

        :param trim_fn: takes a batch of texts and a mask of the bytes covered by any span.
        """

        def kernel(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                is_removed, removed_spans = _merge_spans(batch)
                trimmed = trim_fn(batch["text"], is_removed)
                yield {"doc_id": batch["doc_id"], **trimmed, "removed": removed_spans}

        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        with_spans = self.texts.join(
            stored(spans.groupBy(DOCUMENT_KEY).agg(sorted_spans)), DOCUMENT_KEY, "left"
        )
        return map_slices(
            with_spans, kernel, f"doc_id long, {schema}, removed {SPANS_TYPE}"
        )


def find_passages(
    documents: DataFrame, windows: Windows, max_anchor_bytes: int
) -> Passages:
    """Split a corpus into passages, with at most ``max_anchor_bytes`` of distinct ones per anchor.

    Passages of a skewed anchor that exceeds the limit, such as a line that appears in many
    contexts, are split again with longer anchors. The longest anchor is a full window, which has
    only one distinct passage.
    """
    texts = select_texts(drop_null_doc_ids(documents)).withColumn(
        "version", F.hash("text").cast("long")
    )
    occurrences = _find_shared_passages(texts, windows)
    distinct_dfs = []
    location_dfs = []
    while True:
        occurrences = stored(occurrences)
        location_dfs.append(occurrences.select(*DOCUMENT_KEY, "start", "digest"))
        deduplicated = stored(
            occurrences.groupBy("anchor", "digest", "text")
            .agg(count("*").alias("copies"), F.min("doc_id").alias("first_doc"))
            .withColumns(
                {"anchor_length": lit(windows.anchor_length), "n_bytes": length("text")}
            )
        )
        anchor_sizes = deduplicated.groupBy("anchor").agg(
            F.sum("n_bytes").alias("load")
        )
        skewed_anchors = stored(anchor_sizes.where(col("load") > max_anchor_bytes))
        if windows.slack == 0 or skewed_anchors.isEmpty():
            distinct_dfs.append(deduplicated)
            return Passages(
                texts,
                *(reduce(DataFrame.union, dfs) for dfs in (distinct_dfs, location_dfs)),
            )
        distinct_dfs.append(
            lookup_join(deduplicated, skewed_anchors, ["anchor"], "left_anti")
        )
        windows = windows.finer()
        occurrences = lookup_join(occurrences, skewed_anchors, ["anchor"], "left_semi")
        occurrences = map_slices(
            occurrences, partial(_resplit_passages, windows=windows), _OCCURRENCE_SCHEMA
        )


def _find_shared_passages(texts: DataFrame, windows: Windows) -> DataFrame:
    """Find passages with a repeated anchor, shuffling only positions and fetching the text after."""

    def build_records(batch: pa.RecordBatch) -> list[np.ndarray]:
        spans = windows.cut(batch["text"])
        doc_keys = [numbers(batch[name])[spans.text] for name in DOCUMENT_KEY]
        # A passage that contains its anchor twice may have an internal repeat, so emit it twice.
        n_records = np.minimum(spans.n_anchors, 2)
        return [
            np.repeat(field, n_records)
            for field in (spans.key, *doc_keys, spans.start, spans.end)
        ]

    estimated_symbols = sum_column(texts, length("text")) // (
        4 if windows.in_words else 1
    )
    fields = ["anchor", *DOCUMENT_KEY, "start", "end"]
    duplicates = find_duplicate_key_records(
        texts, build_records, fields, 2 * estimated_symbols // (windows.slack + 2)
    )
    spans_by_doc = duplicates.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "end", "anchor"))).alias("cuts")
    )
    return map_slices(
        texts.join(stored(spans_by_doc), DOCUMENT_KEY),
        _extract_passages,
        _OCCURRENCE_SCHEMA,
    )


def _extract_passages(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        rows = numbers(batch["cuts"].value_parent_indices())
        start, end, key = map(numbers, batch["cuts"].flatten().flatten())
        yield _build_occurrences(
            batch, PassageSpans(rows, key, start, end, np.ones_like(rows)), 0
        )


def _resplit_passages(batches: Batches, windows: Windows) -> Iterator[Columns]:
    for batch in batches:
        spans = windows.cut(batch["text"])
        yield _build_occurrences(batch, spans, numbers(batch["start"])[spans.text])


def _build_occurrences(
    batch: pa.RecordBatch, spans: PassageSpans, base_offset: np.ndarray | int
) -> Columns:
    texts = numbers(batch["text"])[spans.text]
    passages = [
        text[start:end]
        for text, start, end in zip(texts, spans.start.tolist(), spans.end.tolist())
    ]
    return {
        **{name: batch[name].take(spans.text) for name in DOCUMENT_KEY},
        "start": base_offset + spans.start,
        "anchor": spans.key,
        "digest": [blake2b(passage, digest_size=16).digest() for passage in passages],
        "text": passages,
    }


def _merge_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent ``spans``, which must already be sorted.

    Return a mask of the covered bytes in the batch's texts, and the merged spans of each text.
    """
    data, text_offsets = to_bytes_and_offsets(batch["text"])
    rows = numbers(batch["spans"].value_parent_indices())
    starts, ends = (
        numbers(field) + text_offsets[rows]
        for field in batch["spans"].flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_offsets[rows], ends - text_offsets[rows]], ["start", "end"]
    )
    list_offsets = np.searchsorted(rows, np.arange(len(text_offsets)))
    return coverage_mask(starts, ends, len(data)), pa.LargeListArray.from_arrays(
        list_offsets, merged_spans
    )
