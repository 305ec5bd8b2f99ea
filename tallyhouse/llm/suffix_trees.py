"""Cross-document passage deduplication using prefix-partitioned suffix trees.

See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011). Suffixes are partitioned by their leading words, and each prefix is extended until
its partition fits in memory. Each partition is one subtree of the corpus's suffix tree and is built
by a single task.

The tree is sparse: it only indexes suffixes that start at an anchor (see
:mod:`tallyhouse.llm.passages`), and every long repeat has an anchor at the same offset in all its
occurrences. An internal node whose depth is at least the anchor length is a right-maximal repeat.
Extending its leaves to the left while they match gives the maximal repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, when

from tallyhouse.llm.arrays import (
    numbers,
    lengths_to_offsets,
    owners,
    pair_ids,
    concat_ranges,
    row_counts,
    run_offsets,
    splitmix64,
)
from tallyhouse.llm.batches import Batches, Columns, map_groups, map_slices
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.passages import find_passages
from tallyhouse.llm.windows import AnchorRuns, Windows
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import lookup_join

WINDOW_WORDS = 50
SUBTREE_BYTES = 4 << 20


class SuffixTree:
    """A compacted trie of suffixes, stored as per-node ``depth`` and ``parent`` arrays.

    Node ``i`` is the leaf of suffix ``i``. The internal nodes follow, deepest first, then the root.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Index ``symbols[start : start + length]`` for each start. Symbols must be non-negative."""
        order, lcp = self._sort(symbols, starts, lengths)
        self.depth = np.r_[lengths, np.zeros_like(lengths)]
        self.parent = np.full(2 * len(order), -1)
        # Build bottom-up: adjacent subtrees that share a prefix of `depth` symbols get one parent.
        subtrees, n_nodes = order, len(order)
        for depth in np.unique(lcp[lcp > 0])[::-1]:
            offsets = np.flatnonzero(np.r_[True, lcp < depth, True])
            n_children = np.diff(offsets)
            is_branch = n_children > 1
            nodes = n_nodes + np.arange(np.count_nonzero(is_branch))
            self.depth[nodes] = depth
            self.parent[subtrees[np.repeat(is_branch, n_children)]] = np.repeat(
                nodes, n_children[is_branch]
            )
            subtrees = subtrees[offsets[:-1]]
            lcp = lcp[lcp < depth]
            subtrees[is_branch] = nodes
            n_nodes += len(nodes)
        self.parent[self.parent < 0] = n_nodes

    def ancestors(self, leaves: np.ndarray, min_depths: np.ndarray) -> np.ndarray:
        """Return each leaf's highest ancestor with at least the given depth, or the leaf itself."""
        nodes = leaves.copy()
        active = np.arange(len(leaves))
        while len(active):
            parents = self.parent[nodes[active]]
            can_ascend = (self.depth[parents] >= min_depths[active]) & (
                parents != nodes[active]
            )
            active = active[can_ascend]
            nodes[active] = parents[can_ascend]
        return nodes

    @staticmethod
    def _sort(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        """Return the suffixes' sort order and their longest common prefix (LCP) array."""
        width = int(lengths.max()) + 1
        rows = sliding_window_view(
            np.pad(symbols + 1, (0, width)).astype(">u4"), width
        )[starts]
        rows[np.arange(width) >= lengths[:, None]] = 0
        order = np.argsort(rows.view(f"S{4 * width}").ravel())
        rows = rows[order].view(np.uint32)
        return order, ((rows[1:] != rows[:-1]) | (rows[1:] == 0)).argmax(axis=1)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    subtree_bytes: int = SUBTREE_BYTES,
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id, text, n_words, n_removed, removed`` for each row.

    A word is removed if it is in a window of ``window_words`` consecutive words that also occurs in
    an input document with a smaller ``doc_id``. ``text`` contains the remaining words joined by
    single spaces, and ``removed`` lists the byte ranges removed from the input. Repeats within a
    single document are kept.

    Null or empty text has no words, and long texts are not truncated. Rows with the same
    ``doc_id``, including duplicate rows, are not deduplicated against each other. Rows with a null
    ``doc_id`` are dropped, other columns are ignored, and empty input produces empty output.
    """
    passages = find_passages(
        documents, Windows.of(window_words, in_words=True), subtree_bytes
    )
    repeats = map_groups(
        partition_by_prefix(passages.distinct, window_words, subtree_bytes),
        ["prefix"],
        partial(_find_repeats, window_words=window_words),
        "digest binary, low long, high long, first_doc long",
    )
    spans = passages.locate(repeats).where("first_doc < doc_id")
    deduplicated = passages.cut_out(
        spans, _remove_words, "text binary, n_words long, n_removed long"
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def partition_by_prefix(
    passages: DataFrame, window_words: int, subtree_bytes: int
) -> DataFrame:
    """Add the partition key ``prefix``, a hash of the anchor's first 1, 2, 4, ... words.

    Uses the shortest prefix whose partition fits in ``subtree_bytes``, up to the full anchor.
    """
    base_schema = (
        "digest binary, text binary, n_bytes long, anchor_length int, first_doc long"
    )
    kernel = partial(_hash_prefixes, window_words=window_words)
    passages = stored(
        map_slices(passages, kernel, f"{base_schema}, prefixes array<long>")
    )
    passages = passages.withColumn("prefix", col("prefixes")[0])
    for level in range(1, window_words.bit_length() + 1):
        partition_sizes = passages.groupBy("prefix").agg(F.sum("n_bytes").alias("load"))
        oversized = stored(partition_sizes.where(col("load") > subtree_bytes))
        if oversized.isEmpty():
            break
        longer_prefix = when(col("load").isNotNull(), get("prefixes", level))
        passages = lookup_join(passages, oversized, ["prefix"], "left")
        passages = passages.withColumn(
            "prefix", coalesce(longer_prefix, "prefix")
        ).drop("load")
    return passages.drop("prefixes")


def _group_by_anchor_length(
    batches: Batches, window_words: int
) -> Iterator[tuple[pa.RecordBatch, Words, AnchorRuns]]:
    """Yield the passages, words and anchor runs for each anchor length in each batch."""
    for batch in batches:
        lengths = numbers(batch["anchor_length"])
        for length in np.unique(lengths).tolist():
            passages = batch.filter(lengths == length)
            words = Words(passages["text"])
            windows = Windows(window_words, length, in_words=True)
            yield passages, words, windows.runs(words.hashes(), words.offsets)


def _hash_prefixes(batches: Batches, window_words: int) -> Iterator[Columns]:
    for passages, words, runs in _group_by_anchor_length(batches, window_words):
        length = passages["anchor_length"][0].as_py()
        anchors = runs.anchor[run_offsets(runs.text)[:-1]]
        multipliers = splitmix64(np.arange(length) + (length << 32)) | np.uint64(1)
        prefix_hashes = (
            sliding_window_view(words.hashes(), length)[anchors] * multipliers
        ).cumsum(axis=1)
        prefix_lengths = np.minimum(
            1 << np.arange((length - 1).bit_length() + 1), length
        )
        prefixes = prefix_hashes[:, prefix_lengths - 1].ravel().view(np.int64)
        yield {
            **dict(zip(passages.column_names, passages.columns)),
            "prefixes": pa.FixedSizeListArray.from_arrays(
                pa.array(prefixes), len(prefix_lengths)
            ),
        }


def _find_repeats(batches: Batches, window_words: int) -> Iterator[Columns]:
    """Yield byte ranges of consecutive windows, each with the first document they occur in."""
    for passages, words, runs in _group_by_anchor_length(batches, window_words):
        ids = words.ids()
        forward_tree = SuffixTree(
            ids, runs.anchor, runs.end - 1 + window_words - runs.anchor
        )
        reverse_tree = SuffixTree(
            ids[::-1], len(ids) - runs.anchor, runs.anchor - runs.first
        )

        # Two windows that start `n_left` words before their anchors are equal if their leaves share
        # an ancestor in both trees: for `n_left` words in reverse, and for the rest going forward.
        starts = concat_ranges(runs.first, runs.end - runs.first)
        leaves = owners(lengths_to_offsets(runs.end - runs.first))
        n_left = runs.anchor[leaves] - starts
        passage_ids = runs.text[leaves]
        nodes = forward_tree.ancestors(leaves, window_words - n_left)
        repeat_ids = pair_ids(
            nodes * window_words + n_left, reverse_tree.ancestors(leaves, n_left)
        )
        first_docs = np.full(len(repeat_ids), np.iinfo(np.int64).max)
        np.minimum.at(
            first_docs, repeat_ids, numbers(passages["first_doc"])[passage_ids]
        )

        span_offsets = run_offsets(passage_ids, first_docs[repeat_ids])
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        base = words.bounds[passage_ids[first]]
        yield {
            "digest": passages["digest"].take(passage_ids[first]),
            "low": words.starts[starts[first]] - base,
            "high": words.ends[starts[last] + window_words - 1] - base,
            "first_doc": first_docs[repeat_ids[first]],
        }


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> Columns:
    words = Words(texts)
    is_kept = ~is_removed[words.starts]
    n_kept = row_counts(is_kept, words.offsets)
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_kept), words.strings().filter(is_kept)
    )
    text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
    return {"text": text, "n_words": words.counts, "n_removed": words.counts - n_kept}
