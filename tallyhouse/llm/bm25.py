"""BM25 over tokenized documents: corpus-wide statistics and per-shard inverted indexes.

Terms are whole words, derived from token ids so that the original text is not needed. They are
hashed into a fixed number of buckets, which bounds the size of the statistics sent to each task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
    owners,
    split_row_ranges,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.batches import Batches, Columns, map_slices

TERM_BITS = 20
# Standard values for BM25's k1 and b.
SATURATION, LENGTH_EFFECT = 1.2, 0.75
# Weights are quantized to this step, so sums are exact and ties do not depend on summation order.
WEIGHT_STEP = 2.0**-24
# Terms matching more than DENSE_SHARE of all query-document pairs are faster to score with a matrix
# product, capped at DENSE_TERMS terms. All other terms are scored from their inverted lists.
DENSE_SHARE, DENSE_TERMS = 0.02, 1024
# Chunk sizes that bound the memory used by scores and the matches accumulated into them.
DOCUMENTS_PER_TILE, MATCHES_AT_ONCE = 128, 1 << 18


class Postings(NamedTuple):
    """Term frequencies for each document in a batch, ordered by document."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_tokens: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.row, np.arange(len(self.n_tokens) + 1))

    def tiles(self, tile_size: int) -> Iterator["Postings"]:
        """Yield postings for ``tile_size`` documents at a time, with row indices rebased to 0."""
        for start in range(0, len(self.n_tokens), tile_size):
            span = slice(*self.row.searchsorted([start, start + tile_size]))
            n_tokens = self.n_tokens[start : start + tile_size]
            yield Postings(
                self.row[span] - start, self.term[span], self.count[span], n_tokens
            )

    def columns(self) -> Columns:
        """Serialize to ``terms, counts, n_tokens`` columns with one row per document."""
        offsets = self.offsets
        return {
            "terms": to_binary_array(self.term.astype(np.int32), offsets),
            "counts": to_binary_array(self.count.astype(np.int32), offsets),
            "n_tokens": self.n_tokens,
        }

    @classmethod
    def from_columns(cls, batch: pa.RecordBatch) -> "Postings":
        (terms, bounds), (counts, _) = to_bytes_and_offsets(
            batch["terms"]
        ), to_bytes_and_offsets(batch["counts"])
        terms = terms.view(np.int32).astype(np.int64)
        counts = counts.view(np.int32)
        return cls(owners(bounds // 4), terms, counts, numbers(batch["n_tokens"]))


class TermExtractor:
    """Merges subword tokens into hashed word terms, ignoring case and a leading space."""

    def __init__(self, vocab: Sequence[str], id_type: np.dtype):
        self.id_type = id_type
        normalized = [token.removeprefix(" ").lower() for token in vocab]
        self._in_word = np.array(
            [text.replace("�", "x").isalnum() for text in normalized]
        )
        self._goes_on = self._in_word & [not token.startswith(" ") for token in vocab]
        hashes = np.array(
            [xxh32_intdigest(text.encode()) for text in normalized], np.uint32
        )
        self._hashes = hashes * self._in_word

    def read(self, token_ids: pa.Array) -> Postings:
        data, bounds = to_bytes_and_offsets(token_ids)
        tokens = data.view(self.id_type).astype(np.intp)
        offsets = bounds // self.id_type.itemsize
        in_word = self._in_word[tokens]
        is_continuation = self._goes_on[tokens]
        is_continuation[1:] &= in_word[:-1]
        is_continuation[offsets[:-1]] = False
        starts = np.flatnonzero(in_word & ~is_continuation)

        # A word's hash is the sum of its token hashes, weighted 1, 3, 5, ... by position.
        hashes = self._hashes[tokens]
        weights = np.arange(1, 2 * len(tokens), 2, dtype=np.uint32)
        sums = _segment_sums(hashes, starts)
        weighted_sums = _segment_sums(hashes * weights, starts)
        terms = (
            weighted_sums - sums * (2 * starts).astype(np.uint32)
        ) >> 32 - TERM_BITS
        keys = np.sort(owners(np.searchsorted(starts, offsets)) << TERM_BITS | terms)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        return Postings(
            keys >> TERM_BITS,
            keys & (1 << TERM_BITS) - 1,
            np.diff(runs),
            np.diff(offsets),
        )


@dataclass(frozen=True)
class Statistics:
    """Corpus statistics for BM25. ``documents`` holds each term's document frequency."""

    n_documents: int
    n_tokens: int
    documents: np.ndarray

    @classmethod
    def of(cls, encoded_df: DataFrame, extractor: TermExtractor) -> "Statistics":
        """Compute corpus statistics from a DataFrame with ``ids, n_tokens`` columns."""

        def count_docs(batches: Batches) -> Iterator[Columns]:
            counts = np.zeros(1 << TERM_BITS, np.int64)
            for batch in batches:
                np.add.at(counts, extractor.read(batch["ids"]).term, 1)
            terms = np.flatnonzero(counts)
            yield {"term": terms, "documents": counts[terms]}

        counts_df = map_slices(
            encoded_df.select("ids"), count_docs, "term int, documents long"
        )
        totals_df = counts_df.groupBy("term").agg(F.sum("documents").cast("float"))
        doc_freqs = np.zeros(1 << TERM_BITS, np.float32)
        for batch in totals_df.toArrow().to_batches():
            doc_freqs[numbers(batch[0])] = numbers(batch[1])
        n_documents, n_tokens = encoded_df.agg(F.count("*"), F.sum("n_tokens")).first()
        return cls(n_documents, n_tokens or 0, doc_freqs)

    def weigh(self, postings: Postings) -> np.ndarray:
        """Return the BM25 weight of each posting, rounded up to a multiple of ``WEIGHT_STEP``."""
        doc_freqs = self.documents[postings.term]
        idf = np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = postings.n_tokens * (self.n_documents / self.n_tokens)
        length_norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * relative_length)
        tf = postings.count
        weights = idf * (SATURATION + 1) * tf / (tf + length_norm[postings.row])
        return np.ceil(weights / WEIGHT_STEP) * WEIGHT_STEP


class InvertedIndex:
    """Posting lists for one shard, weighted using corpus-wide statistics."""

    def __init__(self, postings: Postings, statistics: Statistics):
        weights = statistics.weigh(postings)
        sorted_keys = np.sort(postings.term << 32 | np.arange(len(weights)))
        order = sorted_keys & 0xFFFFFFFF
        list_offsets = run_offsets(sorted_keys >> 32)
        self._rows = postings.row[order]
        self._weights = weights[order]
        self._starts = list_offsets[:-1]
        self._lengths = np.diff(list_offsets)
        self._terms = sorted_keys[self._starts] >> 32
        self._list_of = np.empty(len(order), np.int64)
        self._list_of[order] = owners(list_offsets)
        self._offsets = postings.offsets

    def scores(self, query_row: int) -> np.ndarray:
        """Return each document's BM25 score, using the document at ``query_row`` as the query."""
        list_ids = self._list_of[
            self._offsets[query_row] : self._offsets[query_row + 1]
        ]
        hits = concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        sums = np.bincount(
            self._rows[hits], self._weights[hits], len(self._offsets) - 1
        )
        return sums.astype(float, copy=False)


class QueryBatch:
    """An inverted index of queries, built once and joined to each shard's postings.

    Terms must be distinct within each query.
    """

    def __init__(self, terms: np.ndarray | pa.ChunkedArray, offsets: np.ndarray):
        queries = [
            np.asarray(terms[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        self._count = len(queries)
        self._type = np.min_scalar_type(len(queries))
        self._n_askers = np.zeros(1 << TERM_BITS, np.int32)
        for query in queries:
            self._n_askers[query] += 1
        list_offsets = lengths_to_offsets(self._n_askers)
        query_ids = np.empty(list_offsets[-1], self._type)
        # Each list's end offset doubles as a write cursor, advancing from the list's start.
        cursors = list_offsets[1:]
        cursors -= self._n_askers
        for query_id, query in enumerate(queries):
            positions = cursors.take(query)
            query_ids[positions], cursors[query] = query_id, positions + 1
        self._lists = to_binary_array(query_ids, list_offsets)

    def score_tiles(
        self, postings: Postings, statistics: Statistics
    ) -> Iterator[np.ndarray]:
        """Yield BM25 scores with one column per query, ``DOCUMENTS_PER_TILE`` rows at a time."""
        dense_terms = self._dense_terms(postings)
        query_matrix = np.zeros((len(dense_terms), self._count))
        for row, term in zip(query_matrix, dense_terms.tolist()):
            row[np.frombuffer(self._lists[term].as_buffer(), self._type)] = 1
        # Map each term to its matrix row if dense, -1 if sparse, or -2 if no query contains it.
        term_to_row = (self._n_askers > 0).astype(np.int16) - 2
        term_to_row[dense_terms] = np.arange(len(dense_terms))
        for tile in postings.tiles(DOCUMENTS_PER_TILE):
            weights = statistics.weigh(tile)
            term_rows = term_to_row.take(tile.term)
            sparse = np.flatnonzero(term_rows == -1)
            dense = np.flatnonzero(term_rows >= 0)
            doc_matrix = np.zeros((len(tile.n_tokens), len(dense_terms)))
            doc_matrix[tile.row[dense], term_rows[dense]] = weights[dense]
            scores = doc_matrix @ query_matrix
            self._add_lists(
                scores, tile.row[sparse], tile.term[sparse], weights[sparse]
            )
            yield scores

    def _dense_terms(self, postings: Postings) -> np.ndarray:
        n_pairs = np.bincount(postings.term, minlength=1 << TERM_BITS)
        n_pairs *= self._n_askers
        dense_terms = np.flatnonzero(
            n_pairs > DENSE_SHARE * self._count * len(postings.n_tokens)
        )
        return dense_terms[np.argsort(n_pairs[dense_terms])[-DENSE_TERMS:]]

    def _add_lists(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each posting's weight to its document's score for every query containing its term."""
        lengths = self._n_askers.take(terms).astype(np.intp)
        row_starts = rows * self._count
        for start, end in split_row_ranges(
            lengths_to_offsets(lengths), MATCHES_AT_ONCE
        ):
            span = slice(start, end)
            flat_idx = row_starts[span].repeat(lengths[span])
            _, _, query_ids = self._lists.take(terms[span]).buffers()
            flat_idx += np.frombuffer(query_ids, self._type, len(flat_idx))
            np.add.at(scores.reshape(-1), flat_idx, weights[span].repeat(lengths[span]))


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the segment from each start offset to the next, wrapping on integer overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, dtype=values.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[np.r_[starts, len(values)]])
