"""Near-duplicate detection: a Hamming join of MinHash signatures, verified on full shingle sets.

Identical texts are deduplicated before the join. The join (see :mod:`tallyhouse.llm.hamming`)
groups documents into candidate clusters, so each text is shuffled once rather than once per pair.
Within each cluster, pairs with close signatures are compared exactly, and the verified matches form
the connected components.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, unhex

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    owners,
    pair_ids,
    concat_ranges,
    row_counts,
    splitmix64,
)
from tallyhouse.llm.batches import Batches, Columns, map_slices
from tallyhouse.llm.corpus import drop_null_doc_ids, stored, select_texts
from tallyhouse.llm.hamming import HammingIndex, find_hamming_components
from tallyhouse.llm.linking import link_groups
from tallyhouse.llm.words import Words, lower_case
from tallyhouse.operators.joins import lookup_join

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MAX_FALSE_NEGATIVE_RATE = 1e-5
BLOCK_BYTES = 2 << 20
# Bytes added to each text's size, which also bounds the number of texts in a block.
TEXT_OVERHEAD = 1024


class Shingles:
    """Shingles of ``size`` lower-cased words for a batch of texts. A shorter text has just one."""

    def __init__(self, texts: pa.Array, size: int):
        self._words = Words(lower_case(texts))
        self._size = size
        counts = self._words.counts
        counts = np.maximum(counts - size + 1, counts > 0)
        self._offsets = lengths_to_offsets(counts)
        self._texts = owners(self._offsets)
        self._starts = concat_ranges(self._words.offsets[:-1], counts)

    def hashed_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, with per-text offsets."""
        hashes = np.zeros(len(self._starts), np.uint64)
        for column in self._columns(self._words.hashes()):
            hashes = splitmix64(hashes ^ column)
        return self._distinct(hashes, hashes + self._texts.astype(np.uint64))

    def exact_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as small collision-free ids, with offsets."""
        ids = np.zeros(len(self._starts), np.int64)
        for column in self._columns(self._words.ids() + 1):
            ids = pair_ids(ids, column)
        return self._distinct(ids, self._texts * len(ids) + ids)

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the first, second, ... word of every shingle, padding short texts with 0."""
        lengths = self._words.counts[self._texts]
        for position in range(self._size):
            yield values.take(self._starts + position, mode="clip") * (
                position < lengths
            )

    def _distinct(
        self, values: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_first = ~pd.Series(keys).duplicated().to_numpy()
        return values[is_first], lengths_to_offsets(row_counts(is_first, self._offsets))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    index: HammingIndex = HammingIndex(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Documents match when their shingle sets have a Jaccard similarity of at least ``min_percent``,
    and the minimum ``doc_id`` of each connected component is kept. There are no false positives. A
    true match is missed only if the distance between its signatures exceeds the index's radius.
    With the defaults, that probability is under one in a million at the threshold, and far lower
    above it.

    Texts that are null or have no words never match, and long texts are compared in full. Duplicate
    rows get the same result. Different texts that share a ``doc_id`` are each matched under that
    id. Rows with a null ``doc_id`` are dropped, extra columns are ignored, and empty input produces
    empty output.
    """
    if index.miss_chance(min_percent / 100) > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"{index} would miss pairs of {min_percent}% similarity; shorten its chunks"
        )
    texts = select_texts(drop_null_doc_ids(documents))
    signatures = stored(
        map_slices(
            texts.select("*", unhex(sha2("text", 256)).alias("digest")),
            partial(_compute_signatures, shingle_words=shingle_words, index=index),
            "doc_id long, digest binary, n_bytes long, n_shingles long, signature binary",
        )
    )
    deduplicated = stored(
        signatures.where("n_shingles > 0")
        .groupBy("digest", "n_bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    candidate_clusters = find_hamming_components(
        deduplicated.select("doc_id", "signature"), index
    )
    candidates = stored(
        deduplicated.join(candidate_clusters, "doc_id")
        .join(texts, "doc_id")
        .where(unhex(sha2("text", 256)) == col("digest"))
        # Duplicate input rows reappear with the texts and would fan out in the next join.
        .dropDuplicates(["doc_id", "digest"])
    )
    weight = col("n_bytes") + TEXT_OVERHEAD
    components = link_groups(
        candidates.select(
            col("component").alias("group"), "doc_id", weight.alias("weight")
        ),
        candidates.select("doc_id", "signature", "text"),
        partial(
            _build_match_verifier,
            shingle_words=shingle_words,
            min_percent=min_percent,
            index=index,
        ),
        block_bytes,
    )

    component_id = coalesce("component", "doc_id").alias("component_id")
    digest_lookup = deduplicated.join(components, "doc_id", "left").select(
        "digest", component_id
    )
    has_shingles = col("n_shingles") > 0
    labelled_docs = lookup_join(
        signatures.where(has_shingles), digest_lookup, ["digest"]
    )
    empty_docs = signatures.where(~has_shingles).withColumn(
        "component_id", col("doc_id")
    )
    is_canonical = col("doc_id") == col("component_id")
    return labelled_docs.unionByName(empty_docs).select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def _compute_signatures(
    batches: Batches, shingle_words: int, index: HammingIndex
) -> Iterator[Columns]:
    for batch in batches:
        hashes, offsets = Shingles(batch["text"], shingle_words).hashed_sets()
        yield {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_shingles": np.diff(offsets),
            "signature": index.sign(hashes, offsets),
        }


def _build_match_verifier(
    batch: pa.RecordBatch, shingle_words: int, min_percent: int, index: HammingIndex
) -> Callable[[int, np.ndarray], np.ndarray]:
    match_signatures = index.matcher(batch)
    ids, offsets = Shingles(batch["text"], shingle_words).exact_sets()
    sizes = np.diff(offsets)
    in_query = np.zeros(len(ids), bool)

    def verify_matches(row: int, other_rows: np.ndarray) -> np.ndarray:
        is_match = match_signatures(row, other_rows)
        candidates = other_rows[is_match]
        query_ids = ids[offsets[row] : offsets[row + 1]]
        in_query[query_ids] = True
        overlap = row_counts(
            in_query[ids[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_query[query_ids] = False
        is_match[is_match] = 100 * overlap >= min_percent * (
            len(query_ids) + sizes[candidates] - overlap
        )
        return is_match

    return verify_matches
