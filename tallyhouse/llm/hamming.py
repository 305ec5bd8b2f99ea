"""A multi-index Hamming join on b-bit MinHash signatures.

A signature keeps b = 8 bits of each MinHash value (Li and König, 2010), so two sets with
Jaccard similarity J differ in about ``1 - J`` of the positions. Signatures are split into ``m``
chunks (Norouzi et al., 2012). By the pigeonhole principle, signatures that differ in fewer than
``m * (e + 1)`` positions have a chunk with at most ``e`` mismatches. Each chunk is indexed once per
combination of ``e`` masked positions, so every pair within the radius is guaranteed to share a key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    splitmix64,
)
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.linking import link_groups
from tallyhouse.llm.shared_keys import find_duplicate_key_records
from tallyhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class HammingIndex:
    """Signature and index parameters. The defaults suit Jaccard similarities of 0.8 and above."""

    chunks: int = 40
    chunk_size: int = 6
    chunk_errors: int = 1
    block_rows: int = 2048

    @property
    def size(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which all pairs are guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity falls outside the radius."""
        return sum(
            comb(self.size, n_matches)
            * similarity**n_matches
            * (1 - similarity) ** (self.size - n_matches)
            for n_matches in range(self.size - self.radius)
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the MinHash signature of each set of 64-bit hashes; empty sets get all zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.size, len(non_empty)), np.uint32)
        for i, multiplier in enumerate(
            splitmix64(np.arange(self.size)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=min_hashes[i]
            )
        signatures = np.zeros((len(offsets) - 1, self.size), np.uint8)
        signatures[non_empty] = splitmix64(min_hashes.T).astype(np.uint8)
        return to_binary_array(signatures.ravel(), np.arange(len(offsets)) * self.size)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit keys per signature, one for each combination of chunk and mask."""
        multipliers = splitmix64(np.arange(self.size, 2 * self.size))
        terms = ((signatures + np.uint64(1)) * multipliers).reshape(
            -1, self.chunks, self.chunk_size
        )
        masks = combinations(range(self.chunk_size), self.chunk_errors)
        chunk_hashes = terms.sum(axis=2)
        return np.hstack(
            [chunk_hashes - terms[:, :, list(mask)].sum(axis=2) for mask in masks]
        )

    def matcher(self, batch: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate testing which candidates' signatures are within a row's radius."""
        signatures = self._signatures(batch)
        return (
            lambda row, candidates: (signatures[candidates] != signatures[row]).sum(1)
            <= self.radius
        )

    def entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all index keys for a batch's signatures, and the ``doc_id`` for each key."""
        keys = self.keys(self._signatures(batch))
        return keys.ravel(), np.repeat(numbers(batch["doc_id"]), keys.shape[1])

    def _signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        return to_bytes_and_offsets(batch["signature"])[0].reshape(-1, self.size)


def find_hamming_components(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``doc_id, component`` for the graph of pairs within the radius, excluding singletons.

    :param signatures: a materialized DataFrame of ``doc_id, signature``.
    """
    n_keys = (
        signatures.count() * index.chunks * comb(index.chunk_size, index.chunk_errors)
    )
    postings = stored(
        find_duplicate_key_records(signatures, index.entries, ["key", "doc_id"], n_keys)
    )
    # Near-duplicates share most of their keys, so deduplicate buckets by a hash of their members.
    group_ids = postings.groupBy("key").agg(bit_xor(xxhash64("doc_id")).alias("group"))
    members = stored(
        lookup_join(postings, group_ids, ["key"]).select("group", "doc_id").distinct()
    )
    members = members.withColumn("weight", lit(1))
    return link_groups(members, signatures, index.matcher, index.block_rows)
