"""Fill context windows with each seed document's nearest unused neighbours across the corpus.

In each sweep, a batch of seeds queries every shard of the index and the partial rankings are
merged. The seeds are then processed in order. If earlier seeds have exhausted a seed's ranking, it
places nothing and is retried, so truncating the rankings never results in a worse neighbour.

Documents are numbered from 0 in ``copy``, ``doc_id`` order, and ties go to the lowest number.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
    split_row_ranges,
    concat_ranges,
)
from tallyhouse.llm.batches import Batches, Columns, map_slices
from tallyhouse.llm.bm25 import DOCUMENTS_PER_TILE, Postings, QueryBatch, Statistics
from tallyhouse.llm.corpus import WRITE_SETTINGS
from tallyhouse.session import overridden

# Total number of ranking entries shared by the seeds of a sweep.
RANKED_PLACES = 2 << 20
# Maximum ranking entries per shuffled row. A longer ranking gets a row of its own.
PLACES_PER_ROW = 1 << 16
# Shorter documents count as this many tokens, which bounds the number of rows in a shard.
MIN_TOKENS = 512
# A task keeps its expected share of a ranking plus about this many standard deviations.
MARGIN_STDDEVS = 6

_NUMBER_MASK = 0xFFFFFFFF
_RANKING_SCHEMA = "tile int, n_seeds int, keys binary"
_SEARCH_SETTINGS = {
    # Every task emits a ranking per seed, so give each whole files rather than a small split.
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # A row holds the rankings of many seeds, so Arrow batches must be limited by bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class CorpusIndex:
    """Index over ``postings``, a materialized table of ``number, terms, counts, n_tokens``."""

    postings: DataFrame
    statistics: Statistics
    shard_tokens: int

    def rank(self, seeds: list[int], eligible: np.ndarray, depth: int) -> np.ndarray:
        """Return the numbers of the top ``depth`` eligible documents for each seed, best first.

        Documents are evenly distributed, so a task emits little more than its share of a ranking.
        If that limit may have dropped a top document, the seed is retried with full rankings.
        """
        rankings, needs_retry = self._ask(seeds, eligible, depth, self._quota(depth))
        if needs_retry.any():
            rankings[needs_retry], _ = self._ask(
                list(compress(seeds, needs_retry)), eligible, depth, depth
            )
        return rankings

    def _quota(self, depth: int) -> int:
        """Return a high-probability upper bound on a task's share of the top ``depth`` results."""
        n_files = len(self.postings.inputFiles())
        cores = self.postings.sparkSession.sparkContext.defaultParallelism
        expected = depth * ceil(n_files / cores) / n_files
        return min(ceil(expected + MARGIN_STDDEVS * (sqrt(expected) + 1)), depth)

    def _ask(
        self, seeds: list[int], eligible: np.ndarray, depth: int, quota: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each task's top ``quota`` results and flag the rankings that may be incomplete."""
        spark = self.postings.sparkSession
        cores = spark.sparkContext.defaultParallelism
        with overridden(spark, WRITE_SETTINGS | _SEARCH_SETTINGS):
            request, seed_indices = self._request(seeds, eligible)
            search = partial(
                _search_partition,
                request=request,
                depth=depth,
                shard_tokens=self.shard_tokens,
                quota=quota,
            )
            partial_rankings = map_slices(
                self.postings.coalesce(cores), search, _RANKING_SCHEMA
            )
            by_tile = partial_rankings.repartition(cores, "tile").sortWithinPartitions(
                "tile"
            )
            merge = partial(_merge_rankings, depth=depth, quota=quota)
            merged = map_slices(
                by_tile, merge, "tile int, ranked binary, unsure binary"
            ).toArrow()
            request.destroy()
        rankings = np.empty((len(seeds), depth), np.uint32)
        needs_retry = np.empty(len(seeds), bool)
        for tile, ranked, retry_flags in zip(*merged.columns):
            retry_flags = np.frombuffer(retry_flags.as_buffer(), bool)
            rows = np.frombuffer(ranked.as_buffer(), np.uint32).reshape(
                len(retry_flags), -1
            )
            indices = seed_indices[tile.as_py() :][: len(rows)]
            rankings[indices, : rows.shape[1]], needs_retry[indices] = rows, retry_flags
        return rankings, needs_retry

    def _request(
        self, seeds: list[int], eligible: np.ndarray
    ) -> tuple[Broadcast, list[int]]:
        """Broadcast the seeds' terms and return the broadcast with each query's seed index.

        The terms stay in the order they were collected to avoid a copy.
        """
        seed_postings = self.postings.where(f"number IN ({', '.join(map(str, seeds))})")
        queries = seed_postings.select("number", "terms").toArrow()
        chunks = [
            to_bytes_and_offsets(chunk)[0].view(np.int32)
            for chunk in queries["terms"].chunks
        ]
        offsets = lengths_to_offsets(pc.binary_length(queries["terms"]).to_numpy() // 4)
        request = self.postings.sparkSession.sparkContext.broadcast(
            (pa.chunked_array(chunks), offsets, np.packbits(eligible), self.statistics)
        )
        index_by_seed = {seed: i for i, seed in enumerate(seeds)}
        return request, [index_by_seed[seed] for seed in queries["number"].to_pylist()]


class WindowFiller:
    """Assigns documents to the seeds' windows and tracks the tokens ``placed`` per document."""

    def __init__(
        self, doc_ids: np.ndarray, copies: np.ndarray, lengths: np.ndarray, size: int
    ):
        self._doc_ids = doc_ids
        self._copies = copies
        self._lengths = lengths
        self._size = size
        self._unused = np.ones(len(lengths), bool)
        self._rests: deque[int] = deque()
        self.placed = np.zeros_like(lengths)
        self.turn = 0

    def sweeps(self, index: CorpusIndex) -> Iterator[np.ndarray]:
        """Yield ``number, start, end, turn, offset`` rows until the unused documents fit one shard.

        Each turn fills a whole number of windows, and ``offset`` is relative to the first of them.
        """
        max_batch_size = batch_size = (
            min(2 * index.shard_tokens // self._size, RANKED_PLACES) or 1
        )
        while self._lengths[self._unused].sum() > max(index.shard_tokens, self._size):
            # Place all first copies before any second copy, which would be their best match.
            eligible = self._unused & (
                self._copies == self._copies[self._unused.argmax()]
            )
            pool = np.flatnonzero(eligible)
            seeds = [
                self._rests.popleft() for _ in range(min(batch_size, len(self._rests)))
            ]
            seeds += pool[: batch_size - len(seeds)].tolist()
            depth = min(max(RANKED_PLACES, self._size) // len(seeds), len(pool))
            spans, n_unfilled = self._settle(
                seeds, index.rank(seeds, eligible, depth), pool
            )
            yield np.array(spans, np.int64).reshape(-1, 5)
            # Smaller batches get longer rankings; a single seed's ranking always fills its window.
            if 3 * n_unfilled > len(seeds):
                batch_size = max(len(seeds) // 2, 1)
            elif 20 * n_unfilled < len(seeds):
                batch_size = min(batch_size + batch_size // 2 + 1, max_batch_size)

    def _settle(
        self, seeds: list[int], rankings: np.ndarray, pool: np.ndarray
    ) -> tuple[list, int]:
        """Fill windows in seed order and return the spans and the number of unfilled seeds."""
        spans, n_unfilled, n_remaining = [], 0, len(pool)
        next_copies = np.flatnonzero(self._unused)[len(pool) : len(pool) + self._size]
        for seed, was_unused, ranking in zip(
            seeds, self._unused[seeds].tolist(), rankings
        ):
            if was_unused and not self._unused[seed]:
                continue
            available = ranking[self._unused[ranking]]
            is_same_doc = self._doc_ids[available] == self._doc_ids[seed]
            rows = np.append(seed, available[~is_same_doc])
            if 0 < len(available) == n_remaining:
                rows = np.concatenate(
                    [rows, available[is_same_doc & (available != seed)], next_copies]
                )
            ends = np.cumsum(self._lengths[rows] - self.placed[rows])
            if ends[-1] >= self._size:
                rows = rows[: np.searchsorted(ends, self._size) + 1]
                n_remaining -= np.count_nonzero(self._unused[rows] & (rows <= pool[-1]))
                spans += self._place(rows.tolist())
            else:
                n_unfilled += n_remaining > 0
                if not was_unused:
                    self._rests.append(seed)
        return spans, n_unfilled

    def _place(self, rows: list[int]) -> list[tuple]:
        """Concatenate documents into full windows and queue the last one's remainder as a seed."""
        spans, offset = [], 0
        for row in rows:
            start = int(self.placed[row])
            end = int(self._lengths[row])
            if row == rows[-1] and (remainder := (offset + end - start) % self._size):
                end -= remainder
                self._rests.append(row)
            spans.append((row, start, end, self.turn, offset))
            self._unused[row], self.placed[row] = False, end
            offset += end - start
        self.turn += 1
        return spans


class _TopKAccumulator:
    """Tracks the top ``depth`` keys per seed. A key packs a score and an inverted document number.

    Only scores that reach a seed's threshold are buffered as keys. When the buffer overflows, it is
    trimmed to the top keys and the threshold rises to the lowest retained score.
    """

    def __init__(self, n_seeds: int, depth: int):
        self._depth = depth
        self._room = depth + depth // 2
        self._keys = np.empty((n_seeds, self._room + DOCUMENTS_PER_TILE), np.int64)
        self._filled = np.zeros(n_seeds, np.int64)
        self._floors = np.zeros(n_seeds, np.float32)

    def add(self, scores: np.ndarray, doc_numbers: np.ndarray) -> None:
        """Add a tile of scores with one row per entry in ``doc_numbers``."""
        scores, (n_seeds, width) = scores.astype(np.float32), self._keys.shape
        rows, seeds = np.divmod(np.flatnonzero(scores >= self._floors), n_seeds)
        order = np.argsort(seeds.astype(np.min_scalar_type(n_seeds)), kind="stable")
        # Non-negative floats sort in the same order as their bit patterns.
        keys = scores[rows, seeds].view(np.int32).astype(np.int64) << 32
        keys |= (_NUMBER_MASK - doc_numbers)[rows]
        counts = np.bincount(seeds, minlength=n_seeds)
        self._keys.put(
            concat_ranges(np.arange(n_seeds) * width + self._filled, counts),
            keys[order],
        )
        self._filled += counts
        self._trim(np.flatnonzero(self._filled > self._room))

    def best(self) -> np.ndarray:
        """Return the top keys, unsorted, with one row per seed."""
        self._trim(np.flatnonzero(self._filled > self._depth))
        return self._keys[:, : self._filled[0]]

    def _trim(self, seeds: np.ndarray) -> None:
        for seed, n_keys in zip(seeds.tolist(), self._filled[seeds].tolist()):
            keys = self._keys[seed, :n_keys]
            keys.partition(-self._depth)
            keys[: self._depth] = keys[-self._depth :]
        self._filled[seeds] = self._depth
        self._floors[seeds] = (
            (self._keys[seeds, 0] >> 32).astype(np.int32).view(np.float32)
        )


def _search_partition(
    batches: Batches,
    request: Broadcast,
    depth: int,
    shard_tokens: int,
    quota: int | None = None,
) -> Iterator[Columns]:
    """Yield a partition's top ``quota`` keys per seed, or the top ``depth`` if no quota is set."""
    terms, offsets, eligible, statistics = request.value
    queries = QueryBatch(terms, offsets)
    top_k = _TopKAccumulator(len(offsets) - 1, quota or depth)
    for shard in _reshard_eligible(
        batches, np.unpackbits(eligible).view(bool), shard_tokens
    ):
        # Long documents tend to score highest, so scoring them first raises the thresholds early.
        shard = shard.sort_by([("n_tokens", "descending")])
        doc_numbers = numbers(shard["number"])
        for scores in queries.score_tiles(Postings.from_columns(shard), statistics):
            top_k.add(scores, doc_numbers[: len(scores)])
            doc_numbers = doc_numbers[len(scores) :]
    keys = top_k.best()
    seeds_per_row = max(PLACES_PER_ROW // depth, 1)
    if keys.size:
        for start in range(0, len(keys), seeds_per_row):
            tile_keys = keys[start : start + seeds_per_row]
            yield {
                "tile": [start],
                "n_seeds": [len(tile_keys)],
                "keys": _to_binary_row(tile_keys),
            }


def _reshard_eligible(
    batches: Batches, eligible: np.ndarray, shard_tokens: int
) -> Batches:
    """Filter to the eligible documents and regroup them so that shards stay full."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        batch = batch.filter(eligible[numbers(batch["number"])])
        offsets = lengths_to_offsets(np.maximum(numbers(batch["n_tokens"]), MIN_TOKENS))
        for start, end in split_row_ranges(offsets, shard_tokens):
            buffer.append(batch[start:end])
            remaining_tokens -= offsets[end] - offsets[start]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_rankings(
    batches: Batches, depth: int, quota: int | None = None
) -> Iterator[Columns]:
    """Merge partial rankings, sorted by tile, one at a time regardless of the number of tasks.

    A task that reached its ``quota`` may have dropped any key below the lowest one it emitted. A
    seed is flagged ``unsure`` unless it has ``depth`` keys at or above all such cutoffs.
    """
    for tile, rows in groupby(_decode_rankings(batches), itemgetter(0)):
        top_keys, cutoff = None, 0
        for _, keys in rows:
            top_keys = keys if top_keys is None else _top_k_keys(top_keys, keys, depth)
            if keys.shape[1] == quota:
                cutoff = np.maximum(cutoff, keys.min(1, keepdims=True))
        ranked = (~np.sort(top_keys)[:, ::-1] & _NUMBER_MASK).astype(np.uint32)
        needs_retry = np.count_nonzero(top_keys >= cutoff, 1) < depth
        yield {
            "tile": [tile],
            "ranked": _to_binary_row(ranked),
            "unsure": _to_binary_row(needs_retry),
        }


def _decode_rankings(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["tile"], np.frombuffer(row["keys"], np.int64).reshape(
                row["n_seeds"], -1
            )


def _top_k_keys(keys: np.ndarray, other_keys: np.ndarray, depth: int) -> np.ndarray:
    """Return up to ``depth`` of the largest keys per seed from two matrices, unsorted."""
    keys = np.hstack([keys, other_keys])
    if keys.shape[1] <= depth:
        return keys
    keys.partition(-depth)
    return keys[:, -depth:].copy()


def _to_binary_row(values: np.ndarray) -> pa.Array:
    return to_binary_array(values.ravel(), np.array([0, values.size]))
