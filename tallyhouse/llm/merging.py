"""Vectorized byte-pair encoding (BPE) merges over many short sequences.

The sequences are concatenated into one array. In each step, every sequence merges its lowest-ranked
pair (the leftmost on a tie), and sequences with no merges left are removed. This is the order a
tokenizer would use for each sequence individually, so the remaining symbols are its tokens.
"""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

NO_MERGE = (1 << 31) - 1
# Each merge costs one vectorized step, so the rare sequences longer than this use a heap instead.
MAX_STEPPED_LENGTH = 512


class MergeRules:
    """BPE merge table that maps symbol pairs to their rank and merged symbol."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        """:param rules: ``(left, right, rank, merged)`` tuples, at most one per pair."""
        left, right, ranks, merged = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Looking up a pair with no rule returns -1, which selects the trailing NO_MERGE sentinel.
        self._ranks = np.r_[ranks, NO_MERGE]
        self._merged = merged.astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to non-empty sequences and return their tokens and offsets."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_STEPPED_LENGTH
        short_rows = np.flatnonzero(is_short)
        step_results = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[short_rows]
        )
        for finished, tokens, counts in step_results:
            symbols[concat_ranges(offsets[short_rows[finished]], counts)] = tokens
            lengths[short_rows[finished]] = counts
        for row in np.flatnonzero(~is_short):
            tokens = self._merge_by_heap(symbols[offsets[row] : offsets[row + 1]])
            symbols[offsets[row] : offsets[row] + len(tokens)] = tokens
            lengths[row] = len(tokens)
        return symbols[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(
            lengths
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_step(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterable[tuple]:
        """Yield the indices, tokens and token counts of the sequences that finish in each step."""
        active_rows = np.arange(len(lengths))
        rule_ids = self._find(symbols, np.roll(symbols, -1))
        while len(active_rows):
            offsets = lengths_to_offsets(lengths)
            rule_ids[offsets[1:] - 1] = -1
            rank_keys = self._ranks[rule_ids] << 32 | np.arange(len(rule_ids))
            min_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            has_merge = min_keys >> 32 != NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            yield active_rows[~has_merge], symbols[~keep_mask], lengths[~has_merge]

            merge_pos = min_keys[has_merge] & 0xFFFFFFFF
            symbols[merge_pos] = self._merged[rule_ids[merge_pos]]
            rule_ids[merge_pos] = self._find(
                symbols[merge_pos], symbols.take(merge_pos + 2, mode="clip")
            )
            inner_pos = merge_pos[merge_pos > offsets[:-1][has_merge]]
            rule_ids[inner_pos - 1] = self._find(
                symbols[inner_pos - 1], symbols[inner_pos]
            )
            keep_mask[merge_pos + 1] = False
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            rule_ids = rule_ids[remaining]
            active_rows = active_rows[has_merge]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, sequence: np.ndarray) -> list[int]:
        """Apply the merges to one long sequence using a heap and a doubly linked list."""
        sentinel = -1
        symbols = [sentinel, *sequence.tolist(), sentinel]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._pairs:
                rule = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap, (int(self._ranks[rule]), pos, pair, int(self._merged[rule]))
                )

        for pos in range(1, len(sequence)):
            push_pair(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            if pair == symbols[pos] << 32 | symbols[next_pos[pos]]:
                symbols[pos], symbols[next_pos[pos]] = merged, sentinel
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [symbol for symbol in symbols if symbol != sentinel]
