"""Split texts into short overlapping passages so that identical windows can be grouped together.

Every window has an anchor: its fixed-length substring with the smallest hash, taking the leftmost
on ties (a minimizer; Roberts et al., 2004). The anchor depends only on the window's content, so
identical windows have the same anchor at the same offset. Consecutive windows usually share an
anchor, and those that do form a passage.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import to_bytes_and_offsets, owners, run_offsets, splitmix64
from tallyhouse.llm.words import Words

# Anchors are computed in cache-sized blocks. The low bits of a hash store its position in the block.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIERS = splitmix64(np.arange(32)) | np.uint64(1)


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. Positions index the texts' concatenated symbols."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


class PassageSpans(NamedTuple):
    """The text index, anchor hash and byte range within the text of each passage."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_anchors: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` symbols (words or bytes), with anchors of ``anchor_length``."""

    length: int
    anchor_length: int
    in_words: bool

    @classmethod
    def of(cls, length: int, in_words: bool) -> "Windows":
        """Create windows whose anchors are a third of the window length.

        This makes chance matches rare while keeping the number of anchors low.
        """
        return cls(length, max(1, length // 3), in_words)

    @property
    def slack(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length - self.anchor_length

    def finer(self) -> "Windows":
        """Return a copy with longer anchors. Repeated calls reach the full window length."""
        return replace(self, anchor_length=self.length - self.slack // 4)

    def runs(self, symbols: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return the anchor runs in order, excluding windows that cross a text boundary."""
        change_points, anchors, keys = self._anchors(symbols)
        starts = np.union1d(change_points, offsets)
        text_ids = np.searchsorted(offsets, starts[:-1], "right") - 1
        ends = np.minimum(starts[1:], offsets[text_ids + 1] - self.length + 1)
        valid = np.flatnonzero(starts[:-1] < ends)
        anchor_ids = np.searchsorted(change_points, starts[valid], "right") - 1
        return AnchorRuns(
            text_ids[valid],
            starts[valid],
            ends[valid],
            anchors[anchor_ids],
            keys[anchor_ids],
        )

    def cut(self, texts: pa.Array) -> PassageSpans:
        """Split texts into passages so that each window belongs to exactly one passage."""
        if self.in_words:
            words = Words(texts)
            runs = self.runs(words.hashes(), words.offsets)
            offsets = words.bounds
        else:
            data, offsets = to_bytes_and_offsets(texts)
            runs = self.runs(data, offsets)
        # In periodic text the same anchor recurs every few windows; merge those runs into a passage.
        key_offsets = run_offsets(runs.text, runs.key)
        buckets = (runs.first - runs.first[key_offsets[owners(key_offsets)]]) // (
            self.slack + 1
        )
        passage_offsets = run_offsets(runs.text, runs.key, buckets)
        first_runs = passage_offsets[:-1]
        start = runs.first[first_runs]
        end = runs.end[passage_offsets[1:] - 1] + self.length - 1
        if self.in_words:
            start = words.starts[start]
            end = words.ends[end - 1]
        text_ids = runs.text[first_runs]
        return PassageSpans(
            text_ids,
            runs.key[first_runs],
            start - offsets[text_ids],
            end - offsets[text_ids],
            np.diff(passage_offsets),
        )

    def _anchors(self, symbols: np.ndarray) -> np.ndarray:
        """Return the windows where the anchor changes, with each new anchor's position and hash."""
        results = [np.empty((3, 0), np.int64)]
        positions = np.arange(_BLOCK_SIZE + self.length, dtype=np.uint64)
        for base in range(0, len(symbols) - self.length + 1, _BLOCK_SIZE):
            hashes = (
                symbols[base : base + _BLOCK_SIZE + self.length - 1] + np.uint64(1)
            ) * _HASH_MULTIPLIERS[0]
            for multiplier, shift in zip(
                _HASH_MULTIPLIERS[1:], _doubling_shifts(self.anchor_length)
            ):
                hashes = hashes[:-shift] * multiplier + hashes[shift:]
            minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
            for shift in _doubling_shifts(self.slack + 1):
                minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            change_points = run_offsets(minimizers)[:-1]
            anchors = (minimizers[change_points] & _POSITION_MASK).astype(np.int64)
            results.append(
                [base + change_points, base + anchors, hashes[anchors].view(np.int64)]
            )
        results = np.hstack(results)
        return results[:, run_offsets(results[1])[:-1]]


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that extend a sliding aggregate from 1 to ``length`` values by doubling."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]
