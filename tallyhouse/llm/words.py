"""Split batches of texts into words on ASCII whitespace."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or 0x09 to 0x0D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """The words in a batch of texts, in order. A null text has no words.

    ``data`` holds the texts' bytes and ``bounds`` their offsets. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_bytes_and_offsets(texts)
        self.solid = is_word_byte(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.solid[1:] & self.solid[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self.solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.solid & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[self.solid], lengths_to_offsets(self.ends - self.starts)
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs, which are valid only within this batch."""
        return numbers(self.strings().dictionary_encode().indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.strings().dictionary_encode()
        distinct_words = numbers(encoded.dictionary)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        return hashes[numbers(encoded.indices)]


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    data, offsets = to_bytes_and_offsets(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return to_binary_array(data + is_upper * np.uint8(0x20), offsets)
