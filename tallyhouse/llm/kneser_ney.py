"""An interpolated modified Kneser-Ney word n-gram model, trained with aggregations and joins.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998):

    p(w | h) = (c(hw) - D(c(hw))) / c(h) + gamma(h) * p(w | h without its oldest word)

Lower orders use continuation counts: the number of distinct words that precede the n-gram.

In log space this is a sum of ``floor`` (the unknown-word log probability), ``log gamma(h)`` for
each known context before the word, and the gain over backoff of each known n-gram ending in it. The
model therefore stores one weight per n-gram, and scoring a text takes one join and one sum.

N-grams are sharded by their last two words for counting. This avoids skew from frequent words and
co-locates each n-gram with its backoff n-grams. Statistics that span shards (context totals and
unigram counts) are aggregated by key and joined back. All data is shuffled in compressed blocks,
since one row per n-gram would take several times the space of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import octet_length, posexplode

from tallyhouse.llm.arrays import lengths_to_offsets, owners, concat_ranges, splitmix64
from tallyhouse.llm.batches import Batches, Columns, rebatch_arrays, map_slices
from tallyhouse.llm.blocks import pack, pack_sorted, shard_slices, unpack, unpack_sorted
from tallyhouse.llm.corpus import stored, sum_column
from tallyhouse.llm.words import Words, lower_case

ORDER = 3
KEY_BITS = 48
MIN_SHARD_BITS = 5
# Bytes of training text per counting shard and per model shard.
COUNTING_SHARD_BYTES = 2 << 20
MODEL_SHARD_BYTES = 8 << 20
BLOCK_NGRAMS = 1 << 19
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BEGIN, _END = splitmix64(np.arange(2))
# An n-gram's key XORs its word hashes, each rotated by this many more bits than the next word's.
_ROTATION_BITS = 7
# Columns of the per-key sums. For a context: the total count of its successors, and how many have a
# count of 1, 2 and 3+. For a word: its count. The last flags whether this shard writes the weight.
_WHOLE, _ONCE, _TWICE, _MORE, _WORD_COUNT, _IS_OWN = _SUMS = range(6)
_NUM_COUNT_STATS = 6


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    A text's log probability is ``floor`` per word and end marker, plus its n-grams' ``weights``.
    Weights are stored as blocks of ``shard, keys, weights``, sharded by the leading ``shard_bits``
    of each key.
    """

    order: int
    floor: float
    shard_bits: int
    weights: DataFrame


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one order. ``shorter`` indexes their backoff n-grams one order lower."""

    key: np.ndarray
    context: np.ndarray
    count: np.ndarray
    shorter: np.ndarray


class _SmoothingParams(NamedTuple):
    """Discounts by order and count, the total unigram count, and the unknown-word probability."""

    given_up: np.ndarray
    n_pairs: int
    unknown: float


def train(texts: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model of order 2 to 9 on the binary ``text`` column, lowercasing it first."""
    if not 2 <= order <= 64 // _ROTATION_BITS:
        raise ValueError(f"the order must be from 2 to {64 // _ROTATION_BITS}")
    texts = stored(texts.select("text"))
    n_bytes = sum_column(texts, octet_length("text"))
    counting_bits, model_bits = (
        max(MIN_SHARD_BITS, (n_bytes // shard_bytes).bit_length())
        for shard_bytes in (COUNTING_SHARD_BYTES, MODEL_SHARD_BYTES)
    )
    partition_ngrams = partial(_partition_ngrams, order=order, shard_bits=counting_bits)

    def group_by_shard() -> GroupedData:
        return map_slices(
            texts, partition_ngrams, "shard int, words binary, counts binary"
        ).groupBy("shard")

    partials = group_by_shard().applyInArrow(
        lambda blocks: _partial_sums(blocks, order, counting_bits),
        "owner int, shard int, keys binary, sums binary, tallies array<long>",
    )
    sums_schema = "shard int, owner int, sums binary, tallies array<long>"
    sums = stored(
        partials.groupBy("owner").applyInArrow(
            lambda table: _merge_partial_sums(table, order), sums_schema
        )
    )

    smoothing = _estimate_smoothing(sums, order)
    weights = (
        group_by_shard()
        .cogroup(sums.groupBy("shard"))
        .applyInArrow(
            lambda blocks, totals: _compute_shard_weights(
                blocks, totals, smoothing, model_bits
            ),
            "shard int, keys binary, weights binary",
        )
    )
    return LanguageModel(order, log(smoothing.unknown), model_bits, stored(weights))


def ngram_keys(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram keys to score and their text indices, for each n up to ``order``."""
    word_hashes, offsets = _padded_word_hashes(texts, order)
    text_indices = owners(offsets)
    positions = concat_ranges(0, np.diff(offsets))
    keys = word_hashes.copy()
    for lag in range(order):
        if lag:
            keys[lag:] ^= _rotate_hashes(word_hashes[:-lag], lag)
        # Include the n-grams that end just before the first word, since they are its contexts.
        is_scored = positions >= max(order - 2, lag)
        yield _key(keys[is_scored]), text_indices[is_scored]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _padded_word_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words, padding with ``order - 1`` start markers and one end marker."""
    words = Words(lower_case(texts))
    offsets = lengths_to_offsets(words.counts + order)
    word_hashes = np.full(offsets[-1], _BEGIN)
    word_hashes[concat_ranges(offsets[:-1] + order - 1, words.counts)] = words.hashes()
    word_hashes[offsets[1:] - 1] = _END
    return word_hashes, offsets


def _rotate_hashes(hashes: np.ndarray, lag: int) -> np.ndarray:
    shift = np.uint64(_ROTATION_BITS * lag)
    return hashes << shift | hashes >> (np.uint64(64) - shift)


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram, given as a row of word hashes with the predicted word first."""
    hashes = ngrams[:, 0].copy()
    for lag in range(1, ngrams.shape[1]):
        hashes ^= _rotate_hashes(ngrams[:, lag], lag)
    return hashes


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - KEY_BITS)


def _list_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    word_hashes, offsets = _padded_word_hashes(texts, order)
    target_indices = concat_ranges(
        offsets[:-1] + order - 1, np.diff(offsets) - order + 1
    )
    return np.column_stack([word_hashes[target_indices - lag] for lag in range(order)])


def _partition_ngrams(
    batches: Batches, order: int, shard_bits: int
) -> Iterator[Columns]:
    """Partition the highest-order n-grams into blocks by shard, pre-aggregating duplicates."""
    for ngrams in rebatch_arrays(
        (_list_ngrams(batch["text"], order) for batch in batches), BLOCK_NGRAMS
    ):
        _, first_indices, counts = np.unique(
            _hashes(ngrams), return_index=True, return_counts=True
        )
        bigram_hashes = _hashes(ngrams[:, :2])[first_indices]
        sort_indices = np.argsort(bigram_hashes)
        ngrams, counts = ngrams[first_indices[sort_indices]], counts[sort_indices]
        partitions = shard_slices(bigram_hashes[sort_indices], 64, shard_bits)
        non_empty = {
            shard: part
            for shard, part in enumerate(partitions)
            if part.start < part.stop
        }
        yield {
            "shard": list(non_empty),
            "words": [
                zstandard.compress(ngrams[part].tobytes())
                for part in non_empty.values()
            ],
            "counts": [pack(counts[part]) for part in non_empty.values()],
        }


def _count(blocks: pa.Table, order: int) -> tuple[np.ndarray, list[_NgramLevel]]:
    """Return a shard's predicted-word keys and its n-gram counts for each order from 2 up."""
    data = b"".join(zstandard.decompress(block.as_py()) for block in blocks["words"])
    ngrams = np.frombuffer(data, np.uint64).reshape(-1, order)
    counts = np.concatenate([unpack(block, np.int64) for block in blocks["counts"]])
    hashes, first_indices, inverse = np.unique(
        _hashes(ngrams), return_index=True, return_inverse=True
    )
    counts = np.bincount(inverse, counts).astype(np.int64)
    levels = []
    for n in range(order, 1, -1):
        ngrams = ngrams[first_indices, :n]
        keys = _key(hashes)
        suffix_hashes = _hashes(ngrams[:, :-1])
        hashes, first_indices, inverse = np.unique(
            suffix_hashes, return_index=True, return_inverse=True
        )
        levels.insert(
            0, _NgramLevel(keys, _key(_hashes(ngrams[:, 1:])), counts, inverse)
        )
        counts = np.bincount(inverse)
    return _key(hashes), levels


def _shared_keys(
    word_keys: np.ndarray, levels: Sequence[_NgramLevel]
) -> tuple[np.ndarray, list]:
    """Return the sorted distinct keys that may also occur in other shards.

    Also returns indices into those keys for the words, each level's contexts, and the n-grams of
    every level except the highest.
    """
    key_arrays = [
        word_keys,
        *(level.context for level in levels),
        *(level.key for level in levels[:-1]),
    ]
    keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
    return keys, np.split(inverse, np.cumsum([len(array) for array in key_arrays[:-1]]))


def _count_stats(counts: np.ndarray) -> np.ndarray:
    """Return the counts of counts for 1 to 4, followed by the number of counts and their sum."""
    return np.r_[
        np.bincount(np.minimum(counts, 5), minlength=5)[1:5], len(counts), counts.sum()
    ]


def _count_stats_column(count_stats: np.ndarray, n_rows: int) -> pa.Array:
    return pa.array([count_stats.ravel()] + [None] * (n_rows - 1), pa.list_(pa.int64()))


def _partial_sums(blocks: pa.Table, order: int, shard_bits: int) -> pa.Table:
    """Compute one shard's partial sums per key, partitioned by reducer (``owner``)."""
    word_keys, levels = _count(blocks, order)
    keys, (word_indices, *level_indices) = _shared_keys(word_keys, levels)
    sums = np.zeros((len(keys), len(_SUMS)), np.int64)
    np.add.at(sums[:, _WORD_COUNT], word_indices, np.bincount(levels[0].shorter))
    for level, context_indices in zip(levels, level_indices):
        np.add.at(sums[:, _WHOLE], context_indices, level.count)
        np.add.at(
            sums.ravel(),
            context_indices * len(_SUMS) + np.minimum(level.count, _MORE),
            1,
        )
    for owned_indices in (word_indices, *level_indices[len(levels) :]):
        sums[owned_indices, _IS_OWN] = 1
    count_stats = np.array(
        [[0] * _NUM_COUNT_STATS, *(_count_stats(level.count) for level in levels)]
    )
    partitions = shard_slices(keys, KEY_BITS, shard_bits)
    return pa.table(
        {
            "owner": np.arange(len(partitions), dtype=np.int32),
            "shard": pa.repeat(blocks["shard"][0], len(partitions)),
            "keys": [pack_sorted(keys[part]) for part in partitions],
            "sums": [pack(sums[part]) for part in partitions],
            "tallies": _count_stats_column(count_stats, len(partitions)),
        }
    )


def _merge_partial_sums(partials: pa.Table, order: int) -> pa.Table:
    """Merge partial sums into global totals for each shard's keys, preserving its key order."""
    partials = partials.sort_by("shard")
    key_arrays = [unpack_sorted(block) for block in partials["keys"]]
    sums = np.concatenate(
        [unpack(block, np.int64, len(_SUMS)) for block in partials["sums"]]
    )
    keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
    word_counts = np.bincount(inverse, sums[:, _WORD_COUNT]).astype(np.int64)
    for column in range(_IS_OWN):
        sums[:, column] = np.bincount(inverse, sums[:, column])[inverse]
    # The shard that has a key as an n-gram writes its weight; otherwise the last shard with it does.
    priorities = sums[:, _IS_OWN] * len(sums) + np.arange(len(sums))
    max_priorities = np.zeros(len(keys), int)
    np.maximum.at(max_priorities, inverse, priorities)
    sums[:, _IS_OWN] = priorities == max_priorities[inverse]

    partial_stats = np.array(partials["tallies"].drop_null().to_pylist(), np.int64)
    count_stats = partial_stats.reshape(-1, order, _NUM_COUNT_STATS).sum(axis=0)
    count_stats[0] = _count_stats(word_counts[word_counts > 0])
    sums_by_shard = np.split(sums, np.cumsum([len(array) for array in key_arrays])[:-1])
    return pa.table(
        {
            "shard": partials["shard"],
            "owner": partials["owner"],
            "sums": [pack(shard_sums) for shard_sums in sums_by_shard],
            "tallies": _count_stats_column(count_stats, len(partials)),
        }
    )


def _estimate_smoothing(sums: DataFrame, order: int) -> _SmoothingParams:
    """Estimate smoothing parameters. Unknown words get a uniform share of the discounted mass."""
    totals = dict(
        sums.select(posexplode("tallies")).groupBy("pos").sum("col").collect()
    )
    count_stats = np.reshape(
        [totals.get(pos, 0) for pos in range(order * _NUM_COUNT_STATS)], (order, -1)
    ).tolist()
    discount_table = np.array([(0, *discounts(*stats[:4])) for stats in count_stats])
    n1, n2, _, _, vocab_size, n_bigrams = count_stats[0]
    discount_mass = float(discount_table[0] @ [0, n1, n2, vocab_size - n1 - n2])
    return _SmoothingParams(
        discount_table,
        n_bigrams,
        discount_mass / n_bigrams / (vocab_size + 1) if vocab_size else 1.0,
    )


def _compute_shard_weights(
    blocks: pa.Table, totals: pa.Table, smoothing: _SmoothingParams, shard_bits: int
) -> pa.Table:
    """Compute the weights of one shard's n-grams and of the words and contexts it owns."""
    order = len(smoothing.given_up)
    discount_table = smoothing.given_up
    word_keys, levels = _count(blocks, order)
    keys, (word_indices, *level_indices) = _shared_keys(word_keys, levels)
    sum_blocks = totals.sort_by("owner")["sums"]
    sums = np.concatenate([unpack(block, np.int64, len(_SUMS)) for block in sum_blocks])
    contexts = level_indices[: order - 1]
    suffixes = [word_indices, *level_indices[order - 1 :]]

    def apply_discount(counts: np.ndarray, n: int) -> np.ndarray:
        return counts - discount_table[n - 1][np.minimum(counts, _MORE)]

    word_counts = sums[word_indices, _WORD_COUNT]
    probability = apply_discount(word_counts, 1) / smoothing.n_pairs + smoothing.unknown
    log_gains = np.log(probability / smoothing.unknown)
    shared_weights = np.zeros(len(keys))
    gamma = np.ones(len(keys))
    for n, (level, context_indices, suffix_indices) in enumerate(
        zip(levels, contexts, suffixes), 2
    ):
        shared_weights[suffix_indices] += log_gains
        all_context_indices = np.r_[
            context_indices, suffix_indices[sums[suffix_indices, _WHOLE] > 0]
        ]
        discount_mass = (
            sums[all_context_indices, _ONCE : _MORE + 1] * discount_table[n - 1][_ONCE:]
        ).sum(axis=1)
        gamma[all_context_indices] = discount_mass / sums[all_context_indices, _WHOLE]
        backoff_probability = gamma[context_indices] * probability[level.shorter]
        probability = (
            apply_discount(level.count, n) / sums[context_indices, _WHOLE]
            + backoff_probability
        )
        log_gains = np.log(probability / backoff_probability)

    is_owned = sums[:, _IS_OWN] > 0
    weights = np.r_[(shared_weights + np.log(gamma))[is_owned], log_gains].astype(
        np.float32
    )
    keys = np.r_[keys[is_owned], levels[-1].key]
    sort_indices = np.argsort(keys)
    keys, weights = keys[sort_indices], weights[sort_indices]
    partitions = shard_slices(keys, KEY_BITS, shard_bits)
    return pa.table(
        {
            "shard": np.arange(len(partitions), dtype=np.int32),
            "keys": [pack_sorted(keys[part]) for part in partitions],
            "weights": [pack(weights[part]) for part in partitions],
        }
    )
