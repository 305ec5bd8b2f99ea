"""Score texts by joining their n-grams with the shards of a language model.

The model is sharded by key and never collected. Each task builds an inverted index from n-grams to
its documents, so a common word is shuffled once rather than once per occurrence. A fixed-size Bloom
filter drops n-grams that are definitely not in the model and would not affect the score. Each shard
returns one partial sum per document. For a large corpus the join is salted: documents are spread
across lanes, and every shard is replicated to each lane.

The join runs in several passes, each with its own key range and Bloom filter. Only one pass has
shuffle data on disk at a time.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, shiftright

from tallyhouse.llm.arrays import numbers, run_offsets, splitmix64
from tallyhouse.llm.batches import ROW_BYTES, SLICE_BYTES, Batches, Columns, map_slices
from tallyhouse.llm.blocks import pack_sorted, shard_slices, unpack, unpack_sorted
from tallyhouse.llm.corpus import WRITE_SETTINGS, stored
from tallyhouse.llm.kneser_ney import KEY_BITS, LanguageModel, ngram_keys
from tallyhouse.session import overridden

# Number of leading key bits that select the join pass.
PASS_BITS = 2
LANE_WORDS = 1 << 29
BLOCK_POSTINGS = 1 << 22

# A posting packs a key (high bits) and a document's row index within its block (low bits).
_ROW_BITS = np.uint64(64 - KEY_BITS)
_BLOCK_ROWS = (1 << 64 - KEY_BITS) - SLICE_BYTES // ROW_BYTES
# Each Bloom filter takes 8 MB. The key bits after the pass bits select a 64-bit cell, and three
# bit fields of the key select bits within that cell.
_CELL_BITS = 20
_FILTER_FIELDS = (0, 6, 12)


def sum_ngram_weights(
    texts: DataFrame,
    model: LanguageModel,
    n_words: int,
    words_per_lane: int = LANE_WORDS,
) -> DataFrame:
    """Return ``doc_id, weight``, the total n-gram weight of each id with n-grams in the model.

    :param n_words: approximate total word count of the texts.
    """
    lanes = n_words // words_per_lane + 1
    pass_sums = [
        stored(_join_pass(texts, model, lanes, turn)) for turn in range(1 << PASS_BITS)
    ]
    return _sum_by_document(reduce(DataFrame.union, pass_sums))


def _join_pass(
    texts: DataFrame, model: LanguageModel, lanes: int, turn: int
) -> DataFrame:
    weights = model.weights.where(
        shiftright("shard", model.shard_bits - PASS_BITS) == turn
    )
    bloom_filter = _build_bloom_filter(weights, model.shard_bits)
    kernel = partial(
        _partition_postings,
        order=model.order,
        turn=turn,
        known=bloom_filter,
        shard_bits=model.shard_bits,
        lanes=lanes,
    )
    # Sort for determinism, so that a retried task sends the same blocks to the same lanes.
    blocks = map_slices(
        texts.sortWithinPartitions("doc_id"),
        kernel,
        "shard int, lane int, doc_ids binary, postings binary",
    )
    shards = weights.withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    cogrouped = blocks.groupBy("shard", "lane").cogroup(shards.groupBy("shard", "lane"))
    return _sum_by_document(
        cogrouped.applyInArrow(_score_postings, "doc_id long, weight double")
    )


def _sum_by_document(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("doc_id").agg(F.sum("weight").alias("weight"))


def _build_bloom_filter(weights: DataFrame, shard_bits: int) -> np.ndarray:
    """Build the Bloom filter for one pass. Each shard fills a contiguous range of cells."""
    n_cells = 1 << _CELL_BITS + PASS_BITS - shard_bits

    def build_segment(blocks: pa.Table) -> pa.Table:
        segment = np.zeros(n_cells, np.uint64)
        for block in blocks["keys"]:
            cells, masks = _bloom_filter_masks(unpack_sorted(block))
            np.bitwise_or.at(segment, cells % n_cells, masks)
        return pa.table({"shard": blocks["shard"][:1], "cells": [segment.tobytes()]})

    shards = weights.select("shard", "keys").groupBy("shard")
    bloom_filter = np.zeros(1 << _CELL_BITS, np.uint64).reshape(-1, n_cells)
    with overridden(weights.sparkSession, WRITE_SETTINGS):
        for shard, cells in shards.applyInArrow(
            build_segment, "shard int, cells binary"
        ).collect():
            bloom_filter[shard % len(bloom_filter)] = np.frombuffer(cells, np.uint64)
    return bloom_filter.ravel()


def _bloom_filter_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cells = (
        keys.view(np.int64) >> KEY_BITS - PASS_BITS - _CELL_BITS & (1 << _CELL_BITS) - 1
    )
    bits = (
        np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
        for shift in _FILTER_FIELDS
    )
    return cells, reduce(np.bitwise_or, bits)


def _probe_bloom_filter(known: np.ndarray, turn: int, keys: np.ndarray) -> np.ndarray:
    pass_indices = np.flatnonzero(keys >> np.uint64(KEY_BITS - PASS_BITS) == turn)
    cells, masks = _bloom_filter_masks(keys[pass_indices])
    return pass_indices[known.take(cells) & masks == masks]


def _partition_postings(
    batches: Batches,
    order: int,
    turn: int,
    known: np.ndarray,
    shard_bits: int,
    lanes: int,
) -> Iterator[Columns]:
    shards = np.arange(1 << shard_bits).reshape(1 << PASS_BITS, -1)[turn]
    for doc_ids, postings in _iter_posting_blocks(batches, order, turn, known):
        postings.sort()
        slices = shard_slices(postings, 64, shard_bits)
        yield {
            "shard": shards,
            "lane": [int(splitmix64(doc_ids[:1])[0]) % lanes] * len(shards),
            "doc_ids": [pack_sorted(doc_ids.view(np.uint64))] * len(shards),
            "postings": [pack_sorted(postings[slices[shard]]) for shard in shards],
        }


def _iter_posting_blocks(
    batches: Batches, order: int, turn: int, known: np.ndarray
) -> Iterator[tuple]:
    """Yield blocks of document ids and postings, flushing at the row or posting limit."""
    doc_ids, postings = [], []
    for batch in batches:
        row_offset = sum(map(len, doc_ids))
        doc_ids.append(numbers(batch["doc_id"]).copy())
        for keys, rows in ngram_keys(batch["text"], order):
            hits = _probe_bloom_filter(known, turn, keys)
            postings.append(
                keys[hits] << _ROW_BITS | (rows[hits] + row_offset).view(np.uint64)
            )
        if (
            row_offset + len(batch) >= _BLOCK_ROWS
            or sum(map(len, postings)) >= BLOCK_POSTINGS
        ):
            block = (np.concatenate(doc_ids), np.concatenate(postings))
            doc_ids = []
            postings = []
            yield block
    if doc_ids:
        yield np.concatenate(doc_ids), np.concatenate(postings)


def _score_postings(blocks: pa.Table, shard: pa.Table) -> pa.Table:
    # Append a sentinel larger than every key so that binary search results stay in bounds.
    keys = [
        *(unpack_sorted(block).view(np.int64) for block in shard["keys"]),
        [1 << KEY_BITS],
    ]
    weights = [*(unpack(block, np.float32) for block in shard["weights"]), [0.0]]
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    weights = np.bincount(inverse, np.concatenate(weights))
    result_ids = [np.empty(0, np.int64)]
    result_sums = [np.empty(0)]
    for packed_ids, packed_postings in zip(blocks["doc_ids"], blocks["postings"]):
        doc_ids = unpack_sorted(packed_ids).view(np.int64)
        postings = unpack_sorted(packed_postings)
        probe_keys = postings >> _ROW_BITS
        rows = (postings - (probe_keys << _ROW_BITS)).view(np.int64)
        runs = run_offsets(probe_keys)
        probe_keys = probe_keys[runs[:-1]].view(np.int64)
        pos = np.searchsorted(keys, probe_keys)
        sums = np.bincount(
            rows, np.repeat(weights[pos] * (keys[pos] == probe_keys), np.diff(runs))
        )
        result_ids.append(doc_ids[np.flatnonzero(sums)])
        result_sums.append(sums[sums != 0])
    return pa.table(
        {"doc_id": np.concatenate(result_ids), "weight": np.concatenate(result_sums)}
    )
