"""Tests that packing preserves reference token IDs, fills sequences and groups documents by topic."""

import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from math import log
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array
from tallyhouse.llm.batches import map_slices
from tallyhouse.llm.bm25 import InvertedIndex, Statistics, TermExtractor
from tallyhouse.llm.encoding import ByteVocabulary, Encoder
from tallyhouse.llm.neighbours import (
    CorpusIndex,
    WindowFiller,
    _merge_rankings,
    _search_partition,
)
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.queries import PACKING_TOKENIZER, packed_pieces
from tallyhouse.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    *" \n\r\t\xa0\x85\x1c .,!'sdé×1",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]


@cache
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@cache
def vocabulary():
    return ByteVocabulary(resolve_tokenizer_path(PACKING_TOKENIZER))


@cache
def encoder():
    return Encoder(vocabulary())


def encode_text(text):
    return np.array(
        [*library().encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def group_contiguous_pieces(pieces, key, offset_column):
    """Group pieces by key, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece.length > 0 and piece[offset_column] == sum(
            previous.length for previous in groups[key(piece)]
        )
        groups[key(piece)].append(piece)
    return groups


def group_by_sequence(pieces):
    return group_contiguous_pieces(pieces, lambda piece: piece.sequence_id, "offset")


@pytest.mark.independent
def test_packs_sample_documents_losslessly_into_full_sequences(spark, medium_dir):
    pieces = packed_pieces(spark, str(medium_dir)).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, lambda piece: piece.doc_id, "start")
    for doc_id, text in read_sample_rows(medium_dir):
        token_ids = encode_text(text)
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            checksum = crc32(
                token_ids[piece.start : piece.start + piece.length].tobytes()
            )
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
    sequence_lengths = sorted(
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces).values()
    )
    assert set(sequence_lengths[1:]) == {1024}


@pytest.mark.independent
def test_packs_edge_cases_and_many_duplicates_across_shards(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "z" * 9000,
        *(generate_text(n, n) for n in range(100)),
    ]
    rows = assign_doc_ids(texts + [generate_text("crowd", 100)] * 600)
    documents_df = documents(spark, [*rows, *rows[50:60], (None, "a")])
    packed_df = pack_documents(
        documents_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        256,
        shard_tokens=30_000,
    )
    pieces = packed_df.collect()
    pieces_by_copy = group_contiguous_pieces(
        pieces, lambda piece: (piece.doc_id, piece["copy"]), "start"
    )
    expected = {(doc_id, 0): text for doc_id, text in rows} | {
        (doc_id, 1): text for doc_id, text in rows[50:60]
    }
    reconstructed = {
        key: b"".join(piece.ids for piece in copy_pieces)
        for key, copy_pieces in pieces_by_copy.items()
    }
    assert reconstructed == {
        key: encode_text(text).tobytes() for key, text in expected.items()
    }

    docs_per_shard = Counter(
        copy_pieces[0].sequence_id >> 32 for copy_pieces in pieces_by_copy.values()
    )
    assert max(docs_per_shard.values()) < len(rows) / 3
    sequences = group_by_sequence(pieces)
    assembled = assemble_sequences(packed_df, 256).collect()
    assert sum(row.n_tokens != 256 for row in assembled) <= len(docs_per_shard)
    for row in assembled:
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else 256
        token_bytes = b"".join(piece.ids for piece in sequences[row.sequence_id])
        assert row.ids == token_bytes.ljust(4 * padded_length, b"\0")


@pytest.mark.independent
def test_windows_group_documents_by_topic(spark):
    rng = random.Random(0)
    topics = [generate_text(topic, 40).split() for topic in range(30)]
    rows = assign_doc_ids(
        [" ".join(rng.choices(topics[n % 30], k=25)) for n in range(900)]
    )
    topic_by_doc = {doc_id: n % 30 for n, (doc_id, _) in enumerate(rows)}
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        shard_tokens=30_000,
    )
    adjacent_pairs = [
        pair
        for sequence in group_by_sequence(packed_df.collect()).values()
        for pair in zip(sequence, sequence[1:])
    ]
    assert (
        np.mean(
            [
                topic_by_doc[left.doc_id] == topic_by_doc[right.doc_id]
                for left, right in adjacent_pairs
            ]
        )
        > 0.6
    )


def compute_bm25_scores(texts):
    """Compute pairwise BM25 scores from the formula, using all terms of each text as the query."""
    token_ids = [encode_text(text).astype(vocabulary().id_type) for text in texts]
    extractor = TermExtractor(vocabulary().spellings(), vocabulary().id_type)
    postings = extractor.read(pa.array([tokens.tobytes() for tokens in token_ids]))
    terms, term_indices = np.unique(postings.term, return_inverse=True)
    term_freqs = np.zeros((len(texts), len(terms)))
    term_freqs[postings.row, term_indices] = postings.count
    doc_freqs = (term_freqs > 0).sum(0)
    lengths = np.array([[len(tokens)] for tokens in token_ids])
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    return (term_freqs > 0) @ weights.T


def assert_best_neighbours(pieces, texts):
    """Assert that each window, in sequence order, takes the highest-scoring unused documents."""
    scores = compute_bm25_scores(texts)
    unused = np.ones(len(texts), bool)
    for _, (seed, *neighbours) in sorted(group_by_sequence(pieces).items()):
        unused[seed.doc_id] = False
        for piece in neighbours:
            best_score = scores[seed.doc_id, unused].max(initial=0)
            assert scores[seed.doc_id, piece.doc_id] >= best_score * (1 - 1e-5)
            unused[piece.doc_id] = False
    assert not unused.any()


@pytest.mark.independent
def test_retrieves_best_unused_neighbours_across_shards(spark):
    texts = [generate_text(n, 5 + n % 25) for n in range(240)] + [
        generate_text("crowd", 20)
    ] * 40
    documents_df = documents(spark, list(enumerate(texts)))
    packed_df = pack_documents(
        documents_df, resolve_tokenizer_path(PACKING_TOKENIZER), 128, shard_tokens=2000
    )
    pieces = packed_df.collect()
    assert_best_neighbours(pieces, texts)
    sequence_lengths = sorted(
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces).values()
    )
    assert set(sequence_lengths[1:]) == {128}


@pytest.mark.independent
@pytest.mark.parametrize("shard_tokens", [8000, 1 << 20])
def test_long_seed_queries_use_all_terms(spark, shard_tokens):
    texts = [generate_text(n, 80 + n) for n in range(80)]
    assert min(len(set(text.split())) for text in texts) > 50
    documents_df = documents(spark, list(enumerate(texts)))
    packed_df = pack_documents(
        documents_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        shard_tokens=shard_tokens,
    )
    assert_best_neighbours(packed_df.collect(), texts)


def test_documents_are_numbered_on_executors_and_collected_in_batches(
    spark, monkeypatch
):
    session = spark.newSession()
    texts = [generate_text(n, 3 + n % 5) for n in range(600)]
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents_df = documents(session, list(enumerate(texts)))
    batch_sizes = []
    original_to_arrow = type(documents_df).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if "doc_id" in table.column_names:
            batch_sizes.append(len(table))
        return table

    monkeypatch.setattr(type(documents_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr("tallyhouse.llm.packing.ROWS_AT_ONCE", 100, raising=False)
    packed_df = pack_documents(
        documents_df, resolve_tokenizer_path(PACKING_TOKENIZER), 128, shard_tokens=2000
    )
    assert_best_neighbours(packed_df.collect(), texts)
    assert batch_sizes == [100] * 6


def test_partial_rankings_are_unpadded_and_merged_in_bounded_memory():
    n_tasks = 300
    docs_per_task = 40
    n_seeds = 100
    depth = 1000
    extractor = TermExtractor([f" w{n}" for n in range(50)], np.dtype("<u2"))
    token_ids = (
        np.random.default_rng(0)
        .integers(0, 50, (n_tasks * docs_per_task, 6))
        .astype("<u2")
    )
    postings = extractor.read(pa.array([tokens.tobytes() for tokens in token_ids]))
    doc_freqs = np.bincount(postings.term, minlength=1 << 20).astype(np.float32)
    statistics = Statistics(len(token_ids), token_ids.size, doc_freqs)
    eligible = np.packbits(np.ones(len(token_ids), bool))
    query_broadcast = SimpleNamespace(
        value=(postings.term, postings.offsets[: n_seeds + 1], eligible, statistics)
    )
    corpus = pa.record_batch(
        {"number": np.arange(len(token_ids)), **postings.columns()}
    )
    partial_rankings = pa.Table.from_batches(
        pa.record_batch(row)
        for start in range(0, len(token_ids), docs_per_task)
        for row in _search_partition(
            [corpus[start : start + docs_per_task]], query_broadcast, depth, 1 << 20
        )
    ).sort_by("tile")
    assert sum(
        len(keys.as_py()) for keys in partial_rankings["keys"]
    ) == 8 * n_seeds * len(token_ids)

    tracemalloc.start()
    merged = [
        row["ranked"][0].as_py()
        for row in _merge_rankings(partial_rankings.to_batches(7), depth)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < partial_rankings.nbytes / 3
    index = InvertedIndex(postings, statistics)
    scores = np.array([index.scores(seed) for seed in range(n_seeds)], np.float32)
    expected = np.argsort(-scores, kind="stable")[:, :depth]
    assert b"".join(merged) == expected.astype(np.uint32).tobytes()


@pytest.mark.parametrize("depth", [1, 40, 5000])
def test_search_returns_exact_top_k_without_materializing_all_matches(depth):
    n_documents, n_seeds, vocab_size = 1000, 300, 4000
    extractor = TermExtractor([f" w{n}" for n in range(vocab_size)], np.dtype("<u2"))
    rng = np.random.default_rng(0)
    encoded_texts = [
        b"",
        *(
            tokens.tobytes()
            for tokens in rng.integers(0, vocab_size, (200, 1200), "<u2")
        ),
    ]
    postings = extractor.read(
        pa.array([encoded_texts[n % len(encoded_texts)] for n in range(n_documents)])
    )
    doc_freqs = np.bincount(postings.term, minlength=1 << 20).astype(np.float32)
    statistics = Statistics(n_documents, postings.n_tokens.sum(), doc_freqs)
    offsets = postings.offsets[: n_seeds + 1]
    eligible = rng.random(n_documents) < 0.9
    query_broadcast = SimpleNamespace(
        value=(postings.term[: offsets[-1]], offsets, np.packbits(eligible), statistics)
    )
    corpus = pa.record_batch({"number": np.arange(n_documents), **postings.columns()})
    corpus = corpus.take(rng.permutation(n_documents))

    tracemalloc.start()
    partial_rankings = [
        pa.record_batch(row)
        for row in _search_partition([corpus], query_broadcast, depth, 2 << 20)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    index = InvertedIndex(postings, statistics)
    scores = np.array(
        [index.scores(seed)[eligible] for seed in range(n_seeds)], np.float32
    )
    expected = np.flatnonzero(eligible)[np.argsort(-scores, kind="stable")[:, :depth]]
    merged = [
        row["ranked"][0].as_py() for row in _merge_rankings(partial_rankings, depth)
    ]
    assert b"".join(merged) == expected.astype(np.uint32).tobytes()
    assert peak_bytes < 15 * corpus.nbytes


def build_indexes(spark, index_dir, token_ids, file_ids):
    """Build a corpus index partitioned by ``file_ids`` and an exact in-memory reference index."""
    extractor = TermExtractor(
        [f" w{n}" for n in range(token_ids.max() + 1)], token_ids.dtype
    )
    postings = extractor.read(pa.array([tokens.tobytes() for tokens in token_ids]))
    doc_freqs = np.bincount(postings.term, minlength=1 << 20).astype(np.float32)
    statistics = Statistics(len(token_ids), token_ids.size, doc_freqs)
    corpus = pa.table({"number": np.arange(len(token_ids)), **postings.columns()})
    for file_id in np.unique(file_ids):
        pq.write_table(
            corpus.filter(file_ids == file_id), index_dir / f"{file_id}.parquet"
        )
    index = CorpusIndex(spark.read.parquet(str(index_dir)), statistics, 1 << 20)
    return index, InvertedIndex(postings, statistics)


def assert_exact_rankings(index, reference_index, seeds, eligible, depth):
    scores = np.array(
        [reference_index.scores(seed)[eligible] for seed in seeds], np.float32
    )
    expected = np.flatnonzero(eligible)[np.argsort(-scores, kind="stable")[:, :depth]]
    assert np.array_equal(index.rank(seeds, eligible, depth), expected)


@pytest.fixture
def places_sent(spark, monkeypatch):
    """Run searches in eight tasks and record how many ranking candidates each search emits."""
    candidate_counts = []

    def spy_map_slices(df, kernel, schema):
        if "keys" in df.columns:
            candidate_counts.append(df.selectExpr("sum(length(keys)) div 8").first()[0])
        return map_slices(df, kernel, schema)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr("tallyhouse.llm.neighbours.map_slices", spy_map_slices)
    return candidate_counts


def test_tasks_emit_fewer_than_twice_top_k_candidates_in_total(
    spark, tmp_path, places_sent
):
    rng = np.random.default_rng(0)
    seeds = list(range(7999, 0, -40))
    depth = 512
    token_ids = rng.integers(0, 50, (8000, 6), "<u2")
    index, reference_index = build_indexes(
        spark, tmp_path, token_ids, np.arange(len(token_ids)) % 8
    )
    assert_exact_rankings(
        index, reference_index, seeds, rng.random(len(token_ids)) < 0.9, depth
    )
    assert sum(places_sent) < 2 * len(seeds) * depth


@pytest.mark.parametrize("n_eligible", [1000, 8000])
def test_rankings_are_complete_when_top_matches_are_in_one_partition(
    spark, tmp_path, places_sent, n_eligible
):
    token_ids = np.random.default_rng(0).integers(0, 50, (8000, 6), "<u2")
    row_indices = np.arange(8000)
    # The first file has a disjoint vocabulary and many duplicates with tied scores.
    token_ids[:1000] += 50
    token_ids[:600] = token_ids[0]
    index, reference_index = build_indexes(
        spark, tmp_path, token_ids, np.where(row_indices < 1000, 0, 1 + row_indices % 7)
    )
    assert_exact_rankings(
        index, reference_index, [5000, 700, 0, 3000, 900], row_indices < n_eligible, 512
    )
    # When all files are eligible, only the three seeds in the first file need a second query.
    assert places_sent[1:] == [3 * 8 * 512 if n_eligible == len(token_ids) else 5 * 512]


def test_requeries_seeds_whose_neighbours_are_already_used(monkeypatch):
    class FixedRankingIndex:
        shard_tokens = 200

        def rank(self, seeds, eligible, depth):
            return np.tile(np.flatnonzero(eligible)[::-1][:depth], (len(seeds), 1))

    monkeypatch.setattr("tallyhouse.llm.neighbours.RANKED_PLACES", 20)
    lengths = np.arange(500) % 7 + 1
    filler = WindowFiller(np.arange(500), np.zeros(500, int), lengths, 32)
    spans = np.concatenate(list(filler.sweeps(FixedRankingIndex())))
    doc_index, start, end, window_index, offset = spans.T
    neighbours = doc_index[offset > 0].tolist()
    assert neighbours == list(range(499, 499 - len(neighbours), -1))
    assert set(np.bincount(window_index, end - start)) == {32}
    assert lengths[filler.placed == 0].sum() <= 200


@pytest.mark.parametrize("draw", range(20))
def test_duplicate_rows_are_packed_once_and_do_not_retrieve_each_other(draw):
    copy_ids, doc_ids = np.divmod(np.arange(160), 40)
    rng = np.random.default_rng(draw)
    lengths = rng.integers(1, 50, 40)[doc_ids]
    coordinates = rng.random(40)[doc_ids]

    class NearestNeighbourIndex:
        shard_tokens = 64

        def rank(self, seeds, eligible, depth):
            candidates = np.flatnonzero(eligible)
            return candidates[
                np.abs(coordinates[seeds, None] - coordinates[candidates]).argsort()[
                    :, :depth
                ]
            ]

    filler = WindowFiller(doc_ids, copy_ids, lengths, 32)
    packed_lengths = np.zeros_like(lengths)
    for doc_index, start, end, _, offset in np.concatenate(
        list(filler.sweeps(NearestNeighbourIndex()))
    ):
        assert packed_lengths[doc_index] == start < end
        packed_lengths[doc_index] = end
        if offset == 0:
            seed = doc_index
        elif doc_ids[doc_index] == doc_ids[seed]:
            assert packed_lengths[copy_ids == copy_ids[doc_index]].all()


@pytest.mark.independent
def test_scores_match_bm25_formula(spark):
    texts = ["red fox red hen", "The fox, the dog", "dog eats fish today", "red", "?"]
    token_ids, offsets = encoder().encode(pa.array([f" {text}" for text in texts]))
    lengths = np.diff(offsets)
    ids_column = to_binary_array(token_ids, offsets).cast(pa.binary())
    extractor = TermExtractor(vocabulary().spellings(), vocabulary().id_type)
    encoded_df = spark.createDataFrame(
        pa.table({"ids": ids_column, "n_tokens": lengths})
    )
    index = InvertedIndex(
        extractor.read(ids_column), Statistics.of(encoded_df, extractor)
    )
    term_counts = [
        Counter(text.lower().replace(",", "").strip("?").split()) for text in texts
    ]

    def compute_term_weight(term, row):
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[row][term]
        idf = log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * lengths[row] / lengths.mean()))
        )

    for seed, query in enumerate(term_counts):
        expected = [
            sum(compute_term_weight(term, row) for term in query)
            for row in range(len(term_counts))
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


@settings(deadline=None, database=None, max_examples=400)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS) | some.text(max_size=3)).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    token_ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_text(text)[:-1].tolist() for text in texts]
