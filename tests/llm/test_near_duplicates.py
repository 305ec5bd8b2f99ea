"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.hamming import HammingIndex, find_hamming_components
from tallyhouse.llm.near_duplicates import Shingles, find_near_duplicates
from tallyhouse.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_rows,
    assign_doc_ids,
    generate_text,
    read_sample_rows,
    words_of,
)


def build_shingle_set(text, shingle_size):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_near_duplicates(rows, shingle_size):
    shingles = {doc_id: build_shingle_set(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, _ in rows
    )


@pytest.mark.independent
def test_sample_documents_match_reference(spark, medium_dir):
    result_df = near_duplicate_classes(spark, str(medium_dir))
    assert collect_sorted_rows(result_df) == reference_near_duplicates(
        read_sample_rows(medium_dir), 2
    )


@pytest.mark.independent
def test_edge_cases_transitive_chains_and_tiled_cluster_match_reference(spark):
    base_text = generate_text("base", 200)
    long_text = generate_text("long", 60_000)
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 3))
    variants = [replace_random_words(base_text, seed, seed % 9) for seed in range(150)]
    distant_variants = [
        replace_random_words(text, "again", 2) for text in variants[8::9]
    ]
    threshold_texts = [
        " ".join(f"w{i}" for i in range(count)) for count in (14, 12, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 300),
        *chain,
        *variants,
        *distant_variants,
        *threshold_texts,
    ]
    rows = assign_doc_ids(texts + [base_text] * 100)
    rows += rows[:15]

    documents_df = documents(spark, [*rows, (None, base_text)])
    result_df = find_near_duplicates(
        documents_df, index=HammingIndex(block_rows=32), block_bytes=40_000
    )
    assert collect_sorted_rows(result_df) == reference_near_duplicates(rows, 5)


@pytest.mark.independent
def test_links_heavily_duplicated_row_to_its_near_duplicate(spark):
    text = generate_text(1, 200)
    result_df = find_near_duplicates(
        documents(spark, [(5, text)] * 5000 + [(3, replace_random_words(text, 0, 1))])
    )
    assert collect_sorted_rows(result_df.groupBy("doc_id", "component_id").count()) == [
        (3, 3, 1),
        (5, 3, 5000),
    ]


@pytest.mark.independent
def test_links_doc_id_with_two_texts_to_near_duplicates_of_both(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_b),
        (7, replace_random_words(text_a, 0, 1)),
        (9, replace_random_words(text_b, 0, 1)),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (5, 5),
        (5, 5),
        (7, 5),
        (9, 5),
    ]


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(12, 8, 2)], ids=["one", "two"]
)
@pytest.mark.independent
def test_hamming_join_finds_pairs_at_radius_regardless_of_mismatch_positions(
    spark, index
):
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(60):
        signature = rng.integers(0, 256, index.size, np.uint8)
        chunk_masks = [
            rng.permutation(index.chunk_size) <= index.chunk_errors
            for _ in range(index.chunks)
        ]
        mismatch_positions = rng.permutation(np.flatnonzero(chunk_masks))[
            : index.radius + pair_id % 2
        ]
        perturbed = signature ^ np.isin(np.arange(index.size), mismatch_positions)
        rows += [
            (2 * pair_id, signature.tobytes()),
            (2 * pair_id + 1, perturbed.tobytes()),
        ]
    result_df = find_hamming_components(
        spark.createDataFrame(rows, "doc_id long, signature binary"), index
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, doc_id - doc_id % 2) for doc_id in range(120) if doc_id % 4 < 2
    ]


def test_signature_distances_have_binomial_mean_and_variance():
    index = HammingIndex()
    rng = random.Random(0)
    texts = []
    for _ in range(2000):
        words = [str(rng.random()) for _ in range(50)]
        texts += [" ".join(words[:45]), " ".join(words[5:])]
    signature_bytes = index.sign(
        *Shingles(pa.array(texts), 1).hashed_sets()
    ).to_pylist()
    signatures = np.frombuffer(b"".join(signature_bytes), np.uint8).reshape(
        -1, index.size
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(index.size * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(index.size * 0.2 * 0.8, rel=0.12)
    assert index.miss_chance(0.8) < 1e-6


@pytest.mark.independent
def test_rejects_similarity_threshold_too_low_for_index(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_near_duplicates(documents(spark, []), min_percent=60)
