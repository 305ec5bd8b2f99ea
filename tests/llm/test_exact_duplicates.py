"""Tests that the hash index groups documents if and only if their texts are identical."""

from hashlib import sha256

import numpy as np
import pytest

from tallyhouse.llm.exact_duplicates import Directory, TextIndex, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    assign_doc_ids,
    generate_text,
)

LONG_TEXT = generate_text("long", 300_000)
ROWS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
        *(generate_text(seed % 150, 20) for seed in range(200)),
    ]
    + ["a much copied text"] * 150
)


def reference_exact_duplicates(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return sorted(
        (
            member_id,
            max(ids),
            len(ids),
            member_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for member_id in ids
    )


@pytest.mark.parametrize("key_bits", [63, 3])
@pytest.mark.independent
def test_edge_cases_with_and_without_hash_collisions(spark, tmp_path, key_bits):
    rows = ROWS + ROWS[:20]
    documents_df = documents(spark, [*rows, (None, "one")])
    result_df = find_exact_duplicates(
        documents_df, str(tmp_path), bucket_bytes=2000, key_bits=key_bits
    )
    assert collect_sorted_rows(result_df) == reference_exact_duplicates(rows)
    longest_chain = max(
        collect_sorted_rows(TextIndex.open(spark, str(tmp_path)).pages, "link")
    )[0]
    assert (longest_chain > 10) == (key_bits == 3)


@pytest.mark.independent
def test_incremental_indexing_matches_full_rebuild(spark, tmp_path):
    base_path = str(tmp_path / "first")
    extended_path = str(tmp_path / "second")
    base_rows = ROWS[20::8]
    new_rows = [row for row in ROWS if row not in ROWS[20::8]]
    find_exact_duplicates(documents(spark, base_rows), base_path, bucket_bytes=2000)
    base_index = TextIndex.open(spark, base_path)
    result_df = find_exact_duplicates(
        documents(spark, new_rows), extended_path, base_index, bucket_bytes=2000
    )
    assert collect_sorted_rows(result_df) == [
        row for row in reference_exact_duplicates(ROWS) if row[0] in dict(new_rows)
    ]
    assert (
        TextIndex.open(spark, extended_path).directory.depth
        > base_index.directory.depth
        > 0
    )


def test_splits_only_buckets_over_capacity():
    directory = Directory().grown(np.array([1, 1, 1, 1, 2, 2, 9, 1]), capacity=4)
    assert directory.local_depths == (1, 1, 1, 1, 2, 2, 3, 3)
    assert directory.buckets().tolist() == [0b10] * 4 + [0b110] * 2 + [0b1110, 0b1111]
    assert Directory().grown(np.ones(8), capacity=8).depth == 0
