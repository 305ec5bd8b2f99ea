"""The shard lookup table is balanced and stable, and sharding preserves the input rows."""

import re
from collections import Counter

import pytest

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    assign_doc_ids,
    generate_text,
    read_sample_rows,
)


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(range(100)))
    assert sorted(slot_counts) == list(range(100))
    assert max(slot_counts.values()) - min(slot_counts.values()) == 1


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < TABLE_SIZE / 100
    )


@pytest.mark.parametrize(
    "shards, size", [([0], 9), ([0], 1), ([], 7), (range(8), 7), ([0], 2**31 - 1)]
)
def test_rejects_invalid_table_size_or_shard_count(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


@pytest.mark.independent
def test_assigns_shards_from_lookup_table_without_shuffle_or_python_udfs(spark):
    sharded_df = assign_shards(spark.range(500), [3, 5, 8], "id", 101)
    lookup_table = build_lookup_table([3, 5, 8], 101)
    assert not re.search(
        "Python|Arrow|RDD|hashpartitioning", get_physical_plan(sharded_df)
    )
    assert all(
        lookup_table[key_hash % 101] == shard
        for key_hash, shard in collect_sorted_rows(
            sharded_df.selectExpr("xxhash64(id)", "shard")
        )
    )


@pytest.mark.independent
def test_edge_cases_round_trip_and_duplicate_texts_do_not_skew_shards(spark, tmp_path):
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_text(0, 200_000), *["a much copied text"] * 2000]
    )
    input_df = documents(spark, [*rows, *rows[:5], (None, "a"), (None, "b")])
    written_df = write_shards(input_df, str(tmp_path / "shards"), range(4))
    expected_df = input_df.drop("shard")
    assert Counter(written_df.select(expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )
    assert written_df.select("doc_id", "shard").distinct().count() == len(rows) + 1
    assert all(
        400 < count < 600 for _, count in written_df.groupBy("shard").count().collect()
    )


@pytest.mark.independent
def test_preserves_ids_and_byte_counts_of_sample_documents(spark, medium_dir):
    actual = collect_sorted_rows(
        document_shards(spark, str(medium_dir)), "doc_id", "n_bytes"
    )
    assert actual == sorted(
        (doc_id, len(text.encode())) for doc_id, text in read_sample_rows(medium_dir)
    )
