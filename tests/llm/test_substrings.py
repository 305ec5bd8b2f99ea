"""Word- and byte-level substring deduplication match a brute-force sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tallyhouse.llm.arrays import to_bytes_and_offsets
from tallyhouse.llm.collection_bwt import StringCollection, build_transforms
from tallyhouse.llm.passages import find_passages
from tallyhouse.llm.queries import repeated_byte_removal
from tallyhouse.llm.suffix_arrays import remove_repeated_bytes
from tallyhouse.llm.suffix_trees import (
    SuffixTree,
    partition_by_prefix,
    remove_repeated_passages,
)
from tallyhouse.llm.windows import Windows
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

BYTE_STRING_LISTS = some.lists(
    some.lists(some.sampled_from([0, 1, 97, 255]), max_size=30).map(bytes), min_size=1
)


def sliding_windows(symbols, size):
    return [symbols[start : start + size] for start in range(len(symbols) - size + 1)]


def mark_repeated_spans(symbols, size, is_repeat):
    mask = [False] * len(symbols)
    for start, window in enumerate(sliding_windows(symbols, size)):
        if is_repeat(window):
            mask[start : start + size] = [True] * size
    return mask


def reference_word_deduplication(rows, size):
    rows, first_doc_ids = (
        sorted((doc_id, tuple(words_of(text))) for doc_id, text in rows),
        {},
    )
    for doc_id, words in rows:
        mask = mark_repeated_spans(
            words,
            size,
            lambda window: first_doc_ids.setdefault(window, doc_id) < doc_id,
        )
        kept_text = " ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        )
        yield doc_id, kept_text, len(words), sum(mask)


def reference_byte_deduplication(rows, size):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in rows for window in sliding_windows(data, size)
    )
    for doc_id, data in rows:
        mask = mark_repeated_spans(data, size, lambda window: counts[window] > 1)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, kept_bytes, len(data), sum(mask), sum(
            is_duplicate for is_duplicate, _ in groupby(mask)
        )


def odd_rows():
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 40_000)
    line = generate_text("line", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text[100_000:130_000], 0, 40),
        f"{passage} {passage}",
    ]
    texts += [
        passage.replace(" ", "\n  "),
        "x" * 200,
        "y" * 201,
        "é" * 4000,
        "ab " * 3000,
        "ab " * 50,
    ]
    for size in (49, 50, 51):
        texts += [
            f"{delimiter} {generate_text(size, size)} {delimiter}" for delimiter in "pq"
        ]
    for size in (199, 200, 201):
        texts += [
            delimiter + ascii(generate_text(size, size))[:size] + delimiter
            for delimiter in "PQ"
        ]
    texts += [
        f"{generate_text(-seed, 45)} {line} {generate_text(f'{seed}', 45)}"
        for seed in range(300, 340)
    ]
    rows = assign_doc_ids(texts + [passage[:150], passage[150:300], passage] * 20)
    return [
        *rows,
        (1, generate_text("twice", 90)),
        (1, generate_text("twice", 90)),
        (2, passage),
        (2, "other"),
    ]


def dense_rows():
    """Return documents over a two-letter alphabet, so that short windows repeat frequently."""
    rng = random.Random(1)
    return assign_doc_ids(
        [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(70)]
    )


@pytest.mark.parametrize(
    "rows, size, limit", [(odd_rows, 50, 3000), (dense_rows, 11, 150)]
)
@pytest.mark.independent
def test_removes_passages_seen_in_earlier_documents(spark, rows, size, limit):
    input_df = documents(spark, [*rows(), (None, rows()[20][1])])
    result_df = remove_repeated_passages(input_df, size, subtree_bytes=limit)
    expected = sorted(reference_word_deduplication(rows(), size))
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_words", "n_removed")
        == expected
    )


@pytest.mark.parametrize(
    "rows, size, limit", [(odd_rows, 200, 3000), (dense_rows, 27, 100)]
)
@pytest.mark.independent
def test_removes_all_occurrences_of_repeated_byte_spans(
    spark, tmp_path, rows, size, limit
):
    input_df = documents(spark, [*rows(), (None, rows()[20][1])])
    result_df = remove_repeated_bytes(
        input_df, size, anchor_bytes=limit, work_dir=str(tmp_path)
    )
    expected = sorted(reference_byte_deduplication(rows(), size))
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans"
        )
        == expected
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.independent
def test_byte_deduplication_matches_reference_on_sample_documents(spark, small_dir):
    expected = reference_byte_deduplication(read_sample_rows(small_dir), 200)
    digests = [
        (doc_id, *counts, sha256(kept_bytes).hexdigest())
        for doc_id, kept_bytes, *counts in expected
    ]
    assert collect_sorted_rows(repeated_byte_removal(spark, str(small_dir))) == sorted(
        digests
    )


@pytest.mark.independent
def test_prefix_partitioning_keeps_subtrees_within_size_limit(spark):
    passages = find_passages(
        documents(spark, dense_rows()), Windows.of(18, in_words=True), 600
    )
    sizes_df = (
        partition_by_prefix(passages.distinct, 18, 600).groupBy("prefix").sum("n_bytes")
    )
    assert 300 < max(n_bytes for _, n_bytes in sizes_df.collect()) <= 600


@settings(deadline=None, database=None)
@given(BYTE_STRING_LISTS, some.integers(1, 300), some.integers(1, 9))
def test_bwt_and_lcp_match_naive_suffix_sort(
    tmp_path_factory, strings, depth, per_pass
):
    suffixes = sorted(
        (string[start:], string_id, string[start - 1] + 1 if start else 0)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    prefix_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    collection = StringCollection(*to_bytes_and_offsets(pa.array(strings)), depth)
    [(bwt, lcp)] = build_transforms(
        [collection], str(tmp_path_factory.getbasetemp()), per_pass
    )
    assert bwt.tolist() == [symbol for _, _, symbol in suffixes]
    assert lcp.tolist() == [0, *(min(count, depth) for count in prefix_lengths), 0]
    for length, string_ids, ranks in collection.suffix_ranks(bwt):
        assert [suffixes[rank][:2] for rank in ranks] == [
            (strings[n][-length:], n) for n in string_ids
        ]


@settings(deadline=None, database=None)
@given(some.lists(some.integers(0, 2), min_size=1, max_size=60), some.integers(1, 6))
def test_suffixes_share_an_ancestor_iff_prefixes_match(symbols, depth):
    starts = np.arange(len(symbols))
    tree = SuffixTree(np.array(symbols), starts, len(symbols) - starts)
    prefixes = sliding_windows(tuple(symbols), depth)
    nodes = tree.ancestors(
        starts[: len(prefixes)], np.full(len(prefixes), depth)
    ).tolist()
    assert len(set(nodes)) == len(set(prefixes)) == len(set(zip(nodes, prefixes)))
