"""Token counts match those of the SentencePiece library."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.queries import COUNTING_MODEL, document_token_counts
from tallyhouse.llm.token_counts import (
    count_tokens,
    load_counter,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    assign_doc_ids,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "a",
    "==",
    "<s>",
    "<0x41>",
    "7",
]


@cache
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(COUNTING_MODEL))


@cache
def counter():
    return load_counter(resolve_tokenizer_path(COUNTING_MODEL))


def reference_token_counts(rows):
    token_counts = [
        (doc_id, text or "", len(library().encode(text or ""))) for doc_id, text in rows
    ]
    return sorted(
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in token_counts
    )


@pytest.mark.independent
def test_matches_sentencepiece_on_sample_documents(spark, medium_dir):
    result_df = document_token_counts(spark, str(medium_dir))
    assert collect_sorted_rows(result_df) == reference_token_counts(
        read_sample_rows(medium_dir)
    )


@pytest.mark.independent
def test_matches_sentencepiece_on_edge_cases_and_very_long_words(spark):
    long_texts = [
        generate_text(0, 200_000),
        generate_text(1, 9000).replace(" ", ""),
        " " * 30_000,
        "=" * 30_001,
    ]
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *long_texts, " ".join(["a"] * 4096), " ".join(["a"] * 4097)]
    )
    input_df = documents(spark, [*rows, rows[6], (None, "no id")])
    result_df = count_tokens(input_df, resolve_tokenizer_path(COUNTING_MODEL)).fillna(
        -1
    )
    assert collect_sorted_rows(result_df) == reference_token_counts(
        [*rows, rows[6], (-1, "no id")]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS) | some.text(max_size=4)).map("".join)
    )
)
def test_matches_sentencepiece_on_arbitrary_text(texts):
    counts = counter().count(pa.array([text.encode() for text in texts], pa.binary()))
    assert counts.tolist() == [len(library().encode(text)) for text in texts]
