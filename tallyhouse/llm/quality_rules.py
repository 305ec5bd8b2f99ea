"""Rule-based quality filters on simple text metrics, with cutoffs calibrated on labelled data.

Two fixed rules reject texts that are too short or mostly repetitive. The other rules get their
cutoffs from :mod:`tallyhouse.llm.risk_control`, which bounds their false rejection rate on the
remaining good documents in each language.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when, xxhash64

from tallyhouse.llm.arrays import (
    to_bytes_and_offsets,
    numbers,
    owners,
    pair_ids,
    row_counts,
)
from tallyhouse.llm.batches import Batches, Columns, map_slices
from tallyhouse.llm.corpus import encode_group_key, stored, select_texts
from tallyhouse.llm.risk_control import Risk, Rule, calibrate
from tallyhouse.llm.words import Words, is_word_byte
from tallyhouse.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lax=4, strict=0.01, share=6),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", lax=0.9, strict=0.05),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", lax=0.5, strict=0.05),
    Rule("long_words", "try_divide(word_chars, n_words)", lax=30, strict=5),
    Rule("short_words", "try_divide(word_chars, n_words)", lax=1.5, strict=5),
)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    risk: Risk = Risk(),
    stratify_by: str = "lang",
) -> DataFrame:
    """Calibrate the quality rules and evaluate them on every row.

    The output has ``doc_id``, the ``MEASURES`` and ``base_failed, kept, stratum, failed_rules``.

    The holdout set is the deduplicated labelled texts that pass the fixed rules. If calibration
    yields no cutoff, as for a language without labels, only the fixed rules apply and ``stratum``
    is null. A null language is treated as its own group, and null labels are ignored. Null or
    empty texts have no words and fail. Long texts are not truncated. Duplicate rows and rows with
    a null ``doc_id`` are evaluated like any other. A score equal to its cutoff passes. Extra
    columns are ignored, and empty input produces empty output.

    :param labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.
    """
    metrics = stored(measure_texts(documents, stratify_by))
    valid_labels = labels.select(
        "doc_id", (col("quality") == 1).alias("is_good")
    ).dropna()
    holdout = (
        metrics.where(~col("base_failed"))
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    cutoffs = calibrate(holdout, rules, risk)

    failures = (
        when(rule.rejects(col("cutoffs")[rule.name]), rule.name) for rule in rules
    )
    return (
        lookup_join(metrics, cutoffs, ["group"], "left")
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select("doc_id", *MEASURES, "base_failed", "kept", "stratum", "failed_rules")
    )


def measure_texts(documents: DataFrame, group_column: str) -> DataFrame:
    """Return ``doc_id, group, text_hash``, the ``MEASURES`` and ``base_failed`` for every row."""
    texts = select_texts(documents, encode_group_key(group_column).alias("group"))
    metric_fields = ", ".join(f"{name} long" for name in MEASURES)
    schema = f"doc_id long, group string, text_hash long, {metric_fields}"
    metrics = map_slices(
        texts.withColumn("text_hash", xxhash64("text")), _measure_batches, schema
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _measure_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        words = Words(batch["text"])
        is_char_start = words.data & 0xC0 != 0x80
        is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        n_lines, n_distinct_lines = _count_lines(batch["text"])
        yield {
            **{name: batch[name] for name in ("doc_id", "group", "text_hash")},
            "n_words": words.counts,
            "word_chars": row_counts(words.solid & is_char_start, words.bounds),
            "n_symbols": row_counts(is_symbol, words.bounds),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": row_counts(_repeated_word_mask(words), words.offsets),
            "n_lines": n_lines,
        }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct line counts of each text, ignoring lines without words."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    data, offsets = to_bytes_and_offsets(lines)
    has_word = row_counts(~is_word_byte(data), offsets) < np.diff(offsets)
    text_indices = numbers(line_lists.value_parent_indices())[has_word]
    line_ids = pair_ids(
        text_indices, numbers(lines.dictionary_encode().indices)[has_word]
    )
    first_indices = np.unique(line_ids, return_index=True)[1]
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[first_indices])
    )


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    word_ids = words.ids()
    text_indices = owners(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = pair_ids(ngram_ids, word_ids[starts + offset])
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
