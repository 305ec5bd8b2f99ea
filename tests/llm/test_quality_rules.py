"""Quality metrics match a Python reference, and calibrated cutoffs respect the risk bound."""

from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm.corpus import read_documents, read_labels
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.queries import quality_rule_verdicts
from tallyhouse.llm.risk_control import (
    POOLED_STRATUM,
    Risk,
    Rule,
    binomial_tail,
    calibrate,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    collect_sorted_rows,
    assign_doc_ids,
    generate_text,
    read_sample_rows,
    words_of,
)

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *metrics, base_failed


@pytest.mark.independent
def test_metrics_match_reference_on_sample_documents(spark, medium_dir):
    result_df = quality_rule_verdicts(spark, str(medium_dir))
    assert collect_sorted_rows(result_df, *COLUMNS) == sorted(
        reference_quality_metrics(*row) for row in read_sample_rows(medium_dir)
    )
    assert result_df.where("base_failed and kept").isEmpty()


@pytest.mark.independent
def test_only_base_rules_apply_to_edge_cases_without_usable_labels(spark):
    half_repeated_texts = [
        f"{generate_text(1, 25)} {generate_text(2, count)} {generate_text(1, 25)}"
        for count in (49, 50)
    ]
    noisy_texts = ["a\n\n \n\na\na\r\na \n \na", "#*$%&|<> " * 60, "x x x x"]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *half_repeated_texts,
            *noisy_texts,
            *(generate_text(3, n) for n in (49, 50, 200_000)),
        ]
    )
    labels_df = labels(
        spark, [(None, 1, 0), (rows[-1][0], None, None), (rows[-2][0], 0, 0)]
    )
    result_df = apply_quality_rules(
        documents(spark, [*rows, rows[-2], (None, "a")]), labels_df
    ).fillna(-1)
    assert collect_sorted_rows(result_df, *COLUMNS) == sorted(
        reference_quality_metrics(*row) for row in [*rows, rows[-2], (-1, "a")]
    )
    assert result_df.where("base_failed = kept").isEmpty()


@pytest.mark.independent
def test_rules_generalize_to_held_out_documents(spark, large_dir):
    labels_df = read_labels(spark, str(large_dir))
    result_df = apply_quality_rules(
        read_documents(spark, str(large_dir)), labels_df.where("doc_id % 3 > 0")
    )
    holdout = (
        result_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("not base_failed")
        .toPandas()
    )
    keep_rates = holdout.groupby(["quality", "stratum"], dropna=False).kept.mean()
    assert (
        len(keep_rates[1]) == 4
        and keep_rates[1].min() > 0.95
        and keep_rates[0].max() < 0.05
    )


@pytest.mark.parametrize("errors, trials", [(0, 1), (0, 90), (3, 200), (130, 3000)])
def test_binomial_tail_matches_exact_sum(errors, trials):
    rate = Fraction(1, 20)
    terms = (
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(errors + 1)
    )
    assert binomial_tail(errors, trials, 0.05) == pytest.approx(
        float(sum(terms)), rel=1e-9
    )


@pytest.mark.independent
def test_risk_bound_holds_per_stratum_when_bad_rows_favor_stricter_cutoffs(spark):
    rng = np.random.default_rng(0)
    group_sizes = [2000] * 40 + [30] * 40
    holdout = pd.DataFrame(
        {"group": np.repeat([f"g{n}" for n in range(80)], group_sizes)}
    )
    holdout["is_good"] = rng.random(len(holdout)) < 0.4
    # Scores of good rows are uniform on [0, 1], so the true risk can be read from the cutoff.
    # Scores of bad rows are concentrated near 0 and 1.
    shape = np.where(holdout["is_good"], 1, 0.4)
    holdout["x"], holdout["y"] = rng.beta(shape, shape, (2, len(holdout)))
    rules = [
        Rule("high", "x", lax=1, strict=0.7),
        Rule("low", "y", lax=0.001, strict=0.3),
    ]
    calibrated = calibrate(
        spark.createDataFrame(holdout), rules, Risk(rate=0.2, doubt=0.05)
    ).collect()
    assert Counter(row.stratum == POOLED_STRATUM for row in calibrated) == {
        True: 40,
        False: 40,
    }
    for row in calibrated:
        assert (
            0.02 < 1 - row.cutoffs["high"] <= 0.1 and 0.02 < row.cutoffs["low"] <= 0.1
        )
