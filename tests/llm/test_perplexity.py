"""Tests that scores match a reference Kneser-Ney model and separate held-out documents by quality."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from tallyhouse.llm.corpus import read_documents, read_labels, select_texts
from tallyhouse.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts, train
from tallyhouse.llm.ngram_join import sum_ngram_weights
from tallyhouse.llm.perplexity import classify_by_perplexity
from tallyhouse.sources.files import unique_name
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    assign_doc_ids,
    generate_text,
    read_sample_rows,
    words_of,
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for ngram_size in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[ngram_size] = (
                0,
                *discounts(*(counts_of_counts[count] for count in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        words = words_of((text or "").encode().lower().decode())
        words = [" begin"] * (self.order - 1) + words + [" end"]
        return list(zip(*(words[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers.get(ngram[:-1])
        if not next_word_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())


def test_discounts_match_worked_example():
    assert discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts(5, 0, 0, 0) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [2, 4])
@pytest.mark.independent
def test_ngram_weight_sums_match_reference_log_probabilities(spark, order):
    training_texts = [generate_text(seed % 25, 20 + seed) for seed in range(40)] + [
        "One two",
        "ba ba ba ba ba de",
    ]
    reference_model = ReferenceNgramModel(training_texts, order)
    vocabulary = [*reference_model.followers[()], "unknown"]
    context = ("ba",) * (order - 1)
    assert sum(
        reference_model.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *training_texts[::4],
            *(generate_text(seed, 60) for seed in range(20, 35)),
        ]
    )
    model = train(select_texts(documents(spark, assign_doc_ids(training_texts))), order)
    weight_sums = dict(
        sum_ngram_weights(
            select_texts(documents(spark, rows)), model, 1000, 400
        ).collect()
    )
    for doc_id, text in rows:
        log_probs = [
            log(reference_model.probability(ngram))
            for ngram in reference_model.ngrams(text)
        ]
        assert weight_sums.get(doc_id, 0) + model.floor * len(
            log_probs
        ) == pytest.approx(sum(log_probs), rel=1e-5)


@pytest.mark.independent
def test_classifies_held_out_documents(spark, large_dir):
    input_dir = str(large_dir)
    training_labels_df = read_labels(spark, input_dir).where("doc_id % 3 > 0")
    predictions_pdf = classify_by_perplexity(
        read_documents(spark, input_dir), training_labels_df
    ).toPandas()
    predictions_pdf = predictions_pdf.set_index("doc_id")
    held_out_labels = [
        row
        for row in read_sample_rows(large_dir, "labels", ["doc_id", "quality"])
        if row[0] % 3 == 0
    ]
    kept_by_quality = [
        predictions_pdf.kept[
            [doc_id for doc_id, label in held_out_labels if label == quality]
        ]
        for quality in (0, 1)
    ]
    assert kept_by_quality[0].mean() < 0.35 and kept_by_quality[1].mean() > 0.98
    assert predictions_pdf.cutoff.nunique() > 2
    assert (
        predictions_pdf.groupby("lang")
        .band.value_counts(normalize=True)
        .between(0.32, 0.35)
        .all()
    )


@pytest.mark.parametrize("n_trusted", [0, 30])
@pytest.mark.independent
def test_classifies_edge_case_rows(spark, n_trusted):
    rows = assign_doc_ids(
        [
            *(generate_text(seed, 300) for seed in range(30)),
            *EDGE_CASE_TEXTS,
            generate_text("long", 200_000),
        ]
    )
    label_rows = [(doc_id, 1, None) for doc_id, _ in rows[:n_trusted]] + [
        (None, 1, 0),
        (5, None, None),
    ]
    duplicate_rows = [
        (1, generate_text("twin", 50)),
        (2, generate_text("twin", 50)),
        (2, generate_text("twin", 50)),
    ]
    documents_df = documents(
        spark, [*rows, *duplicate_rows, (3, "xq zzk " * 50), (None, "no id")]
    )
    predictions = {
        row.doc_id: row
        for row in classify_by_perplexity(
            documents_df, labels(spark, label_rows * 2)
        ).collect()
    }
    assert predictions.keys() == {*dict(rows), 1, 2, 3}
    assert predictions[2].perplexity == pytest.approx(predictions[1].perplexity)
    assert predictions[rows[-1][0]].kept and predictions[3].kept == (n_trusted == 0)
    assert sum(row.in_training for row in predictions.values()) == n_trusted // 2
    blank_text_predictions = [
        predictions[doc_id] for doc_id, text in rows if not words_of(text)
    ]
    assert {(row.perplexity, row.band, row.kept) for row in blank_text_predictions} == {
        (None, None, False)
    }


@pytest.mark.independent
def test_training_split_scales_with_trusted_document_count(spark):
    rows = assign_doc_ids([f"note {n % 97} of {n}" for n in range(12_001)])
    labels_df = labels(spark, [(doc_id, 1, 0) for doc_id, _ in rows])
    predictions_df = classify_by_perplexity(documents(spark, rows), labels_df)
    assert dict(predictions_df.groupBy("in_training").count().collect()) == {
        True: 6001,
        False: 6000,
    }


def test_training_storage_per_ngram_is_bounded(narrow_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.sources.scratch.scratch_folder",
        lambda spark, purpose: str(tmp_path / unique_name(purpose)),
    )
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(1000)) for _ in range(300)
    ]
    train(select_texts(documents(narrow_spark, assign_doc_ids(texts))))
    n_ngrams = sum(map(len, ReferenceNgramModel(texts, 3).followers.values()))
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 14 * n_ngrams
    )
