"""Classify document quality by perplexity, using per-language quantile cutoffs.

The language model (see :mod:`tallyhouse.llm.kneser_ney`) is trained on half of the trusted
documents. Perplexity is biased low on the training set, so the cutoffs are computed from the entire
held-out half. Each language has its own cutoff because typical perplexity varies by language.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, floor, lit, when, xxhash64

from tallyhouse.llm.corpus import (
    decode_group_key,
    drop_null_doc_ids,
    stored,
    select_texts,
    sum_column,
    word_counts,
)
from tallyhouse.llm.kneser_ney import ORDER, LanguageModel, train
from tallyhouse.llm.ngram_join import sum_ngram_weights
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import with_global_row_number

KEEP_QUANTILE = 0.995
# Languages with fewer held-out documents fall back to the global cutoff across all languages.
MIN_HELD_OUT = 100
# Quantiles come from a log-perplexity histogram, so they are deterministic and accurate to 0.1%.
STEPS_PER_UNIT = 1_000


def classify_by_perplexity(
    documents: DataFrame,
    labels: DataFrame,
    order: int = ORDER,
    keep_quantile: float = KEEP_QUANTILE,
) -> DataFrame:
    """Compute each document's perplexity and flag whether to keep it.

    The output columns are ``doc_id, lang, n_words, perplexity, cutoff, band, in_training, kept``.
    A document is kept if its perplexity is below ``cutoff``, the ``keep_quantile`` quantile of the
    held-out trusted documents in its language, ties included. ``band`` is its tercile (``head``,
    ``middle`` or ``tail``) among all documents in that language.

    Null texts and texts without words have a null perplexity and are not kept. Long texts are not
    truncated. A null language is treated as its own group. If the holdout set is empty, there is
    no cutoff and all texts with words are kept. Rows with the same ``doc_id`` are scored as one
    document, with their word counts summed. Rows with a null ``doc_id`` are dropped, extra columns
    are ignored, and empty input produces empty output.

    :param labels: a document is trusted if its ``quality`` is 1 and ``toxic`` is not 1. Every
        trusted document with words goes into either the training set or the holdout set.
    """
    documents = drop_null_doc_ids(documents)
    doc_sizes = stored(
        word_counts(documents, "lang")
        .groupBy("doc_id")
        .agg(
            F.min("group").alias("group"),
            F.sum("n_words").alias("n_words"),
            count("*").alias("n_texts"),
        )
    )
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    trusted = doc_sizes.where("n_words > 0").join(
        labels.where(is_trusted), "doc_id", "left_semi"
    )
    trusted = stored(_split_train_holdout(trusted.select("doc_id")))

    training_texts = select_texts(documents).join(
        trusted.where("in_training"), "doc_id", "left_semi"
    )
    scored = _score_texts(
        select_texts(documents), doc_sizes, train(training_texts, order)
    )
    return _apply_cutoffs(stored(scored.join(trusted, "doc_id", "left")), keep_quantile)


def _split_train_holdout(trusted: DataFrame) -> DataFrame:
    """Add an ``in_training`` flag that is true for the first half of the ids in hash order."""
    ranked = with_global_row_number(
        trusted.withColumn("hash", xxhash64("doc_id")), "rank", ["hash", "doc_id"]
    )
    return ranked.select(
        "doc_id", (2 * col("rank") <= ranked.count() + 1).alias("in_training")
    )


def _score_texts(
    texts: DataFrame, doc_sizes: DataFrame, model: LanguageModel
) -> DataFrame:
    """Add each document's log perplexity (``surprise``) and its histogram bin (``step``)."""
    weights = sum_ngram_weights(texts, model, sum_column(doc_sizes, "n_words"))
    weight_per_token = coalesce("weight", lit(0.0)) / (col("n_words") + col("n_texts"))
    return (
        doc_sizes.join(weights, "doc_id", "left")
        .withColumn(
            "surprise", when(col("n_words") > 0, -weight_per_token - model.floor)
        )
        .withColumn("step", floor(col("surprise") * STEPS_PER_UNIT))
    )


def _apply_cutoffs(scored: DataFrame, keep_quantile: float) -> DataFrame:
    holdout = scored.where(~col("in_training"))
    probabilities = {"last_step": keep_quantile}
    language_cutoffs = _quantiles(holdout, probabilities).where(
        col("documents") >= MIN_HELD_OUT
    )
    global_cutoff = _quantiles(
        holdout.withColumn("group", lit("")), probabilities
    ).first()
    terciles = _quantiles(scored, {"head": 1 / 3, "middle": 2 / 3, "tail": 1})
    thresholds = stored(
        terciles.join(language_cutoffs, "group", "left").drop("documents")
    )

    score_bin = col("step")
    cutoff_bin = coalesce(
        "last_step", lit(global_cutoff and global_cutoff["last_step"])
    )
    bands = (when(score_bin <= col(name), name) for name in ("head", "middle", "tail"))
    return lookup_join(scored, thresholds, ["group"], "left").select(
        "doc_id",
        decode_group_key("group").alias("lang"),
        "n_words",
        exp("surprise").alias("perplexity"),
        exp((cutoff_bin + 1) / STEPS_PER_UNIT).alias("cutoff"),
        coalesce(*bands).alias("band"),
        coalesce("in_training", lit(False)).alias("in_training"),
        coalesce(score_bin <= cutoff_bin, score_bin.isNotNull()).alias("kept"),
    )


def _quantiles(scored: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Return the number of scored ``documents`` and the requested quantiles for each ``group``.

    Each quantile is the first bin whose cumulative frequency reaches the given probability.
    """
    group_window = Window.partitionBy("group")
    cdf = F.sum("count").over(group_window.orderBy("step")) / F.sum("count").over(
        group_window
    )
    histogram = scored.dropna(subset="step").groupBy("group", "step").count()
    quantile_exprs = (
        F.min(when(col("reached") >= probability, col("step"))).alias(name)
        for name, probability in probabilities.items()
    )
    grouped = histogram.withColumn("reached", cdf).groupBy("group")
    return grouped.agg(F.sum("count").alias("documents"), *quantile_exprs)
