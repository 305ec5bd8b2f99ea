"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). Every document first gets
the number of full copies guaranteed by its source's target. The remainder is sampled without
replacement: documents are ranked by the odds of a random number divided by the odds of their
inclusion probability, and selected in that order. Like the targets, the sample size is measured in
words, so a source misses its target by at most half a document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    encode_group_key,
    drop_null_doc_ids,
    stored,
    word_counts,
)
from tallyhouse.operators.joins import lookup_join

WEIGHT_CYCLE = (1, 2, 3)
MAX_COPIES = 3
# A mild preference for full texts over fragments.
PREFERENCE_EXPR = "log2(1 + size)"


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = WEIGHT_CYCLE,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    preference: str = PREFERENCE_EXPR,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, inclusion`` for every document.

    Sizes are in words. A budget of ``budget_share`` of all words is allocated to sources by weight.
    Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed. The result depends on the seed, but not on row order or partitioning.

    Null is treated as its own source. A null or empty text has size 0 and is never sampled, and
    long texts are never split. Rows are deduplicated by ``doc_id``, keeping the largest, and rank
    ties are broken by ``doc_id``. Rows with a null ``doc_id`` are dropped, extra columns are
    ignored, and empty input produces empty output.

    :param weights: a mapping from source to weight, defaulting to 0; or a sequence of weights
        assigned round-robin to the sources in code point order, null last.
    :param preference: a positive SQL expression over ``size``. Within a source, the ``inclusion``
        probability of an extra copy beyond the full copies is proportional to it.
    """
    doc_sizes = stored(
        word_counts(drop_null_doc_ids(documents), "source")
        .groupBy("doc_id")
        .agg(F.max(struct(col("n_words").alias("size"), "group")).alias("row"))
        .select("doc_id", "row.*")
        .withColumn("preference", expr(preference).cast("decimal(18, 6)"))
    )
    sources = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so that the probabilities do not depend on row order.
        F.sum(col("size") * col("preference")).cast("double").alias("preferred_size"),
        ceil(sqrt(count("*"))).alias("bands"),
    )
    sources = _with_targets(
        stored(_with_weights(sources, weights)), budget_share, max_copies
    )
    ranked = _with_pareto_rank(lookup_join(doc_sizes, sources, ["group"]), seed)

    copies = when(
        col("size") > 0, col("whole") + col("is_drawn").cast("long")
    ).otherwise(0)
    return _sample_by_rank(ranked).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "inclusion",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row, with all its columns, by its ``copies`` in a plan from :func:`plan_mix`."""
    rows = documents.select("doc_id", struct("*").alias("row"))
    sampled = rows.join(plan.where("copies > 0").select("doc_id", "copies"), "doc_id")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weights_df = weights_df.select(
            encode_group_key("source").alias("group"), "weight"
        )
        return sources.join(weights_df, "group", "left").fillna(0, ["weight"])
    # Number sources within sorted partitions, so the global window sees one count per partition.
    indexed = stored(
        sources.orderBy("group").withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    n_preceding = F.sum(count("*")).over(Window.orderBy("part")) - count("*")
    partition_offsets = indexed.groupBy("part").agg(
        (n_preceding - F.min("place")).alias("shift")
    )
    weight_index = (col("place") + col("shift")) % len(weights)
    weight = lit([float(weight) for weight in weights])[weight_index.cast("int")]
    return indexed.join(partition_offsets, "part").select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until the budget is used."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = next_level


def _with_pareto_rank(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``whole`` (full copies), ``left`` (words to sample), ``inclusion`` and Pareto ``rank``.

    The odds ratio ``q`` is stored as ``q / (1 + q)``, which preserves the order and is finite.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / (1 << 52)
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    probability = try_divide(col("left") * col("preference"), "preferred_size")
    odds_num = uniform * (1 - col("inclusion"))
    odds_denom = (1 - uniform) * col("inclusion")
    return (
        doc_sizes.withColumn("whole", full_copies)
        .withColumn("left", col("target") - col("whole") * col("source_size"))
        .withColumn("inclusion", least(coalesce(probability, lit(0.0)), lit(1.0)))
        .withColumn("rank", odds_num / (odds_num + odds_denom))
    )


def _sample_by_rank(ranked: DataFrame) -> DataFrame:
    """Add ``is_drawn``, flagging the top-ranked documents whose total size is closest to ``left``.

    A source of n documents is bucketed by rank into about sqrt(n) bands. Band totals decide every
    band except the one containing the sample cutoff, so only that band is sorted.
    """
    band = when(col("rank") > 0, floor(col("rank") * col("bands"))).otherwise(-1)
    banded = ranked.withColumn("band", band)
    band_window = Window.partitionBy("group").orderBy("band")
    band_totals = banded.groupBy("group", "band").agg(
        F.sum("size").alias("band_size"),
        F.sum(F.sum("size")).over(band_window).alias("band_end"),
    )
    joined = lookup_join(banded, stored(band_totals), ["group", "band"])

    band_start = col("band_end") - col("band_size")
    is_included = (col("band_end") <= col("left")) | (col("band") < 0)
    is_boundary = ~is_included & (band_start < col("left"))
    rank_window = Window.partitionBy("group", "band").orderBy("rank", "doc_id")
    midpoint = band_start + F.sum("size").over(rank_window) - col("size") / 2
    resolved = joined.where(~is_boundary).withColumn("is_drawn", is_included)
    return resolved.union(
        joined.where(is_boundary).withColumn("is_drawn", midpoint < col("left"))
    )
