"""Exact Jaccard set similarity self-join that avoids comparing all pairs.

Each set's items are sorted by ascending frequency. If two sets share ``a`` items, the first ``k``
of those lie within their first ``size - a + k`` positions (prefix filtering; Xiao et al. 2008, Wang
et al. 2012). Only sets that share a *signature*, ``k`` items from that prefix, need to be compared.
Frequent items sort last and rarely generate candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import tiled_join
from tallyhouse.sources.scratch import materialize

# Longer signatures give fewer false positives, but large sets generate too many combinations. Sets
# up to the first limit use three items, sets up to the second use two, and larger sets use one.
SIZE_LIMITS = (24, 120)


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair ``id_a``, ``id_b`` once, with ``shared`` count and ``similarity``.

    :param sets: rows of ``id`` and ``items``, an array of distinct items. All arrays must use the
        same item ordering, ideally rarest first. The DataFrame is read several times.
    """
    sized_sets = sets.withColumn("size", F.size("items"))
    size = col("size")
    # The minimum overlap of a matching pair, as a fraction of the sum of its set sizes.
    overlap_ratio = threshold / (1 + threshold)

    def get_signature_length(smaller_size: Column) -> Column:
        target_length = (
            sum((smaller_size <= limit).cast("int") for limit in SIZE_LIMITS) + 1
        )
        return least(target_length, _ceil_fraction(smaller_size, 2 * overlap_ratio))

    def build_signatures(side: str, lengths: Column, min_overlap: Column) -> DataFrame:
        max_skips = size - greatest(min_overlap, "length")
        signatures = _signatures(
            sized_sets.withColumn("length", explode(lengths)), max_skips
        )
        side_cols = (
            col(name).alias(f"{name}_{side}") for name in ("id", "size", "rest")
        )
        return materialize(signatures.select("signature", "length", *side_cols))

    candidate_sizes = sequence(_ceil_fraction(size, threshold), size)
    smaller = build_signatures(
        "a", array(get_signature_length(size)), _ceil_fraction(size, 2 * overlap_ratio)
    )
    larger = build_signatures(
        "b",
        array_distinct(transform(candidate_sizes, get_signature_length)),
        _ceil_fraction(size, threshold),
    )

    combined_size = col("size_a") + col("size_b")
    max_overlap = col("length") + least("rest_a", "rest_b")
    candidates = (
        tiled_join(smaller, larger, ["signature", "length"])
        .where(array("size_a", "id_a") < array("size_b", "id_b"))
        .where(max_overlap >= _ceil_fraction(combined_size, overlap_ratio))
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )
    for side in "ab":
        items = sets.select(
            col("id").alias(f"id_{side}"), col("items").alias(f"items_{side}")
        )
        candidates = candidates.join(items, f"id_{side}")
    overlap = col("shared")
    return (
        candidates.withColumn("shared", F.size(array_intersect("items_a", "items_b")))
        .where(overlap >= _ceil_fraction(combined_size, overlap_ratio))
        .select(
            "id_a",
            "id_b",
            "shared",
            (overlap / (combined_size - overlap)).alias("similarity"),
        )
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return ceil(count * fraction.numerator / fraction.denominator).cast("int")


def _signatures(sets: DataFrame, max_skips: Column) -> DataFrame:
    """Hash every combination of ``length`` items that skips at most ``max_skips`` other items.

    ``rest`` is the number of items after the last selected one.
    """
    sets = sets.withColumns({"place": lit(0), "signature": lit(0).cast("bigint")})
    for item_number in range(1, len(SIZE_LIMITS) + 2):
        positions = when(
            col("length") >= item_number,
            sequence(col("place") + 1, max_skips + item_number),
        )
        sets = sets.withColumn("place", explode(positions.otherwise(array("place"))))
        item = element_at("items", col("place"))
        sets = sets.withColumn("signature", xxhash64("signature", item))
    return sets.withColumn("rest", col("size") - col("place"))
