"""Skew-resistant equi-joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.functions.clock import sequence_or_null
from tallyhouse.operators.combine import union_by_name
from tallyhouse.session import shuffle_partitions

TILE_ROWS = 1_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a possibly skewed join key to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    the skewed partitions. By default it does neither if the next step could reuse the join's output
    partitioning. Adding the key's hash to the join key prevents that reuse, so both stay available.
    """
    sides = [side.withColumn("_hash", F.hash(*key)) for side in (df, lookup)]
    return sides[0].join(sides[1], [*key, "_hash"], how).drop("_hash")


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join with both sides salted into tiles of at most about ``tile_rows`` rows per side.

    AQE only splits partitions whose *input* is large, so it misses many-to-many keys whose modest
    inputs produce a huge output. Each such key is split into a grid of tiles: each left row is
    replicated across one grid row, and each right row across one grid column. Both inputs are read
    twice.
    """
    sides = ("_left", "_right")
    tagged_keys = (
        df.select(*key, lit(1).alias(side)) for df, side in zip((left, right), sides)
    )
    grid_sizes = (
        union_by_name(*tagged_keys)
        .groupBy(*key)
        .agg(*(ceil(count(side) / tile_rows).alias(side) for side in sides))
        .where(greatest(*sides) > 1)
    )
    salted_key = [*key, *sides]
    n_partitions = shuffle_partitions(left.sparkSession)

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(df, grid_sizes, key, "left")
            .fillna(1, list(sides))
            .withColumn(this_side, pmod(xxhash64(*df.columns), col(this_side)))
            .withColumn(
                other_side, explode(sequence_or_null(lit(0), col(other_side) - 1, 1))
            )
            .repartition(n_partitions, *salted_key)
        )

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left"), salted_key)
        .drop(*sides)
    )
