"""Detect related accounts by portfolio similarity or reassigned ledger entries."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, tiled_join
from tallyhouse.operators.similar_sets import find_similar_sets
from tallyhouse.plans.basics import counted_ledger_records, open_holdings
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize

MIN_PORTFOLIO_STOCKS = 4
MIN_SIMILARITY = Fraction(3, 5)


def find_similar_user_pairs(
    positions: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find all user pairs whose stock sets have a Jaccard similarity of at least ``threshold``.

    Each portfolio is one array, bounded in size by the number of listed stocks. Identical
    portfolios are deduplicated before the search and expanded back to users at the end.
    """
    holdings = materialize(open_holdings(positions).select("uid", "stock_id"))
    stocks_by_frequency = sort_array(collect_list(struct("count", "stock_id")))[
        "stock_id"
    ]
    portfolios = materialize(
        holdings.join(holdings.groupBy("stock_id").count(), "stock_id")
        .groupBy("uid")
        .agg(stocks_by_frequency.alias("items"))
        .where(size("items") >= MIN_PORTFOLIO_STOCKS)
    )
    distinct_portfolios = materialize(
        portfolios.groupBy("items").agg(
            F.min("uid").alias("id"), count("*").alias("owners")
        )
    )
    self_pairs = distinct_portfolios.where(col("owners") > 1).selectExpr(
        "id AS id_a", "id AS id_b", "size(items) AS shared", "1D AS similarity"
    )
    owners = portfolios.join(distinct_portfolios, "items").select("id", "uid")
    pairs = union_by_name(find_similar_sets(distinct_portfolios, threshold), self_pairs)
    for side in "ab":
        pairs = tiled_join(
            materialize(pairs), owners.toDF(f"id_{side}", side), [f"id_{side}"]
        )
    return pairs.where((col("id_a") != col("id_b")) | (col("a") < col("b"))).select(
        least("a", "b").alias("uid_a"),
        greatest("a", "b").alias("uid_b"),
        col("shared").cast("bigint").alias("shared_stocks"),
        "similarity",
    )


def group_linked_users(ledger: DataFrame) -> DataFrame:
    """Find the connected components of users linked by shared ledger entries.

    Each user of an entry is linked to that entry's minimum ``uid``. This gives the same components
    as linking every pair, with only one edge per user and entry.
    """
    owners = counted_ledger_records(ledger).select("id", "uid")
    shared_entries = owners.groupBy("id").agg(
        F.min("uid").alias("least"), F.max("uid").alias("greatest")
    )
    shared_entries = shared_entries.where(col("least") < col("greatest")).drop(
        "greatest"
    )
    edges = materialize(lookup_join(owners, shared_entries, ["id"]).distinct())
    groups = connected_components(edges.select("uid", "least")).toDF("uid", "group_id")
    return (
        groups.join(
            groups.groupBy("group_id").agg(count("*").alias("group_size")), "group_id"
        )
        .join(edges.groupBy("uid").agg(count("*").alias("shared_entries")), "uid")
        .select("uid", "group_id", "group_size", "shared_entries")
    )


def similar_portfolios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find users who hold nearly the same stocks, a sign of copy trading or common control."""
    return find_similar_user_pairs(Inputs(spark, input_dir).positions)


def linked_account_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts that are linked by reassigned ledger entries and must be corrected together."""
    return group_linked_users(Inputs(spark, input_dir).ledger)
