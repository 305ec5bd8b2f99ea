"""As-of pricing: a position is valued when it changes and is not repriced by later quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, max_by, when

from tallyhouse.functions.clock import to_epoch_millis
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    effective_amount,
    exact_sum_as_double,
    market_value,
)
from tallyhouse.model import POSITIONS, QUOTES
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.changelog import deduplicate_records
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.plans.basics import filter_valid_quotes
from tallyhouse.sources.inputs import Inputs


def with_last_price(
    df: DataFrame, prices: DataFrame, like: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Add the ``price`` of the latest quote at or before each row, or null if there is none.

    :param like: the source logs of both inputs, for when the inputs are expensive to compute.
    """
    return join_as_of(df, prices, QUOTES.key, {"price": col("price")}, like=like)


def with_last_or_first_price(
    df: DataFrame, prices: DataFrame, like: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Add each row's as-of ``price`` and ``quote_ts``, falling back to the stock's first quote."""
    quote_columns = {"price": col("price"), "quote_ts": col("ts")}
    return join_as_of(df, prices, QUOTES.key, quote_columns, or_first=True, like=like)


def price_changes(
    changes: DataFrame,
    prices: DataFrame,
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Add the ``price`` of the latest quote at or before each distinct position change.

    Changes before a stock's first quote are deferred, and only the one with the highest ``seq`` per
    user and stock is kept. It takes that quote's price and timestamp and is flagged ``waited``.
    Its price is null if the stock has no quote yet.
    """
    is_deferred = coalesce(col("ts") < col("quote_ts"), lit(True))
    priced = (
        with_last_or_first_price(changes, prices, like)
        .withColumns({"waited": is_deferred, "_record": when(~is_deferred, col("seq"))})
        .withColumn("ts", greatest("ts", "quote_ts"))
        .drop("quote_ts")
    )
    return get_latest_rows(priced, [*POSITIONS.key, "_record"]).drop("_record")


def price_position_log(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return position log records with their price and value. Deletes are valued at 0."""
    changes = positions.select(
        "uid",
        "stock_id",
        "seq",
        "ts",
        "is_delete",
        effective_amount("quantity").alias("quantity"),
    )
    return (
        price_changes(changes, filter_valid_quotes(quotes))
        .where(all_not_null("price"))
        .select(
            "uid", "stock_id", "seq", "ts", "is_delete", "waited", "quantity", "price"
        )
        .withColumn("position_value", market_value())
    )


def summarize_unpriced_positions(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Summarize, per stock, the position records that precede any valid quote."""
    prices = filter_valid_quotes(quotes)
    first_quotes = prices.groupBy("stock_id").agg(F.min("ts").alias("first_quote_ts"))
    unpriced = lookup_join(positions, first_quotes, QUOTES.key, "left").where(
        col("first_quote_ts").isNull() | (col("ts") < col("first_quote_ts"))
    )
    return (
        deduplicate_records(unpriced, POSITIONS.key)
        .groupBy("stock_id", "first_quote_ts", "uid")
        .agg(
            count("*").alias("records"),
            max_by(effective_amount("quantity"), "seq").alias("quantity"),
            F.min("ts").alias("since"),
        )
        .groupBy("stock_id", "first_quote_ts")
        .agg(
            F.sum("records").alias("waiting_records"),
            count("*").alias("waiting_users"),
            exact_sum_as_double("quantity").alias("waiting_quantity"),
            (to_epoch_millis("first_quote_ts") - to_epoch_millis(F.min("since"))).alias(
                "longest_wait_ms"
            ),
        )
    )


def price_position_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Price position changes at the latest quote, deferring those before a stock's first quote."""
    inputs = Inputs(spark, input_dir)
    return price_position_log(inputs.positions, inputs.quotes)


def unpriced_holdings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report stocks excluded from users' assets because they had no quote, and for how long."""
    inputs = Inputs(spark, input_dir)
    return summarize_unpriced_positions(inputs.positions, inputs.quotes)
