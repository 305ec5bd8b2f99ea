"""Trade analytics: point-in-time enrichment, cost basis and realized profit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, least, lit, signum, when

from tallyhouse.functions.columns import any_null, first_matching_rule, all_not_null
from tallyhouse.functions.money import (
    Exact,
    to_exact,
    negative_part,
    zero_if_null,
    positive_part,
    effective_amount,
    exact_sum_as_double,
    market_value,
)
from tallyhouse.model import CASH, POSITIONS
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.recurrence import solve_recurrence
from tallyhouse.operators.timeline import Timeline, running_sum
from tallyhouse.plans.accounts.pricing import with_last_price
from tallyhouse.plans.basics import (
    TRADE_ARGUMENTS,
    deduplicate_complete_trades,
    filter_valid_quotes,
)
from tallyhouse.sources.inputs import Inputs

TRADE_ORDER = ("ts", "trade_id")


def with_trade_context(
    trades: DataFrame, cash: DataFrame, positions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Enrich each trade with its price and the pre-trade cash and position balances."""
    enriched = with_last_price(trades, filter_valid_quotes(quotes))
    balance_sources = {
        "cash_before": (cash, CASH),
        "quantity_before": (positions, POSITIONS),
    }
    for name, (changelog, entity) in balance_sources.items():
        balance = {name: effective_amount(entity.amount)}
        enriched = join_as_of(
            enriched,
            changelog,
            entity.key,
            balance,
            strict=True,
            like=(trades, changelog),
        )
    status = first_matching_rule(
        invalid=any_null(*TRADE_ARGUMENTS), unpriced=isnull("price"), priced=lit(True)
    )
    context = {
        "price": col("price"),
        "trade_value": market_value(),
        "cash_before": zero_if_null("cash_before"),
        "quantity_before": zero_if_null("quantity_before"),
    }
    return enriched.distinct().select(
        "trade_id",
        *TRADE_ARGUMENTS,
        status.alias("status"),
        *(
            when(status == "priced", value).alias(name)
            for name, value in context.items()
        ),
    )


def match_fifo_lots(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute FIFO realized profit and open lots for each long or short holding.

    FIFO matches the n-th share bought with the n-th share sold, whichever came first, so no lot
    queue is needed. A trade is closed to the extent that the running total on its side (buy or
    sell) does not exceed the opposite side's grand total.
    """
    timeline = Timeline.fit(trades, POSITIONS.key, TRADE_ORDER)
    trades_with_totals = timeline.apart(
        _priced_trades(trades, quotes), _with_buy_sell_totals
    )
    trade_size = F.abs("quantity")

    def get_matchable_quantity(
        side_col: str, opposite_col: str, opposite_remaining_col: str
    ) -> Column:
        prior_total = Exact.of(side_col) - to_exact(trade_size)
        return (
            Exact.of(opposite_col) + Exact.of(opposite_remaining_col) - prior_total
        ).double()

    buy_matchable = get_matchable_quantity("bought", "sold", "to_sell")
    sell_matchable = get_matchable_quantity("sold", "bought", "to_buy")
    matchable = when(col("quantity") > 0, buy_matchable).otherwise(sell_matchable)
    closed_quantity = signum("quantity") * least(trade_size, positive_part(matchable))
    return (
        trades_with_totals.withColumn("closed", closed_quantity)
        .withColumn("open", (to_exact("quantity") - to_exact("closed")).double())
        .groupBy(*POSITIONS.key)
        .agg(
            count("*").alias("trades"),
            exact_sum_as_double(positive_part("closed")).alias("closed_quantity"),
            exact_sum_as_double(-col("closed") * col("price")).alias("realized_profit"),
            exact_sum_as_double("open").alias("open_quantity"),
            exact_sum_as_double(col("open") * col("price")).alias("open_cost"),
        )
    )


def track_average_cost(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each trade's resulting position, average cost and realized profit."""
    timeline = Timeline.fit(trades, POSITIONS.key, TRADE_ORDER)
    running_positions = timeline.scan(
        _priced_trades(trades, quotes), held=running_sum(to_exact("quantity"))
    )
    running_positions = running_positions.withColumns(
        {
            "position_before": F.round(
                (Exact.of("held") - to_exact("quantity")).double(), 6
            ),
            "position_after": F.round(Exact.of("held").double(), 6),
        }
    ).drop("held")

    old_position = col("position_before")
    new_position = col("position_after")
    quantity = col("quantity")
    # Weight of the previous average cost: 0 for a new position, 1 for a partial close.
    prior_weight = (
        when(signum(old_position) * signum(new_position) <= 0, 0.0)
        .when(
            signum(old_position) == signum(quantity),
            old_position / (old_position + quantity),
        )
        .otherwise(1.0)
    )
    closed_quantity = when(
        signum(old_position) == -signum(quantity),
        least(F.abs(old_position), F.abs(quantity)),
    )
    realized_profit = (
        closed_quantity * (col("price") - col("before")) * signum(old_position)
    )
    return solve_recurrence(
        running_positions, timeline, prior_weight, (1 - prior_weight) * col("price")
    ).select(
        "trade_id",
        "uid",
        "stock_id",
        "position_after",
        when(new_position != 0, col("after")).alias("average_cost"),
        zero_if_null(realized_profit).alias("realized_profit"),
    )


def _with_buy_sell_totals(timeline: Timeline, trades: DataFrame) -> DataFrame:
    """Add cumulative (``bought``, ``sold``) and remaining (``to_buy``, ``to_sell``) share totals.

    Both include the current trade.
    """
    bought = running_sum(to_exact(positive_part("quantity")))
    sold = running_sum(to_exact(negative_part("quantity")))
    running_totals = timeline.scan(trades, bought=bought, sold=sold)
    return timeline.scan(running_totals, backward=True, to_buy=bought, to_sell=sold)


def _priced_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    priced = with_last_price(
        trades.where(col("quantity") != 0), filter_valid_quotes(quotes)
    )
    return deduplicate_complete_trades(priced.where(all_not_null("price")))


def enrich_trades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each trade with the price, cash balance and position as of the time it was placed."""
    inputs = Inputs(spark, input_dir)
    return with_trade_context(inputs.trades, *inputs.asset_logs)


def fifo_realized_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute realized profit, matching sales to purchases first in, first out."""
    inputs = Inputs(spark, input_dir)
    return match_fifo_lots(inputs.trades, inputs.quotes)


def average_cost_basis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each holding's moving average cost, and the profit each trade realizes against it."""
    inputs = Inputs(spark, input_dir)
    return track_average_cost(inputs.trades, inputs.quotes)
