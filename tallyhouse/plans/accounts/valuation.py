"""Current account values.

    total_value  = cash_value + position_value
    profit_value = total_value - net_inflow

The components are unioned and summed in a single aggregation. This is equivalent to a full outer
join on the user, with missing components treated as 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, row_number, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    to_double_columns,
    exact_sum,
    negative_part,
    positive_part,
    effective_amount,
    exact_sum_as_double,
    market_value,
)
from tallyhouse.model import POSITIONS
from tallyhouse.operators.combine import union_by_name, union_with_tag
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.plans.accounts.pricing import with_last_or_first_price
from tallyhouse.plans.basics import (
    counted_ledger_records,
    get_current_cash,
    get_current_prices,
    open_holdings,
    get_active_entries,
    filter_valid_quotes,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize

LEADERBOARD_PLACES = 100


def get_booked_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest value of each ledger entry for every user it has belonged to.

    An amendment replaces the entry, a deleted entry still counts, and an entry reassigned to
    another user counts for both.
    """
    return get_latest_rows(counted_ledger_records(ledger), ("uid", "id"))


def sum_inflows(ledger: DataFrame) -> DataFrame:
    """Sum each user's deposits and withdrawals, classified by sign rather than entry type."""
    return (
        get_booked_entries(ledger)
        .groupBy("uid")
        .agg(
            count("*").alias("entries"),
            exact_sum_as_double(positive_part("inout_value")).alias("paid_in"),
            exact_sum_as_double(negative_part("inout_value")).alias("paid_out"),
            exact_sum_as_double("inout_value").alias("net_inflow"),
        )
    )


def value_as_booked(
    cash: DataFrame, positions: DataFrame, quotes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute assets and profit with each holding priced as of its latest change.

    Users that appear only in the ledger have a profit but null asset columns.
    """
    prices = filter_valid_quotes(quotes)
    last_changes = get_latest_rows(positions, POSITIONS.key).select(
        "uid", "stock_id", "ts", effective_amount("quantity").alias("quantity")
    )
    priced = with_last_or_first_price(last_changes, prices, (positions, prices)).where(
        all_not_null("price")
    )
    components = union_by_name(
        get_current_cash(cash),
        priced.select("uid", market_value().alias("position_value")),
        get_booked_entries(ledger).select("uid", "inout_value"),
    )
    has_assets = count("cash_value") + count("position_value") > 0
    accounts = components.groupBy("uid").agg(
        *_account_sums(), has_assets.alias("has_assets")
    )
    asset_columns = ("cash_value", "position_value", "total_value")
    return accounts.withColumns(
        {name: when(col("has_assets"), col(name)) for name in asset_columns}
    ).drop("has_assets")


def value_at_market(
    cash: DataFrame, positions: DataFrame, quotes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute assets at current prices, and profit using only active ledger entries."""
    priced = open_holdings(positions).join(
        get_current_prices(quotes), "stock_id", "left"
    )
    components = union_by_name(
        get_current_cash(cash),
        priced.select(
            "uid",
            market_value().alias("position_value"),
            isnull("price").alias("unpriced"),
        ),
        get_active_entries(ledger).select("uid", "inout_value"),
    )
    unpriced_count = count_if("unpriced").alias("unpriced_holdings")
    return components.groupBy("uid").agg(*_account_sums(), unpriced_count)


def _account_sums() -> list[Column]:
    cash = exact_sum("cash_value")
    positions = exact_sum("position_value")
    inflow = exact_sum("inout_value")
    return to_double_columns(
        cash_value=cash,
        position_value=positions,
        total_value=cash + positions,
        net_inflow=inflow,
        profit_value=cash + positions - inflow,
    )


def rank_profits(accounts: DataFrame, limit: int = LEADERBOARD_PLACES) -> DataFrame:
    """Rank the top and bottom accounts by profit to six decimals, breaking ties by lowest uid."""
    accounts = materialize(accounts.select("uid", "profit_value", "net_inflow"))
    profit = F.round("profit_value", 6)

    def rank_by(order) -> DataFrame:
        leaders = accounts.orderBy(order, "uid").limit(limit)
        return leaders.withColumn(
            "place", row_number().over(Window.orderBy(order, "uid"))
        )

    leaderboards = union_with_tag(
        "board", top=rank_by(profit.desc()), bottom=rank_by(profit.asc())
    )
    return leaderboards.select("board", "place", "uid", "profit_value", "net_inflow")


def net_inflow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each user's deposits and withdrawals using the same rules as the profit job."""
    return sum_inflows(Inputs(spark, input_dir).ledger)


def account_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's assets and profit, pricing holdings as of their latest change."""
    return value_as_booked(*Inputs(spark, input_dir).account_logs).drop("net_inflow")


def marked_account_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's assets at current prices, and profit net of active ledger entries."""
    return value_at_market(*Inputs(spark, input_dir).account_logs)


def profit_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the top 100 and bottom 100 users by profit."""
    return rank_profits(value_as_booked(*Inputs(spark, input_dir).account_logs))
