"""Common changelog transformations shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import effective_amount
from tallyhouse.model import CASH, LEDGER, POSITIONS, QUOTES
from tallyhouse.operators.changelog import get_current_rows, filter_upserts
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.latest import get_latest_rows

BALANCE_KEY = ("uid", "stock_id")
TRADE_ARGUMENTS = ("uid", "stock_id", "quantity")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Drop deletes and null prices, so each stock's last known price carries forward."""
    return (
        filter_upserts(quotes)
        .where(all_not_null("price"))
        .select("stock_id", "price", "seq", "ts")
    )


def get_current_prices(quotes: DataFrame) -> DataFrame:
    """Return each stock's latest valid ``price`` by ``seq``."""
    return get_latest_rows(filter_valid_quotes(quotes), QUOTES.key).select(
        "stock_id", "price"
    )


def get_current_cash(cash: DataFrame) -> DataFrame:
    """Return the latest ``cash_value`` per user in the changelog; deletes and nulls become 0."""
    return get_latest_rows(cash, CASH.key).select(
        "uid", effective_amount("cash_value").alias("cash_value")
    )


def open_holdings(positions: DataFrame) -> DataFrame:
    """Return the current position rows with a non-null, non-zero quantity."""
    return get_current_rows(positions, POSITIONS).where(col("quantity") != 0)


def as_balances(cash: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalize both changelogs to a ``quantity`` column; deletes and nulls become 0."""
    return (
        cash.withColumn("quantity", effective_amount("cash_value")).drop("cash_value"),
        positions.withColumn("quantity", effective_amount("quantity")),
    )


def union_balance_logs(cash: DataFrame, positions: DataFrame) -> DataFrame:
    """Union the cash and position changelogs. Cash rows have a null ``stock_id``."""
    balances = union_by_name(*as_balances(cash, positions))
    return balances.select(*BALANCE_KEY, "quantity", "seq", "ts", "is_delete")


def counted_ledger_records(ledger: DataFrame) -> DataFrame:
    """Return the ledger records used to calculate profit: upserts with a non-null ``uid``."""
    return (
        filter_upserts(ledger)
        .where(all_not_null("uid"))
        .select("id", "uid", "inout_value", "seq", "ts")
    )


def get_active_entries(ledger: DataFrame) -> DataFrame:
    """Return the current version of each non-deleted ledger entry that has an owner."""
    return get_current_rows(ledger, LEDGER).where(all_not_null("uid"))


def deduplicate_complete_trades(trades: DataFrame) -> DataFrame:
    """Drop trades with a null required field and deduplicate the rest."""
    return trades.where(all_not_null(*TRADE_ARGUMENTS)).distinct()
