"""User-facing asset, profit and trend rows, rate-limited by time windows.

    quotes ---- throttle --+
                           +- price --+                      +- throttle - ticks -> asset trend
    positions - debounce --+          +- sum, debounce -> assets
    cash ------ debounce -------------+                      +- throttle -+
                                                                          +- sum, debounce -> profit
    ledger ---- throttle -------------------------------------------------+
    profit ---- throttle - ticks -> profit trend

The backfill applies these steps to the full logs, and the streaming jobs produce the same rows
incrementally. Each window's output is timestamped with the window end.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.clock import to_epoch_millis, to_utc_date
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import Exact, to_double_columns, market_value
from tallyhouse.model import ASSETS, LEDGER, PROFITS, QUOTES, Cadence, fields_ddl
from tallyhouse.operators.changelog import drop_noop_deletes
from tallyhouse.operators.combine import max_timestamp_millis, union_by_name
from tallyhouse.operators.latest import BY_TIME
from tallyhouse.operators.trends import estimate_task_count, compute_trend_points
from tallyhouse.operators.windows import debounce, debounced_sums, throttle
from tallyhouse.plans.accounts.pricing import price_changes
from tallyhouse.plans.basics import (
    BALANCE_KEY,
    union_balance_logs,
    counted_ledger_records,
    filter_valid_quotes,
)
from tallyhouse.sources.store import Store, Table

ASSET_TABLE = Table(
    "user_asset", f"{fields_ddl(ASSETS.fields)}, ts timestamp", ASSETS.key
)
PROFIT_TABLE = Table(
    "user_profit", f"{fields_ddl(PROFITS.fields)}, ts timestamp", PROFITS.key
)


@dataclass(frozen=True)
class Trend:
    """A stored time series, keyed by user and epoch milliseconds and partitioned by UTC day."""

    name: str
    column: str

    @property
    def table(self) -> Table:
        schema = f"uid bigint, ts bigint, {self.column} double, day date"
        return Table(self.name, schema, key=("uid", "ts"), partition_by=("day",))

    def rows(self, points: DataFrame) -> DataFrame:
        """Convert trend points to the table's schema."""
        renamed = points.withColumnRenamed("value", self.column)
        return renamed.withColumn("day", to_utc_date(col("ts")))

    def read(self, store: Store) -> DataFrame:
        return store.read(self.table).drop("day")


ASSET_TREND = Trend("user_asset_snapshot", "asset")
PROFIT_TREND = Trend("user_profit_snapshot", "profit")


def debounce_balances(balances: DataFrame, cadence: Cadence) -> DataFrame:
    """Return each balance's state after each burst of changes, with the source record's ``seq``."""
    changes = balances.select(*BALANCE_KEY, "quantity", "seq", "ts")
    return debounce(changes, BALANCE_KEY, cadence.balance_gap)


def resequence_by_timestamp(windows: DataFrame) -> DataFrame:
    """Set ``seq`` from the timestamp, making windowed output a changelog ordered by time."""
    return windows.withColumn("seq", to_epoch_millis())


def value_balances(
    balances: DataFrame, prices: DataFrame, like: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Add ``amount``, the value of each cash or stock balance at the time it changed.

    The amount is null for a holding whose stock has no quote yet.
    """
    is_cash = col("stock_id").isNull()
    priced = price_changes(balances.where(~is_cash), prices, like)
    return union_by_name(
        balances.where(is_cash).withColumn("amount", col("quantity")),
        priced.select(*balances.columns, market_value().alias("amount")),
    )


def sum_assets(valued_balances: DataFrame, cadence: Cadence) -> DataFrame:
    """Sum each user's valued balances into one asset row per burst of changes."""
    is_cash = col("stock_id").isNull()
    sum_filters = {"cash": is_cash, "positions": ~is_cash}
    cash = Exact.of("cash")
    positions = Exact.of("positions")
    priced = valued_balances.where(all_not_null("amount"))
    return debounced_sums(
        priced, ["uid"], ["stock_id"], sum_filters, cadence.asset_gap, BY_TIME
    ).select(
        "uid",
        "ts",
        *to_double_columns(
            cash_value=cash, position_value=positions, total_value=cash + positions
        ),
    )


def build_profit_inputs(
    assets: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the asset and ledger inputs to profit as changelogs with an ``amount`` column."""
    return (
        as_series(assets, "total_value").withColumnRenamed("value", "amount"),
        counted_ledger_records(ledger).withColumnRenamed("inout_value", "amount"),
    )


def throttle_profit_inputs(
    assets: DataFrame, entries: DataFrame, cadence: Cadence
) -> DataFrame:
    """Throttle assets by user and ledger records by entry, and union them (null ``id`` for assets)."""
    return union_by_name(
        throttle(assets, ASSETS.key, cadence.asset_window),
        throttle(entries, LEDGER.key, cadence.ledger_window),
    )


def sum_profits(throttled: DataFrame, cadence: Cadence) -> DataFrame:
    """Compute one profit row per burst of a user's throttled asset and ledger records."""
    is_ledger_entry = col("id").isNotNull()
    sum_filters = {"assets": ~is_ledger_entry, "inflow": is_ledger_entry}
    return debounced_sums(
        throttled, ["uid"], ["id"], sum_filters, cadence.profit_gap
    ).select(
        "uid",
        "ts",
        *to_double_columns(profit_value=Exact.of("assets") - Exact.of("inflow")),
    )


def as_series(published: DataFrame, column: str) -> DataFrame:
    """Convert one column of asset or profit rows to a changelog with a ``value`` column."""
    return resequence_by_timestamp(published).select(
        "uid", "ts", "seq", col(column).alias("value")
    )


def compute_asset_rows(
    cash: DataFrame, positions: DataFrame, quotes: DataFrame, cadence: Cadence
) -> DataFrame:
    """Compute all asset rows from the full cash, position and quote logs."""
    balances = drop_noop_deletes(union_balance_logs(cash, positions), BALANCE_KEY)
    debounced = resequence_by_timestamp(debounce_balances(balances, cadence))
    prices = throttle(filter_valid_quotes(quotes), QUOTES.key, cadence.quote_window)
    return sum_assets(
        value_balances(debounced, prices, like=(positions, quotes)), cadence
    )


def compute_profit_rows(
    assets: DataFrame, ledger: DataFrame, cadence: Cadence
) -> DataFrame:
    """Compute all profit rows from the asset rows and the full ledger log."""
    return sum_profits(
        throttle_profit_inputs(*build_profit_inputs(assets, ledger), cadence), cadence
    )


def build_trend(series: DataFrame, window_ms: int, tick_ms: int) -> DataFrame:
    """Compute a series' trend points, with ticks up to the latest change across all users."""
    changes = throttle(series, ["uid"], window_ms)
    num_tasks = estimate_task_count(
        series, tick_ms, to_epoch_millis(), to_epoch_millis()
    )
    return compute_trend_points(
        changes,
        tick_ms,
        max_timestamp_millis(changes),
        is_thinned=True,
        tasks=num_tasks,
    )
