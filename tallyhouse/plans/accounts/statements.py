"""Account histories resampled by minute and hour, including periods with no activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.clock import (
    HOUR,
    MINUTE,
    ceil_to,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
)
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.money import Exact, to_double_columns
from tallyhouse.operators.series import forward_fill_periods
from tallyhouse.plans.accounts.history import History, total_assets
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize_with_metrics

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# A percentile's rank error is at most the number of accounts divided by this value.
PERCENTILE_ACCURACY = 10_000


def _forward_fill_closes(
    history: History, period: Column, step_ms: int, *columns: Column
) -> DataFrame:
    """Forward-fill ``columns`` of each user's closes up to the latest change across all users."""
    closes, metrics = materialize_with_metrics(
        history.closes(period).select("uid", "period", "last_ms", *columns),
        end=F.max("last_ms"),
    )
    return forward_fill_periods(
        closes, ["uid"], "period", step_ms, lit(metrics["end"]).cast("bigint")
    )


def resample_by_minute(history: History) -> DataFrame:
    """Return each user's assets at every minute boundary, with the age of that value."""
    minute_closes = _forward_fill_closes(
        history,
        ceil_to(to_epoch_millis(), MINUTE),
        MINUTE,
        *to_double_columns(asset=total_assets()),
    )
    age_ms = col("period") - col("last_ms")
    return minute_closes.select(
        "uid", col("period").alias("ts"), "asset", age_ms.alias("age_ms")
    )


def build_hourly_statements(history: History) -> DataFrame:
    """Split each user's hourly change in assets into net cash flow and profit."""
    asset_delta = Exact.of("cash_move") + Exact.of("positions_move")
    amounts = to_double_columns(
        opening_total=total_assets() - asset_delta,
        closing_total=total_assets(),
        net_flow=Exact.of("inflow_move"),
        hour_profit=asset_delta - Exact.of("inflow_move"),
    )
    hourly_closes = _forward_fill_closes(
        history, floor_to(to_epoch_millis(), HOUR), HOUR, *amounts, col("changes")
    )

    def default_if_inactive(name: str, default: Column | int = 0) -> Column:
        return when(col("is_quiet"), default).otherwise(col(name)).alias(name)

    return hourly_closes.select(
        "uid",
        from_epoch_millis("period").alias("hour_start"),
        default_if_inactive("opening_total", col("closing_total")),
        "closing_total",
        default_if_inactive("net_flow"),
        default_if_inactive("hour_profit"),
        default_if_inactive("changes"),
    )


def sum_firm_assets_by_minute(history: History) -> DataFrame:
    """Sum assets and margin debt across all accounts at the end of every minute.

    An account contributes only to minutes in which it changes, so the cost does not scale with
    users times minutes. The final running sums process one row per minute.
    """
    closing_cash = Exact.of("cash")
    opening_cash = Exact.of("cash") - Exact.of("cash_move")
    is_overdrawn = closing_cash.double() < 0
    was_overdrawn = opening_cash.double() < 0
    counts = {
        "accounts": count_if("is_first"),
        "overdrawn_accounts": count_if(is_overdrawn) - count_if(was_overdrawn),
    }
    deltas = {
        "cash": Exact.of("cash_move"),
        "positions": Exact.of("positions_move"),
        "margin_debt": opening_cash.where(was_overdrawn)
        - closing_cash.where(is_overdrawn),
    }
    running_window = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    minute_totals = (
        history.closes(floor_to(to_epoch_millis(), MINUTE))
        .groupBy("period")
        .agg(
            *alias_columns(counts),
            *(delta.sum().alias(name) for name, delta in deltas.items()),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in counts})
        .withColumns(
            {name: Exact.of(name).sum(running_window).stored() for name in deltas}
        )
    )
    last_minute = F.max("period").over(Window.partitionBy())
    return forward_fill_periods(
        minute_totals, [], "period", MINUTE, last_minute
    ).select(
        from_epoch_millis("period").alias("minute_start"),
        "accounts",
        *to_double_columns(
            cash_value=closing_cash, position_value=Exact.of("positions")
        ),
        *to_double_columns(total_value=total_assets()),
        "overdrawn_accounts",
        *to_double_columns(margin_debt=Exact.of("margin_debt")),
    )


def estimate_percentiles(history: History) -> DataFrame:
    """Estimate percentiles of total assets at the end of every hour, using mergeable sketches."""
    hourly_closes = _forward_fill_closes(
        history,
        floor_to(to_epoch_millis(), HOUR),
        HOUR,
        *to_double_columns(total_value=total_assets()),
    )
    quantiles = [pct / 100 for pct in PERCENTILES]
    return (
        hourly_closes.groupBy(from_epoch_millis("period").alias("hour_start"))
        .agg(
            count("*").alias("accounts"),
            lit(list(PERCENTILES)).alias("pct"),
            percentile_approx("total_value", quantiles, PERCENTILE_ACCURACY).alias(
                "total_value"
            ),
        )
        .select("hour_start", "accounts", inline(arrays_zip("pct", "total_value")))
        .select("hour_start", "pct", "accounts", "total_value")
    )


def aligned_asset_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-free, minute-aligned asset series for each user, with no look-ahead."""
    return resample_by_minute(History.of(*Inputs(spark, input_dir).asset_logs))


def hourly_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Produce hourly statements that split each change in assets into net cash flow and profit."""
    return build_hourly_statements(History.of(*Inputs(spark, input_dir).account_logs))


def firm_assets_by_minute(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report firm-wide customer assets and margin debt by minute."""
    return sum_firm_assets_by_minute(History.of(*Inputs(spark, input_dir).asset_logs))


def approx_asset_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distribution of total assets across accounts at the end of every hour."""
    return estimate_percentiles(History.of(*Inputs(spark, input_dir).asset_logs))
