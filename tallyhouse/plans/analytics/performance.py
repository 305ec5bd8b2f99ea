"""Investment performance per user: drawdown, returns and gain attribution."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    product,
    rint,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.arrays import evaluate_polynomial
from tallyhouse.functions.clock import (
    HOUR,
    MINUTE,
    ceil_to,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
)
from tallyhouse.functions.money import (
    zero_if_null,
    effective_amount,
    exact_sum_as_double,
)
from tallyhouse.model import LEDGER, POSITIONS, QUOTES
from tallyhouse.operators.changelog import deduplicate_records, filter_upserts
from tallyhouse.operators.combine import max_timestamp_millis, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import BY_TIME, get_latest_rows
from tallyhouse.operators.series import explode_range
from tallyhouse.operators.timeline import Timeline, previous_non_null
from tallyhouse.plans.accounts.marking import (
    mark_to_market_at,
    mark_to_market_by_minute,
    downsample_quotes_to_minutes,
)
from tallyhouse.plans.accounts.pricing import with_last_or_first_price
from tallyhouse.plans.accounts.valuation import value_at_market
from tallyhouse.plans.basics import filter_valid_quotes
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize

MILLIONTHS = 1e6
MIN_OPENING_VALUE = 0.005

LEAST_GROWTH, GREATEST_GROWTH = 0.01, 100.0
BISECTION_ITERATIONS = 64
# Enough terms for the Taylor series in solve_growth to reach double precision within these bounds.
SERIES_TERMS = 26


def find_drawdowns(valuations: DataFrame) -> DataFrame:
    """Compute each user's maximum drawdown from a per-minute ``total_value`` series.

    The series is split into periods, each starting at a minute whose value equals the running peak.
    Values are rounded to whole millionths so that ties compare exactly.
    """
    running_window = (
        Window.partitionBy("uid")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value = col("value")
    peak = col("peak")
    max_drawdown = col("fall")
    periods = (
        valuations.select(
            "uid", "ts", rint(col("total_value") * MILLIONTHS).alias("value")
        )
        .withColumn("peak", F.max(value).over(running_window))
        .withColumns(
            {
                "since": F.max(when(value == peak, col("ts"))).over(running_window),
                "fall": F.max(peak - value).over(running_window),
            }
        )
        .where((value == peak) | (peak - value == max_drawdown))
        .groupBy("uid", "since", "peak")
        .agg(F.min(struct((value - peak).alias("depth"), "ts")).alias("trough"))
    )
    periods = periods.withColumns(
        {
            "peak_ts": F.min("since").over(Window.partitionBy("uid", "peak")),
            "recovered_ts": lead("since").over(
                Window.partitionBy("uid").orderBy("since")
            ),
        }
    )
    details = struct(
        (peak / MILLIONTHS).alias("peak_value"),
        "peak_ts",
        col("trough.ts").alias("trough_ts"),
        "recovered_ts",
    )
    depth = F.min("trough.depth")
    return (
        periods.groupBy("uid")
        .agg(
            (F.abs(depth) / MILLIONTHS).alias("max_drawdown"),
            when(depth < 0, min_by(details, "trough")).alias("worst"),
        )
        .select("uid", "max_drawdown", "worst.*")
    )


def get_dated_cash_flows(ledger: DataFrame) -> DataFrame:
    """Return active ledger entries with a non-null amount, dated by their earliest ``ts``."""
    latest_values = (
        max_by(name, "seq").alias(name) for name in ("uid", "inout_value", "is_delete")
    )
    entries = ledger.groupBy(*LEDGER.key).agg(*latest_values, F.min("ts").alias("ts"))
    return filter_upserts(entries).select("uid", "ts", "inout_value").dropna()


def chain_hourly_returns(
    cash: DataFrame, positions: DataFrame, quotes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compound each user's hourly growth factors, net of external cash flows.

    Accounts are valued only on hour boundaries and at their first and last minute.
    """
    time_ranges = materialize(
        union_by_name(cash, positions)
        .groupBy("uid")
        .agg(ceil_to(to_epoch_millis(F.min("ts")), MINUTE).alias("first"))
        .withColumn(
            "last", floor_to(max_timestamp_millis(cash, positions, quotes), MINUTE)
        )
        .where(col("first") <= col("last"))
    )
    start_ms, end_ms = col("first"), col("last")

    def to_valuation_time(hour: Column) -> Column:
        return from_epoch_millis(least(greatest(hour, start_ms), end_ms)).alias("ts")

    hours = explode_range(
        time_ranges, "hour", floor_to(start_ms, HOUR), ceil_to(end_ms, HOUR), HOUR
    )
    valuation_times = hours.select("uid", to_valuation_time(col("hour")))
    valuations = mark_to_market_at(
        valuation_times,
        cash,
        positions,
        materialize(downsample_quotes_to_minutes(quotes)),
    )
    cash_flows = (
        lookup_join(get_dated_cash_flows(ledger), time_ranges, ["uid"])
        .where((to_epoch_millis() > start_ms) & (to_epoch_millis() <= end_ms))
        .groupBy("uid", to_valuation_time(ceil_to(to_epoch_millis(), HOUR)))
        .agg(exact_sum_as_double("inout_value").alias("flow"))
    )
    opening_value = lag("total_value").over(Window.partitionBy("uid").orderBy("ts"))
    growth_factor = (col("total_value") - zero_if_null("flow")) / opening_value
    return (
        valuations.join(cash_flows, ["uid", "ts"], "left")
        .withColumn("factor", when(opening_value >= MIN_OPENING_VALUE, growth_factor))
        .groupBy("uid")
        .agg(
            count("factor").alias("periods"),
            (count("*") - 1 - count("factor")).alias("skipped"),
            product("factor").alias("growth"),
        )
    )


def solve_growth(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Solve ``sum(cash_flow * g ** weight) = total_value`` for each user's growth factor ``g``.

    A weight is the fraction of the user's investment period for which a cash flow was invested. A
    Taylor expansion in ``ln g`` around weight 1/2 reduces any number of cash flows to a fixed
    number of sums, so the bisection does not need to rescan them.
    """
    cash_flows = (
        get_dated_cash_flows(ledger)
        .groupBy("uid", "ts")
        .agg(
            count("*").alias("flows"),
            exact_sum_as_double("inout_value").alias("amount"),
        )
        .withColumn("age", max_timestamp_millis(ledger) - to_epoch_millis())
    )
    cash_flows = materialize(cash_flows)
    max_ages = cash_flows.groupBy("uid").agg(F.max("age").alias("oldest"))
    amount = col("amount")
    weight = try_divide("age", "oldest")
    coefficients = [
        F.sum(amount * F.pow(weight - 0.5, power)) / float(math.factorial(power))
        for power in reversed(range(SERIES_TERMS))
    ]
    users = (
        lookup_join(cash_flows, max_ages, ["uid"])
        .groupBy("uid")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum(amount * F.pow(LEAST_GROWTH, weight)).alias("at_least"),
            F.sum(amount * F.pow(GREATEST_GROWTH, weight)).alias("at_most"),
            array(*coefficients).alias("coefficients"),
        )
        .join(accounts.select("uid", "total_value"), "uid")
    )
    target = col("total_value")

    def midpoint(bounds: Column) -> Column:
        return (bounds[0] + bounds[1]) / 2

    def bisect(bounds: Column, _: Column) -> Column:
        growth = midpoint(bounds)
        series = evaluate_polynomial("coefficients", log(growth))
        lower_half = array(bounds[0], growth)
        upper_half = array(growth, bounds[1])
        return when(sqrt(growth) * series >= target, lower_half).otherwise(upper_half)

    initial_bounds = lit([LEAST_GROWTH, GREATEST_GROWTH])
    root = aggregate(
        sequence(lit(1), lit(BISECTION_ITERATIONS)), initial_bounds, bisect, midpoint
    )
    is_bracketed = (col("at_least") < target) & (target < col("at_most"))
    return users.select(
        "uid", "flows", "total_value", when(is_bracketed, root).alias("growth")
    )


def attribute_price_gains(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each holding's gain from price moves, split into long and short periods.

    Price moves between two position changes sum to a single price difference, so holdings only
    need to be priced at each change rather than at every quote.
    """
    prices = filter_valid_quotes(quotes)
    last_prices = get_latest_rows(prices, QUOTES.key, BY_TIME).selectExpr(
        "stock_id", "price AS last_price"
    )
    changes = deduplicate_records(
        with_last_or_first_price(positions, prices), POSITIONS.key
    )
    priced = lookup_join(changes, last_prices, QUOTES.key)
    quantity = effective_amount("quantity")
    gain = quantity * (coalesce("next_price", "last_price") - col("price"))
    return (
        Timeline.fit(positions, POSITIONS.key, BY_TIME)
        .scan(priced, backward=True, next_price=previous_non_null(col("price")))
        .groupBy(*POSITIONS.key)
        .agg(
            exact_sum_as_double(when(quantity > 0, gain)).alias("long_gain"),
            exact_sum_as_double(when(quantity < 0, gain)).alias("short_gain"),
            exact_sum_as_double(gain).alias("price_gain"),
        )
    )


def asset_drawdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each user's maximum drawdown in market value and its recovery timestamp."""
    return find_drawdowns(
        mark_to_market_by_minute(*Inputs(spark, input_dir).asset_logs)
    )


def time_weighted_return(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's time-weighted return from hourly returns, net of external cash flows."""
    return chain_hourly_returns(*Inputs(spark, input_dir).account_logs)


def money_weighted_return(spark: SparkSession, input_dir: str) -> DataFrame:
    """Solve for the growth factor that equates each user's dated cash flows with market value."""
    inputs = Inputs(spark, input_dir)
    return solve_growth(value_at_market(*inputs.account_logs), inputs.ledger)


def holding_price_gain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each user's gains and losses from price moves to the stocks that caused them."""
    inputs = Inputs(spark, input_dir)
    return attribute_price_gains(inputs.positions, inputs.quotes)
