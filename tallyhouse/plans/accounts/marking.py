"""Mark-to-market account valuation, in which account values change with every quote.

Cash, holdings and prices each use their key's latest record by event time at or before the
valuation timestamp. A stock with no quote yet is valued at 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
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
from tallyhouse.functions.money import (
    Exact,
    to_double_columns,
    to_exact,
    zero_if_null,
    effective_amount,
    exact_sum_as_double,
    market_value,
)
from tallyhouse.model import CASH, POSITIONS, QUOTES
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.combine import max_timestamp_millis, union_by_name
from tallyhouse.operators.joins import lookup_join, tiled_join
from tallyhouse.operators.latest import BY_TIME, get_latest_rows
from tallyhouse.operators.series import (
    explode_range,
    forward_fill_periods,
    last_valid_period,
)
from tallyhouse.operators.timeline import Timeline, previous_non_null, running_sum
from tallyhouse.plans.accounts.lookups import filter_by_kind
from tallyhouse.plans.accounts.pricing import with_last_price
from tallyhouse.plans.basics import BALANCE_KEY, union_balance_logs, filter_valid_quotes
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

DENSE_TIMESTAMP_THRESHOLD = 500


def mark_to_market_by_minute(
    cash: DataFrame, positions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Value each user's assets at every minute, from their first record to the end of the logs.

    Prices are shuffled as one array per stock and hour. Holdings are exploded into minutes only
    after the final shuffle, by user and hour, and are aggregated in the same task. The summation
    order is deterministic, so an unchanged account keeps exactly the same value.
    """
    end_ms = max_timestamp_millis(cash, positions, quotes)
    intervals = _holding_intervals(union_balance_logs(cash, positions), end_ms)
    hourly = explode_range(
        intervals, "hour", floor_to(col("first"), HOUR), col("last"), HOUR
    ).withColumns(
        {
            "first": greatest("first", "hour"),
            "last": least("last", col("hour") + HOUR - 1),
        }
    )

    def minutes_between(start: str, stop: str) -> Column:
        return floor((col(stop) - col(start)) / MINUTE).cast("int")

    is_cash = col("stock_id").isNull()
    minute_offsets = sequence(
        minutes_between("hour", "first"), minutes_between("hour", "last")
    )
    price = get("prices", col("minute") - minutes_between("hour", "priced_from"))
    return (
        hourly.join(_hourly_prices(quotes, end_ms), ["stock_id", "hour"], "left")
        .repartition(shuffle_partitions(cash.sparkSession), "uid", "hour")
        .sortWithinPartitions("uid", "hour", "stock_id")
        .withColumn("minute", explode(minute_offsets))
        .groupBy("uid", "hour", "minute")
        .agg(
            zero_if_null(F.sum(when(is_cash, col("quantity")))).alias("cash_value"),
            zero_if_null(F.sum(col("quantity") * price)).alias("position_value"),
        )
        .select(
            "uid",
            from_epoch_millis(col("hour") + col("minute") * MINUTE).alias("ts"),
            *_asset_value_columns()
        )
    )


def _holding_intervals(balances: DataFrame, end_ms: Column) -> DataFrame:
    """Return the ``first`` and ``last`` minute for which each cash or stock balance is valid."""
    balances = balances.withColumn("first", ceil_to(to_epoch_millis(), MINUTE))
    is_cash = col("stock_id").isNull()
    holdings = (
        get_latest_rows(balances.drop("is_delete"), [*BALANCE_KEY, "first"], BY_TIME)
        .withColumn("last", last_valid_period(BALANCE_KEY, "first", MINUTE, end_ms))
        .where(is_cash | (col("quantity") != 0))
        .drop("ts", "seq")
    )
    # Cash intervals keep a user in the series; pad any time before the first with an empty one.
    before_cash = balances.groupBy("uid").agg(
        F.min("first").alias("first"),
        F.min(when(is_cash, col("first") - MINUTE)).alias("last"),
    )
    intervals = union_by_name(
        holdings, before_cash.withColumn("last", least("last", end_ms))
    )
    return intervals.where(col("first") <= col("last"))


def downsample_quotes_to_minutes(quotes: DataFrame) -> DataFrame:
    """Keep the latest valid quote per stock and ``minute``, rounding timestamps up."""
    minute_quotes = filter_valid_quotes(quotes).withColumn(
        "minute", ceil_to(to_epoch_millis(), MINUTE)
    )
    return get_latest_rows(minute_quotes, [*QUOTES.key, "minute"], BY_TIME).withColumn(
        "is_delete", lit(False)
    )


def _hourly_prices(quotes: DataFrame, end_ms: Column) -> DataFrame:
    """Collect an array of minute ``prices`` per stock and hour, starting at ``priced_from``."""
    return (
        forward_fill_periods(
            downsample_quotes_to_minutes(quotes), QUOTES.key, "minute", MINUTE, end_ms
        )
        .groupBy("stock_id", floor_to(col("minute"), HOUR).alias("hour"))
        .agg(
            F.min("minute").alias("priced_from"),
            sort_array(collect_list(struct("minute", "price")))["price"].alias(
                "prices"
            ),
        )
    )


def mark_to_market_at(
    timestamps: DataFrame,
    cash: DataFrame,
    positions: DataFrame,
    quotes: DataFrame,
    many_moments: int = DENSE_TIMESTAMP_THRESHOLD,
) -> DataFrame:
    """Value assets at each distinct ``uid`` and ``ts`` in ``timestamps``.

    Timestamps before a user's first record are omitted. A holding is normally valued at each of
    its user's timestamps. If their count exceeds both ``many_moments`` and the stock's quote count,
    it is valued only when its price or quantity changes. This bounds the cost of a frequently
    queried account to one pass over the quotes.
    """
    timestamps = timestamps.select("uid", "ts").dropna().distinct()
    prices = filter_valid_quotes(quotes)
    timestamp_counts = timestamps.groupBy("uid").agg(count("*").alias("moments"))
    quote_counts = prices.groupBy("stock_id").agg(count("*").alias("quotes"))
    holdings = positions.groupBy(*POSITIONS.key).agg(F.min("ts").alias("opened_at"))
    holdings = lookup_join(
        lookup_join(holdings, timestamp_counts, CASH.key),
        quote_counts,
        QUOTES.key,
        "left",
    )
    is_dense = col("moments") > greatest("quotes", lit(many_moments))
    holdings, metrics = materialize_with_metrics(holdings, followed=count_if(is_dense))

    def value_holdings(points: DataFrame) -> DataFrame:
        points = points.where(col("opened_at") <= col("ts")).select(
            *POSITIONS.key, "ts"
        )
        points = materialize(points)
        quantities = join_as_of(
            points, positions, POSITIONS.key, {"quantity": effective_amount("quantity")}
        )
        priced = with_last_price(quantities, prices, like=(points, prices))
        return priced.select(*points.columns, to_exact(market_value()).alias("held"))

    components = [
        join_as_of(
            timestamps, cash, CASH.key, {"cash": effective_amount("cash_value")}
        ),
        value_holdings(tiled_join(timestamps, holdings.where(~is_dense), CASH.key)),
    ]
    if metrics["followed"]:
        dense_holdings = holdings.where(is_dense)
        changes = union_by_name(
            tiled_join(
                prices.select("stock_id", "ts").distinct(), dense_holdings, QUOTES.key
            ),
            lookup_join(positions, dense_holdings, POSITIONS.key),
        )
        components.append(
            _sum_holdings_as_of(
                timestamps,
                value_holdings(changes.dropDuplicates([*POSITIONS.key, "ts"])),
            )
        )
    return (
        union_by_name(*components)
        .dropna(how="all", subset=["cash", "held"])
        .groupBy("uid", "ts")
        .agg(
            exact_sum_as_double("cash").alias("cash_value"),
            *to_double_columns(position_value=Exact.of("held").sum())
        )
        .select("uid", "ts", *_asset_value_columns())
    )


def _sum_holdings_as_of(timestamps: DataFrame, values: DataFrame) -> DataFrame:
    """Sum the latest ``held`` value of each of a user's stocks as of each timestamp."""
    values = materialize(values)
    timeline = Timeline.fit(values, CASH.key, ("ts", "stock_id"))
    running_totals = timeline.apart(values, _running_position_totals)
    value_columns = {"held": col("held")}
    like = (timestamps, values)
    return join_as_of(
        timestamps,
        running_totals,
        CASH.key,
        value_columns,
        order=timeline.order,
        like=like,
    )


def _running_position_totals(timeline: Timeline, values: DataFrame) -> DataFrame:
    previous_value = previous_non_null(col("held"))
    changes = timeline.scan(
        values, within=["stock_id"], seeds_from=values, before=previous_value
    )
    return timeline.scan(
        changes, held=running_sum(Exact.of("held") - Exact.of("before"))
    )


def _asset_value_columns() -> list[Column]:
    cash = col("cash_value")
    positions = col("position_value")
    return [cash, positions, (cash + positions).alias("total_value")]


def marked_asset_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revalue every account at market prices each minute."""
    return mark_to_market_by_minute(*Inputs(spark, input_dir).asset_logs)


def assets_at_request_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the account's market value at the time of each asset request."""
    inputs = Inputs(spark, input_dir)
    requests = filter_by_kind(inputs.requests, "asset")
    return requests.join(
        mark_to_market_at(requests, *inputs.asset_logs), ["uid", "ts"], "left"
    ).select("request_id", "uid", "cash_value", "position_value", "total_value")
