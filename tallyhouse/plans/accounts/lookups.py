"""Serve batches of customer lookup requests from stored tables, and build OHLC chart candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    unix_date,
)

from tallyhouse.functions.clock import DAY, END_OF_TIME, HOUR, MINUTE, floor_to
from tallyhouse.functions.columns import any_null, first_matching_rule, all_not_null
from tallyhouse.model import ASSETS, PROFITS, fields_ddl
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import TILE_ROWS, tiled_join
from tallyhouse.operators.series import explode_range
from tallyhouse.plans.accounts.backfill import (
    build_asset_trend,
    build_profit_trend,
    rebuild_assets,
    rebuild_profits,
)
from tallyhouse.plans.accounts.publishing import ASSET_TREND, PROFIT_TREND
from tallyhouse.plans.accounts.valuation import value_as_booked
from tallyhouse.session import concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store, Table

CURRENT_ASSETS = Table("current_assets", fields_ddl(ASSETS.fields), ASSETS.key)
CURRENT_PROFITS = Table("current_profits", fields_ddl(PROFITS.fields), PROFITS.key)

SHORT_RANGE = 2 * DAY
MAX_PUSHED_USERS = 1_000

# Each interval divides the next, so longer candles can be rolled up from the shortest.
CANDLE_MINUTES = (15, 60, 1440)
CANDLES = Table(
    "asset_candles",
    "uid bigint, bucket_minutes int, bucket_ts bigint, open_asset double, high_asset double, "
    "low_asset double, close_asset double, points bigint",
    key=("uid", "bucket_minutes", "bucket_ts"),
    partition_by=("bucket_minutes",),
)


def write_current_values(store: Store, accounts: DataFrame) -> None:
    """Overwrite the current asset and profit tables with the given account values."""
    accounts = materialize(accounts)
    concurrently(
        store.spark,
        lambda: store.replace(
            CURRENT_ASSETS, accounts.where(all_not_null("total_value"))
        ),
        lambda: store.replace(CURRENT_PROFITS, accounts),
    )


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests that exactly match the given kind."""
    return requests.where(col("kind") == kind)


def look_up_accounts(
    requests: DataFrame, assets: DataFrame, profits: DataFrame
) -> DataFrame:
    """Look up values for asset and profit requests. Unknown users get nulls."""
    responses = union_by_name(
        filter_by_kind(requests, "asset").join(
            assets.select(*ASSETS.fields), "uid", "left"
        ),
        filter_by_kind(requests, "profit").join(
            profits.select(*PROFITS.fields), "uid", "left"
        ),
    )
    return responses.select(
        "request_id", "kind", "uid", *ASSETS.values, *PROFITS.values
    )


def look_up_points(requests: DataFrame, trend: DataFrame) -> DataFrame:
    """Return one row per request and point of its user from ``start_ts`` to ``end_ts`` inclusive.

    Short ranges read only the days they overlap and join on hourly buckets. Long and open-ended
    ranges are joined separately, so they widen the scan only for their own users.
    """
    # Bounds may be the extreme 64-bit integers, so clamp them first to avoid overflow.
    start_hour, end_hour = (
        floor_to(least(greatest(bound, lit(-END_OF_TIME)), lit(END_OF_TIME)), HOUR)
        for bound in ("start_ts", "end_ts")
    )
    ranges = requests.where(col("start_ts") <= col("end_ts")).where(all_not_null("uid"))
    ranges = ranges.select("request_id", "uid", "start_ts", "end_ts")
    is_short = end_hour - start_hour <= SHORT_RANGE
    request_hours = explode_range(
        ranges.where(is_short), "hour", start_hour, end_hour, HOUR
    )
    days = [
        day
        for (day,) in request_hours.select(floor(col("hour") / DAY))
        .distinct()
        .collect()
    ]
    pruned_trend = trend.where(unix_date("day").isin(days)).withColumn(
        "hour", floor_to(col("ts"), HOUR)
    )
    joined = union_by_name(
        _join_requests_to_points(request_hours, pruned_trend, ["uid", "hour"]),
        _join_requests_to_points(ranges.where(~is_short), trend, ["uid"]),
    )
    in_range = col("ts").between(col("start_ts"), col("end_ts"))
    return joined.where(in_range).select("request_id", *trend.drop("day").columns)


def _join_requests_to_points(
    ranges: DataFrame, points: DataFrame, key: list[str]
) -> DataFrame:
    """Join requests to points. Push down a filter if there are few users; tile a skewed join."""
    request_counts = ranges.groupBy("uid").agg(
        count_distinct("request_id").alias("requests")
    )
    top_users = request_counts.orderBy(desc("requests")).take(MAX_PUSHED_USERS + 1)
    if len(top_users) <= MAX_PUSHED_USERS:
        points = points.where(col("uid").isin([user.uid for user in top_users]))
    if top_users and top_users[0].requests > TILE_ROWS:
        return tiled_join(ranges, points, key)
    return ranges.join(points, key)


def look_up_series(requests: DataFrame, trend: DataFrame, value_col: str) -> DataFrame:
    """Return one row per request with time-ordered ``point_times`` and ``values``, possibly empty.

    Series length is bounded by the time range, regardless of the number of users or records.
    """
    series_by_request = (
        look_up_points(requests, trend)
        .groupBy("request_id")
        .agg(sort_array(collect_list(struct("ts", value_col))).alias("series"))
    )
    series = coalesce("series", array())
    return requests.join(series_by_request, "request_id", "left").select(
        "request_id",
        "uid",
        size(series).cast("bigint").alias("points"),
        series["ts"].alias("point_times"),
        series[value_col].alias("values"),
    )


def answer_requests(
    requests: DataFrame,
    assets: DataFrame,
    profits: DataFrame,
    trends: dict[str, DataFrame],
) -> DataFrame:
    """Return one row per request of any kind, with its ``status`` and any values or points found.

    :param trends: the stored trends, keyed by value column (``asset`` and ``profit``).
    """
    responses = [look_up_accounts(requests, assets, profits)]
    for value_col, trend in trends.items():
        series = look_up_series(
            filter_by_kind(requests, f"{value_col}_trend"), trend, value_col
        )
        responses.append(
            series.where("points > 0").withColumnRenamed("values", "point_values")
        )
    is_trend = col("kind").isin([f"{value_col}_trend" for value_col in trends])
    is_complete = col("kind").isin("asset", "profit") | (
        is_trend & all_not_null("start_ts", "end_ts")
    )
    status = first_matching_rule(
        invalid=~is_complete | any_null("uid"),
        found=all_not_null("total_value")
        | all_not_null("profit_value")
        | all_not_null("point_times"),
        empty=lit(True),
    )
    joined = requests.join(
        union_by_name(*responses).drop("kind", "uid"), "request_id", "left"
    )
    response_cols = (*ASSETS.values, *PROFITS.values, "point_times", "point_values")
    return joined.select(
        "request_id", "kind", "uid", status.alias("status"), *response_cols
    )


def aggregate_candles(trend: DataFrame) -> DataFrame:
    """Compute the open, high, low and close of each user's asset trend at every candle interval."""
    base_candles = trend.groupBy(
        "uid", floor_to(col("ts"), CANDLE_MINUTES[0] * MINUTE).alias("start")
    ).agg(
        min_by("asset", "ts").alias("open"),
        F.max("asset").alias("high"),
        F.min("asset").alias("low"),
        max_by("asset", "ts").alias("close"),
        count("*").alias("points"),
    )
    bucket_ts = floor_to(col("start"), col("bucket_minutes") * MINUTE)
    return (
        base_candles.withColumn("bucket_minutes", explode(lit(list(CANDLE_MINUTES))))
        .groupBy("uid", "bucket_minutes", bucket_ts.alias("bucket_ts"))
        .agg(
            min_by("open", "start").alias("open_asset"),
            F.max("high").alias("high_asset"),
            F.min("low").alias("low_asset"),
            max_by("close", "start").alias("close_asset"),
            F.sum("points").alias("points"),
        )
    )


def account_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current asset and profit tables, and serve asset and profit requests from them."""
    inputs = Inputs(spark, input_dir)
    store = Store.open(spark, output_folder(spark, output_dir))
    write_current_values(store, value_as_booked(*inputs.account_logs))
    store.commit()
    assets = store.read(CURRENT_ASSETS)
    profits = store.read(CURRENT_PROFITS)
    return look_up_accounts(inputs.requests, assets, profits)


def asset_trend_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the asset trend and serve its range requests, returning one row per point."""
    inputs = Inputs(spark, input_dir)
    store = Store.open(spark, output_folder(spark, output_dir))
    trend = store.replace(ASSET_TREND.table, build_asset_trend(rebuild_assets(inputs)))
    store.commit()
    return look_up_points(filter_by_kind(inputs.requests, "asset_trend"), trend)


def profit_trend_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profit trend and serve its range requests, returning one ordered series each."""
    inputs = Inputs(spark, input_dir)
    store = Store.open(spark, output_folder(spark, output_dir))
    profits = rebuild_profits(rebuild_assets(inputs), inputs)
    trend = store.replace(PROFIT_TREND.table, build_profit_trend(profits))
    store.commit()
    series = look_up_series(
        filter_by_kind(inputs.requests, "profit_trend"), trend, "profit"
    )
    return series.withColumnRenamed("values", "profits")


def asset_chart_candles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 15-minute, hourly and daily asset trend candles to speed up long-range charts."""
    store = Store.open(spark, output_folder(spark, output_dir))
    trend = build_asset_trend(rebuild_assets(Inputs(spark, input_dir)))
    candles = store.replace(CANDLES, aggregate_candles(trend))
    store.commit()
    return candles
