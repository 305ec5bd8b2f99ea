"""Market analytics: volatility, beta, correlation and quote outliers."""

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    avg,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lag,
    lit,
    log,
    pmod,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.clock import MINUTE, floor_to, to_epoch_millis
from tallyhouse.functions.columns import first_matching_rule, all_not_null
from tallyhouse.functions.kernels import top_correlated_peers_in_tile
from tallyhouse.functions.money import zero_if_null
from tallyhouse.model import POSITIONS, QUOTES
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.changelog import deduplicate_records, filter_upserts
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import BY_TIME, get_latest_rows
from tallyhouse.operators.timeline import Timeline, running_count, running_sum
from tallyhouse.plans.basics import filter_valid_quotes
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

RETURN_WINDOW = 5 * MINUTE
MIN_RETURNS = 10

NUM_PEERS = 5
MIN_COMMON_WINDOWS = 20
# Each task compares two blocks. These limits cap the stocks and return values per block.
STOCKS_PER_BLOCK = 1_000
CELLS_PER_BLOCK = 2_000_000

MEDIAN_WINDOW_SIZE = 21
MIN_MEDIAN_PRICES = 5
PRICES_PER_CHUNK = 4096


def window_closes(quotes: DataFrame, window_ms: int) -> DataFrame:
    """Return the last positive price per stock and window, and its ``ratio`` to the prior close.

    The ratio is null if the immediately preceding window has no close.
    """
    prices = filter_valid_quotes(quotes).where(col("price") > 0)
    prices = prices.withColumn("window", floor_to(to_epoch_millis(), window_ms))
    by_stock = Window.partitionBy("stock_id").orderBy("window")
    is_consecutive = col("window") - lag("window").over(by_stock) == window_ms
    ratio = when(is_consecutive, col("price") / lag("price").over(by_stock))
    return get_latest_rows(prices, ("stock_id", "window"), BY_TIME).select(
        "stock_id", "window", col("price").alias("close"), ratio.alias("ratio")
    )


def log_returns(quotes: DataFrame, window_ms: int) -> DataFrame:
    """Compute the log return (``value``) per stock and window, omitting windows without one."""
    closes = window_closes(quotes, window_ms).where(all_not_null("ratio"))
    return closes.select("stock_id", "window", log("ratio").alias("value"))


def measure_volatility(quotes: DataFrame) -> DataFrame:
    """Compute the volatility of minute returns and their beta against the market median return."""
    returns = materialize(log_returns(quotes, MINUTE))
    # Ranking finds the exact median without holding a window's returns in memory.
    by_value = Timeline.fit(returns, ["window"], ("value", "stock_id"))
    ranked = by_value.scan(returns, seeds_from=returns, rank=running_count())
    market_returns = (
        lookup_join(ranked, returns.groupBy("window").count(), ["window"])
        .where((2 * col("rank") - col("count")).between(0, 2))
        .groupBy("window")
        .agg(avg("value").alias("market"))
    )
    has_market_variance = F.min("market") < F.max("market")
    return (
        returns.join(market_returns, "window")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("return_count"),
            stddev_samp("value").alias("volatility"),
            when(has_market_variance, regr_slope("value", "market")).alias("beta"),
        )
        .where(col("return_count") >= MIN_RETURNS)
    )


def find_peers(quotes: DataFrame, block_stocks: int = STOCKS_PER_BLOCK) -> DataFrame:
    """Find each stock's most correlated peers with an exact all-pairs comparison.

    To avoid materializing a row per pair, stocks are hash-partitioned into blocks of bounded size.
    Each task multiplies two blocks as matrices and emits only the top peers for each stock.
    """
    series, metrics = materialize_with_metrics(
        log_returns(quotes, RETURN_WINDOW)
        .groupBy("stock_id")
        .agg(sort_array(collect_list(struct("window", "value"))).alias("returns"))
        .where(size("returns") >= MIN_COMMON_WINDOWS)
        .selectExpr("stock_id", "returns.window AS windows", "returns.value AS values"),
        stocks=F.count("*"),
        span=zero_if_null(F.max(array_max("windows")) - F.min(array_min("windows"))),
    )
    num_windows = metrics["span"] // RETURN_WINDOW + 1
    num_partitions = shuffle_partitions(quotes.sparkSession)
    block_size = max(1, min(block_stocks, CELLS_PER_BLOCK // num_windows))
    num_blocks = max(
        math.ceil(metrics["stocks"] / block_size), math.ceil(math.sqrt(num_partitions))
    )

    def find_top_peers(tile: pd.DataFrame) -> pd.DataFrame:
        return top_correlated_peers_in_tile(tile, NUM_PEERS, MIN_COMMON_WINDOWS)

    block_id = pmod(xxhash64("stock_id"), num_blocks)
    all_block_ids = sequence(lit(0), lit(num_blocks - 1))
    tile_ids = array_union(
        transform(all_block_ids, lambda other_id: block_id * num_blocks + other_id),
        transform(all_block_ids, lambda other_id: other_id * num_blocks + block_id),
    )
    rank = row_number().over(
        Window.partitionBy("stock_id").orderBy(desc("score"), "peer_id")
    )
    return (
        series.withColumn("tile", explode(tile_ids))
        .withColumn("is_subject", floor(col("tile") / num_blocks) == block_id)
        .withColumn("is_peer", col("tile") % num_blocks == block_id)
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInPandas(
            find_top_peers,
            "stock_id string, peer_id string, correlation double, score double, "
            "common_windows bigint",
        )
        .select(
            "stock_id", rank.alias("place"), "peer_id", "correlation", "common_windows"
        )
        .where(col("place") <= NUM_PEERS)
    )


def with_rolling_median_price(
    prices: DataFrame, chunk_size: int = PRICES_PER_CHUNK
) -> DataFrame:
    """Deduplicate quotes and add the rolling median of each stock's preceding positive prices.

    Positive prices are numbered and split into chunks. The last rows of each chunk are copied into
    the next, so the sliding window frame never spans tasks. Non-positive quotes look up the median
    as of the last positive price, regardless of how many occur consecutively.
    """
    is_positive = col("price") > 0
    numbered = materialize(
        Timeline.fit(prices, QUOTES.key, BY_TIME).scan(
            deduplicate_records(prices, QUOTES.key),
            number=running_sum(is_positive.cast("bigint")),
        )
    )
    primary_chunk = floor(col("number") / chunk_size)
    chunks = sequence(
        primary_chunk, floor((col("number") + MEDIAN_WINDOW_SIZE) / chunk_size)
    )
    by_chunk = Window.partitionBy("stock_id", "chunk").orderBy("number")
    recent_prices = collect_list("price").over(
        by_chunk.rowsBetween(1 - MEDIAN_WINDOW_SIZE, 0)
    )
    count = size("recent")
    middle_prices = (
        get("recent", floor(n / 2).cast("int")) for n in (count - 1, count)
    )
    positive_quotes = (
        numbered.where(is_positive)
        .withColumn("chunk", explode(chunks))
        .withColumn("recent", sort_array(recent_prices))
        .withColumn("median", when(count >= MIN_MEDIAN_PRICES, sum(middle_prices) / 2))
        .withColumn("usual_price", lag("median").over(by_chunk))
        .where(col("chunk") == primary_chunk)
    )
    medians = positive_quotes.select(
        "stock_id", "number", col("median").alias("usual_price")
    )
    non_positive_quotes = lookup_join(
        numbered.where(~is_positive), medians, ["stock_id", "number"], "left"
    )
    return union_by_name(positive_quotes, non_positive_quotes).select(
        *prices.columns, "usual_price"
    )


def flag_bad_quotes(quotes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return quotes that are non-positive or deviate from the rolling median by more than 10%.

    Each row includes the number of position changes priced at that quote.
    """
    prices = filter_valid_quotes(quotes)
    median_price = col("usual_price")
    reason = first_matching_rule(
        not_positive=col("price") <= 0,
        jump=F.abs(col("price") - median_price) > median_price / 10,
    )
    flagged = (
        with_rolling_median_price(prices)
        .withColumn("reason", reason)
        .where(all_not_null("reason"))
    )
    priced = join_as_of(
        filter_upserts(positions), prices, QUOTES.key, {"quote_seq": col("seq")}
    )
    usage_counts = (
        deduplicate_records(priced, POSITIONS.key)
        .groupBy("stock_id", "quote_seq")
        .count()
    )
    return (
        flagged.join(
            usage_counts.withColumnRenamed("quote_seq", "seq"),
            ["stock_id", "seq"],
            "left",
        )
        .withColumn("priced_records", zero_if_null("count"))
        .select(
            "stock_id", "seq", "ts", "price", "usual_price", "reason", "priced_records"
        )
    )


def stock_volatility_beta(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each stock's volatility and market beta from minute returns."""
    return measure_volatility(Inputs(spark, input_dir).quotes)


def correlated_stocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each stock's top five peers by return correlation."""
    return find_peers(Inputs(spark, input_dir).quotes)


def quote_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag outlier prices and count the position changes that were valued at them."""
    inputs = Inputs(spark, input_dir)
    return flag_bad_quotes(inputs.quotes, inputs.positions)
