"""Analytics on current holdings: exposure, top holders, concentration and risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.arrays import array_sum
from tallyhouse.functions.money import (
    exact_sum,
    negative_part,
    exact_sum_as_double,
    market_value,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.accounts.pricing import with_last_or_first_price
from tallyhouse.plans.analytics.market import RETURN_WINDOW, window_closes
from tallyhouse.plans.basics import (
    get_current_prices,
    open_holdings,
    filter_valid_quotes,
)
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize

TOP_HOLDERS = 10
# The tail is the worst 1/20 of scenarios, which gives a 95% value at risk.
VAR_TAIL_DIVISOR = 20
HOLDINGS_PER_TASK = 500


def measure_exposure(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate current market value and book value (as of each holding's last change) by stock."""
    prices = filter_valid_quotes(quotes)
    holdings = with_last_or_first_price(
        open_holdings(positions), prices, like=(positions, prices)
    )
    holdings = holdings.select("stock_id", "quantity", market_value().alias("booked"))
    priced = lookup_join(holdings, get_current_prices(quotes), ["stock_id"], "left")
    price = F.max("price")
    market_total = exact_sum(market_value())
    book_total = exact_sum("booked")
    totals = {
        "market_value": market_total,
        "book_value": book_total,
        "drift": market_total - book_total,
    }
    return priced.groupBy("stock_id").agg(
        count("*").alias("holders"),
        exact_sum_as_double("quantity").alias("net_quantity"),
        price.alias("price"),
        *(
            when(price.isNotNull(), value.double()).alias(name)
            for name, value in totals.items()
        ),
    )


def rank_holders(positions: DataFrame, top_n: int = TOP_HOLDERS) -> DataFrame:
    """Rank each stock's largest long holdings. Each task shuffles only its local top N rows."""
    long_holdings = open_holdings(positions).where(col("quantity") > 0)
    stock_totals = long_holdings.groupBy("stock_id").agg(
        F.sum("quantity").alias("held")
    )
    by_quantity = Window.partitionBy("stock_id").orderBy(desc("quantity"), "uid")
    return (
        long_holdings.withColumn("place", row_number().over(by_quantity))
        .where(col("place") <= top_n)
        .withColumn("so_far", F.sum("quantity").over(by_quantity))
        .join(stock_totals, "stock_id")
        .select(
            "stock_id",
            "place",
            "uid",
            "quantity",
            (col("quantity") / col("held")).alias("held_share"),
            (col("so_far") / col("held")).alias("cumulative_share"),
        )
    )


def measure_concentration(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each portfolio's largest weight and Herfindahl index (sum of squared weights)."""
    exposure = F.abs(market_value())
    gross_value = F.sum(exposure)
    sort_key = struct(-F.round(exposure, 6), "stock_id")
    top_holding = min_by(struct("stock_id", exposure.alias("exposure")), sort_key)
    return (
        open_holdings(positions)
        .join(get_current_prices(quotes).where(col("price") > 0), "stock_id")
        .groupBy("uid")
        .agg(
            count("*").alias("holdings"),
            gross_value.alias("gross_value"),
            F.sum(negative_part(market_value())).alias("short_value"),
            top_holding["stock_id"].alias("top_stock_id"),
            try_divide(top_holding["exposure"], gross_value).alias("top_weight"),
            try_divide(F.sum(exposure * exposure), gross_value * gross_value).alias(
                "concentration"
            ),
        )
    )


def simulate_losses(
    positions: DataFrame, quotes: DataFrame, holdings_per_task: int = HOLDINGS_PER_TASK
) -> DataFrame:
    """Compute each portfolio's value at risk and expected shortfall by historical simulation.

    Each window is one scenario. Returns are packed into one array per stock and exploded only after
    the shuffle by user. Large portfolios are salted across several tasks, each of which emits one
    partial sum per window.
    """
    window_return = when(
        isnotnull("ratio"), struct("window", (col("ratio") - 1).alias("move"))
    )
    stock_returns = materialize(
        window_closes(quotes, RETURN_WINDOW)
        .groupBy("stock_id")
        .agg(
            max_by("close", "window").alias("price"),
            collect_list(window_return).alias("moves"),
        )
    )
    num_scenarios = stock_returns.select(explode("moves.window")).distinct().count()
    tail_size = -(-num_scenarios // VAR_TAIL_DIVISOR)

    # Sentinel scenario with a null window: the loss from a -100% return equals the market value.
    total_loss_scenario = struct(
        lit(None).cast("bigint").alias("window"), lit(-1.0).alias("move")
    )
    holdings = open_holdings(positions)
    salt = pmod(xxhash64("stock_id"), ceil(col("count") / holdings_per_task))
    losses = (
        lookup_join(holdings, holdings.groupBy("uid").count(), ["uid"])
        .join(stock_returns, "stock_id")
        .repartition(shuffle_partitions(quotes.sparkSession), "uid", salt)
        .select(
            "uid",
            market_value().alias("value"),
            inline(array_append("moves", total_loss_scenario)),
        )
        .groupBy("uid", "window")
        .agg(F.sum(-col("value") * col("move")).alias("loss"))
        .groupBy("uid")
        .agg(
            F.max(when(isnull("window"), col("loss"))).alias("market_value"),
            collect_list(when(isnotnull("window"), col("loss"))).alias("losses"),
        )
    )
    zero_padding = array_repeat(lit(0.0), num_scenarios - size("losses"))
    tail_losses = F.slice(
        sort_array(concat("losses", zero_padding), asc=False), 1, tail_size
    )
    return losses.withColumn("tail", tail_losses).select(
        "uid",
        "market_value",
        lit(num_scenarios).cast("bigint").alias("scenarios"),
        array_min("tail").alias("value_at_risk"),
        try_divide(array_sum("tail"), lit(tail_size)).alias("expected_shortfall"),
    )


def stock_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the total exposure to each stock and the drift between book and market value."""
    inputs = Inputs(spark, input_dir)
    return measure_exposure(inputs.positions, inputs.quotes)


def top_holders(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ten largest holders of every stock and their share of all long holdings."""
    return rank_holders(Inputs(spark, input_dir).positions)


def portfolio_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how concentrated each user's portfolio is at current prices."""
    inputs = Inputs(spark, input_dir)
    return measure_concentration(inputs.positions, inputs.quotes)


def portfolio_value_at_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each portfolio's 95% five-minute value at risk and expected shortfall."""
    inputs = Inputs(spark, input_dir)
    return simulate_losses(inputs.positions, inputs.quotes)
