"""Publication latency and transient errors caused by debouncing and throttling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, lead

from tallyhouse.functions.clock import MINUTE, to_epoch_millis
from tallyhouse.model import ASSETS, CASH, STANDARD_CADENCE, Cadence
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.changelog import drop_noop_deletes
from tallyhouse.operators.windows import debounce
from tallyhouse.plans.accounts.backfill import rebuild_assets
from tallyhouse.plans.accounts.publishing import compute_profit_rows
from tallyhouse.sources.inputs import Inputs

SLOW_PUBLICATION_THRESHOLD = MINUTE
# A swing counts as reversed if at most this fraction of it remains.
MAX_RESIDUAL_RATIO = 0.01
MIN_SWING = 0.005


def measure_delays(cash: DataFrame, assets: DataFrame, cadence: Cadence) -> DataFrame:
    """Measure, per user, the delay before debounced cash balances appear in an asset row.

    The delay starts at a burst's last record and grows for as long as the account keeps changing.
    """
    changes = drop_noop_deletes(cash, CASH.key).select("uid", "seq", "ts")
    debounced = debounce(changes, CASH.key, cadence.balance_gap)
    asset_columns = {"published_ms": to_epoch_millis()}
    joined = join_as_of(
        debounced,
        assets,
        ASSETS.key,
        asset_columns,
        order=["ts"],
        forward=True,
        like=(cash, assets),
    )
    delay_ms = col("published_ms") - to_epoch_millis() + cadence.balance_gap
    return joined.groupBy("uid").agg(
        count("*").alias("cash_changes"),
        avg(delay_ms).alias("mean_delay_ms"),
        F.max(delay_ms).alias("longest_delay_ms"),
        count_if(delay_ms > SLOW_PUBLICATION_THRESHOLD).alias("slow_changes"),
    )


def find_false_swings(profits: DataFrame, cadence: Cadence) -> DataFrame:
    """Find profit changes that the user's next row reverses almost immediately.

    A payment reaches profit through the ledger sooner than through cash, so a deposit briefly shows
    as a loss and a withdrawal as a gain. The swing ends within the latency of the cash path.
    """
    user_window = Window.partitionBy("uid").orderBy("ts")
    max_delay_ms = cadence.balance_gap + cadence.asset_gap + cadence.asset_window
    previous_profit = lag("profit_value", default=0.0).over(user_window)
    abs_swing = F.abs("swing")
    residual = F.abs(col("profit_after") - col("profit_before"))
    return profits.select(
        "uid",
        "ts",
        previous_profit.alias("profit_before"),
        (col("profit_value") - previous_profit).alias("swing"),
        lead("profit_value").over(user_window).alias("profit_after"),
        (lead(to_epoch_millis()).over(user_window) - to_epoch_millis()).alias(
            "shown_ms"
        ),
    ).where(
        (col("shown_ms") <= max_delay_ms)
        & (abs_swing > MIN_SWING)
        & (residual <= MAX_RESIDUAL_RATIO * abs_swing)
    )


def asset_publication_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long cash changes take to appear in each user's published assets."""
    inputs = Inputs(spark, input_dir)
    return measure_delays(inputs.cash, rebuild_assets(inputs), STANDARD_CADENCE)


def false_profit_swings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find transient swings in published profit, such as those caused by a deposit."""
    inputs = Inputs(spark, input_dir)
    profits = compute_profit_rows(
        rebuild_assets(inputs), inputs.ledger, STANDARD_CADENCE
    )
    return find_false_swings(profits, STANDARD_CADENCE)
