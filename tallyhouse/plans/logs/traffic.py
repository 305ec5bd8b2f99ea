"""Estimate active accounts and detect hot keys in the logs using fixed-size sketches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tallyhouse.functions.clock import (
    HOUR,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
)
from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.combine import union_with_tag, with_subtotals
from tallyhouse.session import concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import output_folder
from tallyhouse.sources.store import Store, Table

# A sketch retains about 2^13 hashes: exact below that cardinality, with about 1% error above it.
SKETCH_BITS = 13
ACTIVITY_SKETCHES = Table(
    "activity_sketches",
    "stock_id string, hour_start timestamp, sketch binary",
    key=("stock_id", "hour_start"),
)

HOT_KEY_PERCENT = 1
MONITORED_COLUMNS = (
    ("cash_log", "uid"),
    ("position_log", "uid"),
    ("position_log", "stock_id"),
    ("quote_log", "stock_id"),
    ("ledger_log", "uid"),
)


def sketch_activity(positions: DataFrame) -> DataFrame:
    """Build a theta sketch of the users with a position record for each stock and hour.

    Unlike HyperLogLog, merged theta sketches give the same estimate regardless of row order.
    """
    hour_start = from_epoch_millis(floor_to(to_epoch_millis(), HOUR)).alias(
        "hour_start"
    )
    sketch = theta_sketch_agg("uid", SKETCH_BITS).alias("sketch")
    return positions.groupBy("stock_id", hour_start).agg(sketch)


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per stock and hour, per stock, per hour and overall."""
    return with_subtotals(
        sketches,
        by=("stock_id", "hour_start"),
        grains=("stock_hour", "stock", "hour", "all"),
        accounts=theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)),
    )


def find_hot_values(
    rows: DataFrame, column: str, percent: int = HOT_KEY_PERCENT
) -> DataFrame:
    """Return values that make up at least ``percent`` of a column's non-null rows, with counts.

    The first pass uses a fixed number of counters to find a superset of the frequent values.
    The second pass counts only those candidates.
    """
    values = rows.select(col(column).alias("value")).dropna()
    (candidates,) = values.freqItems(["value"], support=percent / 200).first()
    candidate = when(col("value").isin(candidates), col("value"))
    return (
        values.groupBy(candidate.cast("string").alias("hot_key"))
        .agg(count("*").alias("estimated_rows"))
        .agg(
            collect_list(struct("hot_key", "estimated_rows")).alias("counts"),
            F.sum("estimated_rows").alias("feed_rows"),
        )
        .select(inline("counts"), "feed_rows")
        .where(all_not_null("hot_key"))
        .where(col("estimated_rows") * 100 >= col("feed_rows") * percent)
    )


def approx_active_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate active accounts by stock and hour."""
    store = Store.open(spark, output_folder(spark, output_dir))
    sketches = store.replace(
        ACTIVITY_SKETCHES, sketch_activity(Inputs(spark, input_dir).positions)
    )
    store.commit()
    return estimate_activity(sketches)


def approx_hot_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the hot user and stock keys in each log without counting every key."""
    inputs = Inputs(spark, input_dir)
    tasks = {
        f"{table}.{column}": partial(find_hot_values, inputs.table(table), column)
        for table, column in MONITORED_COLUMNS
    }
    hot_keys = union_with_tag(
        "feed", **dict(zip(tasks, concurrently(spark, *tasks.values())))
    )
    return hot_keys.select("feed", "hot_key", "estimated_rows", "feed_rows")
