"""Backfill the published tables from stored logs in a single batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.model import STANDARD_CADENCE, Cadence
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.plans.accounts.publishing import (
    ASSET_TABLE,
    ASSET_TREND,
    PROFIT_TABLE,
    PROFIT_TREND,
    as_series,
    compute_asset_rows,
    compute_profit_rows,
    build_trend,
)
from tallyhouse.session import concurrently, scaled_shuffle_partitions
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store


def build_asset_trend(
    assets: DataFrame, cadence: Cadence = STANDARD_CADENCE
) -> DataFrame:
    """Build the full asset trend table from all asset rows."""
    series = as_series(assets, "total_value")
    return ASSET_TREND.rows(build_trend(series, cadence.asset_window, cadence.tick))


def build_profit_trend(
    profits: DataFrame, cadence: Cadence = STANDARD_CADENCE
) -> DataFrame:
    """Build the full profit trend table from all profit rows."""
    series = as_series(profits, "profit_value")
    return PROFIT_TREND.rows(build_trend(series, cadence.profit_window, cadence.tick))


def rebuild_assets(inputs: Inputs, cadence: Cadence = STANDARD_CADENCE) -> DataFrame:
    """Compute and materialize all asset rows from the input logs."""
    logs = inputs.asset_logs
    with scaled_shuffle_partitions(inputs.spark, *logs):
        return materialize(compute_asset_rows(*logs, cadence))


def rebuild_profits(
    assets: DataFrame, inputs: Inputs, cadence: Cadence = STANDARD_CADENCE
) -> DataFrame:
    """Compute and materialize all profit rows from the asset rows and the input ledger."""
    with scaled_shuffle_partitions(inputs.spark, *inputs.account_logs):
        return materialize(compute_profit_rows(assets, inputs.ledger, cadence))


def rebuild_tables(
    store: Store, inputs: Inputs, cadence: Cadence = STANDARD_CADENCE
) -> None:
    """Overwrite the asset, profit and both trend tables in a single commit."""
    assets = rebuild_assets(inputs, cadence)

    def rebuild_profit_tables() -> None:
        profits = rebuild_profits(assets, inputs, cadence)
        concurrently(
            store.spark,
            lambda: store.replace(
                PROFIT_TABLE, get_latest_rows(profits, ["uid"], ["ts"])
            ),
            lambda: store.replace(
                PROFIT_TREND.table, build_profit_trend(profits, cadence)
            ),
        )

    with scaled_shuffle_partitions(store.spark, *inputs.account_logs):
        concurrently(
            store.spark,
            rebuild_profit_tables,
            lambda: store.replace(
                ASSET_TABLE, get_latest_rows(assets, ["uid"], ["ts"])
            ),
            lambda: store.replace(
                ASSET_TREND.table, build_asset_trend(assets, cadence)
            ),
        )
    store.commit()


def summarize_accounts(
    assets: DataFrame,
    profits: DataFrame,
    asset_trend: DataFrame,
    profit_trend: DataFrame,
) -> DataFrame:
    """Join the four published tables into one summary row per user in the profit table."""

    def summarize_trend(trend: DataFrame, value_col: str) -> DataFrame:
        return trend.groupBy("uid").agg(
            count("*").alias(f"{value_col}_points"),
            F.max(value_col).alias(f"peak_{value_col}"),
        )

    return (
        profits.withColumnRenamed("ts", "profit_ts")
        .join(assets.withColumnRenamed("ts", "asset_ts"), "uid", "left")
        .join(summarize_trend(asset_trend, "asset"), "uid", "left")
        .join(summarize_trend(profit_trend, "profit"), "uid", "left")
        .fillna(0, ["asset_points", "profit_points"])
        .select(
            "uid",
            *("cash_value", "position_value", "total_value", "asset_ts"),
            *("profit_value", "profit_ts"),
            *("asset_points", "profit_points", "peak_asset", "peak_profit"),
        )
    )


def backfill_account_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the asset, profit and trend tables in one batch run, matching streaming output."""
    store = Store.open(spark, output_folder(spark, output_dir))
    rebuild_tables(store, Inputs(spark, input_dir))
    return summarize_accounts(
        store.read(ASSET_TABLE),
        store.read(PROFIT_TABLE),
        ASSET_TREND.read(store),
        PROFIT_TREND.read(store),
    )
