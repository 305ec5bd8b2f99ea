"""Running totals, maintained incrementally as source rows are updated and deleted.

A key's state is its highest-seq record, so these jobs need no event-time ordering and accept
arbitrarily late records. A new record retracts the stored version's contribution and adds its own.
Spark holds the aggregation state, and each batch writes only the totals it updates.
"""

from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    to_double_columns,
    negative_part,
    positive_part,
    effective_amount,
    exact_sum_as_double,
)
from tallyhouse.model import ASSETS, LEDGER, POSITIONS, QUOTES, Entity, fields_ddl
from tallyhouse.operators.changelog import filter_upserts
from tallyhouse.operators.combine import union_by_name
from tallyhouse.plans.basics import union_balance_logs, filter_valid_quotes
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming import steps
from tallyhouse.streaming.accounts import (
    MOVES,
    as_items,
    asset_moves,
    in_lanes,
    route_quotes,
    with_lanes,
)
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from tallyhouse.streaming.replays import replay
from tallyhouse.streaming.state import apply_stateful_step

INFLOWS = Table(
    "inflows",
    "uid bigint, entries bigint, net_inflow double, is_delete boolean",
    ("uid",),
)
STOCK_TOTALS = Table(
    "stock_totals",
    "stock_id string, long_holders bigint, short_holders bigint, "
    "long_quantity double, short_quantity double",
    ("stock_id",),
)
MARKED_ASSETS = Table("marked_assets", fields_ddl(ASSETS.fields), ASSETS.key)


def running_assets(records: DataFrame, num_buckets: int, at_market: bool) -> DataFrame:
    """Compute each user's assets and latest ``ts`` from balances and quotes (null ``uid``).

    :param at_market: value positions at the latest quote rather than as of their event time. Users
        with only unquoted positions are then included too.
    """
    items = as_items(records)
    if at_market:
        items = with_lanes(items, num_buckets)
    else:
        items = route_quotes(items, num_buckets, steps.route_arrivals)
    # Only the latest record is needed for each balance and, when marking to market, each quote.
    keep_history = all_not_null("price") & lit(not at_market)
    items = in_lanes(items, num_buckets).withColumn(
        "kept_seq", when(keep_history, col("seq"))
    )
    step = partial(steps.revalue, at_market=at_market)
    combine = partial(steps.newest, key=["bucket", *steps.BALANCE, "kept_seq"])
    deltas = apply_stateful_step(items, col("bucket"), step, MOVES, combine=combine)
    sums = to_double_columns(
        **{name: delta.sum() for name, delta in asset_moves().items()}
    )
    included_deltas = deltas if at_market else deltas.where(all_not_null("amount"))
    return included_deltas.groupBy("uid").agg(*sums, F.max("ts").alias("ts"))


class TotalsJob(StreamJob):
    """Upserts the rows of a streaming aggregate into a table as they change."""

    table: ClassVar[Table]
    output_mode = "update"

    def messages(self, entity: Entity) -> DataFrame:
        """Return new versions with a ``sign`` of 1 and retractions of superseded ones with -1."""
        versions = self.replacements(
            self.records.drop("ts", "log_partition"), entity.key
        )
        changes = versions.where(col("is_stored") != col("is_current"))
        return changes.withColumn("sign", when(col("is_current"), 1).otherwise(-1))

    def merge(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        store.upsert(self.table, batch_df)

    def result(self) -> DataFrame:
        return self.store().read(self.table)


class StandingInflowJob(TotalsJob):
    """Maintains the count and sum of each user's active ledger entries."""

    name, reads, table = "standing_inflow", ("ledger_log",), INFLOWS

    def source(self) -> DataFrame:
        inflow = exact_sum_as_double(col("sign") * col("inout_value"))
        return (
            filter_upserts(self.messages(LEDGER))
            .where(all_not_null("uid"))
            .groupBy("uid")
            .agg(F.sum("sign").alias("entries"), inflow.alias("net_inflow"))
            .withColumn("is_delete", col("entries") == 0)
        )


class StockHoldingsJob(TotalsJob):
    """Maintains long and short holder counts and quantities for each stock."""

    name, reads, table = "stock_holdings", ("position_log",), STOCK_TOTALS

    def source(self) -> DataFrame:
        def aggregate_side(side: str, size: Column) -> tuple[Column, Column]:
            holders = F.sum(col("sign") * (size > 0).cast("int"))
            total_quantity = exact_sum_as_double(col("sign") * size)
            return holders.alias(f"{side}_holders"), total_quantity.alias(
                f"{side}_quantity"
            )

        quantity = effective_amount("quantity")
        aggs = *aggregate_side("long", positive_part(quantity)), *aggregate_side(
            "short", negative_part(quantity)
        )
        return self.messages(POSITIONS).groupBy("stock_id").agg(*aggs)


class MarkedAssetJob(TotalsJob):
    """Marks each user's assets to market. A quote revalues all holders of its stock."""

    name, table = "marked_assets", MARKED_ASSETS
    reads = ("cash_log", "position_log", "quote_log")

    def __init__(
        self,
        cash: DataFrame,
        positions: DataFrame,
        quotes: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.balances = union_balance_logs(cash, positions)
        self.quotes = filter_valid_quotes(quotes)
        super().__init__(union_by_name(self.balances, self.quotes), output_dir, options)

    def source(self) -> DataFrame:
        """Build the asset stream, fanning out only a stock's latest quote to its holders."""
        prices = self.replacements(self.quotes, QUOTES.key).where(~col("is_stored"))
        records = union_by_name(self.balances, prices.select(*self.quotes.columns))
        return running_assets(records, self.buckets, at_market=True)


def stream_standing_inflow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each user's net deposits as entries are added, amended, deleted or reassigned."""
    return replay([StandingInflowJob], spark, input_dir, output_dir, options)


def stream_stock_holdings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain long and short holder counts and quantities for each stock."""
    return replay([StockHoldingsJob], spark, input_dir, output_dir, options)


def stream_marked_assets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each user's mark-to-market assets, revaluing holders on each quote."""
    return replay([MarkedAssetJob], spark, input_dir, output_dir, options)
