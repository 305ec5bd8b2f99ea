"""Asset updates with bounded latency, at the cost of excluding late records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor, struct

from tallyhouse.functions.clock import SECOND
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.combine import union_by_name, union_with_tag
from tallyhouse.plans.accounts.publishing import ASSET_TABLE
from tallyhouse.plans.basics import as_balances
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming import steps
from tallyhouse.streaming.accounts import SEQS_PER_STRETCH
from tallyhouse.streaming.job import StreamJob, StreamOptions
from tallyhouse.streaming.replays import with_scaled_buckets
from tallyhouse.streaming.state import apply_stateful_step
from tallyhouse.streaming.totals import running_assets

CUTOFF_OPTIONS = StreamOptions(lateness_ms=10 * SECOND)
# A record's lag is measured against the median event time of this many preceding offsets.
WATERMARK_QUORUM = 5


class CutoffAssetJob(StreamJob):
    """Applies each on-time record to the asset table in the micro-batch in which it arrives.

    Unlike the asset job, it does not wait for a feed or for a burst to end. A record is late, and
    goes to a separate table, if it lags most of the records just before it in its log partition by
    more than the allowed lateness. There is no global watermark, so a few records with bad
    timestamps cannot stall the job.
    """

    name = "cutoff_assets"
    reads = ("cash_log", "position_log", "quote_log")
    needs_event_time = True
    output_mode = "update"

    def __init__(
        self,
        cash: DataFrame,
        positions: DataFrame,
        quotes: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = CUTOFF_OPTIONS,
    ) -> None:
        if options.lateness_ms is None:
            raise ValueError(f"{self.name} needs an allowed lateness")
        cash, positions = as_balances(cash, positions)
        records = union_with_tag("feed", cash=cash, positions=positions, quotes=quotes)
        super().__init__(records, output_dir, options)
        self.late_table = Table("late_records", records.schema.toNullable().toDDL())

    def source(self) -> DataFrame:
        """Return the union of account updates and late records."""
        group_cols = ["feed", "log_partition", "stretch"]
        records = apply_stateful_step(
            self.records.withColumn("stretch", floor(col("seq") / SEQS_PER_STRETCH)),
            self.bucket(*group_cols),
            partial(steps.measure_lag, log=group_cols, witnesses=WATERMARK_QUORUM),
            f"{self.late_table.schema}, lag_ms bigint",
        )
        is_late = col("lag_ms") > self.options.lateness_ms
        is_valid = all_not_null("uid") | (all_not_null("price") & ~col("is_delete"))
        valid_df = records.where(~is_late & is_valid).drop("feed", "lag_ms")
        late_df = records.where(is_late).select(
            struct(*self.records.columns).alias("late_record")
        )
        return union_by_name(
            running_assets(valid_df, self.buckets, at_market=False), late_df
        )

    def merge(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        late_df = batch.where(all_not_null("late_record")).select("late_record.*")
        store.upsert_all(
            {ASSET_TABLE: batch.where(all_not_null("uid")), self.late_table: late_df}
        )

    def late_records(self) -> DataFrame:
        """Return the records excluded as late, including duplicate deliveries."""
        return self.store().read(self.late_table)

    def result(self) -> DataFrame:
        """Return the asset table with per-user ``late_records`` and total ``late_quotes``."""
        late_df = self.late_records().distinct()
        late_counts = (
            late_df.where(all_not_null("uid"))
            .groupBy("uid")
            .agg(count("*").alias("late_records"))
        )
        late_quotes = late_df.agg(count_if(col("feed") == "quotes")).scalar()
        return (
            self.store()
            .read(ASSET_TABLE)
            .join(late_counts, "uid", "full")
            .withColumns(
                {
                    "late_records": zero_if_null("late_records"),
                    "late_quotes": late_quotes,
                }
            )
        )


def live_assets_with_late_cutoff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CUTOFF_OPTIONS,
) -> DataFrame:
    """Publish assets with bounded latency, storing and counting late records separately."""
    inputs = Inputs(spark, input_dir, names=options.names)
    options = with_scaled_buckets(inputs, CutoffAssetJob.reads, options)
    return CutoffAssetJob.over(spark, input_dir, output_dir, options).finish()
