"""Position changes for downstream consumers, enriched with prices or as a retract stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from tallyhouse.functions.money import effective_amount, market_value
from tallyhouse.model import POSITIONS
from tallyhouse.operators.changelog import filter_newer_rows, to_retract_stream
from tallyhouse.operators.combine import union_by_name
from tallyhouse.plans.basics import filter_valid_quotes
from tallyhouse.sources.logs import BatchLog
from tallyhouse.sources.store import Store
from tallyhouse.streaming import steps
from tallyhouse.streaming.accounts import as_items, in_lanes, route_quotes
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from tallyhouse.streaming.replays import replay
from tallyhouse.streaming.state import apply_stateful_step
from tallyhouse.streaming.timed import EventTimeJob


class PositionValueJob(EventTimeJob):
    """Appends each position change with its price and value, as soon as its stock has a quote."""

    name = "position_values"
    reads = ("position_log", "quote_log")

    def __init__(
        self,
        positions: DataFrame,
        quotes: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        changes = positions.withColumn("quantity", effective_amount("quantity"))
        feeds = {"positions": changes, "quotes": filter_valid_quotes(quotes)}
        super().__init__(feeds, output_dir, options)
        schema = f"{POSITIONS.log_schema}, price double, position_value double"
        self.values = BatchLog(self.spark, f"{self.folder}/output", schema)

    def plan(self, positions: DataFrame, quotes: DataFrame) -> DataFrame:
        records = as_items(union_by_name(positions, quotes))
        routed_df = route_quotes(
            records, self.buckets, steps.route_when_due, timed=True
        )
        df = in_lanes(routed_df, self.buckets)
        priced_df = apply_stateful_step(
            df, col("bucket"), steps.price_changes, df.drop("bucket").schema
        )
        return priced_df.withColumn("stock_id", substr("item", lit(2))).drop("item")

    def write(self, store: Store, df: DataFrame, batch_id: int) -> None:
        self.values.append(batch_id, df.withColumn("position_value", market_value()))

    def result(self) -> DataFrame:
        return self.values.read()


class PositionMessageJob(StreamJob):
    """Appends add and retract messages that always net to the current holdings.

    A record is stale, and emits no message, if an earlier batch had a newer record for its key.
    The messages therefore depend on batch boundaries, but their net totals do not.
    """

    name = "position_messages"
    reads = ("position_log",)

    @property
    def messages(self) -> BatchLog:
        schema = (
            "uid bigint, stock_id string, cause_seq bigint, is_add boolean, quantity double, "
            "seq bigint, ts timestamp"
        )
        return BatchLog(self.spark, f"{self.folder}/output", schema)

    def source(self) -> DataFrame:
        """Return incoming records, plus the latest earlier-batch record for each of their keys."""
        return union_by_name(
            self.records,
            self.replacements(self.records, POSITIONS.key).where("is_stored"),
        )

    def merge(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        messages = to_retract_stream(batch, POSITIONS)
        stored_df = batch.where("is_stored")
        self.messages.append(
            batch_id,
            filter_newer_rows(messages, stored_df, POSITIONS.key, seq="cause_seq"),
        )

    def result(self) -> DataFrame:
        return self.messages.read()


def stream_position_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stream position changes with market values, buffering each until its stock's first quote."""
    return replay([PositionValueJob], spark, input_dir, output_dir, options)


def stream_position_retractions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert position changes to add and retract messages as they arrive."""
    return replay([PositionMessageJob], spark, input_dir, output_dir, options)
