"""Windowed aggregations over a single stream. Each closed window is appended once."""

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, session_window, window

from tallyhouse.functions.clock import MINUTE, floor_to, to_epoch_millis
from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.functions.money import Exact, exact_sum, negative_part, positive_part
from tallyhouse.model import CASH, LEDGER, POSITIONS, QUOTES, Entity
from tallyhouse.operators.changelog import filter_upserts
from tallyhouse.plans.basics import TRADE_ARGUMENTS, filter_valid_quotes
from tallyhouse.sources.logs import BatchLog
from tallyhouse.sources.store import Store
from tallyhouse.streaming import steps
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamOptions
from tallyhouse.streaming.replays import replay
from tallyhouse.streaming.state import apply_stateful_step
from tallyhouse.streaming.timed import EventTimeJob


def _latest_by_seq(*columns: str) -> list[Column]:
    return [max_by(name, "seq").alias(name) for name in columns]


def _throttle_records(records: DataFrame, entity: Entity, window_ms: int) -> DataFrame:
    value_columns = (*entity.values, "seq")
    return (
        records.groupBy(*entity.key, window("ts", f"{window_ms} milliseconds"))
        .agg(*_latest_by_seq(*value_columns), count("*").alias("records"))
        .select(*entity.key, col("window.end").alias("ts"), *value_columns, "records")
    )


class WindowJob(EventTimeJob):
    """Aggregates by time window, and appends each closed window once.

    For deduplication, each record is kept in state until the watermark passes it.
    """

    needs_event_time = True

    def __init__(
        self,
        records: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        selected_df = self.select(records)
        super().__init__({"records": selected_df}, output_dir, options)
        schema = self.aggregate(selected_df).schema.toNullable().toDDL()
        self.windows = BatchLog(self.spark, f"{self.folder}/output", schema)

    @abstractmethod
    def select(self, records: DataFrame) -> DataFrame:
        """Filter the input and select the columns needed for aggregation and deduplication."""

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Aggregate the distinct selected records by window."""

    def plan(self, records: DataFrame) -> DataFrame:
        # Unlike streaming dropDuplicates, an aggregation combines duplicates before the shuffle.
        return self.aggregate(records.groupBy(*records.columns).count().drop("count"))

    def write(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()


class DebounceJob(WindowJob):
    """Emits the highest-seq record per key and session window, including deletes.

    Spark shuffles sessions by key alone. To limit skew, records are first repartitioned by key and
    time bucket and merged locally, so only one row per bucket is shuffled to a hot key's task.
    """

    entity: ClassVar[Entity]

    def select(self, records: DataFrame) -> DataFrame:
        return records.select(*self.entity.fields, "seq", "ts", "is_delete")

    def aggregate(self, records: DataFrame) -> DataFrame:
        gap_ms = self.options.cadence.balance_gap
        key = self.entity.key
        value_columns = ("seq", "is_delete", *self.entity.values)
        return (
            records.repartition(*key, floor_to(to_epoch_millis(), gap_ms))
            .groupBy(*key, session_window("ts", f"{gap_ms} milliseconds"))
            .agg(*_latest_by_seq(*value_columns), count("*").alias("records"))
            .select(
                *key, col("session_window.end").alias("ts"), *value_columns, "records"
            )
        )


class CashDebounceJob(DebounceJob):
    """Emits the final balance after each burst of changes to a user's cash."""

    name, reads, entity = "debounced_cash", ("cash_log",), CASH


class PositionDebounceJob(DebounceJob):
    """Emits the final quantity after each burst of changes to a position."""

    name, reads, entity = "debounced_positions", ("position_log",), POSITIONS


class QuoteThrottleJob(WindowJob):
    """Emits the highest-seq valid quote per stock and window."""

    name, reads = "throttled_quotes", ("quote_log",)

    def select(self, records: DataFrame) -> DataFrame:
        return filter_valid_quotes(records)

    def aggregate(self, records: DataFrame) -> DataFrame:
        throttled_df = _throttle_records(
            records, QUOTES, self.options.cadence.quote_window
        )
        return throttled_df.withColumnRenamed("records", "quotes")


class LedgerThrottleJob(WindowJob):
    """Emits the highest-seq version per entry and window, excluding deletes and null users."""

    name, reads = "throttled_ledger", ("ledger_log",)

    def select(self, records: DataFrame) -> DataFrame:
        return (
            filter_upserts(records)
            .where(all_not_null("uid"))
            .select(*LEDGER.fields, "seq", "ts")
        )

    def aggregate(self, records: DataFrame) -> DataFrame:
        return _throttle_records(records, LEDGER, self.options.cadence.ledger_window)


class QuoteBarJob(WindowJob):
    """Computes one-minute OHLC bars from each stock's positive prices.

    Quote volume is high, so state is bucketed by stock and minute instead of one row per quote.
    """

    name = "quote_bars"
    reads = ("quote_log",)

    def select(self, records: DataFrame) -> DataFrame:
        return filter_valid_quotes(records).where(col("price") > 0)

    def aggregate(self, records: DataFrame) -> DataFrame:
        return apply_stateful_step(
            records,
            self.bucket("stock_id", floor_to(col("ts"), MINUTE)),
            partial(steps.close_bars, length_ms=MINUTE),
            "stock_id string, minute_start timestamp, open_price double, high_price double, "
            "low_price double, close_price double, quotes bigint",
            timed=True,
        )

    def plan(self, records: DataFrame) -> DataFrame:
        return self.aggregate(records)


class TradeFlowJob(WindowJob):
    """Computes buy and sell volume per stock over five-minute windows that slide every minute.

    Trades are pre-aggregated per user. This gives an exact distinct trader count without holding
    all of a hot stock's users in one state row.
    """

    name = "trade_flow"
    reads = ("trade_journal",)

    def select(self, records: DataFrame) -> DataFrame:
        return records.where(all_not_null(*TRADE_ARGUMENTS))

    def aggregate(self, records: DataFrame) -> DataFrame:
        by_trader = records.groupBy(
            "stock_id", "uid", window("ts", "5 minutes", "1 minute")
        ).agg(
            count("*").alias("trades"),
            exact_sum(positive_part("quantity")).alias("bought"),
            exact_sum(negative_part("quantity")).alias("sold"),
        )
        flow_aggs = {
            "trades": F.sum("trades"),
            "traders": count("*"),
            "bought": Exact.of("bought").sum().double(),
            "sold": Exact.of("sold").sum().double(),
        }
        return (
            by_trader.groupBy("stock_id", "window")
            .agg(*alias_columns(flow_aggs))
            .select("stock_id", col("window.end").alias("window_end"), *flow_aggs)
        )


def stream_debounce_cash(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Emit only the final balance after each burst of cash changes."""
    return replay([CashDebounceJob], spark, input_dir, output_dir, options)


def stream_debounce_positions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Emit only the final state after each burst of position changes."""
    return replay([PositionDebounceJob], spark, input_dir, output_dir, options)


def stream_throttle_quotes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Throttle the quote stream to at most one price per stock every 30 seconds."""
    return replay([QuoteThrottleJob], spark, input_dir, output_dir, options)


def stream_throttle_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Throttle the ledger stream to at most one version of each entry every second."""
    return replay([LedgerThrottleJob], spark, input_dir, output_dir, options)


def stream_quote_bars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Aggregate the quote stream into one-minute open, high, low and close (OHLC) bars."""
    return replay([QuoteBarJob], spark, input_dir, output_dir, options)


def stream_sliding_trade_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Track buy and sell volume per stock over five-minute windows that slide every minute."""
    return replay([TradeFlowJob], spark, input_dir, output_dir, options)
