"""Monitors for missing data: gaps in a stock's quotes and missing trade legs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.clock import (
    MINUTE,
    SECOND,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
    shift_timestamp,
)
from tallyhouse.functions.columns import first_matching_rule, all_not_null
from tallyhouse.model import CASH, POSITIONS
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.changelog import filter_upserts
from tallyhouse.operators.combine import union_with_tag
from tallyhouse.plans.basics import TRADE_ARGUMENTS, filter_valid_quotes
from tallyhouse.sources.logs import BatchLog
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming import steps
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamOptions
from tallyhouse.streaming.replays import replay
from tallyhouse.streaming.state import with_event_time, apply_stateful_step
from tallyhouse.streaming.timed import EventTimeJob

MAX_QUOTE_GAP = 5 * MINUTE
MAX_LEG_DELAY = 5 * SECOND

QUOTE_GAPS = Table(
    "silences",
    "stock_id string, silent_from timestamp, last_price double, resumed_at timestamp, "
    "silent_ms bigint",
    key=("stock_id", "silent_from"),
)
LEG_STATUS_SCHEMA = "trade_id bigint, uid bigint, cash_lag_ms bigint, position_lag_ms bigint, status string"


def find_quote_gaps(quote_windows: DataFrame, gap_ms: int = MAX_QUOTE_GAP) -> DataFrame:
    """Find gaps over ``gap_ms`` between a stock's quotes, or between its last quote and ``now_ms``.

    :param quote_windows: quotes aggregated into short windows, with
        ``first_ts, last_ts, last_price``.
    """
    resumed_at = lead("first_ts").over(
        Window.partitionBy("stock_id").orderBy("last_ts")
    )
    duration_ms = coalesce(to_epoch_millis("resumed_at"), "now_ms") - to_epoch_millis(
        "silent_from"
    )
    return (
        quote_windows.withColumns(
            {"silent_from": col("last_ts"), "resumed_at": resumed_at}
        )
        .withColumn("silent_ms", duration_ms)
        .where(col("silent_ms") > gap_ms)
    )


def check_legs(trades: DataFrame, cash: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each trade's leg status and the lag to the user's next cash and position records.

    A lag is null if no record follows within ``MAX_LEG_DELAY``.
    """
    joined_df = trades.select("trade_id", "uid", "stock_id", "ts")
    legs = {
        "cash_lag_ms": (cash, CASH.key),
        "position_lag_ms": (positions, POSITIONS.key),
    }
    for lag_col, (log, join_key) in legs.items():
        joined_df = join_as_of(
            joined_df,
            log,
            join_key,
            {lag_col: to_epoch_millis()},
            order=["ts"],
            forward=True,
            like=(trades, log),
        )
        delay = col(lag_col) - to_epoch_millis()
        joined_df = joined_df.withColumn(lag_col, when(delay <= MAX_LEG_DELAY, delay))
    has_cash = isnotnull("cash_lag_ms")
    has_position = isnotnull("position_lag_ms")
    status = first_matching_rule(
        both=has_cash & has_position,
        cash_only=has_cash,
        position_only=has_position,
        neither=lit(True),
    )
    return joined_df.distinct().select(
        "trade_id", "uid", "cash_lag_ms", "position_lag_ms", status.alias("status")
    )


class QuoteSilenceJob(EventTimeJob):
    """Writes an alert once a quote gap exceeds the threshold and updates it until quotes resume."""

    name = "quote_silences"
    reads = ("quote_log",)

    def __init__(
        self,
        quotes: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__({"quotes": filter_valid_quotes(quotes)}, output_dir, options)

    def plan(self, quotes: DataFrame) -> DataFrame:
        window_end = from_epoch_millis(
            floor_to(to_epoch_millis(), SECOND) + (SECOND - 1)
        )
        windowed_df = with_event_time(
            quotes.withColumn("last_ts", shift_timestamp(0)), window_end
        )
        last_price = max_by("price", struct("last_ts", "seq"))
        return self.with_memory(
            windowed_df, "stock_id", "last_ts", last_price=last_price
        )

    def write(self, store: Store, df: DataFrame, batch_id: int) -> None:
        last_whole_second = floor_to(to_epoch_millis("until") + 1, SECOND) - SECOND
        now_ms = when(col("has_ended"), to_epoch_millis("until")).otherwise(
            last_whole_second
        )
        store.upsert(QUOTE_GAPS, find_quote_gaps(df.withColumn("now_ms", now_ms)))

    def result(self) -> DataFrame:
        return self.store().read(QUOTE_GAPS)


class TradeLegJob(EventTimeJob):
    """Appends each trade's leg status once the maximum leg delay has elapsed."""

    name = "trade_legs"
    reads = ("trade_journal", "cash_log", "position_log")
    needs_event_time = True

    def __init__(
        self,
        trades: DataFrame,
        cash: DataFrame,
        positions: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        feeds = {
            "trades": trades.where(all_not_null(*TRADE_ARGUMENTS)).drop("quantity"),
            "cash": filter_upserts(cash).select(*CASH.key, "ts"),
            "positions": filter_upserts(positions).select(*POSITIONS.key, "ts"),
        }
        super().__init__(feeds, output_dir, options)
        self.verdicts = BatchLog(self.spark, f"{self.folder}/output", LEG_STATUS_SCHEMA)

    def reach_ms(self) -> int:
        return MAX_LEG_DELAY

    def plan(self, **feeds: DataFrame) -> DataFrame:
        """Buffer rows in state until their look-ahead interval has elapsed.

        Rows can be spread evenly across buckets because the join happens later, in :meth:`write`.
        """
        df = union_with_tag("feed", **feeds).withColumn(
            "is_subject", col("feed") == "trades"
        )
        step = partial(steps.look_ahead, reach_ms=MAX_LEG_DELAY)
        return apply_stateful_step(
            df, self.bucket(*df.columns), step, df.schema, timed=True
        )

    def write(self, store: Store, df: DataFrame, batch_id: int) -> None:
        feeds = (df.where(col("feed") == feed) for feed in self.feeds)
        self.verdicts.append(batch_id, check_legs(*feeds))

    def result(self) -> DataFrame:
        return self.verdicts.read()


def stream_quote_silences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Emit an alert when a stock has no quotes for more than five minutes."""
    return replay([QuoteSilenceJob], spark, input_dir, output_dir, options)


def stream_trade_legs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Check that each trade's cash and position changes both appear within five seconds."""
    return replay([TradeLegJob], spark, input_dir, output_dir, options)
