"""Trend jobs that emit a point on every change and a forward-filled point every minute."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, max_by

from tallyhouse.functions.clock import (
    END_OF_TIME,
    to_epoch_millis,
    shift_timestamp,
    window_end,
)
from tallyhouse.functions.money import zero_if_null
from tallyhouse.model import ASSETS, PROFITS
from tallyhouse.operators.changelog import filter_upserts
from tallyhouse.operators.trends import estimate_task_count, compute_trend_points
from tallyhouse.plans.accounts.lookups import look_up_points
from tallyhouse.plans.accounts.publishing import ASSET_TREND, PROFIT_TREND, Trend
from tallyhouse.sources.store import Store
from tallyhouse.streaming.accounts import AssetJob, ProfitJob
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamOptions
from tallyhouse.streaming.replays import replay
from tallyhouse.streaming.state import with_event_time
from tallyhouse.streaming.timed import EventTimeJob

CASH_TREND = Trend("user_cash_snapshot", "cash_value")


class TrendJob(EventTimeJob):
    """Upserts trend points for one column of a changelog keyed by user.

    Whenever event time advances, it writes ticks for all users, including those with no new
    changes. At the end of input, ticks extend to the latest change across all users.
    """

    trend: ClassVar[Trend]
    column: ClassVar[str]

    def __init__(
        self,
        log: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        values = filter_upserts(log).select(
            "uid", "ts", "seq", zero_if_null(self.column).alias("value")
        )
        super().__init__({"values": values}, output_dir, options)

    @abstractmethod
    def reach_ms(self) -> int:
        """Return the window duration for downsampling changes, or 0 to keep every record."""

    def plan(self, values: DataFrame) -> DataFrame:
        changes = (
            with_event_time(values, window_end(self.reach_ms()))
            if self.reach_ms()
            else values
        )
        changes = changes.withColumn("last_ts", shift_timestamp(0))
        if self.is_never_late and self.punctual_feeds:
            return self.with_memory(changes, "uid", "seq")
        latest_aggs = {"seq": F.max("seq"), "value": max_by("value", "seq")}
        return self.with_memory(changes, "uid", "seq", **latest_aggs)

    def write(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        (until_ms,) = batch_df.agg(F.max(to_epoch_millis("until"))).first()
        state_df = batch_df.where("is_memory").withColumn(
            "first_ms", to_epoch_millis("first_ts")
        )
        after_ms = lit(store.notes.get("ticked_until", -END_OF_TIME))
        tick_ms = self.options.cadence.tick
        start_ms = greatest(to_epoch_millis("first_ts"), after_ms)
        points = compute_trend_points(
            batch_df.where("not is_memory"),
            tick_ms,
            until_ms=lit(until_ms),
            memory=state_df.select("uid", "first_ms", "ts", "seq", "value"),
            after_ms=after_ms,
            is_thinned=bool(self.reach_ms()),
            tasks=estimate_task_count(
                batch_df, tick_ms, start_ms, to_epoch_millis("until")
            ),
        )
        self.publish(store, self.trend.table, self.trend.rows(points), internal="day")
        store.notes["ticked_until"] = until_ms

    def result(self) -> DataFrame:
        return self.trend.read(self.store())

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the points written so far within each request's time range."""
        return look_up_points(requests, self.store().read(self.trend.table))


class AssetTrendJob(TrendJob):
    """Builds the total asset trend from the asset log."""

    name, trend, column = "asset_trend", ASSET_TREND, "total_value"
    reads = (ASSETS,)
    punctual_feeds = ("values",)

    def reach_ms(self) -> int:
        return self.options.cadence.asset_window


class ProfitTrendJob(TrendJob):
    """Builds the profit trend from the profit log."""

    name, trend, column = "profit_trend", PROFIT_TREND, "profit_value"
    reads = (PROFITS,)
    punctual_feeds = ("values",)

    def reach_ms(self) -> int:
        return self.options.cadence.profit_window


class CashTrendJob(TrendJob):
    """Builds the cash trend. A stale record produces a point but is not forward-filled."""

    name, trend, column = "cash_trend", CASH_TREND, "cash_value"
    reads = ("cash_log",)

    def reach_ms(self) -> int:
        return 0


def asset_trend_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each user's asset trend: a point on every change, and one each minute."""
    return replay([AssetJob, AssetTrendJob], spark, input_dir, output_dir, options)


def profit_trend_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each user's profit trend: a point on every change, and one each minute."""
    return replay(
        [AssetJob, ProfitJob, ProfitTrendJob], spark, input_dir, output_dir, options
    )


def stream_cash_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each user's cash trend without forward-filling stale records."""
    return replay([CashTrendJob], spark, input_dir, output_dir, options)
