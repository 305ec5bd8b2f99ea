"""Orchestrate the account jobs, which are chained by their logs and share one configuration."""

import time
from collections.abc import Callable
from dataclasses import replace
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.clock import SECOND
from tallyhouse.plans.accounts.backfill import summarize_accounts
from tallyhouse.plans.accounts.lookups import look_up_accounts
from tallyhouse.session import concurrently, shuffle_partitions
from tallyhouse.sources.editions import current_version_dir
from tallyhouse.sources.inputs import LOG_TABLES, Inputs, InputStreams, Tables
from tallyhouse.sources.logs import ReplicatedStreams
from tallyhouse.sources.scratch import output_folder
from tallyhouse.streaming.accounts import AssetJob, ProfitJob
from tallyhouse.streaming.job import (
    BUCKETS_PER_PARTITION,
    DEFAULT_OPTIONS,
    StreamJob,
    StreamOptions,
    running,
    await_condition,
)
from tallyhouse.streaming.replays import RECORDS_PER_BUCKET, replay_with
from tallyhouse.streaming.replication import ReplicationJob
from tallyhouse.streaming.timed import EventTimeJob
from tallyhouse.streaming.trends import AssetTrendJob, ProfitTrendJob


class AccountSystem:
    """Runs the asset, profit and two trend jobs over four source logs.

    Each job has its own checkpoint and reads only logs, so it can be stopped and resumed
    independently, or run in a separate application.
    """

    def __init__(
        self,
        inputs: Tables,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
        replicate: bool = False,
    ) -> None:
        """:param replicate: add a fifth, upstream job to build the source logs from CDC events."""
        output_dir = current_version_dir(
            inputs.spark, output_folder(inputs.spark, output_dir)
        )
        self.upstream = []
        if replicate:
            self.upstream.append(ReplicationJob.reading(inputs, output_dir, options))
            inputs = ReplicatedStreams(inputs.spark, output_dir, names=options.names)
        self.assets = AssetJob.reading(inputs, output_dir, options)
        self.profits = ProfitJob.reading(inputs, output_dir, options)
        self.asset_trend = AssetTrendJob.reading(inputs, output_dir, options)
        self.profit_trend = ProfitTrendJob.reading(inputs, output_dir, options)

    @property
    def jobs(self) -> tuple[StreamJob, ...]:
        """All jobs in dependency order."""
        return (
            *self.upstream,
            self.assets,
            self.profits,
            self.asset_trend,
            self.profit_trend,
        )

    def catch_up(self) -> None:
        """Run all jobs on the available input, then stop."""
        self._in_order(methodcaller("catch_up"))

    def finish(self) -> DataFrame:
        """Run all jobs on the available input, close all windows, and return the summary."""
        self._in_order(methodcaller("finish"))
        return self.summary()

    def summary(self) -> DataFrame:
        """Summarize the four published tables as one row per user with a profit record."""
        return summarize_accounts(
            self.assets.table(),
            self.profits.table(),
            self.asset_trend.result(),
            self.profit_trend.result(),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Answer asset and profit requests from the currently published tables."""
        return look_up_accounts(requests, self.assets.table(), self.profits.table())

    def _in_order(self, run: Callable[[StreamJob], object]) -> None:
        def run_profit_jobs() -> None:
            run(self.profits)
            run(self.profit_trend)

        for job in (*self.upstream, self.assets):
            run(job)
        concurrently(self.assets.spark, run_profit_jobs, lambda: run(self.asset_trend))


def size_for_concurrent_jobs(
    inputs: Inputs, options: StreamOptions, n_jobs: int
) -> StreamOptions:
    """Return options with state partitions and buckets sized for concurrent jobs, where unset.

    Every partition commits in every batch, even when idle, which delays the other jobs. Each job
    gets its share of the cores, and more partitions only if the input volume requires them.
    """
    spark = inputs.spark
    n_buckets = (
        sum(inputs.table(name).count() for name in LOG_TABLES) // RECORDS_PER_BUCKET
    )
    cores_per_job = spark.sparkContext.defaultParallelism // n_jobs
    target_partitions = max(1, cores_per_job, n_buckets // BUCKETS_PER_PARTITION)
    n_partitions = options.state_partitions or min(
        target_partitions, shuffle_partitions(spark)
    )
    n_buckets = options.state_buckets or max(
        n_buckets, BUCKETS_PER_PARTITION * n_partitions
    )
    return replace(options, state_buckets=n_buckets, state_partitions=n_partitions)


def wait_until_published(
    job: EventTimeJob, queries: dict[StreamJob, StreamingQuery], extra_ms: int = 0
) -> None:
    """Block until a wall-clock job has published all its input and advanced ``extra_ms`` more."""
    query = queries[job]
    all_queries = list(queries.values())
    now_ms = time.time() * SECOND
    # Any batch that starts from now on sees all input, unless it is the first and replays an old one.
    await_condition(
        all_queries,
        until=lambda: job.last_look(query) > now_ms and len(query.recentProgress) > 1,
    )
    target_watermark = job.last_arrival(query) + job.reach_ms() + extra_ms
    await_condition(all_queries, until=lambda: job.watermark(query) >= target_watermark)


def source_changes_to_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run all five jobs end to end, from CDC events to the asset, profit and trend tables."""

    def run_jobs(inputs: Tables, run_dir: str, run_options: StreamOptions) -> DataFrame:
        return AccountSystem(inputs, run_dir, run_options, replicate=True).finish()

    jobs = (ReplicationJob, AssetJob, ProfitJob, AssetTrendJob, ProfitTrendJob)
    tables_by_job = {job.name: ReplicationJob.reads for job in jobs}
    inputs = Inputs(spark, input_dir, names=options.names)
    summary = replay_with(run_jobs, tables_by_job, inputs, output_dir, options)
    return summary.drop("asset_ts", "profit_ts", "peak_asset", "peak_profit")


def wall_clock_account_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the account jobs in wall-clock mode until they emit a tick after the inputs go idle.

    The windows and the first one-minute tick elapse in real time, about three minutes in total.
    """
    options = size_for_concurrent_jobs(
        Inputs(spark, input_dir, names=options.names), options, n_jobs=4
    )
    inputs = InputStreams(spark, input_dir, names=options.names)
    system = AccountSystem(inputs, output_dir, replace(options, wall_clock=True))
    with running(system.jobs, every="1 second") as active_queries:
        queries = dict(zip(system.jobs, active_queries))
        tick_ms = options.cadence.tick

        def wait_for_profits() -> None:
            wait_until_published(system.profits, queries)
            wait_until_published(system.profit_trend, queries, tick_ms)

        wait_until_published(system.assets, queries)
        concurrently(
            spark,
            wait_for_profits,
            lambda: wait_until_published(system.asset_trend, queries, tick_ms),
        )
    return system.summary()
