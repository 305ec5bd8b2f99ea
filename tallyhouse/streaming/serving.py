"""Serve a stream of customer lookup requests from the published tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import ASSETS, PROFITS, fields_ddl
from tallyhouse.plans.accounts.backfill import rebuild_tables
from tallyhouse.plans.accounts.lookups import answer_requests
from tallyhouse.plans.accounts.publishing import (
    ASSET_TABLE,
    ASSET_TREND,
    PROFIT_TABLE,
    PROFIT_TREND,
)
from tallyhouse.sources.editions import current_version_dir
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.logs import BatchLog
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming.accounts import AssetJob, ProfitJob
from tallyhouse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from tallyhouse.streaming.trends import AssetTrendJob, ProfitTrendJob

PUBLISHERS = {
    ASSET_TABLE: AssetJob,
    PROFIT_TABLE: ProfitJob,
    ASSET_TREND.table: AssetTrendJob,
    PROFIT_TREND.table: ProfitTrendJob,
}
ANSWER_SCHEMA = (
    "request_id bigint, kind string, uid bigint, status string, "
    f"{fields_ddl(ASSETS.values + PROFITS.values)}, "
    "point_times array<bigint>, point_values array<double>"
)


@dataclass(frozen=True)
class PublishedTables:
    """The asset, profit and trend tables in the output folder of the account jobs or a backfill."""

    spark: SparkSession
    folder: str
    names: Mapping[str, str] = field(default_factory=dict)

    def store(self, table: Table) -> Store:
        """Return the table's streaming store if it has commits, otherwise the backfill store."""
        job_dir = (
            f"{current_version_dir(self.spark, self.folder)}/{PUBLISHERS[table].name}"
        )
        job_store = Store.open(self.spark, f"{job_dir}/tables", self.names)
        return (
            job_store
            if job_store.commits
            else Store.open(self.spark, self.folder, self.names)
        )

    def are_complete(self) -> bool:
        return all(self.store(table).commits for table in PUBLISHERS)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Answer requests of any kind from the current tables, without writing anything."""
        users = requests.select("uid")
        assets, profits, *trends = (
            self.store(table).read(table, matching=users) for table in PUBLISHERS
        )
        return answer_requests(
            requests, assets, profits, dict(zip(("asset", "profit"), trends))
        )


class LookupJob(StreamJob):
    """Appends one response per request, using the tables as published when the request is read."""

    name = "lookups"
    reads = ("lookup_requests",)
    is_stateful = False

    def __init__(
        self,
        requests: DataFrame,
        output_dir: str | None = None,
        options: StreamOptions = DEFAULT_OPTIONS,
        tables: PublishedTables | None = None,
    ) -> None:
        """:param tables: the tables to query; defaults to those in the job's output folder."""
        super().__init__(requests, output_dir, options)
        self.tables = tables or PublishedTables(
            self.spark, output_dir or self.output_dir, options.names
        )
        self.answers = BatchLog(self.spark, f"{self.folder}/output", ANSWER_SCHEMA)

    def merge(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        self.answers.append(batch_id, self.tables.answer(batch))

    def result(self) -> DataFrame:
        return self.answers.read()


def serve_lookup_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Serve the request stream from the published tables, backfilling them only if missing."""
    job = LookupJob.over(spark, input_dir, output_dir, options)
    if not job.tables.are_complete():
        store = Store.open(spark, job.tables.folder, options.names)
        rebuild_tables(
            store, Inputs(spark, input_dir, names=options.names), options.cadence
        )
    return job.finish()
