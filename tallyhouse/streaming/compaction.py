"""Compaction of the logs that connect the streaming jobs, while the jobs keep running."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tallyhouse.model import ASSETS, PROFITS, SOURCE_ENTITIES
from tallyhouse.operators.combine import union_with_tag
from tallyhouse.session import concurrently
from tallyhouse.sources import files
from tallyhouse.sources.editions import current_version_dir
from tallyhouse.sources.inputs import Inputs, Tables
from tallyhouse.sources.logs import Topic
from tallyhouse.sources.scratch import output_folder
from tallyhouse.streaming.accounts import AssetJob, ProfitJob
from tallyhouse.streaming.job import StreamOptions
from tallyhouse.streaming.replays import replay_with, was_replayed
from tallyhouse.streaming.replication import ReplicationJob
from tallyhouse.streaming.system import AccountSystem

JOB_LOGS = {entity.topic: entity for entity in SOURCE_ENTITIES} | {
    "asset": ASSETS,
    "profit": PROFITS,
}

logger = logging.getLogger(__name__)


def compact_logs(topics: Sequence[Topic]) -> dict[str, tuple[int, int]]:
    """Compact existing logs concurrently and return (before, after) record counts by topic."""
    counts = concurrently(topics[0].spark, *(topic.compact for topic in topics))
    for topic, (before, after) in zip(topics, counts):
        logger.info(
            "compacted %s from %d to %d records", topic.entity.topic, before, after
        )
    return {
        topic.entity.topic: topic_counts for topic, topic_counts in zip(topics, counts)
    }


def compact_job_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compact the six job logs in an output folder to the latest record per key.

    Unless live jobs maintain the logs, they are first built by replaying the input's change events.
    """
    output_dir, names = output_folder(spark, output_dir), names or {}
    folder = current_version_dir(spark, output_dir)
    is_replay = was_replayed(spark, f"{folder}/{ReplicationJob.name}")
    if is_replay or not files.exists(spark, f"{folder}/logs"):
        tables = {
            job.name: ReplicationJob.reads
            for job in (ReplicationJob, AssetJob, ProfitJob)
        }
        inputs = Inputs(spark, input_dir, names=names)
        replay_with(_write_logs, tables, inputs, output_dir, StreamOptions(names=names))
        folder = current_version_dir(spark, output_dir)
    topics = {
        log: Topic(spark, folder, entity.renamed(names))
        for log, entity in JOB_LOGS.items()
    }
    compact_logs(list(topics.values()))
    return union_with_tag(
        "log_name", **{log: _read_log_overview(topic) for log, topic in topics.items()}
    ).select("log_name", "row_key", "ts", "is_delete", "amount")


def _write_logs(inputs: Tables, folder: str, options: StreamOptions) -> DataFrame:
    system = AccountSystem(inputs, folder, options, replicate=True)
    return [job.finish() for job in (*system.upstream, system.assets, system.profits)][
        -1
    ]


def _read_log_overview(topic: Topic) -> DataFrame:
    key = concat_ws("-", *topic.entity.key)
    amount = col(topic.entity.amount)
    return topic.read().withColumns({"row_key": key, "amount": amount})
