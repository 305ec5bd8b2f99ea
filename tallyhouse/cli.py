"""The command line: list the jobs, run one to its end, or keep streaming jobs running."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import discover_entry_points, discover_stream_jobs
from tallyhouse.functions.clock import SECOND
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.editions import current_version_dir
from tallyhouse.sources.inputs import LOG_TABLES, InputStreams, Tables
from tallyhouse.sources.kafka import Kafka
from tallyhouse.sources.logs import ReplicatedStreams
from tallyhouse.streaming.job import (
    TRIGGER,
    StreamJob,
    StreamOptions,
    running,
    await_condition,
)
from tallyhouse.streaming.replays import merge_late_records


@dataclass(frozen=True)
class Sources(Tables):
    """Reads the four source logs from ``logs`` and all other tables from ``others``."""

    logs: Tables
    others: Tables

    def table(self, name: str) -> DataFrame:
        return (self.logs if name in LOG_TABLES else self.others).table(name)

    def read_by(self, reader_dir: str) -> Self:
        return replace(self, logs=self.logs.read_by(reader_dir))


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the command-line arguments."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")

    run = subparsers.add_parser("run", help="run a job over finished input tables")
    run.add_argument("job", choices=sorted(discover_entry_points()), metavar="JOB")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the tables and logs that the job keeps"
    )
    run.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )

    stream = subparsers.add_parser(
        "stream", help="run streaming jobs over growing inputs"
    )
    stream.add_argument(
        "jobs", nargs="+", choices=sorted(discover_stream_jobs()), metavar="JOB"
    )
    stream.add_argument("--input", required=True, help="folder of the input tables")
    stream.add_argument(
        "--output", required=True, help="folder for logs, tables and checkpoints"
    )
    stream.add_argument(
        "--mode",
        choices=("live", "catch-up", "finish", "merge-late"),
        default="live",
        help="keep running; stop when caught up; also close all windows; or count late records",
    )
    stream.add_argument(
        "--logs-from",
        choices=("input", "replication", "kafka"),
        default="input",
        help="where the four source logs come from",
    )
    stream.add_argument(
        "--every", default=TRIGGER, help="time between live micro-batches"
    )
    stream.add_argument(
        "--lateness",
        type=float,
        metavar="SECONDS",
        help="how long to wait before setting late records aside; by default until the input ends",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most input files per micro-batch"
    )
    stream.add_argument(
        "--wall-clock", action="store_true", help="time records by their arrival"
    )
    stream.add_argument(
        "--database", metavar="JDBC_URL", help="also upsert account tables here"
    )
    stream.add_argument(
        "--kafka", metavar="SERVERS", help="also send the JSON logs here"
    )
    stream.add_argument(
        "--state-buckets", type=int, help="how finely new jobs divide their state"
    )
    for flag, help_text in (
        ("--name", "another name for a table or log"),
        ("--database-property", "a JDBC connection property"),
        ("--kafka-option", "an option of Spark's Kafka connector"),
    ):
        stream.add_argument(
            flag,
            type=setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help=help_text,
        )

    args = parser.parse_args(argv)
    if args.command == "stream" and args.logs_from == "kafka" and not args.kafka:
        parser.error("--logs-from kafka needs --kafka")
    if args.command == "run" and args.output:
        if (
            "output_dir"
            not in inspect.signature(discover_entry_points()[args.job]).parameters
        ):
            parser.error(
                f"{args.job} keeps no tables; use --result to store what it returns"
            )
    return args


def list_jobs() -> None:
    """Print each job's name and the first line of its docstring."""
    for command, jobs in (
        ("run", discover_entry_points()),
        ("stream", discover_stream_jobs()),
    ):
        print(f"{command}:")
        for name, job in sorted(jobs.items()):
            print(f"  {name:<30} {inspect.getdoc(job).splitlines()[0]}")


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one entry point and either write its result to Parquet or show it."""
    output_kwargs = {"output_dir": args.output} if args.output else {}
    result_df = discover_entry_points()[args.job](spark, args.input, **output_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def run_streams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming jobs with shared options: concurrently in live mode, otherwise in order."""
    names = dict(args.name)
    url = args.database
    servers = args.kafka
    options = StreamOptions(
        lateness_ms=None if args.lateness is None else round(args.lateness * SECOND),
        files_per_batch=args.files_per_batch,
        wall_clock=args.wall_clock,
        state_buckets=args.state_buckets,
        names=names,
        database=Database(spark, url, dict(args.database_property)) if url else None,
        kafka=(
            Kafka(spark, servers, dict(args.kafka_option), names=names)
            if servers
            else None
        ),
    )
    files = InputStreams(spark, args.input, args.files_per_batch, names=names)
    registry = discover_stream_jobs()

    def build_jobs(path: str) -> list[StreamJob]:
        replicated = ReplicatedStreams(
            spark, current_version_dir(spark, path), names=names
        )
        logs = {"input": files, "replication": replicated, "kafka": options.kafka}[
            args.logs_from
        ]
        return [
            registry[job].reading(Sources(spark, logs, files), path, options)
            for job in args.jobs
        ]

    if args.mode == "live":
        with running(build_jobs(args.output), args.every) as queries, suppress(
            KeyboardInterrupt
        ):
            await_condition(queries)
    elif args.mode == "merge-late":
        merge_late_records(spark, args.output, build_jobs)
    else:
        for job in build_jobs(args.output):
            (job.finish if args.mode == "finish" else job.catch_up)()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    if args.command == "list":
        list_jobs()
    elif args.command == "run":
        run_job(build_session(), args)
    else:
        run_streams(build_session(), args)
