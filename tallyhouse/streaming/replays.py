"""Replay streaming jobs over bounded input tables and backfill late records."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.clock import to_epoch_millis
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.editions import current_version_dir, new_edition
from tallyhouse.sources.inputs import Inputs, InputStreams, Tables
from tallyhouse.sources.scratch import output_folder
from tallyhouse.streaming.job import BUCKETS_PER_PARTITION, StreamJob, StreamOptions

Run = Callable[[Tables, str, StreamOptions], DataFrame]

RECORDS_PER_BUCKET = 200_000


def with_scaled_buckets(
    inputs: Inputs, tables: Iterable[str], options: StreamOptions
) -> StreamOptions:
    """Return options with ``state_buckets`` scaled to the input row count, unless already set.

    A Python worker holds one bucket at a time, so this keeps memory from growing with the input.
    """
    if options.state_buckets:
        return options
    required_buckets = (
        sum(inputs.table(name).count() for name in tables) // RECORDS_PER_BUCKET
    )
    default_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(inputs.spark)
    return replace(options, state_buckets=max(required_buckets, default_buckets))


def replay(
    jobs: Sequence[type[StreamJob]],
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    options: StreamOptions,
) -> DataFrame:
    """Run jobs sequentially over an entire input folder and return the last job's result."""

    def run_jobs(inputs: Tables, folder: str, run_options: StreamOptions) -> DataFrame:
        return [job.reading(inputs, folder, run_options).finish() for job in jobs][-1]

    inputs = Inputs(spark, input_dir, names=options.names)
    tables = {
        job.name: [source for source in job.reads if isinstance(source, str)]
        for job in jobs
    }
    if any(job.closes_windows for job in jobs):
        return replay_with(run_jobs, tables, inputs, output_dir, options)
    if any(job.is_stateful for job in jobs):
        options = with_scaled_buckets(inputs, set().union(*tables.values()), options)
    streams = InputStreams(
        spark, input_dir, options.files_per_batch, names=options.names
    )
    return run_jobs(streams, output_folder(spark, output_dir), options)


def replay_with(
    run_jobs: Run,
    tables: dict[str, Sequence[str]],
    inputs: Inputs,
    output_dir: str | None,
    options: StreamOptions,
) -> DataFrame:
    """Replay bounded tables without dropping records as late, while still evicting state.

    Inputs with many files are read a few files per batch, with the allowed lateness measured from
    the data. If the lateness exceeds half of the input's time span, each batch would mostly rewrite
    earlier state, so all files are read in one batch unless ``files_per_batch`` is set.

    Rerunning with the same files resumes the replay. Different files start a new version of the
    output folder, because closed windows cannot accept more records.

    :param tables: the input tables that each job reads, keyed by job name.
    """
    spark = inputs.spark
    output_dir = output_folder(inputs.spark, output_dir)
    paths = {
        name: inputs.table(name).inputFiles()
        for names in tables.values()
        for name in names
    }
    has_batch_limit = bool(options.files_per_batch)
    files_per_batch = options.files_per_batch or shuffle_partitions(spark)
    options = with_scaled_buckets(inputs, paths, options)
    options = replace(options, is_replay=True, lateness_ms=None, files_per_batch=None)
    if any(len(table_paths) > files_per_batch for table_paths in paths.values()):
        lateness, span = map(
            max,
            zip(*(_measure_lateness_and_span(inputs.table(name)) for name in paths)),
        )
        if has_batch_limit or 2 * lateness <= span:
            options = replace(
                options, lateness_ms=lateness, files_per_batch=files_per_batch
            )

    fingerprints = {
        job: sha256(repr([sorted(paths[name]) for name in names]).encode()).hexdigest()
        for job, names in tables.items()
    }
    folder = current_version_dir(spark, output_dir)
    can_resume = all(
        _can_resume(spark, f"{folder}/{job}", fingerprint)
        for job, fingerprint in fingerprints.items()
    )
    with (
        nullcontext(folder) if can_resume else new_edition(spark, output_dir)
    ) as folder:
        for job, fingerprint in fingerprints.items():
            files.get_or_create_text(spark, f"{folder}/{job}", "replayed", fingerprint)
        streams = InputStreams(
            spark, inputs.folder, options.files_per_batch, names=inputs.names
        )
        return run_jobs(streams, folder, options)


def was_replayed(spark: SparkSession, job_dir: str) -> bool:
    """Return whether a job's folder was written by a replay rather than a live job."""
    return files.exists(spark, f"{job_dir}/replayed")


def merge_late_records(
    spark: SparkSession,
    output_dir: str,
    create_jobs: Callable[[str], Sequence[StreamJob]],
) -> None:
    """Backfill late records by rerunning the jobs in a new version of the output folder.

    Records in a job's first batch are never late, so the jobs must not set ``files_per_batch``.
    Stop the live jobs first. When restarted on ``output_dir``, they resume from the new version.

    :param create_jobs: builds all jobs for a given output folder, in dependency order.
    """
    with new_edition(spark, output_dir) as folder:
        for job in create_jobs(folder):
            if job.options.files_per_batch:
                raise ValueError(
                    f"{job.name} caps its batches, so records would be late again"
                )
            end_markers = files.list_names(
                spark, f"{current_version_dir(spark, output_dir)}/{job.name}/input_end"
            )
            (job.finish if end_markers else job.catch_up)()


def _can_resume(spark: SparkSession, job_dir: str, fingerprint: str) -> bool:
    if was_replayed(spark, job_dir):
        return files.read_text(spark, f"{job_dir}/replayed") == fingerprint
    return not files.exists(spark, f"{job_dir}/checkpoint")


def _measure_lateness_and_span(df: DataFrame) -> tuple[int, int]:
    """Return a table's maximum lateness and event-time span, in milliseconds.

    A record's lateness is how far it lags the latest event time in files modified no later than its
    own, since those may be read before or with it.
    """
    time_ranges = df.groupBy(
        col("_metadata.file_modification_time").alias("written")
    ).agg(
        F.min(to_epoch_millis()).alias("first"), F.max(to_epoch_millis()).alias("last")
    )
    lag = F.max("last").over(Window.orderBy("written")) - col("first")
    stats = (
        time_ranges.withColumn("lag", lag)
        .agg(F.max("lag"), F.max("last") - F.min("first"))
        .first()
    )
    return stats[0] or 0, stats[1] or 0
