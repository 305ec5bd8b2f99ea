"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

import os
import shlex
import shutil
import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

import py4j
import pyspark
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs run the same plans in every micro-batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize a skewed join even when it is followed by an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many small shuffles feed stages that fan out rows, so avoid coalescing them aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default type, this one has statistics, enabling data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Stateful processors require the RocksDB state store, so streaming jobs always enable it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each processor row holds an entire block, so limit Arrow batches by size, not row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# On a mounted file system, Spark's default checkpoint file manager spawns a shell process for
# every link it resolves. Renames are already atomic there, and Hadoop keeps its own checksum.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Target task size for large inputs. Shuffle data expands about 20x when sorted and aggregated.
ROWS_PER_TASK = 250_000
SHUFFLE_BYTES_PER_TASK = "8m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying any recommended settings that are not already set.

    These settings do not affect results.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if is_local(spark):
        _use_installed_pyspark_in_workers(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scaled_shuffle_partitions(
    spark: SparkSession, *tables: DataFrame
) -> AbstractContextManager:
    """Temporarily scale shuffle partitions to the total row count of the given stored tables.

    This keeps per-task memory bounded as they grow. Small tables leave the settings unchanged.
    """
    num_tasks = sum(table.count() for table in tables) // ROWS_PER_TASK
    settings = {}
    if num_tasks > shuffle_partitions(spark):
        settings["spark.sql.shuffle.partitions"] = str(num_tasks)
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if num_tasks > spark.sparkContext.defaultParallelism and not spark.conf.get(
        size_key, None
    ):
        settings[size_key] = SHUFFLE_BYTES_PER_TASK
    return overridden(spark, settings)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group, so stopping a streaming query also cancels them.
    """

    def run_action(action: Callable[[], Any]) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), fn)
            for fn in actions
        ]
        return [future.result() for future in futures]


def _use_installed_pyspark_in_workers(spark: SparkSession) -> None:
    """Make local workers import the installed PySpark if they use the driver's interpreter.

    Spark prepends a zipped copy to the worker path, which must be recompiled in every new process,
    and it starts one process per stateful operator in each streaming query.
    """
    sc = spark.sparkContext
    executable = shutil.which(sc.pythonExec)
    if (
        os.name != "posix"
        or not executable
        or not os.path.samefile(executable, sys.executable)
    ):
        return
    python_path = os.pathsep.join(
        str(Path(pkg.__file__).parents[1]) for pkg in (pyspark, py4j)
    )
    launcher = Path(tempfile.mkdtemp(prefix="tallyhouse-")) / "python"
    launcher.write_text(
        f'#!/bin/sh\nexport PYTHONPATH={shlex.quote(python_path)}:"$PYTHONPATH"\n'
        f'exec {shlex.quote(executable)} "$@"\n'
    )
    launcher.chmod(0o700)
    if os.access(launcher, os.X_OK):
        sc.pythonExec = str(launcher)
