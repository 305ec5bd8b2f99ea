"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.functions.columns import alias_columns
from tallyhouse.session import is_local
from tallyhouse.sources.files import unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's ``spark.checkpoint.dir``.

    The checkpoint directory may be unset only in local mode, which then uses a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{unique_name(purpose)}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating lineage."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )
