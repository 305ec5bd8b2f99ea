"""Versioned output directories, for recomputing results without affecting readers.

Published logs are immutable. To recompute results, jobs write a complete new version (an
*edition*) under ``<output_dir>/editions``, which becomes the current version once it is fully
written.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.sources import files


def current_version_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest published version, or ``output_dir`` if there is none."""
    versions = _list_published_versions(spark, output_dir)
    if not versions:
        return output_dir
    name = files.read_text(spark, f"{output_dir}/editions/issued/{versions[-1]}")
    return f"{output_dir}/editions/{name}"


@contextmanager
def new_edition(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new directory path and publish it as the current version if the block succeeds."""
    name = files.unique_name("edition")
    version = len(_list_published_versions(spark, output_dir)) + 1
    yield f"{output_dir}/editions/{name}"
    files.write_text_atomically(
        spark, f"{output_dir}/editions/issued", f"{version:06d}", name
    )


def _list_published_versions(spark: SparkSession, output_dir: str) -> list[str]:
    return list(
        filter(str.isdigit, files.list_names(spark, f"{output_dir}/editions/issued"))
    )
