"""Helpers for any Hadoop-compatible file system. None of them delete data."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and retries."""
    return f"{prefix}-{uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system rather than HDFS or an object store."""
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path so readers never see partial output."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"{path} was already published, perhaps by another writer"
        )
    if not fs.rename(_resolve(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    staging_path = f"{folder}/{unique_name('_draft')}"
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{name}")


def get_or_create_text(
    spark: SparkSession, folder: str, name: str, proposal: str
) -> str:
    """Read a small text file, initializing it with ``proposal`` if it does not exist."""
    if not exists(spark, f"{folder}/{name}"):
        write_text_atomically(spark, folder, name, proposal)
    return read_text(spark, f"{folder}/{name}")
