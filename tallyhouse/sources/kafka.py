"""Kafka source and sink for changelogs. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct

from tallyhouse.functions.clock import from_epoch_millis, to_epoch_millis
from tallyhouse.sources.inputs import LOG_TABLES, Tables
from tallyhouse.sources.records import decode_trusted

FORMAT = "kafka"


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records.

    The ``seq`` and ``ts`` headers take precedence over the broker's offset and timestamp.
    """

    def get_header(name: str) -> Column:
        header = get(F.filter("headers", lambda h: h["key"] == name), 0)
        return header["value"].cast("string").cast("bigint")

    return messages_df.select(
        "topic",
        col("partition").alias("log_partition"),
        coalesce(get_header("seq"), "offset").alias("log_offset"),
        coalesce(from_epoch_millis(get_header("ts")), "timestamp").alias("ts"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert log records to Kafka messages with ``seq`` and ``ts`` (epoch ms) headers.

    Log compaction keeps the last message per key, so a single task sends each key in offset order.
    """
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in (("seq", col("log_offset")), ("ts", to_epoch_millis()))
    )
    sorted_df = records_df.repartition("record_key").sortWithinPartitions("log_offset")
    return sorted_df.select(
        "topic",
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(*headers).alias("headers"),
    )


@dataclass(frozen=True)
class Kafka(Tables):
    """Streaming source and batch sink for a Kafka cluster with one topic per entity.

    :param options: additional Spark Kafka connector options, such as ``maxOffsetsPerTrigger``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        entity = LOG_TABLES[name].renamed(self.names)
        reader = self.spark.readStream.format(FORMAT).options(
            subscribe=entity.topic, startingOffsets="earliest", includeHeaders=True
        )
        return decode_trusted(
            from_kafka(reader.options(**self._settings()).load()), entity
        )

    def send(self, records_df: DataFrame) -> None:
        """Write records to their topics. Consumers treat redelivered records as duplicates."""
        to_kafka(records_df).write.format(FORMAT).mode("append").options(
            **self._settings()
        ).save()

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
