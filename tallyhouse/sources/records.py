"""Log record serialization: JSON key, JSON value (null for deletes), topic, partition, offset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions import strict_json
from tallyhouse.functions.columns import any_of, first_matching_rule
from tallyhouse.model import FIELD_TYPES, SOURCE_ENTITIES, Entity, fields_ddl

LOG_PARTITIONS = 12
RECORD_POSITION_COLUMNS = ("topic", "log_partition", "log_offset")
READABLE_STATUSES = ("upsert", "delete")
DECODE_SETTINGS = {
    # JSON allows duplicate keys in an object; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Whole-stage codegen fuses the checks into a method too large to JIT, halving throughput.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def encode(
    log: DataFrame, entity: Entity, num_partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Serialize a changelog into records.

    Records are hash-partitioned by key and use ``seq`` as the offset, preserving per-key order.
    """

    def to_json_bytes(fields: Sequence[str]) -> Column:
        return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")

    return log.withColumn("record_key", to_json_bytes(entity.key)).select(
        lit(entity.topic).alias("topic"),
        pmod(xxhash64("record_key"), num_partitions).cast("int").alias("log_partition"),
        col("seq").alias("log_offset"),
        "ts",
        "record_key",
        when(~col("is_delete"), to_json_bytes(entity.fields)).alias("record_value"),
    )


def decode_trusted(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Deserialize records from :func:`encode` into a changelog. Malformed records fail the job."""

    def parse(name: str, fields: Sequence[str]) -> Column:
        return from_json(
            col(name).cast("string"), fields_ddl(fields), {"mode": "FAILFAST"}
        )

    return records_df.withColumns(
        {
            "key": parse("record_key", entity.key),
            "value": parse("record_value", entity.values),
        }
    ).select(
        "key.*",
        "value.*",
        col("log_offset").alias("seq"),
        "ts",
        col("record_value").isNull().alias("is_delete"),
        "log_partition",
    )


def decode(
    records_df: DataFrame, entities: Sequence[Entity] = SOURCE_ENTITIES
) -> DataFrame:
    """Decode untrusted records and validate them against their topic schemas in a single pass.

    Adds the entities' fields and a ``status``: ``upsert`` or ``delete`` if valid, otherwise
    ``unknown_topic``, ``bad_key`` or ``bad_value``. Deletes populate only the key fields, and
    invalid records populate none. Build and run the query with ``DECODE_SETTINGS`` applied.
    """
    raw_key = col("record_key")
    raw_value = col("record_value")
    key, value = col("_key"), col("_value")
    in_key = _topics_by_field(entities, "key")
    in_value = _topics_by_field(entities, "values")

    def extract(document: Column, name: str) -> Column:
        return strict_json.field(document, name, FIELD_TYPES[name])

    def has_bad_type(document: Column, name: str) -> Column:
        return strict_json.has_type_mismatch(document, name, FIELD_TYPES[name])

    bad_key_field = any_of(
        used & (has_bad_type(key, name) | extract(key, name).isNull())
        for name, used in in_key.items()
    )
    bad_value_field = any_of(
        used & has_bad_type(value, name) for name, used in in_value.items()
    )
    status = first_matching_rule(
        unknown_topic=~col("topic").isin([entity.topic for entity in entities]),
        bad_key=~strict_json.is_object(key, raw_key) | bad_key_field,
        delete=raw_value.isNull(),
        bad_value=~strict_json.is_object(value, raw_value) | bad_value_field,
        upsert=lit(True),
    )

    def get_field(name: str) -> Column:
        from_key = in_key.get(name, lit(False)) & is_readable()
        from_value = in_value.get(name, lit(False)) & (col("status") == "upsert")
        return when(from_key, extract(key, name)).when(from_value, extract(value, name))

    return (
        records_df.withColumn("_key", strict_json.parse_document(raw_key))
        .withColumn("_value", strict_json.parse_document(raw_value))
        .withColumn("status", status)
        .withColumns(
            {name: get_field(name) for name in FIELD_TYPES if name in in_key | in_value}
        )
        .drop("_key", "_value")
    )


def is_readable() -> Column:
    """Return whether a decoded record is a valid upsert or delete."""
    return col("status").isin(*READABLE_STATUSES)


def decoded_log(decoded_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the valid records from an entity's topic as a changelog."""
    return decoded_df.where((col("topic") == entity.topic) & is_readable()).select(
        *entity.fields,
        col("log_offset").alias("seq"),
        "ts",
        (col("status") == "delete").alias("is_delete"),
        "log_partition",
    )


def _topics_by_field(entities: Sequence[Entity], attr_name: str) -> dict[str, Column]:
    """Map each field to a predicate matching the topics that include it.

    :param attr_name: the entity attribute that lists the fields, ``key`` or ``values``.
    """
    topics: dict[str, list[str]] = {}
    for entity in entities:
        for name in getattr(entity, attr_name):
            topics.setdefault(name, []).append(entity.topic)
    return {
        name: col("topic").isin(topic_names) for name, topic_names in topics.items()
    }
