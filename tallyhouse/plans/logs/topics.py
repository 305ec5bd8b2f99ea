"""Jobs that decode, compact and rebuild accounts from archived raw topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.model import ASSETS, PROFITS, SOURCE_ENTITIES, SOURCE_FIELDS, Entity
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.plans.accounts.lookups import (
    CURRENT_ASSETS,
    CURRENT_PROFITS,
    write_current_values,
)
from tallyhouse.plans.accounts.valuation import value_as_booked
from tallyhouse.session import concurrently, overridden
from tallyhouse.sources.inputs import RECORD_SCHEMA, Inputs
from tallyhouse.sources.records import (
    DECODE_SETTINGS,
    RECORD_POSITION_COLUMNS,
    decode,
    decoded_log,
    is_readable,
)
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store, Table

UNREADABLE_RECORDS = Table("unreadable_records", f"{RECORD_SCHEMA}, status string")
COMPACTED_RECORDS = Table(
    "compacted_records",
    f"{RECORD_SCHEMA}, superseded bigint, shelf string",
    partition_by=("shelf",),
)


def typed_log_table(entity: Entity) -> Table:
    """Return the table that holds a topic's decoded records."""
    return Table(f"{entity.topic}_log", f"{entity.log_schema}, log_partition int")


def decode_distinct_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and decode each once, keeping raw bytes only for unreadable records."""
    raw_cols = {
        name: when(~is_readable(), col(name)) for name in ("record_key", "record_value")
    }
    with overridden(records.sparkSession, DECODE_SETTINGS):
        return materialize(decode(records.distinct()).withColumns(raw_cols))


def compact(records: DataFrame) -> DataFrame:
    """Return the highest-offset record per key, with a count of the records it ``superseded``.

    Payloads are not parsed. The count uses only offsets, so superseded values are not shuffled.
    """
    key = ["topic", "log_partition", "record_key"]
    keyed_records = records.where(all_not_null("record_key"))
    counts = keyed_records.groupBy(*key).agg(
        (count_distinct("log_offset") - 1).alias("superseded")
    )
    return get_latest_rows(keyed_records, key, ["log_offset"]).join(counts, key)


def decode_topic_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode raw JSON records into one typed log per topic and quarantine unreadable records."""
    store = Store.open(spark, output_folder(spark, output_dir))
    decoded = decode_distinct_records(Inputs(spark, input_dir).table("topic_records"))
    logs = {
        typed_log_table(entity): decoded_log(decoded, entity)
        for entity in SOURCE_ENTITIES
    }
    store.replace_all(logs | {UNREADABLE_RECORDS: decoded.where(~is_readable())})
    store.commit()
    return decoded.select(*RECORD_POSITION_COLUMNS, "ts", "status", *SOURCE_FIELDS)


def compact_topic_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact archived logs, keeping only the latest record for each key."""
    store = Store.open(spark, output_folder(spark, output_dir))
    records = Inputs(spark, input_dir).table("topic_records")
    # Topic names are not always valid partition directory names.
    safe_prefix = regexp_extract("topic", "^[a-z_]{0,32}", 0)
    partition_value = concat_ws("-", safe_prefix, F.hex(xxhash64("topic")))
    compacted = store.replace(
        COMPACTED_RECORDS, compact(records).withColumn("shelf", partition_value)
    )
    store.commit()
    value_bytes = length("record_value").cast("bigint").alias("value_bytes")
    return compacted.select(*RECORD_POSITION_COLUMNS, "ts", value_bytes, "superseded")


def accounts_from_raw_topics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the current asset and profit tables directly from raw log records."""
    store = Store.open(spark, output_folder(spark, output_dir))
    decoded = decode_distinct_records(Inputs(spark, input_dir).table("topic_records"))
    # A key serialized in two ways can land in two partitions with equal offsets, so break ties by partition.
    logs = [
        decoded_log(decoded, entity).withColumn("seq", struct("seq", "log_partition"))
        for entity in SOURCE_ENTITIES
    ]
    concurrently(
        spark,
        lambda: write_current_values(store, value_as_booked(*logs)),
        lambda: store.replace(UNREADABLE_RECORDS, decoded.where(~is_readable())),
    )
    store.commit()
    accounts = store.read(CURRENT_PROFITS).join(
        store.read(CURRENT_ASSETS), "uid", "left"
    )
    return accounts.select("uid", *ASSETS.values, *PROFITS.values)
