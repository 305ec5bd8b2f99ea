"""Test table storage, record codecs, the database and Kafka adapters, and scratch space."""

import pickle
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tallyhouse.model import CASH, LEDGER
from tallyhouse.plans.accounts.publishing import ASSET_TABLE, PROFIT_TREND
from tallyhouse.plans.logs.topics import (
    COMPACTED_RECORDS,
    UNREADABLE_RECORDS,
    compact,
    compact_topic_records,
    decode_distinct_records,
    decode_topic_records,
    typed_log_table,
)
from tallyhouse.session import overridden
from tallyhouse.sources import database, files, scratch
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import LOG_TABLES, RECORD_SCHEMA, Inputs, InputStreams
from tallyhouse.sources.kafka import Kafka
from tallyhouse.sources.logs import BatchLog, Topic
from tallyhouse.sources.records import decode, decode_trusted, decoded_log, encode
from tallyhouse.sources.store import MERGE_FACTOR, Store, Table
from tallyhouse.streaming.job import StreamOptions
from tallyhouse.streaming.system import AccountSystem
from tests.building import timestamp_at, cash, ledger_entry, quote, rows, write_tables
from tests.comparing import assert_same_rows

AMOUNTS_TABLE = Table(
    "amounts", "uid bigint, seq bigint, amount double", ("uid",), ("seq",)
)


def values(spark, *data):
    return spark.createDataFrame(list(data), AMOUNTS_TABLE.schema)


def test_store_compaction_keeps_highest_version(spark, tmp_path):
    table = Table(
        "flags", "uid bigint, seq bigint, is_delete boolean", ("uid",), ("seq",)
    )
    for batch_id in range(MERGE_FACTOR + 1):
        store = Store.open(spark, str(tmp_path))
        changes = [
            (1, batch_id, False),
            (2, -batch_id, False),
            (3, -batch_id, batch_id == 0),
        ]
        store.upsert(table, spark.createDataFrame(changes, table.schema))
        store.commit()
    store = Store.open(spark, str(tmp_path))
    assert store.commits == MERGE_FACTOR + 1
    assert rows(store.read(table)) == [(1, MERGE_FACTOR), (2, 0)]
    assert len(store.parts[table.name]) == 2
    assert len(store.unused_folders()) == MERGE_FACTOR


def test_store_hides_uncommitted_writes_and_rejects_conflicting_commit(spark, tmp_path):
    first = Store.open(spark, str(tmp_path))
    second = Store.open(spark, str(tmp_path))
    first.replace(AMOUNTS_TABLE, values(spark, (1, 1, 1.0)))
    second.replace(AMOUNTS_TABLE, values(spark, (2, 2, 2.0)))
    assert rows(Store.open(spark, str(tmp_path)).read(AMOUNTS_TABLE)) == []
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert rows(Store.open(spark, str(tmp_path)).read(AMOUNTS_TABLE)) == [(1, 1, 1)]


def test_batch_log_ignores_failed_and_duplicate_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), AMOUNTS_TABLE.schema)
    values(spark, (9, 9, 9.0)).write.parquet(str(tmp_path / "_drafts" / "abandoned"))
    log.append(0, values(spark, (1, 1, 1.0)))
    assert (
        rows(log.append(0, values(spark, (2, 2, 2.0))))
        == rows(log.read())
        == [(1, 1, 1)]
    )


@pytest.mark.parametrize("name", LOG_TABLES)
def test_log_encoding_round_trip(spark, awkward_dir, name):
    entity = LOG_TABLES[name]
    log_df = Inputs(spark, str(awkward_dir)).table(name).drop("log_partition")
    encoded_df = scratch.materialize(encode(log_df, entity))
    assert rows(decode_trusted(encoded_df, entity), *log_df.columns) == rows(log_df)
    assert rows(decoded_log(decode(encoded_df), entity), *log_df.columns) == rows(
        log_df
    )


# Synthetic edge-case and malformed records: (key, value, expected status).
RECORDS = [
    (b'{"id":1}', b'{"inout_value":1e2,"x":{"uid":"deep"}}', "upsert"),
    (b'\n{ "\\u0069d" : -9223372036854775808 } ', b"{}", "upsert"),
    (b'{"id":1}', b'{"id":"ignored","uid":null,"UID":"other"}', "upsert"),
    (
        b'{"id":1}',
        b'{"inout_value":123456789012345678901234567890123456789012}',
        "upsert",
    ),
    (b'{"id":1}', b'{"memo":{"again":1,"again":2}}', "upsert"),
    (b'{"id":1}', None, "delete"),
    *(
        (key, None, "bad_key")
        for key in (
            None,
            b"",
            b"{}",
            b'{"ID":1}',
            b'{"id":null}',
            b'{"id":"1"}',
            b'{"id":1.0}',
            b'{"id":true}',
            b'{"id":01}',
            b'{"id":9223372036854775808}',
            b"{'id':1}",
            b'[{"id":1}]',
        )
    ),
    *(
        (b'{"id":1}', value, "bad_value")
        for value in (
            b"",
            b"null",
            b"{}{}",
            b"{},{}",
            b"{}]",
            b"{},1]",
            b'{"uid":1,}',
            b'{"uid":1',
            b'{"uid":1.5}',
            b'{"inout_type":5}',
            b'{"inout_type":"\xff"}',
            b'{"inout_type":"a\nb"}',
            b'{"inout_value":"1"}',
            b'{"inout_value":NaN}',
            b'{"inout_value":1e999}',
            b'{"inout_value":[1]}',
            b"\xef\xbb\xbf{}",
        )
    ),
]


def create_ledger_records_df(spark, records):
    data = [
        ("ledger", 0, offset, timestamp_at(0), *record[:2])
        for offset, record in enumerate(records)
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_decoding_is_strict(spark):
    statuses = rows(
        decode_distinct_records(create_ledger_records_df(spark, RECORDS)),
        "log_offset",
        "status",
    )
    assert [(*RECORDS[offset][:2], status) for offset, status in statuses] == RECORDS


def test_decode_trusted_raises_on_malformed_record(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        decode_trusted(
            create_ledger_records_df(spark, [(b'{"id":1}', b'{"uid":')]), LEDGER
        ).collect()


def test_decoding_stores_typed_logs_and_quarantines_invalid_records(
    spark, awkward_dir, tmp_path
):
    decoded_df = decode_topic_records(spark, str(awkward_dir), str(tmp_path))
    store = Store.open(spark, str(tmp_path))
    inputs = Inputs(spark, str(awkward_dir))
    is_valid = col("status").isin("upsert", "delete")
    cash_df = decoded_df.where(is_valid & (col("topic") == "cash"))
    assert store.read(typed_log_table(CASH)).count() == cash_df.count()
    invalid_df = store.read(UNREADABLE_RECORDS)
    assert invalid_df.count() == decoded_df.where(~is_valid).count() > 0
    assert invalid_df.drop("status").exceptAll(inputs.table("topic_records")).isEmpty()


def test_compaction_preserves_bytes_and_is_idempotent(spark, awkward_dir, tmp_path):
    raw_df = Inputs(spark, str(awkward_dir)).table("topic_records")
    compact_topic_records(spark, str(awkward_dir), str(tmp_path))
    compacted_df = (
        Store.open(spark, str(tmp_path)).read(COMPACTED_RECORDS).select(*raw_df.columns)
    )
    assert compacted_df.exceptAll(raw_df).isEmpty()
    assert rows(compact(compacted_df), *raw_df.columns) == rows(compacted_df)


def test_compaction_preserves_topics_with_path_unsafe_names(spark, tmp_path):
    topics = ["", "%2F", "../up", "Cash", "cash", "x" * 300]
    record = {
        "log_partition": 0,
        "log_offset": 1,
        "ts": timestamp_at(0),
        "record_key": b"k",
    }
    write_tables(
        tmp_path, topic_records=[record | {"topic": topic} for topic in topics]
    )
    assert rows(compact_topic_records(spark, str(tmp_path)), "topic") == [
        (t,) for t in topics
    ]


def test_compacted_log_supports_appends_and_existing_and_new_consumers(
    spark, tmp_path, monkeypatch
):
    log = Topic(spark, str(tmp_path), CASH)

    def append_batch(batch_id, *records):
        data = [(uid, None, seq, timestamp_at(-seq), uid == 2) for uid, seq in records]
        log.append(batch_id, spark.createDataFrame(data, CASH.log_schema))

    def consume(consumer_name):
        path = str(tmp_path / consumer_name)
        writer = log.stream(path).writeStream.option(
            "checkpointLocation", f"{path}/checkpoint"
        )
        writer.trigger(availableNow=True).start(f"{path}/seen").awaitTermination()
        return rows(spark.read.parquet(f"{path}/seen"), "uid", "seq")

    append_batch(0, (1, 1), (2, 2))
    append_batch(1, (1, 3), (1, 4))
    uncompacted_rows = consume("old")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "publish", None)
        log.compact()
    assert rows(log.read(), "uid", "seq") == uncompacted_rows

    assert (log.compact(), log.compact()) == ((4, 2), (2, 2))
    append_batch(1, (1, 3), (1, 4))
    append_batch(2, (1, 5))
    assert consume("new") == rows(log.read(), "uid", "seq") == [(1, 4), (1, 5), (2, 2)]
    assert log.compact() == (3, 2)
    assert consume("old") == sorted([*uncompacted_rows, (1, 5)])
    assert consume("new") == [(1, 4), (1, 5), (2, 2)]
    assert len(log.records.unused_folders()) == 3


def test_database_round_trips_strings_and_partitions_reads_by_range(spark, monkeypatch):
    monkeypatch.setattr(database, "ROWS_PER_CONNECTION", 2)
    db = Database.configured(spark)
    table = Table("notes", "code string, note string", ("code",))
    data = [("", None), (" ", ""), ("A", "'"), ("A ", " x "), ("a", "\U0001f600" * 128)]
    db.create_table(table)
    for _ in range(2):
        db.upsert(table, spark.createDataFrame(data, table.schema))
    assert rows(db.read(table)) == data
    assert db.read(table).rdd.getNumPartitions() == 3


def test_database_upsert_handles_failed_duplicate_and_out_of_order_batches(spark):
    db = Database.configured(spark)
    db.create_table(AMOUNTS_TABLE)
    newer_df = values(spark, (1, 5, 50.0), (1, 4, 40.0), (2, 1, None))
    with pytest.raises(Exception, match="interrupted"):
        failing_col = when(col("uid") == 2, raise_error("interrupted")).otherwise(1.0)
        db.upsert(AMOUNTS_TABLE, newer_df.withColumn("amount", failing_col))
    assert rows(db.read(AMOUNTS_TABLE)) == []
    for batch_df in (newer_df, values(spark, (1, 3, 30.0), (3, 1, 1.0)), newer_df):
        db.create_table(AMOUNTS_TABLE)
        db.upsert(AMOUNTS_TABLE, batch_df)
    assert rows(db.read(AMOUNTS_TABLE)) == [(1, 5, 50), (2, 1, None), (3, 1, 1)]


def test_database_reads_are_partitioned_by_key_and_push_down_filters(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(database, "ROWS_PER_CONNECTION", 10)
    db = Database.configured(spark)
    db.create_table(AMOUNTS_TABLE)
    db.upsert(AMOUNTS_TABLE, values(spark, *((uid, 1, 1.0) for uid in range(-15, 15))))
    stored_df = db.read(AMOUNTS_TABLE)
    partition_sizes = dict(rows(stored_df.groupBy(spark_partition_id()).count()))
    assert (len(partition_sizes), sum(partition_sizes.values())) == (3, 30)
    stored_df.where(col("uid") == 3).explain()
    assert "EqualTo(uid,3)" in capsys.readouterr().out


@pytest.mark.independent
def test_streaming_jobs_populate_database_and_serve_lookups(spark, tmp_path):
    write_tables(
        tmp_path,
        cash_log=[cash(1, 0, 1, 5.0), cash(2, 200, 1, 6.0)],
        ledger_log=[ledger_entry(1, 0, 1, 1, 2.0)],
        lookup_requests=[
            {"request_id": 1, "kind": "profit", "uid": 1, "ts": timestamp_at(0)}
        ],
    )
    options = StreamOptions(database=Database.configured(spark))
    system = AccountSystem(InputStreams(spark, str(tmp_path)), options=options)
    system.finish()
    assert rows(options.database.read(ASSET_TABLE)) == [(1, 6, 0, 6)]
    trend_df = options.database.read(PROFIT_TREND.table)
    assert_same_rows(trend_df, system.profit_trend.result())
    assert rows(
        system.answer(Inputs(spark, str(tmp_path)).requests), "profit_value"
    ) == [(4,)]


def create_fake_kafka_source():
    """Return a fake Kafka source that uses `kafka.bootstrap.servers` as its storage directory."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, iterator):
            messages = [(*row[:3], list(map(tuple, row.headers))) for row in iterator]
            (self.folder / uuid4().hex).write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, folder, topic):
            self.folder, self.topic = folder, topic

        def initialOffset(self):
            return {"done": 0}

        def read(self, start):
            return iter(
                [] if start["done"] else self.readBetweenOffsets(start, None)
            ), {"done": 1}

        def readBetweenOffsets(self, start, end):
            return [
                (*message, partition, offset, sent_at)
                for partition, path in enumerate(sorted(self.folder.iterdir()))
                for offset, message in enumerate(pickle.loads(path.read_bytes()))
                if message[0] == self.topic
            ]

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            metadata_ddl = "partition int, offset long, timestamp timestamp"
            headers_ddl = "headers array<struct<key: string, value: binary>>"
            return (
                f"topic string, key binary, value binary, {headers_ddl}, {metadata_ddl}"
            )

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(Path(self.options["kafka.bootstrap.servers"]))

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(
                Path(self.options["kafka.bootstrap.servers"]), self.options["subscribe"]
            )

    sent_at = timestamp_at(0)
    return FakeKafkaSource


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, conf), overridden(
        spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    ):
        file_paths = scratch.materialize(spark.range(3)).inputFiles()
    assert file_paths
    assert all(str(tmp_path) in path for path in file_paths)


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    with pytest.raises(ValueError, match="all executors"):
        scratch.materialize(spark.range(1))


def test_cluster_requires_shared_database(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda session: False)
    with pytest.raises(ValueError, match="all executors"):
        Database.configured(spark)
