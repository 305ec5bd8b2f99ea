"""Test the query plan properties that most affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, spark_partition_id, udf

from tallyhouse.functions.clock import DAY, MINUTE, SECOND
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.accounts.backfill import rebuild_assets
from tallyhouse.plans.accounts.lookups import look_up_points
from tallyhouse.plans.accounts.pricing import price_position_changes, unpriced_holdings
from tallyhouse.plans.accounts.publishing import ASSET_TREND, build_trend
from tallyhouse.plans.analytics.trading import fifo_realized_profit
from tallyhouse.plans.logs.positions import latest_positions
from tallyhouse.session import concurrently, overridden, shuffle_partitions
from tallyhouse.sources.change_events import interpret
from tallyhouse.sources.inputs import SCHEMAS, Inputs
from tallyhouse.sources.store import Store
from tallyhouse.streaming.replication import ReplicationJob
from tests.building import timestamp_at, cash, rows, write_tables
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (latest_positions, 1),
        (price_position_changes, 1),
        (fifo_realized_profit, 1),
    ],
)
def test_shuffle_count_without_hot_keys(spark, small_dir, job, shuffles):
    plan = get_physical_plan(job(spark, str(small_dir)))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(unpriced_holdings(spark, str(small_dir)))
    assert "IsNotNull(price)" in plan
    assert "struct<stock_id:string,price:double,ts:timestamp,is_delete:boolean>" in plan


def test_unbounded_request_preserves_partition_pruning_for_other_users(spark, tmp_path):
    points_df = spark.range(30).selectExpr(
        "id % 3 AS uid", f"id div 3 * {DAY} AS ts", "1D AS value"
    )
    store = Store.open(spark, str(tmp_path))
    for batch_df in points_df.randomSplit([1.0, 1.0], seed=0):
        store.upsert(ASSET_TREND.table, ASSET_TREND.rows(batch_df))
    requests_df = spark.createDataFrame(
        [(0, 1, 3 * DAY, 4 * DAY), (1, 2, -(2**63), 2**63 - 1)],
        "request_id long, uid long, start_ts long, end_ts long",
    )
    result_df = look_up_points(requests_df, store.read(ASSET_TREND.table))
    assert rows(result_df.groupBy("uid").count()) == [(1, 2), (2, 10)]
    scans = re.findall(r"Scan parquet \n(?:.+\n)+", get_physical_plan(result_df))
    assert len(scans) == 4
    for scan in scans:
        partition_filter = re.search(r"PartitionFilters: .* IN \((3,4|4,3)\)", scan)
        assert f"EqualTo(uid,{1 if partition_filter else 2})" in scan


def test_lookup_join_splits_skewed_partition_when_followed_by_aggregation(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id AS value")
    aqe_prefix = "spark.sql.adaptive"
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        f"{aqe_prefix}.forceOptimizeSkewedJoin": "false",
        f"{aqe_prefix}.skewJoin.skewedPartitionFactor": "1.5",
        f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes": "64k",
        f"{aqe_prefix}.advisoryPartitionSizeInBytes": "64k",
    }
    with overridden(spark, settings):
        sums_df = (
            lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum(expr("id + value")))
        )
        sums_df.collect()
    assert "skew=true" in get_physical_plan(sums_df)


def test_trend_partitions_are_sized_by_output_points_not_input_changes(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.trends.POINTS_PER_TASK", 20_000)
    df = spark.range(1000).selectExpr(
        "id div 2 AS uid",
        f"timestamp_millis(id % 2 * {DAY}) AS ts",
        "id AS seq",
        "1D AS value",
    )
    sizes = dict(
        rows(build_trend(df, SECOND, MINUTE).groupBy(spark_partition_id()).count())
    )
    assert sum(sizes.values()) == 500 * (DAY // MINUTE + 1)
    assert max(sizes.values()) < 50_000


def test_backfill_task_count_scales_with_log_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.session.ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tables(tmp_path, cash_log=[cash(uid, 0, uid, 1.0) for uid in range(1000)])
    assets_df = rebuild_assets(Inputs(session, str(tmp_path)))
    rows_per_file = dict(rows(assets_df.groupBy(input_file_name()).count()))
    assert sum(rows_per_file.values()) == 1000 and max(rows_per_file.values()) < 200
    assert shuffle_partitions(session) == 2


def test_replication_deduplicates_and_repartitions_in_one_shuffle(spark, tmp_path):
    events = [
        (seq, None, "cash", "c", None, None) for seq in (1, 2, 1 << 20, 1, 1 << 20)
    ]
    feed_df = spark.createDataFrame(events, SCHEMAS["change_feed"])
    job = ReplicationJob(feed_df, str(tmp_path))
    new_events_df = job.unseen(job.store(), feed_df)
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(new_events_df))) == 1
    assert rows(new_events_df, "seq") == [(1,), (2,), (1 << 20,)]


def test_replication_parses_events_once_before_concurrent_writes(
    spark, tmp_path, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    counts_at_fan_out = []

    @udf
    def count_calls(op):
        parse_count.add(1)
        return op

    def concurrently_spy(*args):
        counts_at_fan_out.append(parse_count.value)
        return concurrently(*args)

    module = "tallyhouse.streaming.replication"
    monkeypatch.setattr(f"{module}.concurrently", concurrently_spy)
    monkeypatch.setattr(
        f"{module}.interpret",
        lambda df: interpret(df).withColumn("op", count_calls("op")),
    )
    after_images = [
        (1, {"uid": 7}),
        (1, {"uid": 7}),
        (2, {"cash_value": 1.0}),
        (3, None),
    ]
    events = [
        (seq, timestamp_at(0), "cash", "c", None, image) for seq, image in after_images
    ]
    feed_df = spark.createDataFrame(events, SCHEMAS["change_feed"])
    job = ReplicationJob(feed_df, str(tmp_path))
    for batch_id, batch_df in enumerate((feed_df, feed_df, feed_df.limit(0))):
        job.process(batch_df, batch_id)
    assert rows(job.result(), "seq", "uid", "cash_value") == [(1, 7, None)]
    assert rows(job.invalid_events(), "seq", "reason") == [
        (2, "null_key"),
        (3, "missing_row"),
    ]
    assert counts_at_fan_out == [3, 3, 3] and parse_count.value == 3
