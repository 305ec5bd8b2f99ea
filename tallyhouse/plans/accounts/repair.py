"""Correct stored per-minute closing assets for late-arriving records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions.clock import (
    MINUTE,
    SECOND,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
)
from tallyhouse.functions.money import to_double_columns
from tallyhouse.model import CASH, POSITIONS, QUOTES, Entity
from tallyhouse.operators.changelog import deduplicate_records, with_lateness
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.accounts.history import History, total_assets
from tallyhouse.session import concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store, Table

ALLOWED_LATENESS = 10 * SECOND

CLOSES = Table(
    "minute_closes",
    "uid bigint, minute_start timestamp, total_value double, is_delete boolean",
    key=("uid", "minute_start"),
)


def mark_late(
    log: DataFrame, entity: Entity, allowed_ms: int = ALLOWED_LATENESS
) -> DataFrame:
    """Deduplicate the log and set ``is_late`` on records over ``allowed_ms`` behind their partition."""
    records = with_lateness(
        deduplicate_records(log, entity.key), ["log_partition"], log
    )
    return materialize(
        records.withColumn("is_late", col("late_ms") > allowed_ms).drop("late_ms")
    )


def minute_closes(
    cash: DataFrame, positions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return each user's total assets at the end of every minute in which they changed."""
    return (
        History.of(cash, positions, quotes)
        .closes(floor_to(to_epoch_millis(), MINUTE))
        .select(
            "uid",
            from_epoch_millis("period").alias("minute_start"),
            *to_double_columns(total_value=total_assets())
        )
    )


def merge_corrections(
    store: Store, cash: DataFrame, positions: DataFrame, quotes: DataFrame
) -> None:
    """Upsert corrections to the stored closes, given full logs with late records flagged.

    Only users that a late record can affect are recomputed, and only changed rows are written.
    A late first quote can move a change to another minute, so rows can also be deleted.
    """
    late_quote_stocks = quotes.where("is_late").select("stock_id").distinct()
    affected_records = union_by_name(
        cash.where("is_late"),
        positions.where("is_late"),
        positions.join(late_quote_stocks, "stock_id", "left_semi"),
    )
    affected_users = materialize(affected_records.select("uid").distinct())
    user_logs = (
        lookup_join(log, affected_users, ["uid"], "left_semi")
        for log in (cash, positions)
    )
    recomputed = minute_closes(*user_logs, quotes)
    corrections = (
        _join_old_and_new(store.read(CLOSES, matching=affected_users), recomputed)
        .where(~col("old_total").eqNullSafe(col("new_total")))
        .withColumns(
            {"total_value": col("new_total"), "is_delete": isnull("new_total")}
        )
    )
    store.upsert(CLOSES, corrections)
    store.commit()


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumnRenamed("total_value", "old_total").join(
        new.withColumnRenamed("total_value", "new_total"), list(CLOSES.key), "full"
    )


def repair_late_assets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store minute closes without late records, correct them, and return the old and new totals."""
    store = Store.open(spark, output_folder(spark, output_dir))
    sources = zip(Inputs(spark, input_dir).asset_logs, (CASH, POSITIONS, QUOTES))
    logs = concurrently(
        spark, *(partial(mark_late, log, entity) for log, entity in sources)
    )

    on_time_closes = minute_closes(*(log.where(~col("is_late")) for log in logs))
    old_closes = store.replace(
        CLOSES, on_time_closes.withColumn("is_delete", lit(False))
    )
    store.commit()
    merge_corrections(store, *logs)
    return _join_old_and_new(old_closes, store.read(CLOSES))
