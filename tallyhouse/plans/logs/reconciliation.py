"""Reconcile ledger entries against cash balances, and positions against trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    rint,
    struct,
    when,
)

from tallyhouse.functions.clock import SECOND, floor_to, to_epoch_millis
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    to_double_columns,
    to_exact,
    exact_sum,
    zero_if_null,
    effective_amount,
)
from tallyhouse.model import CASH, LEDGER, POSITIONS
from tallyhouse.operators.changelog import deduplicate_records
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import BY_SEQ, earliest
from tallyhouse.operators.timeline import Timeline, previous_non_null
from tallyhouse.plans.basics import deduplicate_complete_trades, counted_ledger_records
from tallyhouse.sources.inputs import Inputs

CASH_DELAY = 1 * SECOND
CASH_TOLERANCE = 0.005
QUANTITY_TOLERANCE = 0.0001


def match_entries_to_cash(ledger: DataFrame, cash: DataFrame) -> DataFrame:
    """Match each new ledger entry to its user's cash deltas, within time and amount tolerances.

    The join key is (user, time bucket, amount bucket), and equal deltas in the same millisecond
    are deduplicated. This avoids a join explosion on high-volume accounts.
    """
    entries = earliest(
        counted_ledger_records(ledger).where(all_not_null("inout_value")), LEDGER.key
    )
    time_bucket = floor_to(to_epoch_millis(), CASH_DELAY)
    bucketed_entries = entries.drop("seq").withColumn(
        "cell",
        explode(array(time_bucket - CASH_DELAY, time_bucket, time_bucket + CASH_DELAY)),
    )

    cash_buckets = cash.groupBy("uid", time_bucket.alias("cell")).agg(
        F.min(to_epoch_millis()).alias("first_ms"),
        F.max(to_epoch_millis()).alias("last_ms"),
    )
    in_time_range = to_epoch_millis().between(
        col("first_ms") - CASH_DELAY, col("last_ms") + CASH_DELAY
    )
    with_candidates = (
        bucketed_entries.join(cash_buckets, ["uid", "cell"])
        .where(in_time_range)
        .select("id")
    )

    amount = col("inout_value")
    time_diff_ms = F.abs(col("moved_ms") - to_epoch_millis())
    amount_buckets = array(
        _amount_bucket(amount - 2 * CASH_TOLERANCE),
        _amount_bucket(amount + 2 * CASH_TOLERANCE),
    )
    matches = (
        bucketed_entries.withColumn("band", explode(array_distinct(amount_buckets)))
        .join(_cash_deltas(cash), ["uid", "cell", "band"])
        .where(
            (time_diff_ms <= CASH_DELAY)
            & (F.abs(col("move") - amount) < CASH_TOLERANCE)
        )
        .select("id", struct(time_diff_ms.alias("distance"), "seq").alias("match"))
    )

    best_matches = union_by_name(with_candidates, matches).groupBy("id")
    best_matches = best_matches.agg(
        F.min("match")["seq"].alias("cash_seq"), lit(True).alias("has_candidate")
    )
    status = (
        when(col("cash_seq").isNotNull(), "matched")
        .when(col("has_candidate"), "other_amount")
        .otherwise("no_cash_change")
    )
    return entries.join(best_matches, "id", "left").select(
        "id", "uid", "inout_value", "ts", status.alias("status"), "cash_seq"
    )


def _amount_bucket(amount: Column) -> Column:
    return rint(amount / (8 * CASH_TOLERANCE))


def _cash_deltas(cash: DataFrame) -> DataFrame:
    balance = effective_amount("cash_value")
    return (
        Timeline.fit(cash, CASH.key, BY_SEQ)
        .scan(
            deduplicate_records(cash, CASH.key),
            seeds_from=cash,
            before=previous_non_null(balance),
        )
        .withColumn("move", balance - zero_if_null("before"))
        .groupBy("uid", to_epoch_millis().alias("moved_ms"), "move")
        .agg(F.min("seq").alias("seq"))
        .withColumn("cell", floor_to(col("moved_ms"), CASH_DELAY))
        .withColumn("band", _amount_bucket(col("move")))
    )


def find_unexplained_changes(positions: DataFrame, trades: DataFrame) -> DataFrame:
    """Return positions whose quantity change differs from net trades since their first record."""
    key = list(POSITIONS.key)
    position_summary = positions.groupBy(*key).agg(
        min_by(effective_amount("quantity"), "seq").alias("first_quantity"),
        max_by(effective_amount("quantity"), "seq").alias("last_quantity"),
        min_by("ts", "seq").alias("opened_at"),
    )
    later_trades = (
        lookup_join(
            deduplicate_complete_trades(trades),
            position_summary.select(*key, "opened_at"),
            key,
            "left",
        )
        .where(isnull("opened_at") | (col("ts") > col("opened_at")))
        .select(*key, "quantity")
    )
    first_qty = zero_if_null(F.max("first_quantity"))
    last_qty = zero_if_null(F.max("last_quantity"))
    traded_qty = exact_sum("quantity")
    return (
        union_by_name(position_summary, later_trades)
        .groupBy(*key)
        .agg(
            first_qty.alias("first_quantity"),
            last_qty.alias("last_quantity"),
            count("quantity").alias("trades"),
            *to_double_columns(
                traded=traded_qty,
                unexplained=to_exact(last_qty) - to_exact(first_qty) - traded_qty,
            ),
        )
        .where(F.abs("unexplained") > QUANTITY_TOLERANCE)
    )


def ledger_cash_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each deposit or withdrawal appears in the user's cash balance within one second."""
    inputs = Inputs(spark, input_dir)
    return match_entries_to_cash(inputs.ledger, inputs.cash)


def position_trade_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return positions whose quantity change does not reconcile with the trade journal."""
    inputs = Inputs(spark, input_dir)
    return find_unexplained_changes(inputs.positions, inputs.trades)
