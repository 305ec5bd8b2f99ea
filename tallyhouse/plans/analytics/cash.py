"""Cash reports: margin usage, average balances for interest, and deposits and withdrawals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.functions.clock import (
    DAY,
    HOUR,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
    to_utc_date,
)
from tallyhouse.functions.money import (
    negative_part,
    positive_part,
    effective_amount,
    exact_sum_as_double,
)
from tallyhouse.functions.text import normalize_lower
from tallyhouse.model import CASH, LEDGER
from tallyhouse.operators.changelog import get_current_rows, deduplicate_records
from tallyhouse.operators.combine import max_timestamp_millis, with_subtotals
from tallyhouse.operators.latest import BY_TIME
from tallyhouse.operators.runs import find_runs
from tallyhouse.operators.series import explode_range
from tallyhouse.operators.timeline import Timeline, previous_non_null
from tallyhouse.sources.inputs import Inputs


def find_overdrafts(cash: DataFrame) -> DataFrame:
    """Find each run of negative balances. Ongoing runs are measured to the end of the log."""
    is_overdrawn = when(effective_amount("cash_value") < 0, True)
    episodes = find_runs(
        cash, CASH.key, BY_TIME, is_overdrawn, lowest_cash=F.min("cash_value")
    )
    duration_ms = coalesce(
        to_epoch_millis("ended_at"), max_timestamp_millis(cash)
    ) - to_epoch_millis("started_at")
    return episodes.withColumn("duration_ms", duration_ms).select(
        "uid",
        "first_seq",
        "started_at",
        "ended_at",
        "duration_ms",
        "lowest_cash",
        "records",
    )


def compute_average_daily_balances(cash: DataFrame) -> DataFrame:
    """Compute the time-weighted average cash balance and debit per user and UTC date."""
    records = deduplicate_records(cash, CASH.key)
    intervals = (
        Timeline.fit(cash, CASH.key, BY_TIME)
        .scan(
            records,
            backward=True,
            seeds_from=cash,
            until=previous_non_null(to_epoch_millis()),
        )
        .withColumn("until", coalesce("until", max_timestamp_millis(cash)))
        .where(col("until") > to_epoch_millis())
    )
    duration_ms = least("until", col("day") + DAY) - greatest(to_epoch_millis(), "day")

    def time_weighted_avg(amount: Column) -> Column:
        return F.sum(amount * duration_ms) / F.sum(duration_ms)

    return (
        explode_range(
            intervals, "day", floor_to(to_epoch_millis(), DAY), col("until") - 1, DAY
        )
        .groupBy("uid", to_utc_date(col("day")).alias("balance_date"))
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            time_weighted_avg(effective_amount("cash_value")).alias("average_cash"),
            time_weighted_avg(negative_part(effective_amount("cash_value"))).alias(
                "average_debit"
            ),
        )
    )


def aggregate_cash_flows(ledger: DataFrame) -> DataFrame:
    """Sum active ledger entries by type and hour, with subtotals for each and a grand total."""
    entries = get_current_rows(ledger, LEDGER).select(
        "uid",
        "inout_value",
        normalize_lower(coalesce("inout_type", lit(""))).alias("entry_type"),
        from_epoch_millis(floor_to(to_epoch_millis(), HOUR)).alias("hour_start"),
    )
    return with_subtotals(
        entries,
        by=("entry_type", "hour_start"),
        grains=("type_hour", "type", "hour", "all"),
        entries=count("entry_type"),
        users=count_distinct("uid"),
        paid_in=exact_sum_as_double(positive_part("inout_value")),
        paid_out=exact_sum_as_double(negative_part("inout_value")),
    )


def overdraft_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every period in which a user traded on margin, with its duration and lowest balance."""
    return find_overdrafts(Inputs(spark, input_dir).cash)


def average_cash_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute time-weighted daily cash balances and debits, the basis for interest and charges."""
    return compute_average_daily_balances(Inputs(spark, input_dir).cash)


def ledger_flow_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report inflows and outflows by entry type and hour, with subtotals and a grand total."""
    return aggregate_cash_flows(Inputs(spark, input_dir).ledger)
