"""Data quality checks for missing events, faulty producers and inconsistent stock ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import first_matching_rule, all_not_null
from tallyhouse.functions.text import normalize_upper
from tallyhouse.operators.changelog import with_lateness
from tallyhouse.operators.combine import union_by_name, union_with_tag
from tallyhouse.operators.latest import BY_SEQ
from tallyhouse.operators.timeline import Timeline, previous_non_null
from tallyhouse.sources.change_events import (
    KEY_FIELDS,
    interpret,
    is_key_field,
    mask_row_image,
    filter_valid_events,
)
from tallyhouse.sources.inputs import LOG_TABLES, Inputs
from tallyhouse.sources.scratch import materialize


def find_breaks(events: DataFrame) -> DataFrame:
    """Return CDC events that are invalid or inconsistent with the previous event for their key."""
    events = interpret(events)
    keyed_events = filter_valid_events(events).select(
        "source_table",
        *(when(is_key_field(name), col(name)).alias(name) for name in KEY_FIELDS),
        "seq",
        "op",
        when(col("before_row").isNotNull(), mask_row_image("before_row")).alias(
            "before"
        ),
        mask_row_image("after_row").alias("after"),
    )
    timeline = Timeline.fit(keyed_events, ("source_table", *KEY_FIELDS), BY_SEQ)
    previous_event = previous_non_null(struct("seq", "op", "after"))
    with_previous = timeline.scan(
        keyed_events.distinct(), seeds_from=keyed_events, last=previous_event
    )

    op = col("op")
    row_exists = (col("last.op") != "d").eqNullSafe(True)
    requires_row = op.isin("u", "d")
    problem = first_matching_rule(
        already_there=(op == "c") & row_exists,
        missing_row=requires_row & ~row_exists,
        no_before=requires_row & isnull("before"),
        before_differs=requires_row & ~col("before").eqNullSafe(col("last.after")),
    )
    event_cols = ("seq", "source_table", "op")
    previous_seq = col("last.seq").alias("previous_seq")
    checked = with_previous.select(*event_cols, problem.alias("problem"), previous_seq)
    invalid = events.where(all_not_null("reason")).select(
        *event_cols, lit("invalid").alias("problem")
    )
    return union_by_name(checked.where(all_not_null("problem")), invalid.distinct())


def profile_partitions(logs: dict[str, DataFrame]) -> DataFrame:
    """Compute redelivery, delete, null amount and lateness metrics for each log partition."""

    def select_audit_columns(name: str) -> DataFrame:
        entity = LOG_TABLES[name]
        has_null_amount = ~col("is_delete") & isnull(entity.amount)
        metadata_cols = ("log_partition", "seq", "ts")
        return logs[name].select(
            *entity.key, *metadata_cols, "is_delete", has_null_amount.alias("no_amount")
        )

    partition_cols = ("log_name", "log_partition")
    delivered = union_with_tag(
        "log_name", **{name: select_audit_columns(name) for name in logs}
    )
    deduplicated = delivered.groupBy(*delivered.columns).agg(count("*").alias("copies"))
    key = struct(*(name for name in KEY_FIELDS if name in delivered.columns))
    return (
        with_lateness(deduplicated, partition_cols, delivered)
        .groupBy(*partition_cols)
        .agg(
            F.sum("copies").alias("delivered"),
            count("*").alias("records"),
            count_distinct(key).alias("distinct_keys"),
            count_if("is_delete").alias("deletes"),
            count_if("no_amount").alias("null_amounts"),
            count_if(col("late_ms") > 0).alias("late_records"),
            F.max("late_ms").alias("max_late_ms"),
        )
    )


def find_spelling_variants(
    positions: DataFrame, quotes: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return stock ids that differ only in case or surrounding spaces, with counts per source."""
    sources = {
        "position_records": positions.select("stock_id", "uid", "seq"),
        "quote_records": quotes.select("stock_id", "seq"),
        "trades": trades.select("stock_id", "trade_id"),
    }
    variants = materialize(
        union_with_tag(
            "used_in", **{name: df.distinct() for name, df in sources.items()}
        )
        .where(all_not_null("stock_id"))
        .groupBy("stock_id")
        .agg(*(count_if(col("used_in") == name).alias(name) for name in sources))
        .withColumn("folded_id", normalize_upper("stock_id"))
    )
    variant_counts = variants.groupBy("folded_id").agg(count("*").alias("spellings"))
    return variants.join(
        variant_counts.where(col("spellings") > 1), "folded_id"
    ).select("stock_id", "folded_id", "spellings", *sources)


def change_feed_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect missing or corrupt CDC events by comparing consecutive events for each key."""
    return find_breaks(Inputs(spark, input_dir).table("change_feed"))


def log_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each partition of the four logs to tune allowed lateness and find faulty producers."""
    inputs = Inputs(spark, input_dir)
    return profile_partitions({name: inputs.table(name) for name in LOG_TABLES})


def stock_id_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find spelling variants of stock ids, which other jobs treat as different stocks."""
    inputs = Inputs(spark, input_dir)
    return find_spelling_variants(inputs.positions, inputs.quotes, inputs.trades)
