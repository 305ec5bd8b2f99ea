"""Views of the position log: retract stream, latest snapshot and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, max_by, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.model import POSITIONS
from tallyhouse.operators.changelog import to_retract_stream
from tallyhouse.operators.latest import BY_SEQ
from tallyhouse.operators.runs import find_runs
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import output_folder
from tallyhouse.sources.store import Store, Table

POSITION_VERSIONS = Table(
    "position_versions",
    "uid bigint, stock_id string, first_seq bigint, quantity double, "
    "valid_from timestamp, valid_to timestamp, records bigint",
    key=(*POSITIONS.key, "first_seq"),
)


def get_latest_positions(positions: DataFrame) -> DataFrame:
    """Return the latest upsert for each position, with ``is_add`` false if it was later deleted.

    Equivalent to taking each position's latest add or retract message, without sorting the log.
    """
    upsert_seq = when(~col("is_delete"), col("seq"))
    return (
        positions.groupBy(*POSITIONS.key)
        .agg(
            concat_ws("-", *POSITIONS.key).alias("position_key"),
            max_by("quantity", upsert_seq).alias("quantity"),
            F.max(upsert_seq).alias("seq"),
            max_by("ts", upsert_seq).alias("ts"),
            (F.max(upsert_seq) == F.max("seq")).alias("is_add"),
        )
        .where(all_not_null("seq"))
    )


def build_validity_periods(positions: DataFrame) -> DataFrame:
    """Collapse a position's consecutive records with the same quantity into one validity period."""
    position_state = when(~col("is_delete"), struct("quantity"))
    runs = find_runs(
        positions, POSITIONS.key, BY_SEQ, position_state, quantity=F.max("quantity")
    )
    return runs.withColumnsRenamed({"started_at": "valid_from", "ended_at": "valid_to"})


def position_retractions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the position log to add and retract messages for incremental aggregation."""
    return to_retract_stream(Inputs(spark, input_dir).positions, POSITIONS)


def latest_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest row for each position in the log, flagged as active or retracted."""
    return get_latest_positions(Inputs(spark, input_dir).positions)


def position_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table of positions for point-in-time queries."""
    store = Store.open(spark, output_folder(spark, output_dir))
    periods = build_validity_periods(Inputs(spark, input_dir).positions)
    versions = store.replace(POSITION_VERSIONS, periods)
    store.commit()
    return versions
