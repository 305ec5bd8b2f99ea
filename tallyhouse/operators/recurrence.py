"""First-order linear recurrences over ordered rows, such as a moving average cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.kernels import compose_earlier_steps
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import materialize


def solve_recurrence(
    df: DataFrame, timeline: Timeline, factor: Column, term: Column
) -> DataFrame:
    """Add ``before`` and ``after = factor * before + term`` per key, starting from 0.

    Each step is an affine function, so consecutive steps compose into one. Each slice of a hot key
    is therefore solved independently, and composing the preceding slices gives its initial value.
    """
    key, input_cols = list(timeline.key), df.columns
    steps = df.withColumns(
        {"_factor": factor.cast("double"), "_term": term.cast("double")}
    )
    before = col("_offset")
    if timeline.is_cut:
        steps = materialize(
            _compose_steps(
                timeline.with_slices(steps), [*key, "_slice"], timeline.order
            )
        )
        last_steps = get_latest_rows(
            steps.where(all_not_null("_slice")), [*key, "_slice"], timeline.order
        )
        slice_steps = last_steps.select(
            *key,
            "_slice",
            (col("_factor") * col("_scale")).alias("_factor"),
            (col("_factor") * col("_offset") + col("_term")).alias("_term"),
        )
        initial_values = _compose_steps(slice_steps, key, ["_slice"])
        initial_values = initial_values.select(
            *key, "_slice", col("_offset").alias("_start")
        )
        steps = steps.join(initial_values, [*key, "_slice"], "left")
        before += col("_scale") * zero_if_null("_start")
    else:
        steps = _compose_steps(steps, key, timeline.order)
    after = col("_factor") * before + col("_term")
    return steps.select(*input_cols, before.alias("before"), after.alias("after"))


def _compose_steps(
    steps: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    is_first_row = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)) == 1
    )
    steps = steps.withColumn("_opens", is_first_row).sortWithinPartitions(
        *partition_cols, *order
    )
    schema = (
        StructType(list(steps.schema)).add("_scale", "double").add("_offset", "double")
    )
    return steps.mapInArrow(compose_earlier_steps, schema)
