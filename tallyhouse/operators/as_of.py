"""As-of join: match each row to the nearest fact with the same key, without a range join.

Rows and facts are unioned and sorted, and each fact is forward-filled into the rows that follow it.
Hot keys are split into :class:`Timeline` slices, and each slice is seeded with the fact in effect
at its start. With or without hot keys, both sides are shuffled once and the rows are computed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    rand,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.clock import sequence_or_null
from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.latest import BY_TIME
from tallyhouse.operators.timeline import Timeline


def join_as_of(
    df: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    values: dict[str, Column],
    *,
    order: Sequence[str] = BY_TIME,
    strict: bool = False,
    forward: bool = False,
    or_first: bool = False,
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Add ``values`` from the key's latest fact at or before each row, or nulls if there is none.

    Duplicate rows are returned at least once. Deduplicating is cheaper after the join than before.

    :param values: columns to add, as expressions over ``facts``.
    :param order: the as-of column shared by both sides, followed by any tiebreakers for facts.
    :param strict: exclude facts at exactly the same time as the row.
    :param forward: reverse the direction and match the first fact at or after the row.
    :param or_first: fall back to the key's first fact for rows that precede all of its facts.
    :param like: cheap-to-compute proxies distributed like the two sides, used to detect hot keys.
    """
    on, *tiebreakers = order
    row_side = 1 if strict == forward else -1
    tie_columns = {f"_tie_{name}": col(name) for name in tiebreakers}

    def tag_rows(source: DataFrame, salt: Column) -> DataFrame:
        # Rows with the same time all match the same fact, so they can be split across slices.
        return source.withColumns({"_side": lit(row_side), "_spread": salt})

    def tag_facts(source: DataFrame, *columns: Column) -> DataFrame:
        return source.select(
            *key, on, lit(0).alias("_side"), *alias_columns(tie_columns), *columns
        )

    proxy_rows, proxy_facts = like or (df, facts)
    proxy = union_by_name(
        tag_rows(proxy_rows.select(*key, on), xxhash64(rand(1))), tag_facts(proxy_facts)
    )
    sort_columns = (on, "_side", *tie_columns)
    timeline = Timeline.fit(proxy, key, (*sort_columns, "_spread"))

    columns, partition_by = df.columns, list(key)
    order_by = [(desc if forward else asc)(name) for name in sort_columns]
    facts = tag_facts(facts, struct(*alias_columns(values)).alias("_fact"))
    if timeline.is_cut:
        combined = union_by_name(tag_rows(df, xxhash64(*columns)), facts)
        combined = timeline.with_slices(
            combined.distinct() if timeline.has_crowded_point else combined
        )
        combined = union_by_name(
            combined, _slice_boundary_facts(facts, timeline, forward, or_first)
        )
        seeds_first = isnotnull("_side")
        partition_by = [*partition_by, "_slice"]
        order_by = [seeds_first, *order_by]
    else:
        combined = union_by_name(tag_rows(df, lit(0)), facts)

    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    fact = last("_fact", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if or_first:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fact = coalesce(fact, first("_fact", ignorenulls=True).over(unbounded_window))
    return (
        combined.withColumn("_fact", fact)
        .where(col("_side") == row_side)
        .select(*columns, "_fact.*")
    )


def _slice_boundary_facts(
    facts: DataFrame, timeline: Timeline, forward: bool, or_first: bool
) -> DataFrame:
    """Return the seed fact for each slice of a hot key, including slices that have no facts.

    A slice's last fact seeds the following slices, up to and including the next one with facts.
    With ``or_first``, the key's first fact is also backfilled into the slices before it.
    """
    sort_key = struct(*timeline.order)
    first_by, last_by = (max_by, min_by) if forward else (min_by, max_by)

    def reverse_if_forward(index_column: str) -> Column:
        return col("_last_slice") - col(index_column) if forward else col(index_column)

    boundary_facts = (
        timeline.with_slices(facts.withColumn("_spread", lit(None).cast("bigint")))
        .where(all_not_null("_last_slice"))
        .groupBy(
            *timeline.key, "_last_slice", reverse_if_forward("_slice").alias("turn")
        )
        .agg(
            first_by("_fact", sort_key).alias("first"),
            last_by("_fact", sort_key).alias("last"),
        )
    )
    window = Window.partitionBy(*timeline.key).orderBy("turn")
    scan_index = col("turn")
    should_backfill = lit(or_first) & isnull(lag(scan_index).over(window))
    target_slices = sequence_or_null(
        when(should_backfill, 0).otherwise(scan_index + 1),
        coalesce(lead(scan_index).over(window), "_last_slice"),
        1,
    )
    fact = when(col("seeded") > scan_index, col("last")).otherwise(col("first"))
    return (
        boundary_facts.withColumn("seeded", target_slices)
        .withColumn("seeded", explode("seeded"))
        .select(
            *timeline.key,
            reverse_if_forward("seeded").cast("int").alias("_slice"),
            fact.alias("_fact"),
        )
    )
