"""Test operators against plain Python references, with and without hot-key slicing."""

from fractions import Fraction
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, least, lit, when

from tallyhouse.functions.clock import SECOND
from tallyhouse.model import POSITIONS
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.changelog import (
    drop_noop_deletes,
    get_latest_messages,
    to_retract_stream,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import tiled_join
from tallyhouse.operators.recurrence import solve_recurrence
from tallyhouse.operators.series import explode_range
from tallyhouse.operators.similar_sets import find_similar_sets
from tallyhouse.operators.timeline import (
    SHARES_SETTING,
    Timeline,
    previous_non_null,
    running_count,
    running_max,
    running_sum,
)
from tallyhouse.operators.windows import debounce
from tallyhouse.plans.logs.positions import get_latest_positions
from tallyhouse.session import overridden
from tallyhouse.sources.inputs import Inputs
from tests.building import DELETE, timestamp_at, position, rows, write_tables
from tests.comparing import assert_same_rows


def generate_skewed_rows(num_rows=400, seed=0):
    """Generate (key, time, seq, value) rows with a hot null key, tied times and nullable values."""
    rng = Random(seed)
    keys = (None, None, None, "a", "a", "b", "c")
    values = (None, None, -3, 1, 2, 8)
    return [
        (rng.choice(keys), rng.randrange(40), seq, rng.choice(values))
        for seq in range(num_rows)
    ]


def create_df(spark, data):
    return spark.createDataFrame(data, "key string, time int, seq bigint, value bigint")


@pytest.mark.parametrize("backward", [False, True])
def test_running_aggregates(either_spark, backward):
    data = generate_skewed_rows()
    df = create_df(either_spark, data)
    value_col = col("value")
    result_df = Timeline.fit(df, ["key"], ["time", "seq"]).scan(
        df,
        backward=backward,
        number=running_count(),
        total=running_sum(value_col),
        greatest=running_max(value_col),
        before=previous_non_null(value_col),
    )
    expected, seen = [], {}
    for key, _, seq, value in sorted(data, key=lambda row: row[1:3], reverse=backward):
        preceding = [x for x in seen.setdefault(key, []) if x is not None]
        seen[key].append(value)
        non_null = [x for x in seen[key] if x is not None]
        aggregates = (sum(non_null), max(non_null)) if non_null else (None, None)
        expected.append(
            (seq, len(seen[key]), *aggregates, preceding[-1] if preceding else None)
        )
    assert rows(result_df.drop("key", "time", "value")) == sorted(expected)


def test_only_hot_keys_are_sliced_and_slice_sizes_are_bounded(spark):
    num_rows = 240_000
    key_col = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(num_rows).select(key_col.alias("key"), lit(0).alias("time"), "id")
    sliced_df = Timeline.fit(df, ["key"], ["time", "id"]).with_slices(df)
    slice_sizes = rows(sliced_df.groupBy("key", "_slice").count())
    assert {key for key, slice_id, _ in slice_sizes if slice_id is not None} == {-1}
    assert max(size for *_, size in slice_sizes) < 1.4 * num_rows / 8


def test_isolated_scan_matches_unsliced_scan_and_materializes_only_hot_keys(spark):
    def add_row_number(timeline, df):
        return timeline.scan(df, number=running_count())

    df = spark.range(60_000).selectExpr("if(id % 3 = 0, null, id % 1000) AS key", "id")
    result_df = Timeline.fit(df, ["key"], ["id"]).apart(df, add_row_number)
    assert_same_rows(result_df, add_row_number(Timeline(("key",), ("id",)), df))
    materialized_df = spark.read.parquet(*result_df.inputFiles())
    assert rows(materialized_df.groupBy("key").count()) == [(None, 20_000)]


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("or_first", [False, True])
def test_as_of_join(either_spark, or_first, strict, forward):
    probes, facts = (
        generate_skewed_rows(200, seed=1),
        generate_skewed_rows(120, seed=2) * 2,
    )
    # Leave some time ranges and one key without any facts.
    facts = [fact for fact in facts if 4 < fact[1] % 20 < 16 and fact[0] != "c"]
    joined_df = join_as_of(
        create_df(either_spark, probes),
        create_df(either_spark, facts),
        ["key"],
        {"found": col("value"), "found_seq": col("seq")},
        order=("time", "seq"),
        strict=strict,
        forward=forward,
        or_first=or_first,
    )

    def find_expected_match(key, time):
        sign = -1 if forward else 1
        history = sorted(
            (fact[1:] for fact in facts if fact[0] == key), reverse=forward
        )
        matches = [
            row for row in history if (time - row[0]) * sign >= strict
        ] or history[:or_first]
        return matches[-1][1:] if matches else (None, None)

    expected = [(seq, *find_expected_match(key, time)) for key, time, seq, _ in probes]
    assert rows(joined_df, "seq", "found_seq", "found") == expected


def test_as_of_join_supports_thousands_of_slices_per_key(slicing_spark):
    num_rows = 200_000
    probes_df = slicing_spark.range(num_rows).selectExpr("id >= 0 AS key", "id AS time")
    facts_df = probes_df.where("time % 7 = 0")
    output_cols = {"found": col("time")}
    with overridden(slicing_spark, {SHARES_SETTING: "5000"}):
        assert Timeline.fit(probes_df, ["key"], ["time"]).most_cuts > 10_000
        joined_df = join_as_of(
            probes_df, facts_df, ["key"], output_cols, order=["time"]
        )
    assert joined_df.where("found = time - time % 7").count() == num_rows


def test_as_of_join_deduplicates_heavily_duplicated_inputs(slicing_spark):
    probes = [("a", 5, 0, None)] * 300
    facts = [("a", 4, 1, 7)] * 300
    joined_df = join_as_of(
        *(create_df(slicing_spark, side) for side in (probes, facts)),
        ["key"],
        {"found": col("value")},
        order=("time", "seq"),
    )
    assert rows(joined_df, "found") == [(7,)]


def test_recurrence_across_slices_and_arrow_batches(either_spark):
    data = [
        (key or "hot", time, seq, value or 0)
        for key, time, seq, value in generate_skewed_rows()
    ]
    df = create_df(either_spark, data)
    timeline = Timeline.fit(df, ["key"], ["time", "seq"])
    factor = when(col("seq") % 97 == 0, 0).otherwise(0.99)
    with overridden(
        either_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = rows(
            solve_recurrence(df, timeline, factor, col("value")), "seq", "after"
        )
    expected, state = {}, {}
    for key, _, seq, value in sorted(data):
        expected[seq] = state[key] = (
            state.get(key, 0) * (0.99 if seq % 97 else 0) + value
        )
    assert dict(actual) == pytest.approx(expected)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 500, 999, 1000, 1001, 2000]), min_size=1),
    st.randoms(),
)
def test_debounce_keeps_the_highest_seq_of_each_burst(spark, gaps, rng):
    seqs = rng.sample(range(len(gaps)), len(gaps))
    times = list(accumulate(gaps))
    burst_ids = accumulate(gap > SECOND for gap in gaps)
    records = [(1, seq, timestamp_at(time / SECOND)) for seq, time in zip(seqs, times)]
    log_df = spark.createDataFrame(records, "uid int, seq int, ts timestamp")
    bursts = (
        zip(*burst)
        for _, burst in groupby(zip(burst_ids, times, seqs), lambda row: row[0])
    )
    expected = [
        ((max(ts) + SECOND) / SECOND, max(burst_seqs)) for _, ts, burst_seqs in bursts
    ]
    assert rows(debounce(log_df, ["uid"], SECOND), "ts", "seq") == expected


def test_updates_retract_previous_row_and_noop_deletes_are_dropped(spark, tmp_path):
    quantities = (DELETE, 10.0, 20.0, DELETE, DELETE)
    records = [
        position(seq, seq, 1, "A", quantity) for seq, quantity in enumerate(quantities)
    ]
    log_df = Inputs(spark, str(write_tables(tmp_path, position_log=records))).positions
    assert rows(
        to_retract_stream(log_df, POSITIONS), "cause_seq", "is_add", "quantity", "seq"
    ) == [
        (1, True, 10, 1),
        (2, False, 10, 1),
        (2, True, 20, 2),
        (3, False, 20, 2),
    ]
    assert rows(drop_noop_deletes(log_df, POSITIONS.key), "seq") == [(1,), (2,), (3,)]


def test_latest_messages_match_latest_positions(spark, awkward_dir):
    log_df = Inputs(spark, str(awkward_dir)).positions
    columns = (*POSITIONS.key, "quantity", "seq", "is_add")
    messages_df = get_latest_messages(
        to_retract_stream(log_df, POSITIONS), POSITIONS.key
    )
    assert_same_rows(
        messages_df.select(*columns), get_latest_positions(log_df).select(*columns)
    )


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(5, 30_000), (3, 2), (None, 1)], "low bigint, high bigint"
    )
    exploded_df = explode_range(ranges_df, "step", col("low"), col("high"), 3)
    assert rows(exploded_df, "step") == [(step,) for step in range(5, 30_001, 3)]


def test_tiled_join_matches_inner_join(spark):
    left = create_df(spark, generate_skewed_rows(90)).select("key", "seq")
    right = create_df(spark, generate_skewed_rows(70, seed=3) * 2).select(
        "key", col("seq").alias("other")
    )
    assert_same_rows(
        tiled_join(left, right, ["key"], tile_rows=6), left.join(right, "key")
    )


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path = Random(0).sample(range(1000, 1200), 200)
    star = [(50, spoke) for spoke in range(10, 90)]
    cycle = [(1, 2), (2, 3), (3, 1)]
    edges = [*zip(path, path[1:]), *star, *cycle]
    result_df = connected_components(
        spark.createDataFrame([*edges, (7, 7)], "a bigint, b bigint")
    )
    groups = (range(1, 4), range(10, 90), range(1000, 1200))
    assert rows(result_df) == [(node, group[0]) for group in groups for node in group]


def test_connected_components_with_salted_hubs(spark):
    # The hubs have the lowest, an intermediate and the highest node ID in their components.
    groups = {0: range(900), 1500: range(1000, 1900), 2899: range(2000, 2900)}
    edges = [(hub, spoke) for hub, spokes in groups.items() for spoke in spokes]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert rows(result_df) == [
        (node, group[0]) for group in groups.values() for node in group
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_find_similar_sets_matches_brute_force_across_set_sizes(spark, threshold):
    rng, sets = Random(0), []
    for size in (1, 2, 4, 5, 8, 22, 30, 110, 150):
        pool = rng.sample(range(400), size + size // 3 + 1)
        sets += [
            set(rng.sample(pool, rng.randint(size - size // 3, size))) for _ in range(9)
        ]
    df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "id bigint, items array<int>"
    )
    pairs_df = find_similar_sets(df, threshold)
    pairs_df = pairs_df.select(
        least("id_a", "id_b"), greatest("id_a", "id_b"), "shared"
    )
    assert rows(pairs_df) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
