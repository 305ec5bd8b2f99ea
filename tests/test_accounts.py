"""Account valuations match manually calculated expected values."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.clock import MINUTE
from tallyhouse.model import STANDARD_CADENCE
from tallyhouse.operators.joins import TILE_ROWS
from tallyhouse.operators.trends import compute_trend_points
from tallyhouse.plans.accounts.backfill import backfill_account_tables
from tallyhouse.plans.accounts.lookups import look_up_points
from tallyhouse.plans.accounts.marking import mark_to_market_at
from tallyhouse.plans.accounts.pricing import price_position_changes
from tallyhouse.plans.accounts.publishing import (
    ASSET_TREND,
    compute_asset_rows,
    compute_profit_rows,
)
from tallyhouse.plans.accounts.repair import CLOSES, minute_closes, repair_late_assets
from tallyhouse.plans.accounts.valuation import account_values, marked_account_values
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import Store
from tests.building import (
    DELETE,
    timestamp_at,
    cash,
    ledger_entry,
    epoch_ms_at,
    position,
    quote,
    rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql_definition

SCENARIO = {
    "quote_log": [
        quote(1, 5, "A", 300.0),
        quote(2, 20, "A", 310.0),
        quote(3, 100, "B", 123.456),
        quote(4, 200, "A", 400.0),
        quote(5, 260, "B", DELETE),
    ],
    "cash_log": [
        cash(1, 40, 1, 1000.0),
        cash(2, 40, 2, 500.0),
        cash(3, 40, 3, None),
        cash(4, 160, 2, DELETE),
    ],
    "position_log": [
        position(1, 42, 1, "A", 3.0),
        position(2, 60, 2, "B", 5.0),
        position(3, 80, 2, "B", 10.0),
        position(4, 90, 3, "C", 7.0),
        position(5, 130, 1, "B", 2.0),
        position(6, 170, 1, "B", DELETE),
    ],
    "ledger_log": [
        ledger_entry(1, 40, 1, 1, 1500.0),
        ledger_entry(2, 45, 2, 1, -200.0, "out"),
        ledger_entry(3, 50, 3, 2, 1000.0),
        ledger_entry(4, 70, 4, 4, 50.0),
        ledger_entry(5, 140, 1, 1, 1800.0),
        ledger_entry(6, 180, 2, DELETE),
    ],
}
EXPECTED_ASSETS = {
    1: {53: 1930, 141: 2176.912, 181: 1930},
    2: {51: 500, 130: 1734.56, 171: 1234.56},
    3: {51: 0},
}
EXPECTED_PROFITS = {
    1: {51: -1300, 65: 630, 146: 330, 155: 576.912, 195: 330},
    2: {56: -1000, 65: -500, 145: 734.56, 185: 234.56},
    3: {65: 0},
    4: {76: -50},
}


def flatten_series(series):
    return [(uid, *point) for uid, points in series.items() for point in points.items()]


@pytest.fixture(scope="module")
def scenario(tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("scenario"), **SCENARIO))


def test_holdings_are_priced_as_of_their_last_change(spark, scenario):
    assert rows(account_values(spark, scenario)) == [
        (1, 1000, 930, 1930, 330),
        (2, 0, 1234.56, 1234.56, 234.56),
        (3, 0, 0, 0, 0),
        (4, None, None, None, -50),
    ]


def test_mark_to_market_revalues_holdings_and_applies_ledger_deletes(spark, scenario):
    marked_df = marked_account_values(spark, scenario)
    assert rows(marked_df, "uid", "total_value", "net_inflow", "unpriced_holdings") == [
        (1, 2200, 1800, 0),
        (2, 1234.56, 1000, 0),
        (3, 0, 0, 1),
        (4, 0, 50, 0),
    ]


def test_asset_and_profit_rows_follow_the_window_cadence(spark, scenario):
    inputs = Inputs(spark, scenario)
    assets_df = compute_asset_rows(*inputs.asset_logs, STANDARD_CADENCE)
    assert rows(assets_df, "uid", "ts", "total_value") == flatten_series(
        EXPECTED_ASSETS
    )
    assert rows(
        compute_profit_rows(assets_df, inputs.ledger, STANDARD_CADENCE)
    ) == flatten_series(EXPECTED_PROFITS)


def test_pending_position_uses_first_quote_when_timestamps_tie(spark, tmp_path):
    write_tables(
        tmp_path,
        quote_log=[quote(1, 10, "A", 5.0), quote(2, 10, "A", 6.0)],
        position_log=[position(1, 9, 1, "A", 1.0), position(2, 10, 1, "A", 1.0)],
    )
    priced_df = price_position_changes(spark, str(tmp_path))
    assert rows(priced_df, "seq", "ts", "waited", "price") == [
        (1, 10, True, 5),
        (2, 10, False, 6),
    ]


def test_ticks_are_anchored_to_first_change_and_range_lookups_are_inclusive(spark):
    changes_df = spark.createDataFrame(
        [
            (1, timestamp_at(20), 1, 100.0),
            (1, timestamp_at(70), 2, 110.0),
            (1, timestamp_at(200), 3, 120.0),
        ],
        "uid bigint, ts timestamp, seq bigint, value double",
    )
    points_df = compute_trend_points(changes_df, MINUTE, lit(epoch_ms_at(270)))
    expected = {20: 100, 60: 110, 70: 110, 120: 110, 200: 120, 240: 120}
    assert rows(points_df, "ts", "value") == [
        (epoch_ms_at(time), value) for time, value in expected.items()
    ]

    requests_df = spark.createDataFrame(
        [
            (1, 1, epoch_ms_at(60), epoch_ms_at(120)),
            (2, 1, -(2**63), 2**63 - 1),
            (3, 1, epoch_ms_at(120), epoch_ms_at(60)),
        ],
        "request_id bigint, uid bigint, start_ts bigint, end_ts bigint",
    )
    assert rows(
        look_up_points(requests_df, ASSET_TREND.rows(points_df)), "request_id", "ts"
    ) == [
        *((1, epoch_ms_at(time)) for time in (60, 70, 120)),
        *((2, epoch_ms_at(time)) for time in expected),
    ]


def test_lookup_returns_all_points_when_requests_are_skewed_to_one_user(spark):
    n_requests = 3 * TILE_ROWS
    points_df = spark.createDataFrame(
        [(1, epoch_ms_at(0), 5.0), (1, epoch_ms_at(4000), 6.0)], ["uid", "ts", "value"]
    )
    requests_df = spark.range(n_requests).selectExpr(
        "id AS request_id",
        "1L AS uid",
        f"{epoch_ms_at(0)} + id % 2 AS start_ts",
        f"{epoch_ms_at(4000)} AS end_ts",
    )
    result_df = look_up_points(requests_df, ASSET_TREND.rows(points_df))
    assert rows(result_df.groupBy("asset").count()) == [
        (5, n_requests // 2),
        (6, n_requests),
    ]


def test_backfill_overwrites_existing_output(spark, scenario, awkward_dir, tmp_path):
    backfill_account_tables(spark, str(awkward_dir), str(tmp_path))
    rerun_df = backfill_account_tables(spark, scenario, str(tmp_path))
    assert rows(rerun_df, "uid", "total_value", "profit_value", "asset_points") == [
        (1, 1930, 330, 5),
        (2, 1234.56, 234.56, 4),
        (3, 0, 0, 3),
        (4, None, -50, 0),
    ]


def test_repair_inserts_updates_and_deletes_to_match_full_rebuild(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        quote_log=[quote(1, 130, "A", 10.0), quote(2, 70, "A", 9.0)],
        position_log=[position(1, 0, 1, "A", 1.0)],
        cash_log=[cash(1, 0, 2, 5.0), cash(2, 300, 3, 1.0), cash(3, 30, 2, 6.0)],
    )
    repaired_df = repair_late_assets(spark, str(input_dir), str(tmp_path / "out"))
    assert rows(repaired_df) == [
        (1, 60, None, 9),
        (1, 120, 10, None),
        (2, 0, 5, 6),
        (3, 300, 1, 1),
    ]
    stored_df = Store.open(spark, str(tmp_path / "out")).read(CLOSES)
    assert_same_rows(
        stored_df, minute_closes(*Inputs(spark, str(input_dir)).asset_logs)
    )


def test_incremental_valuation_matches_point_in_time_valuation(
    either_spark, awkward_dir
):
    expected = run_sql_definition("marked_asset_trend", awkward_dir)
    valuation_times_df = either_spark.createDataFrame(expected.select(["uid", "ts"]))
    logs = Inputs(either_spark, str(awkward_dir)).asset_logs
    assert_same_rows(
        mark_to_market_at(valuation_times_df, *logs, many_moments=0), expected
    )
