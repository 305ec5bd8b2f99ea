"""Reports that cannot be expressed in SQL match procedural reference implementations."""

import math
from collections import defaultdict, deque
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.plans.accounts.statements import PERCENTILES, approx_asset_percentiles
from tallyhouse.plans.analytics.market import find_peers, with_rolling_median_price
from tallyhouse.plans.analytics.performance import money_weighted_return
from tallyhouse.plans.analytics.relations import (
    linked_account_groups,
    similar_portfolios,
)
from tallyhouse.plans.analytics.trading import average_cost_basis, fifo_realized_profit
from tallyhouse.plans.basics import filter_valid_quotes
from tallyhouse.plans.logs.traffic import (
    approx_active_accounts,
    estimate_activity,
    sketch_activity,
)
from tallyhouse.sources.inputs import Inputs
from tests.building import START, quote, rows, write_tables
from tests.comparing import (
    assert_close,
    assert_same_rows,
    connect_duckdb,
    run_sql_definition,
)


def group_trades_by_holding(input_dir):
    trades_by_holding = defaultdict(list)
    trades = run_sql_definition("priced_trades", input_dir).to_pylist()
    for trade in sorted(trades, key=lambda trade: (trade["ts"], trade["trade_id"])):
        trades_by_holding[trade["uid"], trade["stock_id"]].append(trade)
    return trades_by_holding


def test_fifo_profit_matches_lot_queue_reference(sample):
    spark, input_dir = sample
    expected = []
    for holding, trades in group_trades_by_holding(input_dir).items():
        lots, closed, realized = deque(), 0, 0
        for trade in trades:
            unmatched = Fraction(str(trade["quantity"]))
            while lots and lots[0][0] * unmatched < 0:
                shares, price = lots.popleft()
                matched = shares if abs(shares) <= abs(unmatched) else -unmatched
                closed += abs(matched)
                realized += matched * (trade["price"] - price)
                unmatched += matched
                if shares != matched:
                    lots.appendleft((shares - matched, price))
            if unmatched:
                lots.append((unmatched, trade["price"]))
        open_position = sum(shares for shares, _ in lots), sum(map(math.prod, lots))
        expected.append(
            (*holding, len(trades), *map(float, (closed, realized, *open_position)))
        )
    assert_close(rows(fifo_realized_profit(spark, str(input_dir))), sorted(expected))


def test_average_cost_matches_sequential_reference(sample):
    spark, input_dir = sample
    expected = []
    for holding, trades in group_trades_by_holding(input_dir).items():
        running_qty, avg_cost = 0, None
        for trade in trades:
            quantity = trade["quantity"]
            price = trade["price"]
            realized = 0
            old_qty = round(running_qty, 6)
            running_qty = running_qty + quantity
            new_qty = round(running_qty, 6)
            if old_qty * quantity < 0:
                realized = math.copysign(min(abs(old_qty), abs(quantity)), old_qty) * (
                    price - avg_cost
                )
            if old_qty * new_qty <= 0:
                avg_cost = price if new_qty else None
            elif old_qty * quantity > 0:
                avg_cost = (old_qty * avg_cost + quantity * price) / (
                    old_qty + quantity
                )
            expected.append((trade["trade_id"], *holding, new_qty, avg_cost, realized))
    assert_close(rows(average_cost_basis(spark, str(input_dir))), sorted(expected))


def test_money_weighted_return_matches_bisection_on_cash_flows(sample):
    spark, input_dir = sample
    (end_ts,) = (
        connect_duckdb(input_dir).sql("SELECT max(ts) FROM ledger_log").fetchall()[0]
    )
    accounts = run_sql_definition("marked_account_values", input_dir).to_pylist()
    totals = {row["uid"]: row["total_value"] for row in accounts}
    flows = defaultdict(list)
    for row in run_sql_definition("ledger_table", input_dir).to_pylist():
        if None not in (row["uid"], row["inout_value"]):
            flows[row["uid"]].append((end_ts - row["first_ts"], row["inout_value"]))

    def solve_growth_factor(uid):
        def residual(growth):
            return (
                sum(value * growth ** (age / max_age) for age, value in flows[uid])
                - totals[uid]
            )

        max_age, low, high = max(flows[uid])[0], 0.01, 100
        if not max_age or not residual(low) < 0 < residual(high):
            return None
        for _ in range(70):
            mid = (low + high) / 2
            low, high = (low, mid) if residual(mid) >= 0 else (mid, high)
        return low

    expected = [
        (uid, len(flows[uid]), totals[uid], solve_growth_factor(uid))
        for uid in sorted(flows)
    ]
    assert any(row[-1] for row in expected)
    assert_close(rows(money_weighted_return(spark, str(input_dir))), expected)


def test_similar_portfolios_match_brute_force_jaccard(sample):
    spark, input_dir = sample
    portfolios = defaultdict(set)
    for row in run_sql_definition("open_holdings", input_dir).to_pylist():
        portfolios[row["uid"]].add(row["stock_id"])
    pairs = combinations(
        sorted(uid for uid in portfolios if len(portfolios[uid]) >= 4), 2
    )
    sizes = (
        (a, b, len(portfolios[a] & portfolios[b]), len(portfolios[a] | portfolios[b]))
        for a, b in pairs
    )
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if 5 * overlap >= 3 * union
    ]
    assert expected
    assert rows(similar_portfolios(spark, str(input_dir))) == expected


def test_linked_groups_match_connected_components(sample):
    spark, input_dir = sample
    owners, groups = defaultdict(set), {}
    for row in run_sql_definition("counted_ledger_records", input_dir).to_pylist():
        owners[row["id"]].add(row["uid"])
    shared_record_owners = [users for users in owners.values() if len(users) > 1]
    for users in shared_record_owners:
        merged = users.union(*(groups.get(uid, ()) for uid in users))
        groups |= dict.fromkeys(merged, merged)
    assert rows(linked_account_groups(spark, str(input_dir))) == [
        (
            uid,
            min(group),
            len(group),
            sum(uid in users for users in shared_record_owners),
        )
        for uid, group in sorted(groups.items())
    ]


def test_peers_are_independent_of_block_size(spark, small_dir):
    peers_df = find_peers(Inputs(spark, str(small_dir)).quotes, block_stocks=2)
    assert_same_rows(peers_df, run_sql_definition("correlated_stocks", small_dir))


def test_peers_break_ties_by_id_and_exclude_zero_variance_overlaps(spark, tmp_path):
    varying_prices = [10.0 + step * step % 7 for step in range(25)]
    prices = {
        "C": varying_prices,
        "B": varying_prices,
        "A": varying_prices,
        "FLAT": [3.3] * 25 + varying_prices,
    }
    quotes = [
        quote(step, 300 * step, stock, price)
        for stock, series in prices.items()
        for step, price in enumerate(series)
    ]
    peers_df = find_peers(
        Inputs(spark, str(write_tables(tmp_path, quote_log=quotes))).quotes
    )
    actual = [
        "".join(map(str, row)) for row in rows(peers_df, "stock_id", "place", "peer_id")
    ]
    assert actual == ["A1B", "A2C", "B1A", "B2C", "C1A", "C2B"]


def test_rolling_median_price_is_independent_of_chunk_size(spark, awkward_dir):
    prices_df = filter_valid_quotes(Inputs(spark, str(awkward_dir)).quotes)
    assert_same_rows(
        with_rolling_median_price(prices_df, chunk_size=8),
        with_rolling_median_price(prices_df),
    )


def test_percentile_rank_error_is_within_half_a_percent(sample):
    spark, input_dir = sample
    exact = {
        (row["hour_start"] - START).total_seconds(): row["totals"]
        for row in run_sql_definition("hourly_asset_lists", input_dir).to_pylist()
    }
    estimates = rows(approx_asset_percentiles(spark, str(input_dir)))
    assert [row[:3] for row in estimates] == [
        (hour, pct, len(exact[hour])) for hour in sorted(exact) for pct in PERCENTILES
    ]
    for hour, pct, n_accounts, estimate in estimates:
        lower_bound = exact[hour][
            max(math.floor(n_accounts * (pct - 0.5) / 100), 1) - 1
        ]
        upper_bound = exact[hour][math.ceil(n_accounts * (pct + 0.5) / 100) - 1]
        assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_active_account_estimates_are_exact_at_low_cardinality(sample):
    spark, input_dir = sample
    estimates_df = approx_active_accounts(spark, str(input_dir))
    assert_same_rows(
        estimates_df, run_sql_definition("exact_active_accounts", input_dir)
    )


def test_active_account_estimates_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    n_users = 120_000
    log_df = spark.range(n_users).selectExpr(
        "id AS uid",
        "string(id % 2) AS stock_id",
        "timestamp_seconds(id % 3 * 3600) AS ts",
    )
    estimates = rows(estimate_activity(sketch_activity(log_df)))
    groups_per_grain = {"all": 1, "stock": 2, "hour": 3, "stock_hour": 6}
    for grain, *_, n_accounts in estimates:
        assert n_accounts == pytest.approx(n_users / groups_per_grain[grain], rel=0.04)
    assert (
        rows(estimate_activity(sketch_activity(log_df.union(log_df).repartition(5))))
        == estimates
    )
