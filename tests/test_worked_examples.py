"""Tests for reports on small datasets with hand-calculated expected results."""

import pytest

from tallyhouse.plans.accounts.timeliness import (
    asset_publication_delays,
    false_profit_swings,
)
from tallyhouse.plans.analytics.market import with_rolling_median_price
from tallyhouse.plans.analytics.performance import asset_drawdown, time_weighted_return
from tallyhouse.plans.analytics.portfolios import simulate_losses
from tallyhouse.plans.basics import filter_valid_quotes
from tallyhouse.sources.inputs import Inputs
from tests.building import cash, ledger_entry, position, quote, rows, write_tables
from tests.comparing import assert_close


@pytest.mark.independent
def test_max_drawdown_reports_peak_trough_and_recovery(spark, tmp_path):
    prices = [10.0, 12.0, 9.0, 11.0, 7.0, 12.0, 11.0]
    quotes = [
        quote(minute, 60 * minute, "A", price) for minute, price in enumerate(prices)
    ]
    write_tables(
        tmp_path, position_log=[position(1, 0, 1, "A", 10.0)], quote_log=quotes
    )
    assert rows(asset_drawdown(spark, str(tmp_path))) == [(1, 50, 120, 60, 240, 300)]


@pytest.mark.independent
def test_time_weighted_return_excludes_deposits(spark, tmp_path):
    write_tables(
        tmp_path,
        position_log=[position(1, 0, 1, "A", 10.0)],
        quote_log=[
            quote(1, 0, "A", 10.0),
            quote(2, 3600, "A", 11.0),
            quote(3, 7200, "A", 6.8),
        ],
        cash_log=[cash(1, 1800, 1, 100.0)],
        ledger_log=[ledger_entry(1, 1800, 1, 1, 100.0)],
    )
    # Account value rises from 100 to 210, including a deposit of 100, then falls to 168.
    assert_close(
        rows(time_weighted_return(spark, str(tmp_path))), [(1, 2, 0, 1.1 * 0.8)]
    )


@pytest.mark.independent
def test_value_at_risk_for_portfolio_split_across_tasks(spark, tmp_path):
    close_prices = {"A": [100.0, 80.0, 100.0], "B": [40.0, 50.0, 50.0]}
    write_tables(
        tmp_path,
        position_log=[position(1, 0, 1, "A", 10.0), position(1, 0, 1, "B", -4.0)],
        quote_log=[
            quote(n, 300 * n, stock, close_prices[stock][n])
            for stock in close_prices
            for n in range(3)
        ],
    )
    inputs = Inputs(spark, str(tmp_path))
    # The worse of the two scenarios loses 20% on a long position of 1,000 and 25% on a short of 200.
    result_df = simulate_losses(inputs.positions, inputs.quotes, holdings_per_task=1)
    assert_close(rows(result_df), [(1, 800, 2, 250, 250)])


@pytest.mark.independent
def test_cash_publication_is_debounced_while_account_keeps_changing(spark, tmp_path):
    write_tables(
        tmp_path,
        cash_log=[cash(seconds, seconds, 1, 1.0) for seconds in range(0, 61, 10)],
    )
    # All seven changes are published at 71 s, with delays of 71, 61, ... 11 s.
    assert rows(asset_publication_delays(spark, str(tmp_path))) == [
        (1, 7, 41_000, 71_000, 2)
    ]


@pytest.mark.independent
def test_deposit_appears_as_loss_until_cash_update_arrives(spark, tmp_path):
    write_tables(
        tmp_path,
        cash_log=[cash(1, 0, 1, 100.0)],
        ledger_log=[ledger_entry(1, 0, 1, 1, 100.0)],
    )
    # Profit reflects the ledger entry after 1 + 5 s. The cash update takes 1 + 10 s, is buffered
    # until 20 s, then takes another 5 s.
    assert rows(false_profit_swings(spark, str(tmp_path))) == [
        (1, 6, 0, -100, 0, 19_000)
    ]


@pytest.mark.independent
def test_rolling_median_is_forward_filled_across_long_run_of_invalid_prices(
    spark, tmp_path
):
    prices = [5.0, 1.0, 4.0, 2.0, 3.0, *[0.0] * 100, 9.0, -1.0]
    write_tables(
        tmp_path, quote_log=[quote(n, n, "A", price) for n, price in enumerate(prices)]
    )
    result_df = with_rolling_median_price(
        filter_valid_quotes(Inputs(spark, str(tmp_path)).quotes), chunk_size=4
    )
    assert [
        median_price for _, median_price in rows(result_df, "seq", "usual_price")
    ] == [None] * 5 + [3] * 101 + [3.5]
