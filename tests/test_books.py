"""Tests for applying calls to the stored books: rejections, idempotency and atomicity."""

import pytest

from tallyhouse.model import CASH, POSITIONS
from tallyhouse.plans.books.trades import (
    CASH_BOOK,
    POSITION_BOOK,
    TRADES,
    settle_trades,
    settle_trades_in_order,
)
from tallyhouse.plans.books.trading_day import (
    change_log_table,
    closing_table,
    trading_calls_to_accounts,
)
from tallyhouse.sources.store import Store
from tests.building import (
    timestamp_at,
    cash,
    position,
    quote,
    rows,
    trade,
    write_tables,
)


@pytest.fixture
def trading_day(tmp_path):
    trades = [("A", 3.0), ("A", -1.0), ("B", 1.0), ("C", 5.0), ("A", None)]
    input_dir = write_tables(
        tmp_path / "in",
        quote_log=[quote(1, 0, "A", 300.0), quote(2, 0, "B", 123.456)],
        cash_log=[cash(1, 0, 1, 100.0)],
        position_log=[position(1, 0, 1, "A", 0.0)],
        trade_calls=[
            trade(trade_id, 10, 1, *args) for trade_id, args in enumerate(trades)
        ],
    )
    return str(input_dir), str(tmp_path / "out")


SETTLED_BALANCES = [("cash", 1, "", -623.456, 3), ("position", 1, "A", 2, 2)]


def test_drops_legs_without_a_matching_row_and_rejects_invalid_trades(
    spark, trading_day
):
    assert rows(settle_trades(spark, *trading_day)) == SETTLED_BALANCES
    rejected_df = Store.open(spark, trading_day[1]).read(TRADES.rejected)
    assert rows(rejected_df, "trade_id", "reason") == [
        (3, "no_price"),
        (4, "missing_argument"),
    ]


def test_rerun_settles_only_new_trades(spark, trading_day, tmp_path):
    settle_trades(spark, *trading_day)
    write_tables(tmp_path / "in", trade_calls=[trade(9, 20, 1, "A", 1.0)])
    assert rows(settle_trades(spark, *trading_day), "balance", "trades") == [
        (-923.456, 4),
        (3, 3),
    ]


def test_cash_and_position_books_update_atomically(spark, trading_day, monkeypatch):
    original_upsert = Store.upsert

    def fail_on_positions(store, table, updates_df):
        if table == POSITION_BOOK.table:
            raise OSError("storage is down")
        return original_upsert(store, table, updates_df)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Store, "upsert", fail_on_positions)
        settle_trades(spark, *trading_day)
    assert rows(Store.open(spark, trading_day[1]).read(CASH_BOOK.table)) == [
        (1, 100, 0)
    ]
    assert rows(settle_trades(spark, *trading_day)) == SETTLED_BALANCES


def test_ordered_settlement_inserts_missing_rows_and_confirms_each_trade_once(
    spark, trading_day
):
    settle_trades_in_order(spark, *trading_day)
    confirmed_df = settle_trades_in_order(spark, *trading_day)
    assert rows(confirmed_df, "trade_id", "cash_after", "quantity_after") == [
        (0, -800, 3),
        (1, -500, 2),
        (2, -623.456, 1),
    ]
    positions_df = Store.open(spark, trading_day[1]).read(POSITION_BOOK.table)
    assert rows(positions_df, "stock_id", "quantity") == [("A", 2), ("B", 1)]


@pytest.mark.independent
def test_trades_use_as_of_price_and_reruns_are_idempotent(spark, tmp_path):
    deposit = {
        "call_type": "add",
        "id": 1,
        "uid": 1,
        "inout_type": "in",
        "inout_value": 50.0,
    }
    write_tables(
        tmp_path / "in",
        cash_log=[cash(7, 0, 1, 100.0)],
        position_log=[position(1, 0, 1, "A", 1.0)],
        quote_log=[quote(1, 0, "A", 10.0)],
        quote_calls=[
            {"call_id": 9, "stock_id": "A", "price": 20.0, "ts": timestamp_at(2)}
        ],
        trade_calls=[
            trade(1, 1, 1, "A", 2.0),
            trade(2, 2, 1, "A", 1.0),
            trade(3, 2, 1, "B", 1.0),
        ],
        ledger_calls=[deposit | {"call_id": 1, "ts": timestamp_at(3)}],
    )
    for _ in range(2):
        accounts_df = trading_calls_to_accounts(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert rows(accounts_df) == [(1, 60, 80, 140, 90, 2, 1)]
    store = Store.open(spark, str(tmp_path / "out"))
    assert rows(store.read(change_log_table(CASH)), "seq", "ts", "cash_value") == [
        (8, 1, 80),
        (10, 2, 60),
    ]
    assert rows(store.read(closing_table(POSITIONS))) == [(1, "A", 4)]
