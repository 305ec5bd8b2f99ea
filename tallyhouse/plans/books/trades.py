"""Settle batches of trades against the stored cash and position tables.

A trade has two legs: cash decreases by its value and the position increases by its quantity. Both
legs, the confirmations and the rejections are committed together. Trades that were already accepted
or rejected are skipped, so an interrupted batch can be rerun safely.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from tallyhouse.functions.columns import any_null, first_matching_rule
from tallyhouse.functions.money import (
    Exact,
    to_double_columns,
    to_exact,
    exact_sum,
    zero_if_null,
    market_value,
)
from tallyhouse.model import CASH, POSITIONS, QUOTES, Entity, fields_ddl
from tallyhouse.operators.changelog import get_current_rows
from tallyhouse.operators.combine import union_with_tag
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import Timeline, running_sum
from tallyhouse.plans.books.calls import CallRegister
from tallyhouse.session import concurrently
from tallyhouse.sources.inputs import SCHEMAS, Inputs
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store, Table


@dataclass(frozen=True)
class BalanceTable:
    """A stored table of balances, which also counts the trades applied to each row."""

    entity: Entity

    @property
    def balance(self) -> str:
        return self.entity.amount

    @property
    def table(self) -> Table:
        schema = f"{fields_ddl(self.entity.fields)}, trades bigint"
        return Table(self.entity.topic, schema, self.entity.key)

    def leg(self) -> Column:
        """Return the balance delta that a priced trade applies to this table."""
        return -market_value() if self.entity == CASH else col("quantity")


CASH_BOOK, POSITION_BOOK = BOOKS = BalanceTable(CASH), BalanceTable(POSITIONS)

TRADES = CallRegister("trades", "trade_id", f"{SCHEMAS['trade_calls']}, price double")
CONFIRMATIONS = Table(
    "confirmations",
    "trade_id bigint, uid bigint, stock_id string, quantity double, price double, "
    "cash_after double, quantity_after double",
)


def initialize_balance_tables(
    store: Store, cash: DataFrame, positions: DataFrame
) -> None:
    """Initialize the cash and position tables from their changelogs, unless they already exist."""

    def load_table(book: BalanceTable, changelog: DataFrame) -> None:
        store.replace(
            book.table,
            get_current_rows(changelog, book.entity).withColumn("trades", lit(0)),
        )

    if not store.has(CASH_BOOK.table):
        concurrently(
            store.spark,
            partial(load_table, CASH_BOOK, cash),
            partial(load_table, POSITION_BOOK, positions),
        )
        store.commit()


def with_rejection_reason(priced_trades: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to trades that are missing a required field or a ``price``."""
    reason = first_matching_rule(
        missing_argument=any_null("uid", "stock_id", "quantity"),
        no_price=isnull("price"),
    )
    return priced_trades.withColumn("reason", reason)


def validate_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each trade's ``price``, and a rejection ``reason`` if it is invalid."""
    return with_rejection_reason(
        trades.join(prices.select(*QUOTES.fields), "stock_id", "left")
    )


def settle(
    store: Store,
    trades: DataFrame,
    prices: DataFrame,
    open_missing: bool = False,
    confirm: bool = False,
) -> None:
    """Settle unprocessed trades at the given prices.

    :param open_missing: insert missing cash and position rows. Otherwise a leg with no matching
        row is dropped, while the trade's other leg still applies.
    :param confirm: also store a confirmation with the balances after each trade.
    """
    validated = materialize(validate_trades(TRADES.unseen(store, trades), prices))
    accepted = validated.where(isnull("reason"))
    updates = {
        book.table: _compute_closing_balances(store, book, accepted, open_missing)
        for book in BOOKS
    }
    if confirm:
        updates[CONFIRMATIONS] = _build_confirmations(store, accepted)
    store.upsert_all(updates | TRADES.entries(validated))
    store.commit()


def _compute_closing_balances(
    store: Store, book: BalanceTable, trades: DataFrame, open_missing: bool
) -> DataFrame:
    key_cols = list(book.entity.key)
    deltas = trades.groupBy(*key_cols).agg(
        exact_sum(book.leg()).alias("moved"), count("*").alias("new_trades")
    )
    opening_balances = store.read(book.table, matching=trades.select(*key_cols))
    return deltas.join(
        opening_balances, key_cols, "left" if open_missing else "inner"
    ).select(
        *key_cols,
        *to_double_columns(
            **{book.balance: to_exact(book.balance) + Exact.of("moved")}
        ),
        (zero_if_null("trades") + col("new_trades")).alias("trades"),
    )


def _with_running_legs(timeline: Timeline, trades: DataFrame) -> DataFrame:
    running_cash = timeline.scan(
        trades, seeds_from=trades, paid=running_sum(to_exact(CASH_BOOK.leg()))
    )
    return timeline.scan(
        running_cash, within=["stock_id"], bought=running_sum(to_exact("quantity"))
    )


def _build_confirmations(store: Store, trades: DataFrame) -> DataFrame:
    running_totals = Timeline.fit(trades, ["uid"], ("ts", "trade_id")).apart(
        trades, _with_running_legs
    )
    cash = store.read(CASH_BOOK.table).select("uid", "cash_value")
    positions = store.read(POSITION_BOOK.table).select(
        *POSITIONS.key, col("quantity").alias("held")
    )
    return lookup_join(
        lookup_join(running_totals, cash, CASH.key, "left"),
        positions,
        POSITIONS.key,
        "left",
    ).select(
        "*",
        *to_double_columns(
            cash_after=to_exact("cash_value") + Exact.of("paid"),
            quantity_after=to_exact("held") + Exact.of("bought"),
        ),
    )


def _settle_pending_trades(
    inputs: Inputs, output_dir: str | None, **options: bool
) -> Store:
    store = Store.open(inputs.spark, output_folder(inputs.spark, output_dir))
    initialize_balance_tables(store, inputs.cash, inputs.positions)
    settle(
        store,
        inputs.table("trade_calls"),
        get_current_rows(inputs.quotes, QUOTES),
        **options,
    )
    return store


def settle_trades(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle pending trades against existing rows at current prices; return all balances."""
    store = _settle_pending_trades(Inputs(spark, input_dir), output_dir)
    cash, positions = (
        store.read(book.table).withColumnRenamed(book.balance, "balance")
        for book in BOOKS
    )
    balances = union_with_tag(
        "book", cash=cash.withColumn("stock_id", lit("")), position=positions
    )
    return balances.select("book", "uid", "stock_id", "balance", "trades")


def settle_trades_in_order(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle pending trades in order, inserting missing rows; return the post-trade balances."""
    inputs = Inputs(spark, input_dir)
    store = _settle_pending_trades(inputs, output_dir, open_missing=True, confirm=True)
    return store.read(CONFIRMATIONS)
