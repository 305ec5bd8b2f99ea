"""Apply quote, trade and ledger calls in one batch and log the resulting changes.

Calls take effect in timestamp order but do not need to be replayed sequentially: prices depend only
on quote updates, each trade uses the as-of price, and balances are running sums of trades.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.functions.money import Exact, to_exact
from tallyhouse.model import CASH, LEDGER, POSITIONS, QUOTES, Entity, fields_ddl
from tallyhouse.operators.changelog import get_current_rows
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import Timeline, running_sum, with_global_row_number
from tallyhouse.plans.accounts.lookups import (
    CURRENT_ASSETS,
    CURRENT_PROFITS,
    write_current_values,
)
from tallyhouse.plans.accounts.pricing import with_last_price
from tallyhouse.plans.accounts.valuation import value_as_booked
from tallyhouse.plans.books.calls import CallRegister
from tallyhouse.plans.books.ledger import LEDGER_CALLS, check_calls
from tallyhouse.plans.books.quotes import rejection_reason
from tallyhouse.plans.books.trades import (
    BOOKS,
    TRADES,
    BalanceTable,
    with_rejection_reason,
)
from tallyhouse.session import concurrently
from tallyhouse.sources.inputs import LOG_TABLES, SCHEMAS, Inputs
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store, Table

QUOTE_CALLS = CallRegister("quote_calls", "call_id", SCHEMAS["quote_calls"])
# Keyed by input table. Calls with the same timestamp are applied in this order.
REGISTERS = {
    "quote_calls": QUOTE_CALLS,
    "trade_calls": TRADES,
    "ledger_calls": LEDGER_CALLS,
}


def change_log_table(entity: Entity) -> Table:
    """Return the table that logs the changes made to an entity by applied calls."""
    return Table(f"{entity.topic}_changes", entity.log_schema)


def closing_table(entity: Entity) -> Table:
    """Return the table that holds an entity's snapshot after all applied calls."""
    return Table(f"closing_{entity.topic}", fields_ddl(entity.fields), entity.key)


def apply_calls(store: Store, inputs: Inputs) -> None:
    """Apply unprocessed calls, updating logs, snapshots and registers in a single commit."""

    def read_combined_logs() -> dict[Entity, DataFrame]:
        return {
            entity: union_by_name(
                inputs.table(name), store.read(change_log_table(entity))
            )
            for name, entity in LOG_TABLES.items()
        }

    logs = read_combined_logs()
    calls, *snapshots = concurrently(
        store.spark,
        partial(_sequence_new_calls, store, inputs, union_by_name(*logs.values())),
        *(
            partial(materialize, get_current_rows(log, entity))
            for entity, log in logs.items()
        ),
    )
    opening = {entity: df.select(*entity.fields) for entity, df in zip(logs, snapshots)}
    quotes, trades, ledger_calls = (
        calls.where(col("kind") == kind).select(*inputs.table(name).columns, "seq")
        for kind, name in enumerate(REGISTERS)
    )

    quotes = quotes.withColumn("reason", rejection_reason())
    prices = quotes.where(isnull("reason"))
    trades = materialize(_price_and_validate_trades(trades, prices, opening[QUOTES]))
    ledger_calls = materialize(check_calls(ledger_calls, opening[LEDGER]))
    changes = {
        QUOTES: prices,
        LEDGER: _entry_versions(ledger_calls.where("applies"), opening[LEDGER]),
    }
    for book in BOOKS:
        changes[book.entity] = _compute_running_balances(
            book, trades.where(isnull("reason")), opening[book.entity]
        )

    updates = {
        change_log_table(entity): df.withColumn("is_delete", lit(False))
        for entity, df in changes.items()
    }
    for register, validated_calls in zip(
        REGISTERS.values(), (quotes, trades, ledger_calls)
    ):
        updates |= register.entries(validated_calls)
    store.upsert_all(updates)
    logs = read_combined_logs()
    store.replace_all(
        {
            closing_table(entity): get_current_rows(log, entity)
            for entity, log in logs.items()
        }
    )
    write_current_values(
        store, value_as_booked(*map(logs.get, (CASH, POSITIONS, QUOTES, LEDGER)))
    )
    store.commit()


def _sequence_new_calls(store: Store, inputs: Inputs, records: DataFrame) -> DataFrame:
    """Return new calls with their ``kind`` and a ``seq`` above all existing records and calls."""
    pending_calls = (
        register.unseen(store, inputs.table(name)).withColumns(
            {"kind": lit(kind), "number": col(register.id_column)}
        )
        for kind, (name, register) in enumerate(REGISTERS.items())
    )
    last_seq = records.agg(F.max("seq")).first()[0] or 0
    ranked = with_global_row_number(
        union_by_name(*pending_calls), "seq", order=("ts", "kind", "number")
    )
    return materialize(ranked.withColumn("seq", col("seq") + last_seq))


def _price_and_validate_trades(
    trades: DataFrame, prices: DataFrame, opening_quotes: DataFrame
) -> DataFrame:
    opening_quotes = opening_quotes.withColumnRenamed("price", "opening_price")
    priced = lookup_join(
        with_last_price(trades, prices), opening_quotes, QUOTES.key, "left"
    )
    return with_rejection_reason(
        priced.withColumn("price", coalesce("price", "opening_price"))
    )


def _compute_running_balances(
    book: BalanceTable, trades: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Return the balance after each trade. Trade legs with no opening balance row are dropped."""
    key = book.entity.key
    running_totals = Timeline.fit(trades, key, ["seq"]).scan(
        trades, seeds_from=trades, moved=running_sum(to_exact(book.leg()))
    )
    joined = lookup_join(
        running_totals, opening_balances.withColumnRenamed(book.balance, "opening"), key
    )
    return joined.withColumn(
        book.balance, (to_exact("opening") + Exact.of("moved")).double()
    )


def _entry_versions(calls: DataFrame, opening_ledger: DataFrame) -> DataFrame:
    """Return the ledger row after each applied call. Amendments keep the original ``uid``."""
    owners = union_by_name(
        opening_ledger, calls.where(col("call_type") == "add")
    ).select("id", "uid")
    return lookup_join(calls.drop("uid"), owners, LEDGER.key)


def trading_calls_to_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply pending calls in timestamp order and propagate the changes to assets and profit."""
    store = Store.open(spark, output_folder(spark, output_dir), names)
    apply_calls(store, Inputs(spark, input_dir, names=store.names))
    counts = {
        "accepted_trades": count_if(isnull("reason")),
        "rejected_trades": count_if(all_not_null("reason")),
    }
    trades = union_by_name(store.read(TRADES.accepted), store.read(TRADES.rejected))
    return (
        store.read(CURRENT_ASSETS)
        .join(store.read(CURRENT_PROFITS), "uid", "right")
        .join(trades.groupBy("uid").agg(*alias_columns(counts)), "uid", "left")
        .fillna(0, list(counts))
    )
