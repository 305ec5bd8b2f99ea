"""Brokerage entities and the intervals at which their changes are published.

A *log* is a changelog DataFrame with an entity's fields plus ``seq``, ``ts`` and ``is_delete``.
Each record upserts or deletes its key. ``seq`` orders the records within a key, ``ts`` may be out
of order, and any record may be delivered more than once.
"""

from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, replace

from tallyhouse.functions.clock import MINUTE, SECOND

FIELD_TYPES = {
    "id": "bigint",
    "uid": "bigint",
    "stock_id": "string",
    "cash_value": "double",
    "quantity": "double",
    "price": "double",
    "inout_type": "string",
    "inout_value": "double",
    "position_value": "double",
    "total_value": "double",
    "profit_value": "double",
}


def fields_ddl(names: Iterable[str]) -> str:
    """Return the DDL schema string for the given entity fields."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in names)


@dataclass(frozen=True)
class Entity:
    """A keyed table, identified by its changelog topic."""

    topic: str
    key: tuple[str, ...]
    values: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        return self.key + self.values

    @property
    def amount(self) -> str:
        """The name of the entity's primary measure, which is its last field."""
        return self.values[-1]

    @property
    def log_schema(self) -> str:
        return f"{fields_ddl(self.fields)}, seq bigint, ts timestamp, is_delete boolean"

    def renamed(self, topic_overrides: Mapping[str, str]) -> "Entity":
        """Return a copy with the topic replaced by its entry in ``topic_overrides``, if any."""
        return replace(self, topic=topic_overrides.get(self.topic, self.topic))


CASH = Entity("cash", ("uid",), ("cash_value",))
POSITIONS = Entity("positions", ("uid", "stock_id"), ("quantity",))
QUOTES = Entity("quotes", ("stock_id",), ("price",))
LEDGER = Entity("ledger", ("id",), ("uid", "inout_type", "inout_value"))
ASSETS = Entity("assets", ("uid",), ("cash_value", "position_value", "total_value"))
PROFITS = Entity("profits", ("uid",), ("profit_value",))

SOURCE_ENTITIES = (CASH, POSITIONS, QUOTES, LEDGER)
SOURCE_FIELDS = tuple(
    name
    for name in FIELD_TYPES
    if any(name in entity.fields for entity in SOURCE_ENTITIES)
)


@dataclass(frozen=True)
class Cadence:
    """Window durations, in milliseconds, for the asset, profit and trend jobs.

    A gap is the period of inactivity that closes a session window. The asset gap is long enough to
    hide the intermediate state between a trade's cash leg and its position leg. Each window emits
    one record per key.
    """

    balance_gap: int = 1 * SECOND
    quote_window: int = 30 * SECOND
    asset_gap: int = 10 * SECOND
    asset_window: int = 10 * SECOND
    ledger_window: int = 1 * SECOND
    profit_gap: int = 5 * SECOND
    profit_window: int = 1 * SECOND
    tick: int = MINUTE

    def faster(self, factor: int) -> "Cadence":
        """Return a copy with every duration divided by ``factor``, to a minimum of 1 ms."""
        return Cadence(*(max(duration // factor, 1) for duration in astuple(self)))


STANDARD_CADENCE = Cadence()
