"""Randomly generated input tables with many edge cases.

Timestamps cluster around window boundaries and often tie, and one hot user and one hot stock have a
third of the rows. The data is all synthetic and includes nulls, duplicates, late records and
malformed events. Every row has an ``arrival`` in seconds, so tests can split tables into batches.
"""

import json
from random import Random

from tallyhouse.model import SOURCE_ENTITIES, Entity
from tallyhouse.sources.inputs import LOG_TABLES
from tests.building import timestamp_at, epoch_ms_at

# From shortly before 22:00 until after 01:00, so that the data spans midnight.
OPENS, CLOSES = 79_080, 90_300
MAX_DELAY = 900

USERS = (7, -3, 0, 2**62, *range(100, 108))
STOCKS = ("HOT", "hot", " HOT", "", 'a"b\\c', "Ａ", "\U0001f600", "LATE", "NEVER")
TYPES = (
    "in",
    " IN ",
    "out",
    "",
    "É",
    "é",
    "\tin",
    "x" * 32,
    "\U0001f600" * 32,
    "x" * 33,
)
OFFSETS = (
    0,
    0,
    0.001,
    0.999,
    1,
    1,
    1.001,
    2,
    4,
    5,
    5.001,
    9,
    10,
    11,
    19,
    20,
    29,
    29.999,
    39,
    49,
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables as lists of rows in arrival order."""
    generator = _EdgeCaseGenerator(Random(seed))
    sizes = {"cash": 260, "positions": 420, "quotes": 1300, "ledger": 160}
    tables = {
        name: generator.log(entity, sizes[entity.topic])
        for name, entity in LOG_TABLES.items()
    }
    tables |= {
        "change_feed": generator.change_feed(),
        "topic_records": generator.topic_records(),
        "trade_journal": generator.calls(
            "trade_id", 300, "uid", "stock_id", "quantity"
        ),
        "trade_calls": generator.calls("trade_id", 120, "uid", "stock_id", "quantity"),
        "quote_calls": generator.calls("call_id", 14, "stock_id", "price"),
        "ledger_calls": generator.calls(
            "call_id", 200, "call_type", "id", "uid", "inout_type", "inout_value"
        ),
    }
    with_duplicates = {
        name: generator.with_repeats(rows) for name, rows in tables.items()
    }
    return with_duplicates | {"lookup_requests": generator.requests()}


class _EdgeCaseGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        hour_boundaries = range(79_200, CLOSES, 3600)
        self.busy_times = [*hour_boundaries, *rng.sample(range(OPENS, CLOSES, 30), 16)]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, choices):
        return choices[0] if self.chance(0.3) else self.random.choice(choices)

    def time(self, uniform_prob: float = 0.15) -> float:
        uniform_time = self.random.randrange(OPENS, CLOSES, 30)
        base_time = (
            uniform_time
            if self.chance(uniform_prob)
            else self.random.choice(self.busy_times)
        )
        return base_time + self.random.choice(OFFSETS)

    def field(self, name: str):
        choice = self.random.choice
        uniform = self.random.uniform
        return {
            "id": lambda: self.random.randrange(70),
            "uid": lambda: self.skewed(USERS),
            "stock_id": lambda: self.skewed(STOCKS),
            "cash_value": lambda: choice(
                (0.0, 100.0, 200.0, -100.0, uniform(-500, 5000))
            ),
            "quantity": lambda: choice(
                (0.0, 1.0, 1.0, -1.0, 0.1, 0.2, -0.3, uniform(-20, 30))
            ),
            "price": lambda: (
                choice((0.0, -1.0, 500.0)) if self.chance(0.04) else uniform(49, 51)
            ),
            "inout_type": lambda: choice(TYPES),
            "inout_value": lambda: choice(
                (0.0, 100.0, -100.0, 100.004, uniform(-300, 900))
            ),
            "call_type": lambda: choice(
                ("add", "add", "amend", "amend", "amend", "Add")
            ),
        }[name]()

    def nullable(self, *names: str) -> dict:
        return {name: None if self.chance(0.07) else self.field(name) for name in names}

    def log(self, entity: Entity, size: int) -> list[dict]:
        is_quotes = entity.topic == "quotes"
        records = []
        seen = set()
        arrivals = sorted(self.time(0.8 * is_quotes + 0.1) for _ in range(size))
        for index, arrival in enumerate(arrivals):
            key = {name: self.field(name) for name in entity.key}
            quote_start = {"LATE": CLOSES - 3000, "NEVER": 2 * CLOSES}.get(
                key.get("stock_id"), 0
            )
            dedup_key = (*key.values(), index // 2)
            if dedup_key in seen or (is_quotes and arrival < quote_start):
                continue
            seen.add(dedup_key)
            delay = (
                self.random.choice((1, 10, 10.001, 60, MAX_DELAY))
                if self.chance(0.12)
                else 0
            )
            is_delete = self.chance(0.05 if is_quotes else 0.2)
            records.append(
                key
                | ({} if is_delete else self.nullable(*entity.values))
                | {
                    "seq": 2**33 + index // 2,
                    "ts": timestamp_at(arrival - delay),
                    "is_delete": is_delete,
                }
                | {"log_partition": len(repr(key)) % 3, "arrival": arrival}
            )
        return records

    def mixed_logs(self) -> list[tuple[Entity, dict]]:
        pairs = [
            (entity, record)
            for entity in SOURCE_ENTITIES
            for record in self.log(entity, 130)
        ]
        return sorted(pairs, key=lambda pair: pair[1]["arrival"])

    def change_feed(self) -> list[dict]:
        events, current_rows = [], {}
        for seq, (entity, record) in enumerate(self.mixed_logs()):
            row = {name: record.get(name) for name in entity.fields}
            key = (entity.topic, *(row[name] for name in entity.key))
            before, current_rows[key] = current_rows.get(key), (
                None if record["is_delete"] else row
            )
            event = {
                "source_table": entity.topic,
                "op": (
                    "d"
                    if record["is_delete"]
                    else "u" if before else self.random.choice("rc")
                ),
                "before_row": before or (row if record["is_delete"] else None),
                "after_row": current_rows[key]
                and self.nullable("price", "uid") | current_rows[key],
            }
            corruptions = (
                {"source_table": "Cash"},
                *({"op": op} for op in "cuU"),
                *({image: None} for image in ("before_row", "after_row")),
                *(
                    {image: row | {entity.key[0]: None}}
                    for image in ("before_row", "after_row")
                ),
            )
            event |= self.random.choice(corruptions) if self.chance(0.12) else {}
            metadata = {
                "seq": 3 * seq,
                "ts": record["ts"],
                "arrival": record["arrival"],
            }
            events.append(event | metadata)
        return events

    def topic_records(self) -> list[dict]:
        def serialize(record: dict, fields) -> bytes:
            document = {name: record.get(name) for name in fields}
            if self.chance(0.08):
                invalid_value = self.random.choice(
                    ("12", 1.5, True, None, [1], {"a": 1}, 2**63)
                )
                document[self.random.choice(fields)] = invalid_value
            data = json.dumps(document, ensure_ascii=self.chance(0.2)).encode()
            corrupted = (
                b"",
                data[:-1],
                data + b"x",
                b"[" + data + b"]",
                b" " + data,
                b"\xff" + data,
            )
            return self.random.choice(corrupted) if self.chance(0.06) else data

        return [
            {
                "topic": "other" if self.chance(0.02) else entity.topic,
                "log_partition": offset % 2,
                "log_offset": offset // 2,
                "ts": record["ts"],
                "record_key": (
                    None if self.chance(0.02) else serialize(record, entity.key)
                ),
                "record_value": (
                    None if record["is_delete"] else serialize(record, entity.fields)
                ),
                "arrival": record["arrival"],
            }
            for offset, (entity, record) in enumerate(self.mixed_logs())
        ]

    def calls(self, id_column: str, size: int, *fields: str) -> list[dict]:
        unknown_ids = {
            "uid": 999,
            "id": 80 + size,
            "stock_id": "N" * self.random.choice((128, 129)),
        }
        calls = []
        for call_id in self.random.sample(range(size), size):
            call, arrival = self.nullable(*fields), self.time()
            override_fields = [
                name for name in call if name in unknown_ids and self.chance(0.1)
            ]
            call |= {name: unknown_ids[name] for name in override_fields}
            if "call_type" in call:
                call["call_type"] = self.field("call_type")
            calls.append(
                call
                | {id_column: call_id, "ts": timestamp_at(arrival), "arrival": arrival}
            )
        return calls

    def requests(self) -> list[dict]:
        def pick_bound():
            in_range_times = [epoch_ms_at(self.time()) for _ in range(5)]
            return self.random.choice((None, -(2**63), 2**63 - 1, *in_range_times))

        kinds = ("asset", "asset", "profit", "asset_trend", "profit_trend", "Asset")
        return [
            {
                "request_id": request_id,
                "kind": self.random.choice(kinds),
                "ts": timestamp_at(self.time()),
            }
            | {
                "uid": self.skewed((*USERS, None, 999)),
                "start_ts": pick_bound(),
                "end_ts": pick_bound(),
            }
            | {"arrival": OPENS}
            for request_id in range(160)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = [
            row | {"arrival": row["arrival"] + self.random.choice((0, 30, 240))}
            for row in rows
            if self.chance(0.08)
        ]
        return sorted(rows + duplicates, key=lambda row: row["arrival"])
