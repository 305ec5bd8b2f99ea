"""Helpers for building small test input directories and collecting results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
DELETE = object()

_PAYLOAD_TYPES = {
    **dict.fromkeys(("id", "uid"), pa.int64()),
    "stock_id": pa.string(),
    **dict.fromkeys(("cash_value", "quantity", "price"), pa.float64()),
    "inout_type": pa.string(),
    "inout_value": pa.float64(),
}
_COLUMN_TYPES = {
    **_PAYLOAD_TYPES,
    **dict.fromkeys(
        ("seq", "log_offset", "trade_id", "call_id", "request_id"), pa.int64()
    ),
    **dict.fromkeys(("start_ts", "end_ts"), pa.int64()),
    **dict.fromkeys(("source_table", "op", "topic", "call_type", "kind"), pa.string()),
    **dict.fromkeys(("before_row", "after_row"), pa.struct(_PAYLOAD_TYPES)),
    **dict.fromkeys(("record_key", "record_value"), pa.binary()),
    "ts": pa.timestamp("us", "UTC"),
    "is_delete": pa.bool_(),
    "log_partition": pa.int32(),
}
_LOG_COLUMNS = "seq ts is_delete log_partition"
_TABLE_COLUMNS = {
    "cash_log": f"uid cash_value {_LOG_COLUMNS}",
    "position_log": f"uid stock_id quantity {_LOG_COLUMNS}",
    "quote_log": f"stock_id price {_LOG_COLUMNS}",
    "ledger_log": f"id uid inout_type inout_value {_LOG_COLUMNS}",
    "change_feed": "seq ts source_table op before_row after_row",
    "topic_records": "topic log_partition log_offset ts record_key record_value",
    "trade_journal": "trade_id uid stock_id quantity ts",
    "trade_calls": "trade_id uid stock_id quantity ts",
    "ledger_calls": "call_id call_type id uid inout_type inout_value ts",
    "quote_calls": "call_id stock_id price ts",
    "lookup_requests": "request_id kind uid start_ts end_ts ts",
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, the base time of the test scenarios."""
    return START + timedelta(milliseconds=round(seconds * 1000))


def epoch_ms_at(seconds: float) -> int:
    """Return the time ``seconds`` after ``START`` in epoch milliseconds."""
    return START_MS + round(seconds * 1000)


def write_tables(input_dir: Path, **tables: list[dict]) -> Path:
    """Append a Parquet file to every input table. Tables that are not given get an empty file."""
    for name, columns in _TABLE_COLUMNS.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {column: _COLUMN_TYPES[column] for column in columns.split()}
        )
        part_number = len(list(table_dir.iterdir()))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, table_dir / f"part-{part_number:04d}.parquet")
    return input_dir


def _record(seq: int, seconds: float, key: dict, **values) -> dict:
    is_delete = DELETE in values.values()
    metadata = {
        "seq": seq,
        "ts": timestamp_at(seconds),
        "is_delete": is_delete,
        "log_partition": 0,
    }
    return key | metadata | ({} if is_delete else values)


def cash(seq, seconds, uid, value) -> dict:
    return _record(seq, seconds, {"uid": uid}, cash_value=value)


def position(seq, seconds, uid, stock_id, quantity) -> dict:
    return _record(seq, seconds, {"uid": uid, "stock_id": stock_id}, quantity=quantity)


def quote(seq, seconds, stock_id, price) -> dict:
    return _record(seq, seconds, {"stock_id": stock_id}, price=price)


def ledger_entry(seq, seconds, entry_id, uid, value=None, entry_type="in") -> dict:
    return _record(
        seq,
        seconds,
        {"id": entry_id},
        uid=uid,
        inout_type=entry_type,
        inout_value=value,
    )


def trade(trade_id, seconds, uid, stock_id, quantity) -> dict:
    payload = {"uid": uid, "stock_id": stock_id, "quantity": quantity}
    return {"trade_id": trade_id, "ts": timestamp_at(seconds)} | payload


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns as sorted tuples, with timestamps as seconds after ``START``."""

    def normalize(value):
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    table = (df.select(*columns) if columns else df).toArrow()
    records = [tuple(map(normalize, row.values())) for row in table.to_pylist()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
