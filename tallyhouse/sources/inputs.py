"""Input tables, each stored as a ``<name>.parquet`` file or directory under one input directory."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.model import CASH, LEDGER, POSITIONS, QUOTES, SOURCE_FIELDS, fields_ddl

LOG_TABLES = {
    "cash_log": CASH,
    "position_log": POSITIONS,
    "quote_log": QUOTES,
    "ledger_log": LEDGER,
}

RECORD_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, ts timestamp, "
    "record_key binary, record_value binary"
)
_ROW_IMAGE = f"struct<{fields_ddl(SOURCE_FIELDS)}>"
_TRADE_SCHEMA = (
    "trade_id bigint, uid bigint, stock_id string, quantity double, ts timestamp"
)

SCHEMAS = {
    **{
        name: f"{entity.log_schema}, log_partition int"
        for name, entity in LOG_TABLES.items()
    },
    "change_feed": (
        "seq bigint, ts timestamp, source_table string, op string, "
        f"before_row {_ROW_IMAGE}, after_row {_ROW_IMAGE}"
    ),
    "topic_records": RECORD_SCHEMA,
    "trade_journal": _TRADE_SCHEMA,
    "trade_calls": _TRADE_SCHEMA,
    "ledger_calls": f"call_id bigint, call_type string, {fields_ddl(LEDGER.fields)}, ts timestamp",
    "quote_calls": f"call_id bigint, {fields_ddl(QUOTES.fields)}, ts timestamp",
    "lookup_requests": (
        "request_id bigint, kind string, uid bigint, start_ts bigint, end_ts bigint, ts timestamp"
    ),
}


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [lit(None).cast(f.dataType).alias(f.name) for f in fields]
    return spark.range(0).select(*null_columns).where(lit(False))


@dataclass(frozen=True)
class Tables(ABC):
    """Base class for input table sources. ``names`` maps default names to those in the source."""

    spark: SparkSession
    names: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read one of the tables defined in ``SCHEMAS``."""

    def read_by(self, reader_dir: str) -> Self:
        """Bind the source to a job's directory, where it may persist its starting position."""
        return self

    @property
    def cash(self) -> DataFrame:
        return self.table("cash_log")

    @property
    def positions(self) -> DataFrame:
        return self.table("position_log")

    @property
    def quotes(self) -> DataFrame:
        return self.table("quote_log")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger_log")

    @property
    def trades(self) -> DataFrame:
        return self.table("trade_journal")

    @property
    def requests(self) -> DataFrame:
        return self.table("lookup_requests")

    @property
    def asset_logs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The changelogs used to compute assets: cash, positions and quotes."""
        return self.cash, self.positions, self.quotes

    @property
    def account_logs(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The changelogs used to compute profit: cash, positions, quotes and the ledger."""
        return *self.asset_logs, self.ledger


@dataclass(frozen=True)
class Inputs(Tables):
    """Batch source that reads tables from an input directory using their declared schemas."""

    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{self._file(name)}"
        )

    def _file(self, name: str) -> str:
        return f"{self.names.get(name, name)}.parquet"


@dataclass(frozen=True)
class InputStreams(Inputs):
    """Streaming source that reads the input tables incrementally as new files arrive."""

    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{self._file(name)}}}")
