"""JDBC reads and upserts for relational tables with primary keys.

Spark's JDBC writer cannot upsert, so tasks load each batch into a staging table in parallel. The
database then merges it into the target table in a single transaction, using only standard SQL.

Databases ignore trailing spaces, and often case, when comparing strings. Each string column
therefore has a companion SHA-256 hash column that replaces it in the primary key.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2
from pyspark.sql.types import StructType

from tallyhouse.session import is_local
from tallyhouse.sources.store import Table

URL_SETTING = "spark.tallyhouse.database.url"
ROWS_PER_CONNECTION = 100_000

_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": "VARCHAR(512)",
}
_DIGEST_SUFFIX = "_sha256"


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a limit on concurrent connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a client for ``url``, falling back to ``spark.tallyhouse.database.url``.

        If neither is set, local mode uses a new in-memory Derby database. Other processes cannot
        access that database, so a URL is required on a cluster.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if not url:
            if not is_local(spark):
                raise ValueError(
                    f"set {URL_SETTING} to a database that all executors can reach"
                )
            url = f"jdbc:derby:memory:tallyhouse_{uuid4().hex};create=true"
        return cls(spark, url)

    def create_table(self, table: Table) -> None:
        """Create a table with its primary key if it does not exist."""
        with self._connect() as conn:
            if not conn.has_table(table.name):
                primary_key = ", ".join(map(conn.quote, _stored_key_columns(table)))
                columns_ddl = conn.column_definitions(table)
                conn.run(
                    f"CREATE TABLE {table.name} ({columns_ddl}, PRIMARY KEY ({primary_key}))"
                )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert new keys and replace existing rows when the incoming version is higher.

        Batches can therefore be replayed or arrive out of order. If the table has no version
        column, incoming rows always overwrite existing ones.
        """
        df = table.newest(df) if table.version else df.select(*table.columns)
        # Some JDBC drivers cannot write null strings, so an empty hash marks a null in staging.
        hash_columns = {
            name + _DIGEST_SUFFIX: coalesce(sha2(name, 256), lit(""))
            for name in _texts(table)
        }
        df = df.withColumns(hash_columns).fillna("")
        staging_table = f"staging_{uuid4().hex[:20]}"
        with self._connect() as conn:
            conn.run(f"CREATE TABLE {staging_table} ({conn.column_definitions(table)})")
            try:
                writer = df.write.option("numPartitions", self.connections)
                writer.jdbc(self.url, staging_table, "append", dict(self.properties))
                conn.merge(staging_table, table)
            finally:
                conn.run(f"DROP TABLE {staging_table}")

    def read(self, table: Table) -> DataFrame:
        """Read a table, range-partitioned on its first key column, with predicate pushdown.

        Externally created tables are supported, but a string key without a hash column is read in
        a single partition.
        """
        properties = {"fetchsize": "10000", **self.properties}
        read_jdbc = partial(
            self.spark.read.jdbc, self.url, table.name, properties=properties
        )
        db_columns = {name.lower(): name for name in read_jdbc().columns}
        key = db_columns.get(_stored_key_columns(table)[0])
        is_text = table.key[0] in _texts(table)
        options = {}
        if key:
            with self._connect() as conn:
                key_sql = conn.quote(key)
                bounds = "0, 0" if is_text else f"MIN({key_sql}), MAX({key_sql})"
                row_count, low, high = conn.numbers(
                    f"SELECT COUNT(*), {bounds} FROM {table.name}"
                )
            num_splits = (
                min(self.connections, math.ceil(row_count / ROWS_PER_CONNECTION)) or 1
            )
            options = {
                "column": key,
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": num_splits,
            }
            if is_text:
                splits = [
                    *(f"{(i << 16) // num_splits:04x}" for i in range(num_splits)),
                    "g",
                ]
                options = {
                    "predicates": [
                        f"{key_sql} BETWEEN '{a}' AND '{b}'"
                        for a, b in pairwise(splits)
                    ]
                }
        return read_jdbc(**options).select(
            *(col(name).alias(name) for name in table.columns if name in db_columns)
        )

    @contextmanager
    def _connect(self) -> Iterator["_Connection"]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            conn.setAutoCommit(False)
            yield _Connection(conn)
        finally:
            conn.rollback()
            conn.close()


class _Connection:
    """A JDBC connection wrapper for statements that Spark's JDBC data source cannot execute."""

    def __init__(self, conn) -> None:
        self._connection = conn
        self._quote_mark = conn.getMetaData().getIdentifierQuoteString()

    def quote(self, name: str) -> str:
        return f"{self._quote_mark}{name}{self._quote_mark}"

    def column_definitions(self, table: Table) -> str:
        schema = StructType.fromDDL(table.schema)
        column_types = {
            f.name: _COLUMN_TYPES[f.dataType.simpleString()] for f in schema
        }
        column_types |= {name + _DIGEST_SUFFIX: "VARCHAR(64)" for name in _texts(table)}
        return ", ".join(
            f"{self.quote(name)} {dtype}"
            + (" NOT NULL" if name in _stored_key_columns(table) else "")
            for name, dtype in column_types.items()
        )

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        namespace = self._connection.getCatalog(), self._connection.getSchema()
        return metadata.getTables(*namespace, stored_name, None).next()

    def run(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        jdbc_statement = self._connection.createStatement()
        try:
            for sql in statements:
                jdbc_statement.execute(sql)
            self._connection.commit()
        finally:
            self._connection.rollback()
            jdbc_statement.close()

    def numbers(self, query: str) -> list[int]:
        """Execute a single-row query and return its values as integers, with nulls as 0."""
        result = self._connection.createStatement().executeQuery(query)
        result.next()
        return [
            result.getLong(i + 1) for i in range(result.getMetaData().getColumnCount())
        ]

    def merge(self, staging: str, table: Table) -> None:
        target = table.name
        keys = [self.quote(name) for name in _stored_key_columns(table)]
        select_exprs = {name: f"s.{name}" for name in map(self.quote, table.columns)}
        for string_col in _texts(table):
            name, hash_col = self.quote(string_col), self.quote(
                string_col + _DIGEST_SUFFIX
            )
            select_exprs |= {
                name: f"CASE WHEN s.{hash_col} <> '' THEN s.{name} END",
                hash_col: f"s.{hash_col}",
            }
        join_cond = " AND ".join(f"s.{name} = {target}.{name}" for name in keys)
        delete_cond = join_cond
        if table.version:
            (version_col,) = map(self.quote, table.version)
            delete_cond += f" AND s.{version_col} > {target}.{version_col}"
        self.run(f"CREATE INDEX {staging}_key ON {staging} ({', '.join(keys)})")
        # Deduplicate with DISTINCT: a task that is retried after committing loads its rows twice.
        self.run(
            f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {delete_cond})",
            f"INSERT INTO {target} ({', '.join(select_exprs)}) "
            f"SELECT DISTINCT {', '.join(select_exprs.values())} "
            f"FROM {staging} s LEFT JOIN {target} ON {join_cond} WHERE {target}.{keys[0]} IS NULL",
        )


def _texts(table: Table) -> list[str]:
    schema = StructType.fromDDL(table.schema)
    return [f.name for f in schema if f.dataType.simpleString() == "string"]


def _stored_key_columns(table: Table) -> list[str]:
    return [
        name + _DIGEST_SUFFIX if name in _texts(table) else name for name in table.key
    ]
