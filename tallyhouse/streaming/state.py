"""Vectorised stateful processing on Spark's keyed state store.

Calling Python once per key would be slow, so keys are hashed into *buckets*. Each bucket is one
grouping key of ``transformWithStateInPandas``, and its state is a few small tables. A micro-batch
loads only the buckets with new rows or an expired timer. State is checkpointed with the query.

The module is pickled by value with its tasks, so executors do not need the package installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tallyhouse.functions.clock import END_OF_TIME, from_epoch_millis, to_epoch_millis

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Buffer this many rows before splitting them into blocks, to amortize the per-block header.
MAX_BUFFERED_ROWS = 1 << 18
MIN_COMPRESSED_ROWS = 128


class Bucket:
    """The per-bucket context passed to a step: its state tables and the ``watermark`` in epoch ms.

    All records up to and including the watermark have arrived.
    """

    def __init__(self, tables: dict[str, bytes], watermark: int) -> None:
        self.tables = tables
        self.watermark = watermark
        self.alarm = None

    @property
    def has_ended(self) -> bool:
        """Whether the end of the input has been reached."""
        return self.watermark >= END_OF_TIME // 2

    def kept(self, name: str, template: pd.DataFrame) -> pd.DataFrame:
        """Load a state table, or return an empty one with the schema of ``template``."""
        return (
            _to_pandas(_deserialize_table(self.tables[name]))
            if name in self.tables
            else template.iloc[:0]
        )

    def keep(self, name: str, rows: pd.DataFrame) -> None:
        """Overwrite a state table, or remove it if ``rows`` is empty."""
        self.tables.pop(name, None)
        if len(rows):
            self.tables[name] = _serialize_table(
                pa.Table.from_pandas(rows, preserve_index=False, nthreads=1)
            )

    def wake_at(self, timestamps: Iterable[int]) -> None:
        """Set an event-time timer to run the step at the earliest timestamp, even without input."""
        if len(timestamps) and not self.has_ended:
            earliest = max(int(np.min(timestamps)), self.watermark + 1)
            self.alarm = min(earliest, self.alarm or earliest)


Step = Callable[[Bucket, pd.DataFrame], pd.DataFrame]


def apply_stateful_step(
    df: DataFrame,
    bucket: Column,
    step: Step,
    schema: str | StructType,
    *,
    timed: bool = False,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Apply a step to each bucket's new rows. The step takes and returns timestamps as epoch ms.

    :param timed: whether the step uses the watermark, which must be declared upstream.
    :param combine: map-side combiner that filters rows before the shuffle to reduce hot-key skew.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    millis_df = df.withColumns(
        {
            field.name: to_epoch_millis(field.name)
            for field in df.schema
            if _is_timestamp(field)
        }
    )
    step_output_fields = [
        StructField(field.name, LongType() if _is_timestamp(field) else field.dataType)
        for field in output_schema
    ]

    def split_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_by_bucket(table, combine) for table in _coalesce_batches(batches)
        )

    # Spark feeds a processor row by row, so pack the rows into one Arrow block per bucket.
    blocks = millis_df.withColumn("_bucket", bucket).mapInArrow(
        split_by_bucket, "bucket long, block binary"
    )
    result = blocks.groupBy("bucket").transformWithStateInPandas(
        _Processor(
            partial(
                _run_step, step, to_arrow_schema(millis_df.schema), output_schema.names
            )
        ),
        StructType(step_output_fields),
        outputMode="Append",
        timeMode="EventTime" if timed else "None",
    )
    result = result.withColumns(
        {
            field.name: from_epoch_millis(field.name)
            for field in output_schema
            if _is_timestamp(field)
        }
    )
    if "ts" in df.columns and "ts" in result.columns:
        return result.withMetadata("ts", df.schema["ts"].metadata)
    return result


def with_event_time(df: DataFrame, event_time: Column) -> DataFrame:
    """Set ``ts`` to a later time, such as a window end, preserving its event-time metadata."""
    return df.withColumn("ts", event_time).withMetadata("ts", df.schema["ts"].metadata)


def hash_bucket(n_buckets: int, *key: Column | str) -> Column:
    """Hash the key columns into one of ``n_buckets`` buckets."""
    return pmod(xxhash64(*key), lit(n_buckets))


class _Processor(StatefulProcessor):
    """Manages each bucket's state tables and its single timer.

    On every query start, Spark loads the processor in a new Python process just to get its state
    schema. The step is therefore unpickled lazily, so that this process does not have to import
    pandas.
    """

    def __init__(self, run_step: Callable) -> None:
        self.pickled = cloudpickle.dumps(run_step)
        self.advance = None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        schema = "names array<string>, tables array<binary>, alarm long"
        self.state = handle.getValueState("bucket", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator:
        return self._run(
            [block for frame in rows for block in frame["block"]], timerValues
        )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator:
        return self._run([], timerValues)

    def _run(self, blocks: list[bytes], timer_values) -> Iterator:
        self.advance = self.advance or cloudpickle.loads(self.pickled)
        names, tables, prev_timer = self.state.get() or ([], [], None)
        watermark = timer_values.getCurrentWatermarkInMs()
        bucket, output = self.advance(dict(zip(names, tables)), watermark, blocks)
        if prev_timer and prev_timer != bucket.alarm:
            self.handle.deleteTimer(prev_timer)
        if bucket.alarm and prev_timer != bucket.alarm:
            self.handle.registerTimer(bucket.alarm)
        self.state.update(
            (list(bucket.tables), list(bucket.tables.values()), bucket.alarm)
        )
        return iter([output] if len(output) else [])


def _run_step(
    step: Step,
    fields: pa.Schema,
    outputs: list[str],
    tables: dict,
    watermark: int,
    blocks: list,
) -> tuple[Bucket, pd.DataFrame]:
    bucket = Bucket(tables, watermark)
    input_table = (
        pa.concat_tables(map(_deserialize_table, blocks))
        if blocks
        else fields.empty_table()
    )
    return bucket, step(bucket, _to_pandas(input_table))[outputs]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= MAX_BUFFERED_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_by_bucket(table: pa.Table, combine: Callable | None) -> pa.RecordBatch:
    if combine:
        table = table.take(combine(_to_pandas(table)).index.to_numpy())
    table = table.sort_by("_bucket")
    buckets, starts, sizes = np.unique(
        table["_bucket"].to_numpy(), True, return_counts=True
    )
    table = table.drop_columns("_bucket")
    blocks = [
        _serialize_table(table.slice(start, size)) for start, size in zip(starts, sizes)
    ]
    return pa.record_batch({"bucket": pa.array(buckets, pa.int64()), "block": blocks})


def _is_timestamp(field: StructField) -> bool:
    return field.dataType == TimestampType()


def _to_pandas(table: pa.Table) -> pd.DataFrame:
    # Integers with nulls would otherwise be cast to floats, which lose precision on 64-bit ids.
    return table.to_pandas(
        integer_object_nulls=True, ignore_metadata=True, use_threads=False
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    table = table.replace_schema_metadata()
    codec = "zstd" if len(table) >= MIN_COMPRESSED_ROWS else None
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(block: bytes) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(pa.py_buffer(block), options=options).read_all()
