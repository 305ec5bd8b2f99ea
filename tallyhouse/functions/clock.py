"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# Sentinel later than any record: epoch milliseconds in the year 9892.
END_OF_TIME = 250_000_000_000_000


def to_epoch_millis(ts: Column | str = "ts") -> Column:
    """Convert a timestamp to epoch milliseconds."""
    return unix_millis(ts)


def from_epoch_millis(ms: Column | str | int) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_millis(lit(ms) if isinstance(ms, int) else ms)


def shift_timestamp(offset_ms: Column | int, ts: Column | str = "ts") -> Column:
    """Add ``offset_ms`` milliseconds to a timestamp."""
    return from_epoch_millis(to_epoch_millis(ts) + offset_ms)


def floor_to(ms: Column, step: Column | int) -> Column:
    """Round ``ms`` down to a multiple of ``step``."""
    return ms - pmod(ms, step)


def ceil_to(ms: Column, step: Column | int) -> Column:
    """Round ``ms`` up to a multiple of ``step``."""
    return ms + pmod(-ms, step)


def window_end(length_ms: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing ``ts``."""
    return from_epoch_millis(floor_to(to_epoch_millis(), length_ms) + length_ms)


def to_utc_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(ms / DAY).cast("int"))


def sequence_or_null(start: Column, stop: Column, step: int) -> Column:
    """Return ``start, start + step, ...`` up to ``stop`` inclusive, or null for an empty range."""
    return when(start <= stop, sequence(start, stop, lit(step).cast("bigint")))
