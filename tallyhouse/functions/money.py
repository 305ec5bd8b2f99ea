"""Monetary amounts: doubles for input and output, decimals for aggregation.

Totals are updated incrementally by adding the new value and subtracting the old one. In floating
point, this accumulates rounding error that grows with the history and depends on partitioning.
With decimals, the old value cancels exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

_DECIMAL_TYPE = "decimal(36,15)"
# Integer multiples of this (about 1.1e12) are summed as doubles, which is exact up to about 1e28.
_LARGE_AMOUNT_THRESHOLD = float(1 << 40)


@dataclass(frozen=True)
class Exact:
    """An amount of any size: a low-order decimal (``fine``) plus a high-order double (``vast``).

    Stored in a DataFrame as one struct column, written by :meth:`alias` and read by :meth:`of`.
    """

    fine: Column
    vast: Column

    @classmethod
    def of(cls, struct_col: Column | str) -> "Exact":
        """Read an amount from a struct column, treating null as 0."""
        column = col(struct_col) if isinstance(struct_col, str) else struct_col
        return cls(zero_if_null(column["fine"]), zero_if_null(column["vast"]))

    def __add__(self, other: "Exact") -> "Exact":
        return Exact(
            (self.fine + other.fine).cast(_DECIMAL_TYPE), self.vast + other.vast
        )

    def __sub__(self, other: "Exact") -> "Exact":
        return Exact(
            (self.fine - other.fine).cast(_DECIMAL_TYPE), self.vast - other.vast
        )

    def where(self, condition: Column) -> "Exact":
        """Return the amount where the condition is true, otherwise 0."""
        return Exact(
            *(when(condition, part).otherwise(0) for part in (self.fine, self.vast))
        )

    def sum(self, window: WindowSpec | None = None) -> "Exact":
        """Sum over a group or window. The result is order-independent, and 0 for empty input."""
        sums = [F.sum(part) for part in (self.fine, self.vast)]
        low, high = (
            zero_if_null(expr.over(window) if window else expr) for expr in sums
        )
        return Exact(low.cast(_DECIMAL_TYPE), high)

    def double(self) -> Column:
        return self.fine.cast("double") + self.vast

    def stored(self) -> Column:
        return struct(self.fine.alias("fine"), self.vast.alias("vast"))

    def alias(self, name: str) -> Column:
        return self.stored().alias(name)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def effective_amount(amount_col: str) -> Column:
    """Return the amount in effect after a change record: 0 for a delete or a null."""
    return zero_if_null(when(~col("is_delete"), col(amount_col)))


def market_value() -> Column:
    """Return the value of a holding or trade, ``quantity * price``."""
    return col("quantity") * col("price")


def positive_part(amount: Column | str) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return greatest(amount, lit(0))


def negative_part(amount: Column | str) -> Column:
    """Return the absolute value of the amount if it is negative, otherwise 0."""
    return F.abs(least(amount, lit(0)))


def to_exact(amount: Column | str) -> Exact:
    """Convert a double to an exact amount, treating null as 0."""
    value = zero_if_null(amount)
    low = when(F.abs(value) < _LARGE_AMOUNT_THRESHOLD, value).otherwise(
        value % _LARGE_AMOUNT_THRESHOLD
    )
    return Exact(low.cast(_DECIMAL_TYPE), value - low)


def exact_sum(amount: Column | str) -> Exact:
    """Aggregate a double column into an exact sum."""
    return to_exact(amount).sum()


def exact_sum_as_double(amount: Column | str) -> Column:
    """Aggregate with :func:`exact_sum` and convert the result to a double."""
    return exact_sum(amount).double()


def to_double_columns(**amounts: Exact) -> list[Column]:
    """Convert exact amounts to double columns, aliased by keyword name."""
    return [amount.double().alias(name) for name, amount in amounts.items()]
