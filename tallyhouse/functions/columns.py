"""Column aliasing, and predicates for validating and classifying rows."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column expression with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def any_null(*names: str) -> Column:
    """Check whether any of the columns is null."""
    return any_of(col(name).isNull() for name in names)


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, map(isnotnull, names))


def first_matching_rule(**rules: Column) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return coalesce(*(when(condition, lit(name)) for name, condition in rules.items()))
