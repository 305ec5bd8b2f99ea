"""Vector operations on numeric array columns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, split, zip_with


def number_array(values: np.ndarray) -> Column:
    """Build an array literal from a vector or matrix, avoiding one JVM call per element."""
    if values.ndim > 1:
        return array(*map(number_array, values))
    return split(lit(" ".join(map(repr, values.tolist()))), " ").cast("array<double>")


def array_sum(values: Column | str) -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def elementwise_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two arrays element-wise."""
    return zip_with(left, right, lambda x, y: x * y)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays."""
    return array_sum(elementwise_product(left, right))


def evaluate_polynomial(coefficients: Column | str, x: Column) -> Column:
    """Evaluate a polynomial at ``x``, with coefficients ordered from highest degree to lowest."""
    return aggregate(
        coefficients, lit(0.0), lambda acc, coefficient: acc * x + coefficient
    )
