"""Strict JSON parsing in the JVM.

``from_json`` is too permissive for financial records: it coerces numbers to strings, parses "NaN"
as a number and ignores content after the first value. Variants preserve each value's original type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    ltrim,
    schema_of_variant,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    xxhash64,
)

_VARIANT_TYPES = {
    "bigint": "^BIGINT$",
    "double": "^(BIGINT|DOUBLE|DECIMAL)",
    "string": "^STRING$",
}


def parse_document(raw: Column) -> Column:
    """Parse UTF-8 bytes into a variant for :func:`is_object` and :func:`field`.

    Spark's parser stops after the first value. To force it to consume the whole input, the text is
    wrapped in an array with its own checksum as the second element.
    """
    checksum = xxhash64(raw).cast("string")
    text = try_validate_utf8(raw.cast("string"))
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def is_object(document: Column, raw: Column) -> Column:
    """Check whether the raw bytes are exactly one JSON object."""
    is_fully_parsed = try_variant_get(document, "$[1]", "bigint").eqNullSafe(
        xxhash64(raw)
    )
    return is_fully_parsed & ltrim(raw.cast("string"), lit(" \t\r\n")).startswith("{")


def field(document: Column, name: str, data_type: str) -> Column:
    """Extract a field as ``data_type``, or null if it is missing or cannot be cast."""
    return try_variant_get(document, f"$[0].{name}", data_type)


def has_type_mismatch(document: Column, name: str, data_type: str) -> Column:
    """Check whether a field holds a non-null value that is invalid for ``data_type``."""
    actual_type = coalesce(
        schema_of_variant(field(document, name, "variant")), lit("VOID")
    )
    is_valid = actual_type.rlike(_VARIANT_TYPES[data_type])
    if data_type == "double":
        is_valid &= F.abs(field(document, name, data_type)) < float("inf")
    return (actual_type != "VOID") & ~is_valid
