"""Text normalization limited to spaces and ASCII letters, so non-ASCII text stays distinct."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalize_upper(text: Column | str) -> Column:
    """Trim spaces and convert ASCII letters to uppercase."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def normalize_lower(text: Column | str) -> Column:
    """Trim spaces and convert ASCII letters to lowercase."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
