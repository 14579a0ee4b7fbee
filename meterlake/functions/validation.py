"""Checks on raw text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number as collectors write them (230.0, 5e-05, -1).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number(text: Column) -> Column:
    """True when the text is a decimal or exponent number (NULL is not)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text: Column) -> Column:
    """The number a field holds, or NULL when it is empty or not a number."""
    return F.when(is_number(text), text.cast("double"))
