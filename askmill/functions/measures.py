"""Numeric column expressions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(column))


def row_count() -> Column:
    """Count the rows in a group."""
    return count(lit(1))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator).cast("double")
