"""UTC calendar fields and elapsed time, independent of the session time zone.

Spark's ``year``, ``to_date`` and ``timestamp_diff`` use the session time zone, and ``datediff``
counts date boundaries. These functions operate on epoch microseconds instead.
"""

import operator
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    pmod,
    trunc,
    unix_micros,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(width_micros)), lit(width_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def extract_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp as a bigint."""
    return F.year(utc_date(timestamp)).cast("long")


def month_bucket(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def month_index(date: Column | str) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return (F.year(date) * 12 + month(date) - 1).cast("long")


def month_start(index: Column) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return make_date(floor(index / 12), pmod(index, lit(12)) + 1, lit(1))


def month_index_range(years: range) -> range:
    """Return the indices of all months in a range of years."""
    return range(years.start * 12, years.stop * 12)


def elapsed_micros(end: Column | str, start: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(end: Column | str, start: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", elapsed_micros(end, start), lit(SECOND))


def elapsed_days(end: Column | str, start: Column | str) -> Column:
    """Return the whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", elapsed_micros(end, start), lit(DAY))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return lit(as_utc(dt))


def year_start(year: int) -> Column:
    """Return the start of a UTC year as a timestamp literal."""
    return timestamp_literal(datetime(year, 1, 1))


def in_range(column: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp column is in the half-open range ``[start, end)``. Null input yields null."""
    return (col(column) >= timestamp_literal(start)) & (
        col(column) < timestamp_literal(end)
    )


def in_years(column: str, years: Iterable[int]) -> Column:
    """Check whether a timestamp column is in any of the given UTC years. Null input yields null.

    Uses range predicates because they can be pushed down to Parquet, unlike ``year(...)``.
    """
    year_set = set(years)
    start_years = sorted(year for year in year_set if year - 1 not in year_set)
    end_years = sorted(year for year in year_set if year + 1 not in year_set)
    predicates = [
        (col(column) >= year_start(start_year))
        & (col(column) < year_start(end_year + 1))
        for start_year, end_year in zip(start_years, end_years)
    ]
    return reduce(operator.or_, predicates) if predicates else lit(False)
