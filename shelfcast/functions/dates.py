"""Date arithmetic. Timestamps are interpreted in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def month_id(day: Column | str) -> Column:
    """Return the month as an integer partition key, e.g. 201607."""
    return year(day) * 100 + month(day)


def month_label(day: Column | str) -> Column:
    """Format the month as a string, e.g. ``2016-07``."""
    return date_format(day, "yyyy-MM")


def whole_months_between(start: Column, end: Column) -> Column:
    """Count the whole months that can be added to ``start`` without exceeding ``end``."""
    months = month_index(end) - month_index(start)
    return months - (add_months(start, months) > end).cast("int")


def is_before_cutoff(cutoff: date | None) -> Column:
    """Check whether ``month_start`` is before the cutoff. Always true if the cutoff is None."""
    return lit(True) if cutoff is None else col("month_start") < date_literal(cutoff)


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of the Python process's time zone."""
    return lit(day.isoformat()).cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)
