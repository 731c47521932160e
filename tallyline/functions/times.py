"""Helpers for timezone-naive timestamps. Values represent UTC, and results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, to_date, trunc


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal, converting timezone-aware values to UTC."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))
