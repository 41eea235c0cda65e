"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and Python ``datetime`` literals all convert through a time zone,
which shifts timestamps that fall in a daylight saving time gap. These expressions avoid that.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, hour, lit, trunc

TimestampLike = str | date | datetime


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO string, date (midnight) or naive datetime."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo:
        raise ValueError(f"the tables' times have no time zone, but {value} has one")
    return expr(f"TIMESTAMP_NTZ '{parsed.isoformat(' ')}'")


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(truncate_to_day(timestamp_col), "week")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(timestamp_col).cast("timestamp_ntz") + hour(
        timestamp_col
    ) * lit(timedelta(hours=1))


def interval_to_microseconds(interval: Column) -> Column:
    """Convert a day-time interval to microseconds without losing precision."""
    return (interval.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the timestamp's bucket index, with ``width`` rounded down to whole seconds."""
    width_seconds = width // timedelta(seconds=1)
    if width_seconds < 1:
        raise ValueError("a time slot is at least one second wide")
    elapsed_seconds = (col(timestamp_col) - timestamp_literal(datetime.min)).cast(
        "bigint"
    )
    return floor(elapsed_seconds / width_seconds)
