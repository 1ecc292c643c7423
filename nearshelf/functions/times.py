"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def utc(date_str: str) -> datetime:
    """Parse an ISO date such as ``2025-11-01`` as midnight UTC."""
    return datetime.fromisoformat(date_str).replace(tzinfo=UTC)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: Column | str, window_size: timedelta) -> Column:
    """Return the index of the tumbling window that contains the timestamp, counted from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    window_micros = F.lit(micros(window_size))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, window_micros), window_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a string such as ``2025-03``."""
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)
