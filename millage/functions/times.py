"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.config import RETENTION
from millage.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_microseconds(timestamp - _EPOCH)))


def expiry(timestamp: ColumnOrName, retention: timedelta = RETENTION) -> Column:
    """Return the expiry time of data written at ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(retention))


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    interval_micros = F.lit(to_microseconds(interval))
    return F.call_function(
        "div", micros - F.pmod(micros, interval_micros), interval_micros
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def parse_year(year: ColumnOrName) -> Column:
    """Parse a four-digit year as an integer; null for any other format."""
    return F.when(F.rlike(year, F.lit(r"\A[0-9]{4}\z")), as_column(year).cast("int"))
