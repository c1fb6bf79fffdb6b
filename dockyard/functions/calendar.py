"""UTC calendar parts of a timestamp, independent of the session time zone.

Computed from epoch seconds, so a job gives the same hours and days whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _secs(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_secs(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(_secs(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_iso_weekday(ts) -> Column:
    """ISO day of week in UTC, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(_secs(ts) / F.lit(86400))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(_secs(ts) / F.lit(3600)) * F.lit(3600))
