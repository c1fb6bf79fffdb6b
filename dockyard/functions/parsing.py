"""Parse cell text into typed values the way the loads read it.

All parsers return null for text they do not accept instead of raising, so a
bad cell never fails a load (Spark's ANSI mode would otherwise raise on a bad
cast).  The accepted forms are deliberately narrow and exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order timestamp texts: an ISO date, a space or 'T', a time of day.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Accepted date texts: four-digit year, two-digit month and day, nothing else.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """ISO date-time text ('yyyy-MM-dd HH:mm:ss' or with 'T') as a UTC instant.

    The text is parsed with an explicit +00:00 offset, so the result does not
    depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), F.concat(c, F.lit("+00:00")).try_cast("timestamp"))


def parse_date(c) -> Column:
    """Exact 'yyyy-MM-dd' text as a date; any other form or an invalid day is null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_int(c) -> Column:
    """Integer text as int; anything else (including '3.0') is null."""
    return _col(c).try_cast("int")


def parse_double(c, nan_as_null: bool = False) -> Column:
    """Numeric text as double; unparseable text is null, and NaN too if asked."""
    v = _col(c).try_cast("double")
    if nan_as_null:
        v = F.nanvl(v, F.lit(None).cast("double"))
    return v


def parse_typed(c, type_name: str) -> Column:
    """Dispatch on the type names used by :class:`dockyard.specs.DatasetSpec`."""
    if type_name == "string":
        return _col(c)
    if type_name == "int":
        return parse_int(c)
    if type_name == "double":
        return parse_double(c)
    if type_name == "double_nan_null":
        return parse_double(c, nan_as_null=True)
    if type_name == "timestamp":
        return parse_timestamp(c)
    if type_name == "date":
        return parse_date(c)
    raise ValueError(f"unknown column type {type_name!r}")


def empty_to_null(c, when_csv: Column | None = None) -> Column:
    """'' as null -- how a CSV reader sees an empty field.

    With ``when_csv`` the rule applies only to rows where it is true (rows of
    CSV files); workbook cells keep ''.
    """
    c = _col(c)
    blanked = F.nullif(c, F.lit(""))
    if when_csv is None:
        return blanked
    return F.when(when_csv, blanked).otherwise(c)
