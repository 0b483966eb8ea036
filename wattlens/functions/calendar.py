"""Calendar helpers: Monday-to-Sunday weeks and billing periods, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def week_of(ts: Column) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def quarter_of(day: Column) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(day, "quarter")


def epoch_millis(day: Column) -> Column:
    """A date at 00:00 UTC in epoch milliseconds."""
    return F.unix_date(day).cast("long") * F.lit(86_400_000)
