"""Calendar labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_label(ts: Column) -> Column:
    """Two-digit hour of day, ``00`` to ``23``; NULL for a NULL timestamp."""
    return F.date_format(ts, "HH")


def month_label(ts: Column) -> Column:
    """Year and month as ``yyyy-MM``; NULL for a NULL timestamp."""
    return F.date_format(ts, "yyyy-MM")


def week_start(ts: Column) -> Column:
    """The Monday (as a date) of the ISO week containing ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def logical_date(ts: Column) -> Column:
    """The calendar date of a run's logical timestamp."""
    return F.to_date(ts)


def day_after(day: Column) -> Column:
    """The next calendar day."""
    return F.date_add(day, 1)


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal, built from its text so no time zone
    (of the machine or the session) can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
