"""One-day quote downloads stored as lists (element 0 is the day's bar)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first(c: str) -> Column:
    return F.try_element_at(F.col(c), F.lit(1))


def first_bars(quotes: DataFrame) -> DataFrame:
    """Each download flattened to its first bar; NULLs when the lists are empty.

    Output: ``symbol, logical_date, fetched_at, n_bars, open, close, high, low,
    volume``.  NaN prices stay NaN.
    """
    return quotes.select(
        "symbol", "logical_date", "fetched_at",
        F.size("Close").cast("int").alias("n_bars"),
        _first("Open").alias("open"), _first("Close").alias("close"),
        _first("High").alias("high"), _first("Low").alias("low"),
        _first("Volume").alias("volume"))


def day_range(quotes: DataFrame, day) -> DataFrame:
    """Downloads whose logical date is ``day`` (a filter pushed to the scan)."""
    return quotes.where(F.col("logical_date") == F.lit(day).cast("date"))
