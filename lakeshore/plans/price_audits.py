"""Checks of the price loads: missed trading days, and differences between the two sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import day_after, logical_date, ntz_literal
from lakeshore.operators import prices
from lakeshore.plans.prices import PRICE_HISTORY_MERGE_SQL
from lakeshore.sources import quotes as quote_src
from lakeshore.sources import series
from lakeshore.sources.tables import read_table
from lakeshore.streaming.jobs import QUOTE_DAYS_UPSERT_SQL


def download_gaps(quotes: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Runs of trading days that the daily downloads missed, per symbol.

    Trading days are the dates before the run's logical date on which any
    symbol has a bar; a symbol can miss those after its first bar.  ``run_at``
    defaults to the latest fetch.  Returns ``symbol``; ``start_date``;
    ``end_date``, the day after the last missed one, as downloads exclude their
    end; ``missed_days``.
    """
    run_at = run_at or quotes.agg(F.max("fetched_at")).first()[0]
    if run_at is None:
        run_at = dt.datetime.min
    bars = (quotes.where((F.size("Close") > 0) & (F.col("logical_date") < logical_date(ntz_literal(run_at))))
            .select("symbol", F.col("logical_date").alias("date")).distinct())
    # The calendar bounds these windows over all days.
    in_order = Window.orderBy("date")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = bars.select("date").distinct().select(
        "date", F.row_number().over(in_order).alias("number"), F.lag("date").over(in_order).alias("day_before"),
        F.lead("date").over(in_order).alias("start_date"),
        F.count("date").over(everything).alias("n_days"), F.max("date").over(everything).alias("last_day"))
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    # After a symbol's last bar, the gap reaches to the last trading day.
    following = F.coalesce(F.lead("number").over(by_symbol), F.col("n_days") + 1)
    last_missed = F.coalesce(F.lead("day_before").over(by_symbol), F.col("last_day"))
    return (bars.join(F.broadcast(days), "date")
            .select("symbol", "start_date", day_after(last_missed).alias("end_date"),
                    (following - F.col("number") - 1).cast("long").alias("missed_days"))
            .where("missed_days > 0"))


def price_download_gaps_job(spark: SparkSession, base: str, run_at: dt.datetime | None = None) -> DataFrame:
    return download_gaps(read_table(spark, base, "quote_days"), run_at)


def reconcile(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Both sources' close and volume for every symbol and date that either has.

    Each input has one row per ``symbol`` and ``date``.
    """
    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select("symbol", "date", F.col("close").alias(f"{name}_close"), F.col("volume").alias(f"{name}_volume"),
                           F.lit(True).alias(f"in_{name}"))
    found_in = F.when(F.col("in_series") & F.col("in_daily"), "both").when(F.col("in_series"), "series").otherwise("daily")
    return (side(history, "series").join(side(daily, "daily"), ["symbol", "date"], "full")
            .select("symbol", "date", found_in.alias("found_in"), "series_close", "daily_close",
                    (F.col("daily_close") - F.col("series_close")).alias("close_diff"), "series_volume", "daily_volume"))


def price_source_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Compare the merged daily-series history with the latest one-day downloads."""
    history = prices.merge_price_history(series.series_bars(read_table(spark, base, "series_responses")))
    bars = quote_src.first_bars(read_table(spark, base, "quote_days")).where("n_bars > 0")
    daily = prices.latest_fetch_per_symbol_day(bars).withColumnRenamed("logical_date", "date")
    return reconcile(history, daily)


# DuckDB statements of what these jobs return, used to check them.
PRICE_DOWNLOAD_GAPS_SQL = """
WITH bars AS (SELECT DISTINCT symbol, logical_date AS d FROM quote_days WHERE len(Close) > 0),
     days AS (SELECT d, row_number() OVER (ORDER BY d) AS i
              FROM (SELECT DISTINCT d FROM bars WHERE d < (SELECT CAST(max(fetched_at) AS DATE) FROM quote_days))),
     firsts AS (SELECT symbol, min(d) AS first_day FROM bars GROUP BY symbol),
     missed AS (SELECT symbol, d, i - row_number() OVER (PARTITION BY symbol ORDER BY i) AS run
                FROM (SELECT symbol, d, i FROM firsts JOIN days ON d > first_day) ANTI JOIN bars USING (symbol, d))
SELECT symbol, min(d) AS start_date, CAST(max(d) + 1 AS DATE) AS end_date, count(*) AS missed_days
FROM missed GROUP BY symbol, run
"""

PRICE_SOURCE_RECONCILIATION_SQL = f"""
SELECT symbol, date, CASE WHEN s.symbol IS NULL THEN 'daily' WHEN q.symbol IS NULL THEN 'series' ELSE 'both' END AS found_in,
       s.close AS series_close, q.close AS daily_close, q.close - s.close AS close_diff,
       s.volume AS series_volume, q.volume AS daily_volume
FROM ({PRICE_HISTORY_MERGE_SQL}) s FULL JOIN ({QUOTE_DAYS_UPSERT_SQL}) q USING (symbol, date)
"""
