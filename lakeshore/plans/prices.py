"""Price jobs: flatten landed series, keep recent bars, replace and backfill days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import prices
from lakeshore.operators.keyed_store import KeyedStore
from lakeshore.schemas import DAILY_PRICE_SCHEMA
from lakeshore.sources import quotes as quote_src
from lakeshore.sources import series
from lakeshore.sources.tables import read_table
from lakeshore.tables import Warehouse

HISTORY_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
DAILY_COLUMNS = ["date", "open", "close", "high", "low", "volume", "symbol"]


# ------------------------------------------------------------- daily series
def daily_series_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Every good response flattened to typed bars, one per response and date."""
    bars = series.series_bars(read_table(spark, base, "series_responses"))
    return bars.select("response_id", "symbol", "date", "open", "high", "low", "close", "volume")


def rejected_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Responses without a daily series, with the reason."""
    return series.rejected_responses(read_table(spark, base, "series_responses"))


def merge_series_into_history(wh: Warehouse, responses: DataFrame) -> str:
    """Upsert all bars of the responses into the price history table.

    The stored history keeps each bar's fetch time and response id so that a
    later merge can tell which value is newest, and lies in months: a merge
    rewrites only the months that hold newer bars.  Rejected responses go to a
    quarantine table in the same run.
    """
    bars = series.series_bars(responses).select("symbol", "date", *prices.BAR_FIELDS, "fetched_at", "response_id")
    history = KeyedStore(wh, wh.table("analytics", "price_history"), bars.schema, ["symbol", "date"],
                         part=F.date_format("date", "yyyy-MM"))
    quarantine, rejected = wh.table("quarantine", "series_responses"), series.rejected_responses(responses)
    if wh.exists(quarantine):
        earlier = wh.read(quarantine).join(rejected.select("response_id"), "response_id", "left_anti")
        rejected = rejected.unionByName(earlier)
    wh.replace_table(quarantine, rejected)
    history.keep_latest(bars, ["fetched_at", "response_id"])
    return history.table


def price_history_merge_job(spark: SparkSession, base: str) -> DataFrame:
    """One price history per symbol; the latest fetch of each day wins."""
    wh = Warehouse.scratch(spark, "prices")
    history = merge_series_into_history(wh, read_table(spark, base, "series_responses"))
    return wh.read(history).select(*HISTORY_COLUMNS)


def latest_90_bars_job(spark: SparkSession, base: str, n: int = 90) -> DataFrame:
    """The 90 most recent bars per symbol from the merged history."""
    bars = series.series_bars(read_table(spark, base, "series_responses"))
    merged = prices.merge_price_history(bars)
    return prices.latest_n_bars(merged, n).select(*HISTORY_COLUMNS)


def prices_full_refresh(wh: Warehouse, responses: DataFrame, n: int = 90) -> str:
    """Replace the prices table with each symbol's latest response, trimmed to
    its ``n`` latest dates.  Rejected responses are quarantined; a failed run
    leaves the table unchanged."""
    parsed = series.parse_responses(responses)
    good = parsed.where(F.col("series").isNotNull())
    latest_ids = prices.latest_response_per_symbol(good.select("symbol", "fetched_at", "response_id"))
    chosen = responses.join(latest_ids, "response_id", "left_semi")
    bars = series.series_bars(chosen, volume_type="double")
    table = wh.table("raw", "stock_prices")
    quarantine, rejected = wh.table("quarantine", "series_responses"), series.rejected_responses(responses)
    if wh.exists(quarantine):
        earlier = wh.read(quarantine).join(rejected.select("response_id"), "response_id", "left_anti")
        rejected = rejected.unionByName(earlier)
    wh.replace_table(quarantine, rejected)
    wh.replace_table(table, prices.latest_n_bars(bars, n)
                     .select("date", "symbol", "open", "high", "low", "close", "volume"))
    return table


def prices_full_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "prices")
    return wh.read(prices_full_refresh(wh, read_table(spark, base, "series_responses")))


# ---------------------------------------------------------------- one day
def day_range_extract_job(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    """All downloads of one logical day (default: the latest day with bars),
    each flattened to its first bar."""
    quotes = read_table(spark, base, "quote_days")
    day = day or default_day(quotes)
    return (quote_src.first_bars(quote_src.day_range(quotes, day))
            .select("symbol", "fetched_at", "n_bars", "open", "close", "high", "low", "volume"))


def default_day(quotes: DataFrame) -> dt.date:
    """The latest logical date on which every symbol's latest fetch has a bar."""
    latest = prices.latest_fetch_per_symbol_day(quote_src.first_bars(quotes))
    ok = (latest.groupBy("logical_date").agg(F.min("n_bars").alias("m")).where(F.col("m") > 0)
          .agg(F.max("logical_date")).first()[0])
    return ok


def price_table(wh: Warehouse, name: str = "stock_price") -> str:
    """The daily price table, partitioned by month (created if absent).

    Month partitions stay a useful size (a day holds one row per symbol); a
    day is replaced by rewriting the partition of its month.
    """
    table = wh.table("raw", name)
    schema = T.StructType(list(DAILY_PRICE_SCHEMA.fields) + [T.StructField("month", T.StringType())])
    wh.create_table(table, schema, partition_by=["month"])
    return table


def replace_days(wh: Warehouse, table: str, bars: DataFrame) -> None:
    """Replace the rows of every (day) present in ``bars``, keeping all other days.

    The months touched are rewritten with their other days' stored rows plus
    the new bars.  The merge reads the partitions it replaces, so it is
    checkpointed to the shared checkpoint folder before the overwrite; the
    overwrite swaps whole month partitions when the job commits.
    """
    new = bars.withColumn("month", F.date_format("date", "yyyy-MM"))
    days = new.select("date", "month").distinct()
    old = (wh.read(table).join(days.select("month").distinct(), "month", "left_semi")
           .join(days.select("date"), "date", "left_anti"))
    merged = old.unionByName(new.select(*old.columns))
    wh.overwrite_partitions(table, merged.checkpoint(eager=True))


def replace_day(wh: Warehouse, quotes: DataFrame, day) -> str:
    """Delete one logical day and insert its bars, as one atomic step.

    For each symbol fetched that day the latest fetch wins; if any latest fetch
    has no bar the job fails before anything is written and the table keeps
    its old rows.  Rerunning a day gives the same table.
    """
    table = price_table(wh)
    first = quote_src.first_bars(quote_src.day_range(quotes, day))
    rows = prices.daily_bars_or_fail(prices.latest_fetch_per_symbol_day(first))
    replace_days(wh, table, rows)
    return table


def prices_daily_replace_job(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    wh = Warehouse.scratch(spark, "prices")
    quotes = read_table(spark, base, "quote_days")
    day = day or default_day(quotes)
    table = replace_day(wh, quotes, day)
    return wh.read(table).where(F.col("date") == F.lit(day).cast("date")).select(*DAILY_COLUMNS)


def backfill_days(wh: Warehouse, quotes: DataFrame) -> tuple[str, str]:
    """Run the daily replacement for every logical day at once.

    Each day's run touches only that day's partition, so running the days in
    date order one by one and running them together give the same table.
    Here one job computes every day's bars, days where some symbol's latest
    fetch has no bar are recorded as failed and add nothing, and all other
    days are written in one overwrite of their month partitions.
    """
    table = price_table(wh)
    failed_table = wh.table("audit", "stock_price_failed_days")
    latest = prices.latest_fetch_per_symbol_day(quote_src.first_bars(quotes))
    bars, failed = prices.split_days(latest)
    wh.replace_table(failed_table, failed)
    replace_days(wh, table, bars)
    return table, failed_table


def prices_daily_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "prices")
    table, _ = backfill_days(wh, read_table(spark, base, "quote_days"))
    return wh.read(table).select(*DAILY_COLUMNS)


# DuckDB statements of what the price jobs return, used to check the jobs.
SERIES_BARS_SQL = """
WITH r AS (SELECT response_id, symbol, fetched_at, body::JSON -> 'Time Series (Daily)' AS s
           FROM series_responses),
     e AS (SELECT response_id, symbol, fetched_at, s, unnest(json_keys(s)) AS k
           FROM r WHERE s IS NOT NULL AND json_type(s) = 'OBJECT')
SELECT response_id, symbol, fetched_at, CAST(k AS DATE) AS date,
       CAST((s -> k) ->> '1. open' AS DOUBLE) AS open,
       CAST((s -> k) ->> '2. high' AS DOUBLE) AS high,
       CAST((s -> k) ->> '3. low' AS DOUBLE) AS low,
       CAST((s -> k) ->> '4. close' AS DOUBLE) AS close,
       CAST((s -> k) ->> '5. volume' AS BIGINT) AS volume
FROM e
"""

DAILY_SERIES_EXTRACT_SQL = f"""
SELECT response_id, symbol, date, open, high, low, close, volume FROM ({SERIES_BARS_SQL})
"""

PRICE_HISTORY_MERGE_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({SERIES_BARS_SQL}))
WHERE rn = 1
"""

LATEST_90_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM ({PRICE_HISTORY_MERGE_SQL}))
WHERE rn <= 90
"""

PRICES_FULL_REFRESH_SQL = f"""
WITH b AS ({SERIES_BARS_SQL}),
     latest AS (SELECT symbol, arg_max(response_id, (fetched_at, response_id)) AS response_id
                FROM (SELECT DISTINCT symbol, fetched_at, response_id FROM b) GROUP BY symbol),
     chosen AS (SELECT b.* FROM b JOIN latest USING (symbol, response_id)),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM chosen)
SELECT date, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM ranked WHERE rn <= 90
"""

PRICES_DAILY_BACKFILL_SQL = """
WITH l AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY symbol, logical_date ORDER BY fetched_at DESC) AS rn
             FROM quote_days) WHERE rn = 1),
     bad AS (SELECT DISTINCT logical_date FROM l WHERE len(Close) = 0)
SELECT logical_date AS date, Open[1] AS open, Close[1] AS close, High[1] AS high, Low[1] AS low,
       Volume[1] AS volume, symbol
FROM l WHERE logical_date NOT IN (SELECT logical_date FROM bad)
"""

LATEST_FETCH_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, logical_date ORDER BY fetched_at DESC) AS rn
  FROM quote_days)
WHERE rn = 1
"""

DEFAULT_DAY_SQL = f"""
SELECT max(logical_date) FROM (
  SELECT logical_date FROM ({LATEST_FETCH_SQL}) GROUP BY logical_date HAVING min(len(Close)) > 0)
"""

DAY_RANGE_EXTRACT_SQL = f"""
SELECT symbol, fetched_at, CAST(len(Close) AS INTEGER) AS n_bars, Open[1] AS open, Close[1] AS close,
       High[1] AS high, Low[1] AS low, Volume[1] AS volume
FROM quote_days WHERE logical_date = ({DEFAULT_DAY_SQL})
"""

PRICES_DAILY_REPLACE_SQL = f"""
SELECT logical_date AS date, Open[1] AS open, Close[1] AS close, High[1] AS high, Low[1] AS low,
       Volume[1] AS volume, symbol
FROM ({LATEST_FETCH_SQL}) WHERE logical_date = ({DEFAULT_DAY_SQL})
"""
