"""Landed daily-series API responses: one JSON body per fetch.

A good body holds a ``Time Series (Daily)`` object mapping ISO dates to an
object of strings under ``1. open`` .. ``5. volume``; a rate-limit note or an
error message instead of it makes the response a reject.  Bodies are parsed
with ``from_json`` into a map, so neither key order nor pretty-printing matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_KEY = "Time Series (Daily)"
# Keys of one daily entry in the payload, in the order open, high, low, close, volume.
BAR_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close",
            "volume": "5. volume"}

BODY_SCHEMA = T.StructType([
    T.StructField(SERIES_KEY, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    T.StructField("Note", T.StringType()),
    T.StructField("Error Message", T.StringType()),
])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with their body parsed: adds ``series`` (a map, NULL when absent)
    and ``reject_reason``."""
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    parsed = responses.withColumn("_b", body)
    reason = (F.when(F.col("_b").isNull(), F.lit("unparseable body"))
              .when(F.col(f"_b.`{SERIES_KEY}`").isNotNull(), F.lit(None).cast("string"))
              .when(F.col("_b.Note").isNotNull(), F.concat(F.lit("note: "), F.col("_b.Note")))
              .when(F.col("_b.`Error Message`").isNotNull(),
                    F.concat(F.lit("error: "), F.col("_b.`Error Message`")))
              .otherwise(F.lit("no daily series")))
    return (parsed.withColumn("series", F.col(f"_b.`{SERIES_KEY}`"))
            .withColumn("reject_reason", reason).drop("_b"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses without a daily series: (response_id, symbol, fetched_at, reject_reason)."""
    return (parse_responses(responses).where(F.col("reject_reason").isNotNull())
            .select("response_id", "symbol", "fetched_at", "reject_reason"))


def series_bars(responses: DataFrame, volume_type: str = "bigint") -> DataFrame:
    """One typed bar per (response, date) of every good response.

    Output: ``response_id, symbol, fetched_at, date, open, high, low, close,
    volume``; prices are doubles and ``volume`` has ``volume_type``.
    """
    parsed = parse_responses(responses).where(F.col("series").isNotNull())
    entries = parsed.select("response_id", "symbol", "fetched_at",
                            F.explode("series").alias("day", "v"))
    values = [F.col("v")[BAR_KEYS[k]].cast("double").alias(k) for k in ("open", "high", "low", "close")]
    volume = F.col("v")[BAR_KEYS["volume"]].cast(volume_type).alias("volume")
    return entries.select("response_id", "symbol", "fetched_at",
                          F.to_date("day").alias("date"), *values, volume)
