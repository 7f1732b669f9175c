"""Table schemas shared by loads and reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Positional column order of a trip record, as staged CSV files carry it.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trip_duration", T.LongType()),
    ("start_time", T.TimestampNTZType()),
    ("stop_time", T.TimestampNTZType()),
    ("start_station_id", T.LongType()),
    ("start_station_name", T.StringType()),
    ("start_station_lat", T.DoubleType()),
    ("start_station_lon", T.DoubleType()),
    ("end_station_id", T.LongType()),
    ("end_station_name", T.StringType()),
    ("end_station_lat", T.DoubleType()),
    ("end_station_lon", T.DoubleType()),
    ("id", T.LongType()),
    ("membership", T.StringType()),
    ("user_type", T.StringType()),
    ("birth_year", T.LongType()),
    ("gender", T.LongType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_COLUMNS])

NPS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("score", T.LongType()),
])

USER_SESSION_CHANNEL_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()),
])

SESSION_TIMESTAMP_SCHEMA = T.StructType([
    T.StructField("sessionId", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

# Full-refresh price table (volume as double) and the daily price table
# (volume as bigint, symbol last).
STOCK_PRICES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

DAILY_PRICE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("symbol", T.StringType()),
])

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]
