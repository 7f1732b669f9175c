"""Streaming jobs: hourly trips, monthly NPS, quote upserts, staged trip files,
the review feed and the deduplicated session summary."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import feed as feed_ops
from lakeshore.operators import prices, reports
from lakeshore.operators.keyed_store import KeyedStore
from lakeshore.plans.feed import ingest_feed
from lakeshore.schemas import TRIP_COLUMNS
from lakeshore.session import scratch_path
from lakeshore.sources import quotes as quote_src
from lakeshore.sources import stage
from lakeshore.sources.tables import read_table_stream
from lakeshore.tables import Warehouse


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes all available input, then stops.

    Rerunning with the same checkpoint processes only input that arrived since.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


# ---------------------------------------------------------- aggregate streams
def _complete_into(wh: Warehouse, table: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        wh.replace_table(table, batch)
    return write


def hourly_trip_stream(wh: Warehouse, trips: DataFrame, checkpoint: str) -> str:
    """Keep the hourly trip partials (counts and sums) up to date as trips arrive.

    The aggregation state holds one row per hour label; each batch replaces
    the stored partials with the complete, updated result.
    """
    table = wh.table("analytics", "hourly_trip_partials")
    partials = reports.hourly_trip_partials(trips)
    run_available(partials.writeStream.outputMode("complete").foreachBatch(_complete_into(wh, table)),
                  checkpoint)
    return table


def trip_hourly_stream_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "stream")
    table = hourly_trip_stream(wh, read_table_stream(spark, base, "trip_data"),
                               scratch_path(spark, "checkpoint"))
    return reports.finish_hourly_report(wh.read(table))


def monthly_nps_stream(wh: Warehouse, responses: DataFrame, checkpoint: str) -> str:
    """Keep per-month integer totals up to date; the score is rounded only when read."""
    table = wh.table("analytics", "nps_partials")
    run_available(reports.nps_partials(responses).writeStream.outputMode("complete")
                  .foreachBatch(_complete_into(wh, table)), checkpoint)
    return table


def nps_monthly_stream_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "stream")
    table = monthly_nps_stream(wh, read_table_stream(spark, base, "nps"), scratch_path(spark, "checkpoint"))
    return reports.finish_nps(wh.read(table))


# ------------------------------------------------------------- upsert streams
def quote_upsert_stream(wh: Warehouse, quotes: DataFrame, checkpoint: str) -> str:
    """Upsert first bars into a daily price table as downloads arrive.

    Downloads without a bar are skipped.  Each batch keeps its latest fetch per
    (symbol, day), merges it with the stored rows of the months it touches
    (the later fetch wins) and rewrites only those month partitions, so a late
    re-fetch replaces an earlier one in whichever order they arrive, and a
    retried batch gives the same table.
    """
    table = wh.table("raw", "stock_price_upserts")
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
                           T.StructField("close", T.DoubleType()), T.StructField("high", T.DoubleType()),
                           T.StructField("low", T.DoubleType()), T.StructField("volume", T.LongType()),
                           T.StructField("symbol", T.StringType()),
                           T.StructField("fetched_at", T.TimestampNTZType()),
                           T.StructField("month", T.StringType())])
    wh.create_table(table, schema, partition_by=["month"])
    cols = ["open", "close", "high", "low", "volume", "fetched_at", "month"]

    def write(batch: DataFrame, epoch_id: int) -> None:
        bars = quote_src.first_bars(batch).where(F.col("n_bars") > 0)
        new = (prices.latest_fetch_per_symbol_day(bars).withColumnRenamed("logical_date", "date")
               .withColumn("month", F.date_format("date", "yyyy-MM")))
        old = wh.read(table).join(new.select("month").distinct(), "month", "left_semi")
        merged = prices.latest_per_key(old.unionByName(new.select(*old.columns)),
                                       ["symbol", "date"], ["fetched_at"], cols)
        # The merge reads the partitions it replaces, so it is checkpointed first.
        wh.overwrite_partitions(table, merged.checkpoint(eager=True))
    run_available(quotes.writeStream.foreachBatch(write), checkpoint)
    return table


def quote_days_stream_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "stream")
    table = quote_upsert_stream(wh, read_table_stream(spark, base, "quote_days"),
                                scratch_path(spark, "checkpoint"))
    return wh.read(table).select("date", "open", "close", "high", "low", "volume", "symbol")


def feed_ingest_stream(wh: Warehouse, reviews: DataFrame, checkpoint: str) -> str:
    """Ingest put records as they arrive; the feed order, not arrival, picks the winner."""
    table = wh.table("search", "documents")

    def write(batch: DataFrame, epoch_id: int) -> None:
        records = feed_ops.reviews_to_feed(batch, keep=["review_date"])
        ingest_feed(wh, records, feed_ops.review_feed_order(records))
    run_available(reviews.writeStream.foreachBatch(write), checkpoint)
    return table


def feed_stream_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "stream")
    table = feed_ingest_stream(wh, read_table_stream(spark, base, "reviews"),
                               scratch_path(spark, "checkpoint"))
    return wh.read(table).select("put", "doc_id", "title", "text")


def staged_trip_stream(wh: Warehouse, lines: DataFrame, checkpoint: str) -> str:
    """Parse staged trip lines as they land; append kept records and quarantine the rest.

    Each batch is one atomic load whose id comes from the stream's checkpoint and
    the batch, so a retried batch is not appended twice, and a stream with a new
    checkpoint adds to the same tables.
    """
    stream_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    trips = wh.table("raw", "trip_data_stream")
    quarantine = wh.table("raw", "trip_data_stream_quarantine")
    trip_schema = T.StructType([T.StructField("file_path", T.StringType()),
                                T.StructField("line_no", T.LongType())]
                               + [T.StructField(n, t) for n, t in TRIP_COLUMNS])
    wh.create_append_table(trips, trip_schema)
    wh.create_append_table(quarantine, T.StructType([
        T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType())]))

    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed = stage.parse_trip_lines(batch).persist()
        try:
            wh.atomic_load({
                trips: stage.lenient_trip_records(None, parsed=parsed),
                quarantine: stage.rejected_trip_records(None, strict=False, parsed=parsed)
                .select("file_path", "line_no", "reason"),
            }, load_id=f"batch-{stream_id}-{epoch_id:012d}")
        finally:
            parsed.unpersist()
    run_available(lines.writeStream.foreachBatch(write), checkpoint)
    return trips


def trip_stage_stream_load_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "stream")
    table = staged_trip_stream(wh, read_table_stream(spark, base, "staged_trip_lines"),
                               scratch_path(spark, "checkpoint"))
    return wh.read(table).select("file_path", "line_no", "id", "start_time", "trip_duration")


# -------------------------------------------------------- session summary
def session_status(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """One row per session seen: ``present`` tells whether it is in the summary, and the rest is its row there.

    The state of a session is one row, however often it is repeated.  Every channel row gets a random
    number.  The first row (by userId, then channel, NULLs last) is not repeated if it has both the
    smallest and the largest number of the rows that are equal to it.
    """
    def first(number: Column) -> Column:
        return F.min(F.when(F.col("number").isNotNull(), F.struct(
            F.col("userId").isNull().alias("no_user"), "userId", F.col("channel").isNull().alias("no_channel"), "channel", number.alias("number"))))

    c = channels.where(F.col("sessionId").isNotNull()).select(
        "sessionId", "userId", "channel", F.lit(None).cast("timestamp_ntz").alias("ts"), F.xxhash64(F.uuid()).alias("number"))
    t = timestamps.where(F.col("sessionId").isNotNull()).select(
        "sessionId", F.lit(None).cast("long").alias("userId"), F.lit(None).cast("string").alias("channel"), "ts",
        F.lit(None).cast("long").alias("number"))
    state = c.unionByName(t).groupBy("sessionId").agg(
        F.count_if(F.col("number").isNull()).alias("n_ts"), F.max("ts").alias("ts"),
        first(F.col("number")).alias("low"), first(F.bitwise_not("number")).alias("high"))
    once = F.col("low.number") == F.bitwise_not(F.col("high.number"))
    return state.select("sessionId", F.coalesce((F.col("n_ts") == 1) & once, F.lit(False)).alias("present"),
                        F.col("low.userId").alias("userId"), F.col("low.channel").alias("channel"), "ts")


def session_summary_stream(wh: Warehouse, channels: DataFrame, timestamps: DataFrame,
                           checkpoint: str) -> str:
    """Maintain the deduplicated session summary from two streams.

    A session is in the summary when it has exactly one timestamp row and its
    first channel row (by userId, then channel, NULLs last) is not repeated.
    Each batch upserts its sessions and rewrites only the buckets that hold them.
    """
    store = KeyedStore(wh, wh.table("analytics", "session_summary_by_id"), T.StructType([
        T.StructField("userId", T.LongType()), T.StructField("sessionId", T.StringType()),
        T.StructField("channel", T.StringType()), T.StructField("ts", T.TimestampNTZType())]), ["sessionId"])
    table = wh.create_view(wh.table("analytics", "session_summary_stream"), [store.table], store.columns)
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # read twice, but the state step runs once
        try:
            store.put(batch.where("present"), replacing=batch)
        finally:
            batch.unpersist()
    run_available(session_status(channels, timestamps).writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return table


def session_summary_stream_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "stream")
    table = session_summary_stream(wh, read_table_stream(spark, base, "user_session_channel"),
                                   read_table_stream(spark, base, "session_timestamp"),
                                   scratch_path(spark, "checkpoint"))
    return wh.read(table).select("userId", "sessionId", "channel", "ts",
                                 F.lit(1).cast("long").alias("row_num"),
                                 F.lit(1).cast("long").alias("duplicate_count"))


# DuckDB statement of the final quote upsert table, used to check the job.
QUOTE_DAYS_UPSERT_SQL = """
SELECT logical_date AS date, Open[1] AS open, Close[1] AS close, High[1] AS high, Low[1] AS low,
       Volume[1] AS volume, symbol
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, logical_date ORDER BY fetched_at DESC) AS rn
      FROM quote_days WHERE len(Close) > 0)
WHERE rn = 1
"""
