"""Trip jobs: load staged CSV files and report trips by hour of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import reports
from lakeshore.operators.loads import (copy_into, create_load_table, loaded_files_table, pending_files, rows_per_file,
                                       stamp_file_identity)
from lakeshore.operators.topk import order_by_key, preview
from lakeshore.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from lakeshore.sources import stage
from lakeshore.sources.tables import read_table
from lakeshore.tables import LOAD_ID, Warehouse

TRIP_FIELDS = [n for n, _ in TRIP_COLUMNS]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()),
])


# --------------------------------------------------------------- reports
def hourly_trip_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Trips started, mean minutes and mean km per hour of day, over every trip."""
    return reports.hourly_trip_report(read_table(spark, base, "trip_data"))


def trip_station_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Trips started, mean minutes and mean km per start station."""
    return reports.station_trip_report(read_table(spark, base, "trip_data"))


def trip_station_hourly_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Trips started, mean minutes and mean km per start station and hour of day."""
    return reports.station_trip_report(read_table(spark, base, "trip_data"), by_hour=True)


def station_daily_balance_job(spark: SparkSession, base: str) -> DataFrame:
    """Departures, arrivals and net change of bikes per station and date."""
    return reports.station_balance(read_table(spark, base, "trip_data"))


def trip_enrich_job(spark: SparkSession, base: str) -> DataFrame:
    """Every trip with hour label, duration in minutes and distance in km."""
    return reports.enrich_trips(read_table(spark, base, "trip_data"))


def table_preview_job(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """A few trips after a load, in no promised order."""
    return preview(read_table(spark, base, "trip_data").select(*TRIP_FIELDS), n)


# ------------------------------------------------------------ stage reads
def stage_file_listing_job(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Files waiting in the trip stage with size and modification time."""
    return stage.list_stage_files(read_table(spark, base, "staged_trip_lines"), prefix)


def trip_csv_lenient_parse_job(spark: SparkSession, base: str) -> DataFrame:
    """Staged lines parsed leniently into typed trip rows."""
    return stage.lenient_trip_records(read_table(spark, base, "staged_trip_lines"))


def trip_csv_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """Every staged record a strict load rejects, with the reason."""
    return (stage.rejected_trip_records(read_table(spark, base, "staged_trip_lines"), strict=True)
            .select("file_path", "line_no", "reason"))


# ------------------------------------------------------------------ loads
def _stamped_records(parsed: DataFrame) -> DataFrame:
    recs = stage.lenient_trip_records(None, with_identity=True, parsed=parsed)
    return stamp_file_identity(recs).withColumnRenamed("line_no", "_line_no")


def _quarantine_rows(parsed: DataFrame) -> DataFrame:
    rejected = stage.rejected_trip_records(None, strict=False, parsed=parsed)
    return (rejected.select(F.col("file_path").alias("_file_path"), F.col("file_size").alias("_file_size"),
                    F.col("modified_at").alias("_file_modified_at"),
                    "file_path", "line_no", "reason", "line"))


def prepare_trip_tables(wh: Warehouse, replace: bool = False) -> tuple[str, str]:
    """The raw trips table (with its loaded-files record) and its quarantine."""
    trips = wh.table("raw", "trip_data")
    quarantine = wh.table("raw", "trip_data_quarantine")
    create_load_table(wh, trips, TRIP_SCHEMA, replace=replace)
    wh.create_append_table(quarantine, T.StructType(list(QUARANTINE_SCHEMA.fields) + [
        T.StructField("_file_path", T.StringType()), T.StructField("_file_size", T.LongType()),
        T.StructField("_file_modified_at", T.TimestampNTZType())]), replace=replace)
    return trips, quarantine


def load_staged_trips(wh: Warehouse, lines: DataFrame, force: bool,
                      files: DataFrame | None = None) -> str | None:
    """One load of staged trip files: parsed rows into the trips table and
    unconvertible records into quarantine, atomically.  Returns the load's id,
    or None if there was nothing to load."""
    trips, quarantine = prepare_trip_tables(wh)
    files = files if files is not None else stage.list_stage_files(lines)
    if not force:
        files = pending_files(wh, trips, files, (quarantine,))
        lines = lines.join(files, stage.FILE_IDENTITY, "left_semi")
    parsed = stage.parse_trip_lines(lines).persist()
    try:
        return copy_into(wh, trips, _stamped_records(parsed), files, force=force,
                         extra={quarantine: _quarantine_rows(parsed)}).load_id
    finally:
        parsed.unpersist()


def copy_trip_files(wh: Warehouse, location: str, force: bool = False) -> DataFrame:
    """Load the trip CSV files below ``location`` and report on each file of this load.

    Columns: ``file_path``, ``rows_parsed``, ``rows_loaded``, ``errors_seen`` (rejected records, which
    go to quarantine), ``first_error_line`` (numbered from 1 in the file) and ``first_error_column``, the
    leftmost field of that line that doesn't convert.  Files loaded before are skipped unless ``force``.
    """
    lines = stage.read_stage_lines(wh.spark, location)
    load = F.col(LOAD_ID) == F.lit(load_staged_trips(wh, lines, force))
    trips, quarantine = prepare_trip_tables(wh)
    rejected = wh.read(quarantine).where(load).groupBy("file_path").agg(
        F.count("*").alias("errors_seen"), F.min(F.struct("line_no", "line")).alias("first"))
    # Only the first bad line of each file is parsed again, to name its column.
    first = rejected.select("file_path", F.lit(None).cast("long").alias("file_size"), F.lit(None).cast("timestamp_ntz").alias("modified_at"), "first.*")
    columns = stage.parse_trip_lines(first).select(
        "file_path", F.col("line_no").alias("first_error_line"), F.get("bad_fields", F.lit(0)).alias("first_error_column"))
    files = wh.read(loaded_files_table(trips)).where(load).select("file_path", F.col("n_rows").alias("rows_loaded"))
    errors = F.coalesce("errors_seen", F.lit(0))
    return files.join(rejected.drop("first"), "file_path", "left").join(columns, "file_path", "left").select(
        "file_path", (F.col("rows_loaded") + errors).alias("rows_parsed"), "rows_loaded", errors.alias("errors_seen"),
        "first_error_line", "first_error_column")


def trip_stage_load_hourly_report_job(spark: SparkSession, base: str,
                                      wh: Warehouse | None = None) -> DataFrame:
    """Recreate the trips table, load every staged file (forced) and report by hour."""
    wh = wh or Warehouse.scratch(spark, "trips")
    lines = read_table(spark, base, "staged_trip_lines")
    prepare_trip_tables(wh, replace=True)
    load_staged_trips(wh, lines, force=True)
    report = reports.hourly_trip_report(wh.read(wh.table("raw", "trip_data")))
    return order_by_key(report, "hour")


def stage_copy_once_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the stage twice without force: the second run loads nothing."""
    wh = Warehouse.scratch(spark, "trips")
    lines = read_table(spark, base, "staged_trip_lines")
    prepare_trip_tables(wh, replace=True)
    for _ in range(2):
        load_staged_trips(wh, lines, force=False)
    counts = rows_per_file(wh, wh.table("raw", "trip_data"))
    return (stage.list_stage_files(lines)
            .join(counts, ["file_path", "file_size", "modified_at"], "left")
            .select("file_path", "file_size", "modified_at",
                    F.coalesce("rows_in_table", F.lit(0)).cast("long").alias("rows_in_table")))


def stage_copy_forced_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the stage twice with force: every file's rows appear twice."""
    wh = Warehouse.scratch(spark, "trips")
    lines = read_table(spark, base, "staged_trip_lines")
    prepare_trip_tables(wh, replace=True)
    for _ in range(2):
        load_staged_trips(wh, lines, force=True)
    counts = rows_per_file(wh, wh.table("raw", "trip_data")).groupBy("file_path") \
        .agg(F.sum("rows_in_table").alias("rows_in_table"))
    return (stage.list_stage_files(lines).select("file_path").distinct()
            .join(counts, "file_path", "left")
            .select("file_path", F.coalesce("rows_in_table", F.lit(0)).cast("long").alias("rows_in_table")))


def resume_trip_load(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Finish a once-only load after a stop: every staged file ends up loaded once.

    Files whose rows were committed but not recorded are recorded from the
    rows' own file stamps, not loaded again.
    """
    load_staged_trips(wh, lines, force=False)
    counts = rows_per_file(wh, wh.table("raw", "trip_data")).groupBy("file_path") \
        .agg(F.sum("rows_in_table").alias("rows_in_table"))
    return (stage.list_stage_files(lines).select("file_path").distinct()
            .join(counts, "file_path", "left")
            .select("file_path", F.coalesce("rows_in_table", F.lit(0)).cast("long").alias("rows_in_table")))


PARTIAL_SCHEMA = T.StructType([
    T.StructField("staged_on", T.DateType()),
    T.StructField("hour", T.StringType()), T.StructField("total_count_of_trips", T.LongType()),
    T.StructField("sum_duration_mins", T.DoubleType()), T.StructField("n_duration", T.LongType()),
    T.StructField("sum_distance_kms", T.DoubleType()), T.StructField("n_distance", T.LongType())])
REPORT_SCHEMA = T.StructType([
    T.StructField("hour", T.StringType()), T.StructField("total_count_of_trips", T.LongType()),
    T.StructField("avg_duration_mins", T.DoubleType()), T.StructField("avg_distance_kms", T.DoubleType()),
    T.StructField("report_date", T.DateType())])


def _incremental_tables(wh: Warehouse) -> tuple[str, str, str]:
    trips, _ = prepare_trip_tables(wh)
    partials = wh.table("analytics", "hourly_trip_partials")
    daily = wh.table("analytics", "hourly_trip_report_daily")
    wh.create_append_table(partials, PARTIAL_SCHEMA)
    wh.create_table(daily, REPORT_SCHEMA, partition_by=["report_date"])
    return trips, partials, daily


def _load_new_files(wh: Warehouse, lines: DataFrame, files: DataFrame) -> None:
    """Load the files not loaded before, once each, with their report partials
    (per staging day and hour) in the same atomic load."""
    trips, partials_table, _ = _incremental_tables(wh)
    _, quarantine = prepare_trip_tables(wh)
    new_files = pending_files(wh, trips, files, (quarantine, partials_table))
    new_lines = lines.join(new_files, stage.FILE_IDENTITY, "left_semi")
    parsed = stage.parse_trip_lines(new_lines).persist()
    try:
        kept = stage.lenient_trip_records(None, with_identity=True, parsed=parsed) \
            .withColumn("staged_on", F.to_date("modified_at"))
        partials = _partials_by_day(kept)
        copy_into(wh, trips, _stamped_records(parsed), new_files, force=True,
                  extra={quarantine: _quarantine_rows(parsed)}, also={partials_table: partials})
    finally:
        parsed.unpersist()


def _partials_by_day(kept: DataFrame) -> DataFrame:
    """Hourly report partials per staging day of the loaded rows."""
    minutes = F.col("trip_duration").cast("double") / 60.0
    km = reports.trip_distance_km(kept)
    return (kept.groupBy("staged_on", F.date_format("start_time", "HH").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_count_of_trips"),
                 F.sum(minutes).alias("sum_duration_mins"), F.count(minutes).alias("n_duration"),
                 F.sum(km).alias("sum_distance_kms"), F.count(km).alias("n_distance")))


def _daily_reports(partials: DataFrame, days: list) -> DataFrame:
    """The report as of each staging day: partials staged up to that day, summed."""
    parts = [reports.finish_hourly_report(_sum_partials(partials.where(F.col("staged_on") <= F.lit(d))))
             .withColumn("report_date", F.lit(d)) for d in days]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_staging_day(wh: Warehouse, lines: DataFrame, day) -> None:
    """The daily run: load the files staged up to ``day`` that are not loaded
    yet, then store the report as of ``day``.  Rerunning a day loads nothing."""
    _, partials, daily = _incremental_tables(wh)
    files = stage.list_stage_files(lines).where(F.to_date("modified_at") <= F.lit(day))
    _load_new_files(wh, lines, files)
    wh.overwrite_partitions(daily, _daily_reports(wh.read(partials), [day]))


def trip_daily_incremental_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the daily incremental trip load and its daily reports.

    Every file loads on the first day it is staged, and the loaded-files
    record makes each file identity load once, so running the days one by one
    (``load_staging_day``) and loading all not-yet-loaded files at once give the
    same table.  The report partials are kept per staging day, so each day's
    stored report, and the final report, is a sum over the partials of the
    files staged up to that day.  Rerunning changes nothing.
    """
    wh = Warehouse.scratch(spark, "trips")
    lines = read_table(spark, base, "staged_trip_lines")
    prepare_trip_tables(wh, replace=True)
    _, partials_table, daily = _incremental_tables(wh)
    files = stage.list_stage_files(lines)
    _load_new_files(wh, lines, files)
    partials = wh.read(partials_table)
    days = [r[0] for r in partials.select("staged_on").distinct().orderBy("staged_on").collect()]
    if days:
        wh.overwrite_partitions(daily, _daily_reports(partials, days))
    return reports.finish_hourly_report(_sum_partials(partials))


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hour").agg(*[F.sum(c).alias(c) for c in
                                          ["total_count_of_trips", "sum_duration_mins", "n_duration",
                                           "sum_distance_kms", "n_distance"]])


def trip_rows_delete_job(spark: SparkSession, base: str, day: dt.date | str | None = None,
                         delete_all: bool = False) -> DataFrame:
    """Copy the trips into a table, delete the trips that started on ``day``
    (default: the latest start day) and return the table afterwards."""
    wh = Warehouse.scratch(spark, "trips")
    trips = wh.table("raw", "trip_data")
    source = read_table(spark, base, "trip_data").select(*TRIP_FIELDS)
    wh.create_append_table(trips, TRIP_SCHEMA)
    wh.append(trips, source)
    if delete_all:
        wh.delete_rows(trips)
    else:
        if day is None:
            day = source.agg(F.max(F.to_date("start_time"))).first()[0]
        wh.delete_rows(trips, F.to_date(F.col("start_time")) == F.lit(day).cast("date"))
    return wh.read(trips).select(*TRIP_FIELDS)


# DuckDB statements of what the trip reports return, used to check the jobs.
HOURLY_TRIP_REPORT_SQL = """
WITH t AS (
  SELECT start_time, trip_duration,
         pow(sin(radians(end_station_lat - start_station_lat) / 2), 2)
           + cos(radians(start_station_lat)) * cos(radians(end_station_lat))
             * pow(sin(radians(end_station_lon - start_station_lon) / 2), 2) AS h
  FROM trip_data)
SELECT strftime(start_time, '%H') AS hour,
       count(*) AS total_count_of_trips,
       avg(trip_duration / 60.0) AS avg_duration_mins,
       avg(2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END))) AS avg_distance_kms
FROM t GROUP BY 1
"""

TRIP_ENRICH_SQL = """
WITH t AS (
  SELECT id, start_time, trip_duration,
         pow(sin(radians(end_station_lat - start_station_lat) / 2), 2)
           + cos(radians(start_station_lat)) * cos(radians(end_station_lat))
             * pow(sin(radians(end_station_lon - start_station_lon) / 2), 2) AS h
  FROM trip_data)
SELECT id, start_time, strftime(start_time, '%H') AS hour, trip_duration / 60.0 AS duration_mins,
       2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_km
FROM t
"""

STAGE_FILE_LISTING_SQL = """
SELECT DISTINCT file_path, file_size, modified_at FROM staged_trip_lines
"""

TRIP_ROWS_DELETE_SQL = """
SELECT trip_duration, start_time, stop_time, start_station_id, start_station_name, start_station_lat,
       start_station_lon, end_station_id, end_station_name, end_station_lat, end_station_lon, id,
       membership, user_type, birth_year, gender
FROM trip_data
WHERE NOT coalesce(CAST(start_time AS DATE) = (SELECT max(CAST(start_time AS DATE)) FROM trip_data), false)
"""

TRIP_STATION_REPORT_SQL = """
WITH t AS (
  SELECT start_station_id, trip_duration,
         pow(sin(radians(end_station_lat - start_station_lat) / 2), 2)
           + cos(radians(start_station_lat)) * cos(radians(end_station_lat))
             * pow(sin(radians(end_station_lon - start_station_lon) / 2), 2) AS h
  FROM trip_data)
SELECT start_station_id, count(*) AS total_count_of_trips, avg(trip_duration / 60.0) AS avg_duration_mins,
       avg(2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END))) AS avg_distance_kms
FROM t GROUP BY 1
"""

TRIP_STATION_HOURLY_REPORT_SQL = """
WITH t AS (
  SELECT start_station_id, strftime(start_time, '%H') AS hour, trip_duration,
         pow(sin(radians(end_station_lat - start_station_lat) / 2), 2)
           + cos(radians(start_station_lat)) * cos(radians(end_station_lat))
             * pow(sin(radians(end_station_lon - start_station_lon) / 2), 2) AS h
  FROM trip_data)
SELECT start_station_id, hour, count(*) AS total_count_of_trips, avg(trip_duration / 60.0) AS avg_duration_mins,
       avg(2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END))) AS avg_distance_kms
FROM t GROUP BY 1, 2
"""

STATION_DAILY_BALANCE_SQL = """
WITH d AS (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS date, count(*) AS n
           FROM trip_data WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT end_station_id AS station_id, CAST(stop_time AS DATE) AS date, count(*) AS n
           FROM trip_data WHERE end_station_id IS NOT NULL AND stop_time IS NOT NULL GROUP BY 1, 2)
SELECT station_id, date, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals,
       coalesce(a.n, 0) - coalesce(d.n, 0) AS net_bikes
FROM d FULL JOIN a USING (station_id, date)
"""
