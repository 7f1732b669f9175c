"""Aggregated reports: hourly trips, monthly NPS and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.geo import duration_minutes, haversine_km
from lakeshore.functions.nps import nps_weight, rounded_percent
from lakeshore.functions.time import hour_label, month_label, week_start


def trip_distance_km(df: DataFrame) -> F.Column:
    return haversine_km(F.col("start_station_lat"), F.col("start_station_lon"),
                        F.col("end_station_lat"), F.col("end_station_lon"))


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Every trip with its hour label, duration in minutes and distance in km."""
    return trips.select(
        "id", "start_time",
        hour_label(F.col("start_time")).alias("hour"),
        duration_minutes(F.col("trip_duration")).alias("duration_mins"),
        trip_distance_km(trips).alias("distance_km"),
    )


def hourly_trip_partials(trips: DataFrame) -> DataFrame:
    """Per hour label: trip count and the sums and counts behind both means.

    Sums and counts (not means) are what partial results from separate loads
    or stream batches can be added up from.
    """
    minutes = duration_minutes(F.col("trip_duration"))
    km = trip_distance_km(trips)
    return (trips.groupBy(hour_label(F.col("start_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_count_of_trips"),
                 F.sum(minutes).alias("sum_duration_mins"),
                 F.count(minutes).alias("n_duration"),
                 F.sum(km).alias("sum_distance_kms"),
                 F.count(km).alias("n_distance")))


def finish_hourly_report(partials: DataFrame) -> DataFrame:
    """Means from summed partials; a mean with no input is NULL."""
    return partials.select(
        "hour",
        F.col("total_count_of_trips").cast("long").alias("total_count_of_trips"),
        F.try_divide(F.col("sum_duration_mins"), F.col("n_duration")).alias("avg_duration_mins"),
        F.try_divide(F.col("sum_distance_kms"), F.col("n_distance")).alias("avg_distance_kms"),
    )


def hourly_trip_report(trips: DataFrame) -> DataFrame:
    """Trips started, mean minutes and mean kilometres per hour of day.

    No filter: a NULL start time forms its own group, the count includes every
    row, and each mean skips its own NULL inputs.  The grouping key has at most
    25 values, so map-side partial aggregation leaves a tiny shuffle.
    """
    return finish_hourly_report(hourly_trip_partials(trips))


def station_trip_report(trips: DataFrame, by_hour: bool = False) -> DataFrame:
    """Trips, mean minutes and mean km per start station (NULL station is a group).

    With ``by_hour`` each station has one row per hour of day; trips without a
    start time form a group of their own.  Station popularity is skewed; partial
    aggregation reduces even the busiest station to one row per task and group
    before the shuffle.
    """
    minutes = duration_minutes(F.col("trip_duration"))
    hour = [hour_label(F.col("start_time")).alias("hour")] if by_hour else []
    return (trips.groupBy("start_station_id", *hour)
            .agg(F.count(F.lit(1)).alias("total_count_of_trips"),
                 F.avg(minutes).alias("avg_duration_mins"),
                 F.avg(trip_distance_km(trips)).alias("avg_distance_kms")))


def station_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station and date.

    A trip counts at both of its ends, each on its own date; an end without a
    station or a time is left out.  One scan gives both ends.
    """
    def end(station: str, time: str, departures: int) -> F.Column:
        return F.struct(F.col(station).alias("station_id"), F.to_date(time).alias("date"),
                        F.lit(departures).alias("departed"))
    ends = trips.select(F.inline(F.array(end("start_station_id", "start_time", 1), end("end_station_id", "stop_time", 0))))
    departures, arrivals = F.sum("departed"), F.sum(1 - F.col("departed"))
    return (ends.where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).groupBy("station_id", "date")
            .agg(departures.alias("departures"), arrivals.alias("arrivals"), (arrivals - departures).alias("net_bikes")))


def nps_partials(responses: DataFrame) -> DataFrame:
    """Per month label: the summed promoter/detractor weight and the row count."""
    return (responses.groupBy(month_label(F.col("created")).alias("month"))
            .agg(F.sum(nps_weight(F.col("score"))).alias("net"),
                 F.count(F.lit(1)).alias("n_rows")))


def finish_nps(partials: DataFrame) -> DataFrame:
    return partials.select("month", rounded_percent(F.col("net"), F.col("n_rows")).alias("average_nps"))


def monthly_nps(responses: DataFrame) -> DataFrame:
    """Monthly Net Promoter Score over every row, bad rows included.

    Rounding is applied once, to the exact integer quotient of the month's
    totals, never to partial results.
    """
    return finish_nps(nps_partials(responses))


def active_users(session_rows: DataFrame, period: str) -> DataFrame:
    """Distinct users with at least one session starting in each period.

    ``period`` is ``"week"`` (keyed by the Monday) or ``"month"`` (``yyyy-MM``).
    Rows first collapse to distinct (period, user) pairs, which Spark does with
    a partial aggregation, so a user with many sessions costs one row per period.
    """
    rows = session_rows.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    if period == "week":
        key = week_start(F.col("ts")).alias("week_start")
    elif period == "month":
        key = month_label(F.col("ts")).alias("month")
    else:
        raise ValueError(period)
    name = "week_start" if period == "week" else "month"
    return (rows.select(key, "userId").distinct()
            .groupBy(name).agg(F.count(F.lit(1)).alias("active_users")))


def retention_cohorts(session_rows: DataFrame) -> DataFrame:
    """How many users of each cohort are active in that and every later month.

    A user's cohort is the month of their first session.  Each user shrinks to
    the set of their active months, which the calendar bounds, so a user with
    many sessions costs no more than others after the partial aggregation.
    """
    rows = session_rows.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    months = rows.groupBy("userId").agg(F.collect_set(month_label(F.col("ts"))).alias("months"))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users")))
    # Every user is active in their first month, so that month counts the cohort.
    everyone = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_users", everyone)
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def period_user_sketches(session_rows: DataFrame, period: str = "month", lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of user ids per period.

    Sketches of separate days or loads can be merged later with
    ``hll_union_agg``, so dashboards never rescan raw sessions.
    """
    rows = session_rows.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    key = month_label(F.col("ts")) if period == "month" else week_start(F.col("ts"))
    name = "month" if period == "month" else "week_start"
    return rows.groupBy(key.alias(name)).agg(F.hll_sketch_agg("userId", lg_k).alias("users_sketch"))


def approx_active_users(session_rows: DataFrame, period: str = "month", lg_k: int = 14) -> DataFrame:
    """Distinct users per period estimated from HyperLogLog sketches.

    Tasks build fixed-size sketches and only sketches are shuffled, so the cost
    does not depend on how many sessions a user has.  With ``lg_k=14`` the
    relative error is about 0.8%; below a few hundred users the sketch keeps
    exact coupon lists, so small counts come out exact.
    """
    name = "month" if period == "month" else "week_start"
    return period_user_sketches(session_rows, period, lg_k).select(
        name, F.hll_sketch_estimate("users_sketch").cast("long").alias("active_users"))
