"""Session models: staged inputs, the session join, and the deduplicated summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def session_order() -> list:
    """Order of a session's joined rows: ts, userId, channel, NULLs last."""
    return [F.asc_nulls_last("ts"), F.asc_nulls_last("userId"), F.asc_nulls_last("channel")]


def stage_session_channel(channels: DataFrame) -> DataFrame:
    """Channel rows that have a session id, unchanged."""
    return channels.where(F.col("sessionId").isNotNull()).select("userId", "sessionId", "channel")


def stage_session_timestamp(timestamps: DataFrame) -> DataFrame:
    """Timestamp rows that have a session id, unchanged (a NULL ts stays)."""
    return timestamps.where(F.col("sessionId").isNotNull()).select("sessionId", "ts")


def session_join(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Inner join on ``sessionId``; NULL keys never match and repeats multiply.

    Both sides are shuffled on ``sessionId``; adaptive execution splits a
    partition made large by a hot session.
    """
    return (stage_session_channel(channels)
            .join(stage_session_timestamp(timestamps), "sessionId", "inner")
            .select("userId", "sessionId", "channel", "ts"))


def session_days(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """(userId, ts): the users of each session and the dates it started on.

    Enough for counting active users.  Repeated rows of a session collapse on
    both sides before the join, where they would multiply.
    """
    users = stage_session_channel(channels).where(F.col("userId").isNotNull()).select("sessionId", "userId").distinct()
    days = stage_session_timestamp(timestamps).where(F.col("ts").isNotNull()).select("sessionId", F.to_date("ts").alias("ts")).distinct()
    return users.join(days, "sessionId").select("userId", "ts")


def repeated_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """(sessionId, n_rows) of sessions with more than one row in the session join.

    The number of joined rows is the product of both sides' counts, so the join
    itself isn't built.
    """
    counts = [side.groupBy("sessionId").agg(F.count(F.lit(1)).alias(name))
              for side, name in ((stage_session_channel(channels), "n_channels"), (stage_session_timestamp(timestamps), "n_ts"))]
    return (counts[0].join(counts[1], "sessionId")
            .select("sessionId", (F.col("n_channels") * F.col("n_ts")).alias("n_rows")).where("n_rows > 1"))


def with_row_number(joined: DataFrame) -> DataFrame:
    """Number each session's rows by ts, userId, channel (NULLs last)."""
    w = Window.partitionBy("sessionId").orderBy(*session_order())
    return joined.withColumn("row_num", F.row_number().over(w).cast("long"))


def with_duplicate_count(joined: DataFrame) -> DataFrame:
    """Size of each row's (userId, sessionId, channel) group on every row.

    The window's keys include ``sessionId``, so data already clustered by the
    join's shuffle on ``sessionId`` needs no further exchange.
    """
    w = Window.partitionBy("userId", "sessionId", "channel")
    return joined.withColumn("duplicate_count", F.count(F.lit(1)).over(w).cast("long"))


def dedup_session_summary(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """One row per session whose first joined row is not repeated.

    Semantics: join channels to timestamps on ``sessionId``, number each
    session's rows by (ts, userId, channel) NULLs last, count each
    (userId, sessionId, channel) group, and keep rows with ``row_num = 1`` and
    ``duplicate_count = 1``.  A session with two timestamp rows, or whose first
    channel row is repeated, therefore disappears entirely.

    Plan: the join result is never materialised.  A group's duplicate count is
    (its channel rows) x (the session's timestamp rows), so both sides are first
    reduced by partial aggregation: timestamps to (count, ts) per session and
    channels to the first (userId, channel) with its multiplicity per session.
    Only one small row per session is shuffled for the final join, and a hot
    session costs no more than any other.
    """
    ts_side = (stage_session_timestamp(timestamps).groupBy("sessionId")
               .agg(F.count(F.lit(1)).alias("n_ts"), F.max("ts").alias("ts")))
    groups = (stage_session_channel(channels).groupBy("sessionId", "userId", "channel")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    first = (groups.groupBy("sessionId")
             .agg(F.min(F.struct(F.col("userId").isNull().alias("u_null"), F.col("userId"),
                                 F.col("channel").isNull().alias("c_null"), F.col("channel"),
                                 F.col("n_rows"))).alias("first")))
    return (first.join(ts_side, "sessionId", "inner")
            .where((F.col("n_ts") == 1) & (F.col("first.n_rows") == 1))
            .select(F.col("first.userId").alias("userId"), "sessionId",
                    F.col("first.channel").alias("channel"), "ts",
                    F.lit(1).cast("long").alias("row_num"),
                    F.lit(1).cast("long").alias("duplicate_count")))


def session_summary_model(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """The session summary model: the plain join, nothing deduplicated."""
    return session_join(channels, timestamps)
