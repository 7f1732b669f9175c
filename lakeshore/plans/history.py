"""Session history jobs: the summary model, its data tests and type-2 snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import ntz_literal
from lakeshore.operators import history, quality, sessions
from lakeshore.operators.history_store import HistoryStore
from lakeshore.sources.tables import read_table
from lakeshore.tables import Warehouse

SUMMARY_COLUMNS = ["userId", "sessionId", "channel", "ts"]
HISTORY_COLUMNS = SUMMARY_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]


def summary_source(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated session summary without its helper columns."""
    s = sessions.dedup_session_summary(read_table(spark, base, "user_session_channel"),
                                       read_table(spark, base, "session_timestamp"))
    return s.select(*SUMMARY_COLUMNS)


def run_snapshot(wh: Warehouse, source: DataFrame, run_ts: dt.datetime | None = None,
                 hard_deletes: bool = False) -> str:
    """One snapshot run of the session summary; returns the name of the full history.

    Only versions that the run opens or closes are written.  A failed run
    (including a NULL or repeated key) leaves the history unchanged.
    """
    store = HistoryStore(wh, "snapshots", "snapshot_session_summary", source.schema, "sessionId")
    store.snapshot(source, run_ts, hard_deletes)
    return store.view


def snapshot_initial_job(spark: SparkSession, base: str) -> DataFrame:
    """First snapshot run: every summary row with a timestamp becomes an open version."""
    wh = Warehouse.scratch(spark, "history")
    source = summary_source(spark, base).where(F.col("ts").isNotNull())
    return wh.read(run_snapshot(wh, source))


def snapshot_two_runs(spark: SparkSession, v1: DataFrame, run1: dt.datetime,
                      v2: DataFrame, run2: dt.datetime, hard_deletes: bool) -> DataFrame:
    """History after snapshotting ``v1`` at ``run1`` and then ``v2`` at ``run2``."""
    wh = Warehouse.scratch(spark, "history")
    run_snapshot(wh, v1, run1, hard_deletes)
    return wh.read(run_snapshot(wh, v2, run2, hard_deletes))


def snapshot_daily_replay_job(spark: SparkSession, base: str,
                              first_day: dt.date = dt.date(2024, 6, 2),
                              last_day: dt.date = dt.date(2024, 10, 1),
                              window_days: int = 30, persist_every: int = 20) -> DataFrame:
    """Replay one hard-delete snapshot per day over a sliding window of the summary.

    Day ``d`` snapshots the rows with ``ts`` in ``[d - window, d)`` at run time
    ``d 00:00``, each day starting from the previous day's history.  The
    summary is computed once and stored by session; the history is written to
    its table every ``persist_every`` days and after the last day, which bounds
    the plan each day builds on.  The first day after that deals it by session,
    and the others shuffle nothing.  The summary has one row
    per session by construction, so the per-run key check is not repeated for
    its slices.
    """
    wh = Warehouse.scratch(spark, "history")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summary = wh.create_dealt_table(wh.table("analytics", "session_summary"), summary_source(spark, base), "sessionId", parts)
    table = wh.table("snapshots", "snapshot_session_summary")
    current = None
    day, n = first_day, 0
    while day <= last_day:
        start = dt.datetime.combine(day - dt.timedelta(days=window_days), dt.time())
        end = dt.datetime.combine(day, dt.time())
        window = wh.read(summary).where((F.col("ts") >= ntz_literal(start))
                                        & (F.col("ts") < ntz_literal(end)))
        current = history.snapshot(current, window, "sessionId", "ts", run_ts=end,
                                   hard_deletes=True, check=False, single_scan=True)
        n += 1
        day += dt.timedelta(days=1)
        if n % persist_every == 0 or day > last_day:
            wh.replace_table(table, current)
            current = wh.read(table)
    return wh.read(table)


def session_history_build_job(spark: SparkSession, base: str,
                              run_ts: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Store the session summary model, run its two data tests, snapshot if they pass.

    Returns the test failures: ``unique`` rows (sessionId, n_rows) and one
    ``not_null`` row with the NULL count when it is above zero.
    """
    wh = Warehouse.scratch(spark, "history")
    model = wh.table("analytics", "session_summary")
    wh.replace_table(model, sessions.session_summary_model(
        read_table(spark, base, "user_session_channel"), read_table(spark, base, "session_timestamp")))
    rows = wh.read(model)
    unique = quality.check_unique(rows, "sessionId", "n_rows").select(
        F.lit("unique").alias("test_name"), "sessionId", "n_rows")
    nulls = (rows.where(F.col("sessionId").isNull()).agg(F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_rows") > 0)
             .select(F.lit("not_null").alias("test_name"), F.lit(None).cast("string").alias("sessionId"),
                     "n_rows"))
    failures = wh.table("audit", "session_summary_test_failures")
    wh.replace_table(failures, unique.unionByName(nulls))
    if not wh.read(failures).take(1):
        run_snapshot(wh, rows.where(F.col("ts").isNotNull()), run_ts)
    return wh.read(failures)


# DuckDB statement of the first snapshot run, used to check the job.
SNAPSHOT_INITIAL_SQL = """
WITH j AS (SELECT c.userId, c.sessionId, c.channel, t.ts
           FROM user_session_channel c JOIN session_timestamp t ON c.sessionId = t.sessionId),
     d AS (SELECT * FROM (
             SELECT *,
                    row_number() OVER (PARTITION BY sessionId
                                       ORDER BY ts ASC NULLS LAST, userId ASC NULLS LAST,
                                                channel ASC NULLS LAST) AS row_num,
                    count(*) OVER (PARTITION BY userId, sessionId, channel) AS duplicate_count
             FROM j)
           WHERE row_num = 1 AND duplicate_count = 1)
SELECT userId, sessionId, channel, ts,
       md5(sessionId || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       ts AS updated_at, ts AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM d WHERE ts IS NOT NULL
"""

# DuckDB statement of the data-test failures of the session summary model.
SESSION_HISTORY_BUILD_SQL = """
WITH m AS (SELECT c.userId, c.sessionId, c.channel, t.ts
           FROM (SELECT * FROM user_session_channel WHERE sessionId IS NOT NULL) c
           JOIN (SELECT * FROM session_timestamp WHERE sessionId IS NOT NULL) t ON c.sessionId = t.sessionId)
SELECT 'unique' AS test_name, sessionId, count(*) AS n_rows FROM m
WHERE sessionId IS NOT NULL GROUP BY sessionId HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS test_name, NULL AS sessionId, count(*) AS n_rows FROM m
WHERE sessionId IS NULL HAVING count(*) > 0
"""

# The daily replay's closed form: every key seen in some window has one version,
# closed at the first midnight more than 30 days after its ts if that run happened.
SNAPSHOT_DAILY_REPLAY_SQL = """
WITH j AS (SELECT c.userId, c.sessionId, c.channel, t.ts
           FROM user_session_channel c JOIN session_timestamp t ON c.sessionId = t.sessionId),
     d AS (SELECT * FROM (
             SELECT *,
                    row_number() OVER (PARTITION BY sessionId
                                       ORDER BY ts ASC NULLS LAST, userId ASC NULLS LAST,
                                                channel ASC NULLS LAST) AS row_num,
                    count(*) OVER (PARTITION BY userId, sessionId, channel) AS duplicate_count
             FROM j)
           WHERE row_num = 1 AND duplicate_count = 1)
SELECT userId, sessionId, channel, ts,
       md5(sessionId || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       ts AS updated_at, ts AS valid_from,
       CASE WHEN date_trunc('day', ts + INTERVAL 30 DAY) + INTERVAL 1 DAY <= TIMESTAMP '2024-10-01'
            THEN date_trunc('day', ts + INTERVAL 30 DAY) + INTERVAL 1 DAY END AS valid_to
FROM d WHERE ts >= TIMESTAMP '2024-05-03' AND ts < TIMESTAMP '2024-10-01'
"""
