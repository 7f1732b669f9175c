"""Session jobs: staged models, the session join, tests, summaries and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import quality, reports, sessions
from lakeshore.operators.loads import copy_into, create_load_table, pending_files, stamp_file_identity
from lakeshore.plans.common import file_list, read_with_file_identity, with_file_identity
from lakeshore.schemas import SESSION_TIMESTAMP_SCHEMA, USER_SESSION_CHANNEL_SCHEMA
from lakeshore.sources.csvfiles import read_csv_strict
from lakeshore.sources.tables import read_table
from lakeshore.tables import Warehouse

# Column rules of the raw session tables: NOT NULL userId and 32-character ids.
CHANNEL_NOT_NULL = ["userId"]
CHANNEL_MAX_LENGTH = {"sessionId": 32, "channel": 32}
TIMESTAMP_MAX_LENGTH = {"sessionId": 32}
CHANNEL_DEFAULTS = {"channel": "direct"}


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "user_session_channel"), read_table(spark, base, "session_timestamp")


def stage_session_channel_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions.stage_session_channel(read_table(spark, base, "user_session_channel"))


def stage_session_timestamp_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions.stage_session_timestamp(read_table(spark, base, "session_timestamp"))


def session_join_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_join(*_inputs(spark, base))


def session_row_number_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions.with_row_number(sessions.session_join(*_inputs(spark, base)))


def session_duplicate_count_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions.with_duplicate_count(sessions.session_join(*_inputs(spark, base)))


def session_dedup_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions.dedup_session_summary(*_inputs(spark, base))


def session_not_null_test_job(spark: SparkSession, base: str) -> DataFrame:
    """Data test: raw channel rows without a session id (passes when empty)."""
    channels = read_table(spark, base, "user_session_channel")
    return quality.check_not_null(channels, "sessionId").select("userId", "channel")


def session_unique_test_job(spark: SparkSession, base: str) -> DataFrame:
    """Data test: session ids repeated in the session model (passes when empty)."""
    return sessions.repeated_sessions(*_inputs(spark, base))


def weekly_active_users_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.active_users(sessions.session_days(*_inputs(spark, base)), "week")


def monthly_active_users_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.active_users(sessions.session_days(*_inputs(spark, base)), "month")


def approx_monthly_active_users_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_active_users(sessions.session_days(*_inputs(spark, base)), "month")


def approx_weekly_active_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly active users estimated from one mergeable sketch per week."""
    return reports.approx_active_users(sessions.session_days(*_inputs(spark, base)), "week")


def user_retention_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    """Users first seen in each month who are active in that and every later month."""
    return reports.retention_cohorts(sessions.session_days(*_inputs(spark, base)))


def build_active_user_models(wh: Warehouse, channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Build the active-user models and report how each is kept.

    Both input models are ephemeral: they exist only inside the plan of the
    session summary, which replaces its table.  Monthly active users are a
    catalog view over that table, so they follow it.  Returns ``model``,
    ``kind`` and ``n_rows``, the rows read back (NULL for ephemeral models).
    """
    inputs = [wh.materialize(sessions.stage_session_channel(channels), "user_session_channel", "ephemeral"),
              wh.materialize(sessions.stage_session_timestamp(timestamps), "session_timestamp", "ephemeral")]
    summary, view = wh.table("analytics", "session_summary"), wh.table("analytics", "monthly_active_users")
    wh.materialize(sessions.session_summary_model(*inputs), summary, "table")
    wh.spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT date_format(ts, 'yyyy-MM') AS month, count(DISTINCT userId) AS active_users
        FROM {summary} WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY date_format(ts, 'yyyy-MM')""")
    kinds = [("user_session_channel", "ephemeral", None), ("session_timestamp", "ephemeral", None),
             ("session_summary", "table", wh.read(summary).count()), ("monthly_active_users", "view", wh.read(view).count())]
    return wh.spark.createDataFrame(kinds, "model string, kind string, n_rows long")


def active_user_models_build_job(spark: SparkSession, base: str) -> DataFrame:
    return build_active_user_models(Warehouse.scratch(spark, "models"), *_inputs(spark, base))


def session_column_contract_job(spark: SparkSession, base: str) -> DataFrame:
    """Every rule violation of the channel rows (NOT NULL userId, 32-character ids)."""
    channels = quality.apply_defaults(read_table(spark, base, "user_session_channel"), CHANNEL_DEFAULTS)
    return quality.column_contract(channels.select("userId", "sessionId", "channel"),
                                   CHANNEL_NOT_NULL, CHANNEL_MAX_LENGTH)


# ------------------------------------------------------------------ loads
def _prepare(wh: Warehouse) -> dict[str, str]:
    names = {
        "channel": wh.table("raw", "user_session_channel"),
        "timestamp": wh.table("raw", "session_timestamp"),
        "channel_quarantine": wh.table("quarantine", "user_session_channel"),
        "timestamp_quarantine": wh.table("quarantine", "session_timestamp"),
    }
    create_load_table(wh, names["channel"], USER_SESSION_CHANNEL_SCHEMA)
    create_load_table(wh, names["timestamp"], SESSION_TIMESTAMP_SCHEMA)
    for key, schema in (("channel_quarantine", USER_SESSION_CHANNEL_SCHEMA),
                        ("timestamp_quarantine", SESSION_TIMESTAMP_SCHEMA)):
        wh.create_append_table(names[key], T.StructType(
            list(schema.fields) + [T.StructField("rule", T.StringType()),
                                   T.StructField("_file_path", T.StringType()),
                                   T.StructField("_file_size", T.LongType()),
                                   T.StructField("_file_modified_at", T.TimestampNTZType())]))
    return names


def _split(stamped: DataFrame, columns: list[str], not_null: list[str],
           max_length: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """(rows that load, violations with their rule), both stamped with file identity."""
    rows = stamp_file_identity(stamped.select(*columns, "file_path", "file_size", "modified_at"))
    broken = [F.col(c).isNull() for c in not_null] + \
             [F.char_length(F.col(c)) > n for c, n in max_length.items()]
    any_broken = F.lit(False)
    for b in broken:
        any_broken = any_broken | F.coalesce(b, F.lit(False))
    good = rows.where(~any_broken).withColumn("_line_no", F.lit(None).cast("long"))
    bad = quality.column_contract(rows, not_null, max_length)
    return good, bad


def load_sessions(wh: Warehouse, channels: DataFrame, timestamps: DataFrame, strict: bool = False) -> dict[str, str]:
    """Load both staged session files under their column rules, together or not at all.

    Rows breaking NOT NULL userId or a 32-character limit are quarantined; with
    ``strict`` one such row in a new file fails the load, and no row is written.
    Each staged file loads only once.  ``channels`` and ``timestamps`` carry
    their file identity (``file_path, file_size, modified_at``).

    One pass over the rows lists their files, each with a rule that it breaks.  The
    new ones among them are kept as a small table, so rows meet them without a
    shuffle, and quarantines are written only if there is something to put there.
    """
    names = _prepare(wh)
    channels = quality.apply_defaults(channels, CHANNEL_DEFAULTS)
    c_good, c_bad = _split(channels, ["userId", "sessionId", "channel"], CHANNEL_NOT_NULL, CHANNEL_MAX_LENGTH)
    t_good, t_bad = _split(timestamps, ["sessionId", "ts"], [], TIMESTAMP_MAX_LENGTH)
    files = file_list(channels, _broken_rule(CHANNEL_NOT_NULL, CHANNEL_MAX_LENGTH)).unionByName(
        file_list(timestamps, _broken_rule([], TIMESTAMP_MAX_LENGTH)))
    pending = pending_files(wh, names["channel"], files, _companions(names))
    pending = wh.spark.read.schema(pending.schema).parquet(wh.write_scratch(pending, "session-files"))
    broken = pending.where("rule IS NOT NULL").first()
    if broken and strict:
        raise ValueError(f"a row of {broken['file_path']} breaks the rule {broken['rule']}; nothing was loaded")
    # Both raw tables share one loaded-files record through the channel table's
    # load; the timestamp rows and both quarantines ride along atomically.
    extra = {names["timestamp"]: t_good}
    if broken:
        extra |= {names["channel_quarantine"]: c_bad, names["timestamp_quarantine"]: t_bad}
    copy_into(wh, names["channel"], c_good, pending, force=True, extra=extra)  # none of these was loaded before
    return names


def _companions(names: dict[str, str]) -> tuple[str, ...]:
    """The tables that one load fills besides the channel table."""
    return tuple(table for key, table in names.items() if key != "channel")


def _broken_rule(not_null: list[str], max_length: dict[str, int]) -> Column:
    """A rule that some row breaks, or NULL."""
    # A set of the few names is kept per file while hashing; the smallest text itself would need sorted rows.
    return F.array_min(F.collect_set(F.get(quality.broken_rules(not_null, max_length), F.lit(0)))).alias("rule")


def _unloaded_rows(wh: Warehouse, names: dict[str, str], path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files under ``path`` that weren't loaded before; the others aren't opened."""
    present = with_file_identity(wh.spark.read.format("binaryFile").load(path).select("path"))  # without their content
    new = [r.file_path for r in pending_files(wh, names["channel"], present, _companions(names)).select("file_path").collect()]
    return with_file_identity(read_csv_strict(wh.spark, path, schema, multi_line=True)).where(F.col("file_path").isin(new))


def load_session_csv(wh: Warehouse, channels_path: str, timestamps_path: str) -> dict[str, str]:
    """Load one delivery of session CSV files, both tables or neither.

    Files have a header line; an empty field without quotes is NULL, and quoted
    fields may hold commas, doubled quotes and line breaks.  A row that breaks a
    column rule or can't be read fails the load.  Files loaded before are skipped.
    """
    names = _prepare(wh)
    channels = _unloaded_rows(wh, names, channels_path, USER_SESSION_CHANNEL_SCHEMA)
    timestamps = _unloaded_rows(wh, names, timestamps_path, SESSION_TIMESTAMP_SCHEMA)
    return load_sessions(wh, channels, timestamps, strict=True)


def session_summary_refresh(wh: Warehouse, names: dict[str, str]) -> str:
    """Replace the deduplicated session summary from the raw tables."""
    summary = wh.table("analytics", "session_summary")
    cols_c = ["userId", "sessionId", "channel"]
    wh.replace_table(summary, sessions.dedup_session_summary(
        wh.read(names["channel"]).select(*cols_c), wh.read(names["timestamp"]).select("sessionId", "ts")))
    return summary


def session_load_dedup_summary_job(spark: SparkSession, base: str, runs: int = 1) -> DataFrame:
    """Load the session tables (each file once) and rebuild the summary, ``runs`` times."""
    wh = Warehouse.scratch(spark, "sessions")
    channels = read_with_file_identity(spark, base, "user_session_channel")
    timestamps = read_with_file_identity(spark, base, "session_timestamp")
    summary = None
    for _ in range(runs):
        names = load_sessions(wh, channels, timestamps)
        summary = session_summary_refresh(wh, names)
    return wh.read(summary)


def session_daily_rerun_job(spark: SparkSession, base: str) -> DataFrame:
    """Three daily runs over the same staged files equal one run."""
    return session_load_dedup_summary_job(spark, base, runs=3)


def session_atomic_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load both session files atomically; returns rows per raw table and file."""
    wh = Warehouse.scratch(spark, "sessions")
    names = load_sessions(wh, read_with_file_identity(spark, base, "user_session_channel"),
                          read_with_file_identity(spark, base, "session_timestamp"))
    parts = [wh.read(names[k]).groupBy(F.lit(names[k].split(".")[1]).alias("table"), "_file_path")
             .agg(F.count(F.lit(1)).alias("n_rows")) for k in ("channel", "timestamp")]
    return parts[0].unionByName(parts[1]).withColumnRenamed("_file_path", "file_path")



# DuckDB statements of what the session models return, used to check the jobs.
SESSION_JOIN_SQL = """
SELECT c.userId, c.sessionId, c.channel, t.ts
FROM user_session_channel c JOIN session_timestamp t ON c.sessionId = t.sessionId
"""

STAGE_SESSION_CHANNEL_SQL = """
SELECT userId, sessionId, channel FROM user_session_channel WHERE sessionId IS NOT NULL
"""

STAGE_SESSION_TIMESTAMP_SQL = """
SELECT sessionId, ts FROM session_timestamp WHERE sessionId IS NOT NULL
"""

SESSION_ROW_NUMBER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY sessionId
                             ORDER BY ts ASC NULLS LAST, userId ASC NULLS LAST, channel ASC NULLS LAST) AS row_num
FROM ({SESSION_JOIN_SQL})
"""

SESSION_DUPLICATE_COUNT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY userId, sessionId, channel) AS duplicate_count
FROM ({SESSION_JOIN_SQL})
"""

SESSION_DEDUP_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT *,
         row_number() OVER (PARTITION BY sessionId
                            ORDER BY ts ASC NULLS LAST, userId ASC NULLS LAST, channel ASC NULLS LAST) AS row_num,
         count(*) OVER (PARTITION BY userId, sessionId, channel) AS duplicate_count
  FROM ({SESSION_JOIN_SQL}))
WHERE row_num = 1 AND duplicate_count = 1
"""

SESSION_NOT_NULL_TEST_SQL = """
SELECT userId, channel FROM user_session_channel WHERE sessionId IS NULL
"""

SESSION_UNIQUE_TEST_SQL = f"""
SELECT sessionId, count(*) AS n_rows FROM ({SESSION_JOIN_SQL})
WHERE sessionId IS NOT NULL GROUP BY sessionId HAVING count(*) > 1
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, count(DISTINCT userId) AS active_users
FROM ({SESSION_JOIN_SQL}) WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userId) AS active_users
FROM ({SESSION_JOIN_SQL}) WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

SESSION_COLUMN_CONTRACT_SQL = """
SELECT userId, sessionId, channel, 'userId_null' AS rule FROM user_session_channel WHERE userId IS NULL
UNION ALL
SELECT userId, sessionId, channel, 'sessionId_length' FROM user_session_channel WHERE length(sessionId) > 32
UNION ALL
SELECT userId, sessionId, channel, 'channel_length' FROM user_session_channel WHERE length(channel) > 32
"""

SESSION_LOAD_DEDUP_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM user_session_channel
           WHERE userId IS NOT NULL AND coalesce(length(sessionId), 0) <= 32
             AND coalesce(length(channel), 0) <= 32),
     t AS (SELECT * FROM session_timestamp WHERE coalesce(length(sessionId), 0) <= 32),
     j AS (SELECT c.userId, c.sessionId, c.channel, t.ts FROM c JOIN t ON c.sessionId = t.sessionId)
SELECT * FROM (
  SELECT *,
         row_number() OVER (PARTITION BY sessionId
                            ORDER BY ts ASC NULLS LAST, userId ASC NULLS LAST, channel ASC NULLS LAST) AS row_num,
         count(*) OVER (PARTITION BY userId, sessionId, channel) AS duplicate_count
  FROM j)
WHERE row_num = 1 AND duplicate_count = 1
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, strftime(ts, '%Y-%m') AS month
           FROM ({SESSION_JOIN_SQL}) WHERE userId IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT userId, min(month) AS cohort_month FROM a GROUP BY userId),
     n AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, month, count(*) AS active_users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS retention
FROM a JOIN c USING (userId) JOIN n USING (cohort_month) GROUP BY cohort_month, month
"""

ACTIVE_USER_MODELS_SQL = f"""
SELECT 'user_session_channel' AS model, 'ephemeral' AS kind, NULL::BIGINT AS n_rows
UNION ALL SELECT 'session_timestamp', 'ephemeral', NULL
UNION ALL SELECT 'session_summary', 'table', count(*) FROM ({SESSION_JOIN_SQL})
UNION ALL SELECT 'monthly_active_users', 'view', count(*) FROM ({MONTHLY_ACTIVE_USERS_SQL})
"""
