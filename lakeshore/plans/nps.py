"""Survey jobs: load responses, audit them and store the monthly NPS summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import quality, reports
from lakeshore.operators.loads import copy_into, create_load_table, pending_files, stamp_file_identity
from lakeshore.plans.common import file_list, read_with_file_identity, with_file_identity
from lakeshore.schemas import NPS_SCHEMA
from lakeshore.sources.csvfiles import read_csv_strict
from lakeshore.sources.tables import read_table
from lakeshore.tables import Warehouse

NPS_COLUMNS = ["id", "created", "score"]


def monthly_nps_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly Net Promoter Score over every response, bad rows included."""
    return reports.monthly_nps(read_table(spark, base, "nps"))


def nps_null_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Responses with a NULL in any column."""
    return quality.audit_null_rows(read_table(spark, base, "nps").select(*NPS_COLUMNS))


def nps_range_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Responses whose score lies outside 0..10."""
    return quality.audit_out_of_range(read_table(spark, base, "nps").select(*NPS_COLUMNS), "score", 0, 10)


def nps_duplicate_id_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Response ids occurring more than once, with counts (NULL is a group)."""
    return quality.audit_duplicate_keys(read_table(spark, base, "nps"), ["id"], "n_rows")


def load_nps(wh: Warehouse, stamped: DataFrame) -> str:
    """Append staged responses to the raw table, each staged file once."""
    raw = wh.table("raw", "nps")
    create_load_table(wh, raw, NPS_SCHEMA)
    records = stamp_file_identity(stamped.select(*NPS_COLUMNS, "file_path", "file_size", "modified_at")) \
        .withColumn("_line_no", F.lit(None).cast("long"))
    copy_into(wh, raw, records, file_list(stamped), force=False)
    return raw


def nps_pipeline(wh: Warehouse, stamped: DataFrame) -> DataFrame:
    """Load, audit, and replace the monthly summary table; returns the summary.

    The audits only report (each is stored as a table); every loaded row
    reaches the summary.
    """
    raw = load_nps(wh, stamped)
    rows = wh.read(raw).select(*NPS_COLUMNS)
    wh.replace_table(wh.table("audit", "nps_null_rows"), quality.audit_null_rows(rows))
    wh.replace_table(wh.table("audit", "nps_duplicate_ids"), quality.audit_duplicate_keys(rows, ["id"], "n_rows"))
    wh.replace_table(wh.table("audit", "nps_out_of_range"), quality.audit_out_of_range(rows, "score", 0, 10))
    summary = wh.table("analytics", "nps_summary")
    wh.replace_table(summary, reports.monthly_nps(rows))
    return wh.read(summary)


def nps_load_audit_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """The survey pipeline with the stored ``nps`` table as the staged responses."""
    wh = Warehouse.scratch(spark, "nps")
    return nps_pipeline(wh, read_with_file_identity(spark, base, "nps"))


def load_nps_csv(wh: Warehouse, path: str) -> DataFrame:
    """Strict CSV load of survey responses (one header line, quotes are data).

    A record without exactly three fields or with a value that does not
    convert fails the load and nothing is written.  Returns the raw table.
    """
    spark = wh.spark
    raw = wh.table("raw", "nps_csv")
    wh.create_table(raw, NPS_SCHEMA)
    rows = read_csv_strict(spark, path, NPS_SCHEMA, header=True, quote="")
    checked = _enforce_field_count(spark, path, rows)
    wh.replace_table(raw, checked)
    return wh.read(raw)


def append_nps_csv(wh: Warehouse, folder: str) -> str:
    """Append the survey CSV files under ``folder`` that weren't loaded before, and refresh the summary.

    Only new files are parsed.  A malformed record in one of them fails the
    load, and nothing is written.  Returns the raw table.
    """
    spark, raw = wh.spark, wh.table("raw", "nps")
    create_load_table(wh, raw, NPS_SCHEMA)
    present = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    present = with_file_identity(present.select("path"))  # without their content
    new = [r.path for r in pending_files(wh, raw, present).select("path").collect()]
    if new:
        rows = with_file_identity(read_csv_strict(spark, new, NPS_SCHEMA, header=True, quote=""))
        records = stamp_file_identity(_enforce_field_count(spark, new, rows)).withColumn("_line_no", F.lit(None).cast("long"))
        copy_into(wh, raw, records, present.drop("path"))
    wh.replace_table(wh.table("analytics", "nps_summary"), reports.monthly_nps(wh.read(raw)))
    return raw


def _enforce_field_count(spark: SparkSession, path: str | list[str], rows: DataFrame) -> DataFrame:
    """Fail when any data line lacks exactly three comma-separated fields.

    With quoting off a comma always separates fields, so the count is a plain
    split of each raw line; the header line is recognised by its text.
    """
    lines = spark.read.text(path)
    bad = lines.where((F.size(F.split("value", ",", -1)) != len(NPS_COLUMNS))
                      & (F.col("value") != ",".join(NPS_COLUMNS))).limit(1).collect()
    if bad:
        raise ValueError(f"malformed CSV record: {bad[0][0]!r}")
    return rows


# DuckDB statements of what the survey reports return, used to check the jobs.
MONTHLY_NPS_SQL = """
SELECT month,
       CASE WHEN net = 0 THEN 0.0
            ELSE sign(net) * ((2000 * abs(net) + n) // (2 * n)) / 10.0 END AS average_nps
FROM (SELECT strftime(created, '%Y-%m') AS month,
             sum(CASE WHEN score >= 9 THEN 1 WHEN score <= 6 THEN -1 ELSE 0 END) AS net,
             count(*) AS n
      FROM nps GROUP BY 1)
"""

NPS_NULL_AUDIT_SQL = """
SELECT id, created, score FROM nps WHERE id IS NULL OR created IS NULL OR score IS NULL
"""

NPS_RANGE_AUDIT_SQL = """
SELECT id, created, score FROM nps WHERE score < 0 OR score > 10
"""

NPS_DUPLICATE_ID_AUDIT_SQL = """
SELECT id, count(*) AS n_rows FROM nps GROUP BY id HAVING count(*) > 1
"""
