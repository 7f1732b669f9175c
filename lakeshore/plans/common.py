"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_table


def with_file_identity(rows: DataFrame) -> DataFrame:
    """Rows read from files, each with its file's path, size and modification time."""
    return rows.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )


def read_with_file_identity(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table with the identity of each row's source file.

    Treating a table's files as staged files lets loads skip files they have
    already loaded.
    """
    return with_file_identity(read_table(spark, base, name))


def file_list(stamped: DataFrame, *facts: Column) -> DataFrame:
    """The files that rows come from, each with ``facts`` aggregated from its rows."""
    identity = ["file_path", "file_size", "modified_at"]
    return stamped.groupBy(*identity).agg(*facts) if facts else stamped.select(*identity).distinct()
