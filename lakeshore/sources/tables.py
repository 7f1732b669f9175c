"""Read named Parquet tables from a folder, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream; new files under it arrive as new input.

    A table stored as a single file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
