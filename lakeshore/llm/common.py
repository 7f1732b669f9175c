"""Helpers that several training-data operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import scratch_path

#: A word is a run of characters other than ASCII white space, in Python's, Java's and SQL's syntax.
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later stages then start from files that outlive any executor, and Python steps run once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that this Python worker no longer uses back to the system.

    Spark keeps workers for later tasks.  What they have freed would otherwise still count against the
    executor while a later stage runs in the JVM alone.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def count_words(text: Column) -> Column:
    """Words in a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def record_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Rows as they come, in Arrow batches."""
    return (pa.RecordBatch.from_pylist(list(part), schema) for part in batched(rows, size))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
