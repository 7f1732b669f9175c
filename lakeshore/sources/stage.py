"""Staged trip CSV files: listing, lenient parsing and strict validation.

Staged records arrive as lines with their file identity (``file_path``,
``file_size``, ``modified_at``) and 1-based ``line_no``.  Each line is one
comma-separated record in the trip table's column order:

* a field may be wrapped in double quotes, with ``""`` standing for one quote;
* in an unquoted field a backslash makes the next character literal (``\\,``);
* nothing is trimmed, an empty field is NULL, a trailing carriage return is dropped;
* timestamps come as ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss.SSS`` or
  ``MM/dd/yyyy HH:mm``.

Parsing is one regular-expression split plus typed conversions, all as Spark
column expressions, so it runs in parallel over every line of every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.schemas import TRIP_COLUMNS
from lakeshore.session import scratch_path

FILE_IDENTITY = ["file_path", "file_size", "modified_at"]

# One CSV field, preceded by its separating comma (a comma is prepended to the
# record so every field has one): either a quoted field with doubled quotes
# inside, or an unquoted run where a backslash escapes the next character.
# Possessive repeats never step back, so a field may be of any length.
FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|$)|(?:\\.|[^,\\])*+(?:\\$)?)'

# The three textual timestamp forms.
TS_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
TS_ISO_MILLIS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
TS_US_MINUTES = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"


def list_stage_files(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per staged file (``file_path``, ``file_size``, ``modified_at``).

    ``prefix`` keeps only paths that start with it.
    """
    files = lines.select(*FILE_IDENTITY)
    if prefix:
        files = files.where(F.col("file_path").startswith(prefix))
    return files.distinct()


def list_stage_location(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """List real files of a stage folder with their size and modification time.

    Only file metadata is read; ``binaryFile`` skips file contents when the
    ``content`` column is not selected.  Empty files are not listed.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(location).select(
        F.col("path").alias("file_path"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_stage_lines(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """Lines of real staged CSV files in the staged-lines form, numbered from 1 in each file.

    Spark reads a large file in several splits at once, so no task knows how many lines come
    before its own.  The lines are written to the checkpoint folder with their place in the
    split; the line counts of all earlier splits of the file then give the number.  File identity
    comes from each file's metadata.  A line ends with a line feed, and a carriage return
    before it stays.  Compressed files must carry their codec's extension.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    read = reader.text(location).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"))
    path = scratch_path(spark, "stage-lines")
    read.write.parquet(path)
    placed = spark.read.schema(read.schema).parquet(path)

    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(splits, ["file_path", "split"]).select(
        *FILE_IDENTITY, (F.col("place") + F.col("shift")).alias("line_no"), "line")


def split_fields(line: Column) -> Column:
    """Raw field texts of one record (quotes and escapes still in place)."""
    record = F.regexp_replace(line, r"\r$", "")
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Field text as data: quotes removed and escapes resolved; empty becomes NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, 1 << 30), r'"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')) \
        .otherwise(F.regexp_replace(raw, r"\\(.)", "$1"))
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _timestamp(text: Column) -> Column:
    """Timestamp from one of the three forms, NULL when none matches or the
    date is invalid.  Built from the digit groups, so no time zone is involved."""
    n = F.regexp_extract_all(text, F.lit(r"\d+"), 0)

    def num(i: int) -> Column:
        return F.get(n, i).cast("int")

    space = text.rlike(TS_SPACE)
    iso = text.rlike(TS_ISO_MILLIS)
    us = text.rlike(TS_US_MINUTES)
    year = F.when(us, num(2)).otherwise(num(0))
    month = F.when(us, num(0)).otherwise(num(1))
    day = F.when(us, num(1)).otherwise(num(2))
    hour, minute = num(3), num(4)
    seconds = (F.when(us, F.lit(0)).otherwise(num(5) * 1000)
               + F.when(iso, num(6)).otherwise(F.lit(0))).cast("decimal(8,3)") / 1000
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds.cast("decimal(8,6)"))
    return F.when(space | iso | us, made)


def convert(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a field text, NULL when it does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampNTZType):
        return _timestamp(text)
    return text.try_cast(dtype)


def parse_trip_lines(lines: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """Parse every staged line into typed trip fields plus two checks.

    Output columns: the file identity, ``line_no``, ``line``, one column per trip field,
    ``n_fields`` (fields found in the record) and ``bad_fields`` (names of
    non-empty fields that did not convert).  Each step is its own projection
    so every field text is split, unquoted and converted exactly once.
    """
    keys = FILE_IDENTITY + ["line_no", "line"]
    texts = lines.select(*keys, F.transform(split_fields(F.col("line")), unquote).alias("_t"))
    fields = texts.select(*keys, F.size("_t").alias("n_fields"),
                          *[F.get(F.col("_t"), i).alias(f"_t{i}") for i in range(len(columns))])
    typed = fields.select(*keys, "n_fields", *[f"_t{i}" for i in range(len(columns))],
                          *[convert(F.col(f"_t{i}"), dtype).alias(name)
                            for i, (name, dtype) in enumerate(columns)])
    bad = [F.when(F.col(f"_t{i}").isNotNull() & F.col(name).isNull(), F.lit(name))
           for i, (name, _) in enumerate(columns)]
    return typed.select(*keys, *[name for name, _ in columns], "n_fields",
                        F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_fields"))


def rows_where(df: DataFrame, condition: Column, cols: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``cols``.

    Selecting through a generator keeps the condition above the parse: a
    plain filter would be pushed below the projections and re-evaluate the
    whole parse of every field inside one predicate.
    """
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.filter(F.array(row), lambda _: condition)))


def lenient_trip_records(lines: DataFrame, with_identity: bool = False,
                         parsed: DataFrame | None = None) -> DataFrame:
    """Records a lenient load keeps: short records padded with NULLs, extra
    fields dropped, and every non-empty field converted.  ``parsed`` reuses an
    earlier ``parse_trip_lines`` result of the same lines."""
    parsed = parsed if parsed is not None else parse_trip_lines(lines)
    keep = ["file_path", "line_no"] + [n for n, _ in TRIP_COLUMNS]
    if with_identity:
        keep = FILE_IDENTITY + ["line_no"] + [n for n, _ in TRIP_COLUMNS]
    return rows_where(parsed, F.size("bad_fields") == 0, keep)


def rejected_trip_records(lines: DataFrame, strict: bool,
                          parsed: DataFrame | None = None) -> DataFrame:
    """Records a load rejects, with the reason.

    ``field_count`` (strict loads only) for a record without exactly as many
    fields as the table; otherwise ``conversion`` when a non-empty field does
    not convert to its column type.
    """
    parsed = parsed if parsed is not None else parse_trip_lines(lines)
    width = len(TRIP_COLUMNS)
    reason = F.when(F.size("bad_fields") > 0, F.lit("conversion"))
    if strict:
        reason = F.when(F.col("n_fields") != width, F.lit("field_count")).otherwise(reason)
    with_reason = parsed.select(*FILE_IDENTITY, "line_no", "line", reason.alias("reason"), "bad_fields")
    return rows_where(with_reason, F.col("reason").isNotNull(),
                      FILE_IDENTITY + ["line_no", "line", "reason", "bad_fields"])
