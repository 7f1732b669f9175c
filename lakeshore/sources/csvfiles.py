"""CSV file readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer options that keep every value: microsecond timestamps, no trimming,
# doubled quotes inside quoted fields.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands for an empty field without quotes while a file is parsed; no field holds
# it, so an empty text in quotes is told apart from NULL.
NO_VALUE = "\u0000no value\u0000"


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = False) -> None:
    """Write ``df`` as CSV files under ``path`` without losing values."""
    writer = df.write.mode("errorifexists").options(**LOSSLESS_CSV_OPTIONS).option("header", header)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def read_csv_strict(spark: SparkSession, path: str | list[str], schema: T.StructType,
                    header: bool = True, quote: str | None = None,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS", multi_line: bool = False) -> DataFrame:
    """Positional CSV with a fixed schema that fails on any malformed record.

    An empty field is NULL, and one in quotes is an empty text.  Quotes inside a
    quoted field are doubled; ``quote=""`` turns quoting off, so
    quote characters are data.  With ``multi_line`` quoted fields may hold line
    breaks, and a file is read by one task.  A record with too few or too many fields, or a value that does not convert, fails
    the job when the rows are read with every column (as a load's write does).
    """
    reader = (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
              .option("enforceSchema", "true")
              .option("timestampNTZFormat", timestamp_format)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if quote is not None:
        reader = reader.option("quote", quote)
    if quote != "":
        reader = reader.option("escape", '"').option("nullValue", NO_VALUE)
    if multi_line:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header and inferred column types; quoted fields may span lines.

    Inference costs an extra pass over the sampled fraction of the input.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("samplingRatio", sampling_ratio)
            .option("multiLine", True).option("escape", '"').csv(path))
