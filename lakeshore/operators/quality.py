"""Data-quality audits and data tests.

Audits only report; they never remove rows from what follows.  A data test
passes when it returns no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in any of ``cols`` (all columns by default), unchanged."""
    cols = cols or df.columns
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def audit_out_of_range(df: DataFrame, col: str, lo=0, hi=10) -> DataFrame:
    """Rows whose ``col`` lies outside [lo, hi]; NULLs are not reported."""
    return df.where(~F.col(col).between(lo, hi))


def audit_duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n_rows") -> DataFrame:
    """Key values occurring more than once, with their counts; NULL is a group."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_unique(df: DataFrame, col: str, count_col: str = "n_rows") -> DataFrame:
    """Data test: non-NULL values of ``col`` occurring more than once."""
    return audit_duplicate_keys(df.where(F.col(col).isNotNull()), [col], count_col)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Data test: rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def broken_rules(not_null: list[str], max_length: dict[str, int]) -> Column:
    """Names of the rules that a row breaks, an array: ``<col>_null`` or ``<col>_length``."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in not_null]
    rules += [F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}_length")) for c, n in max_length.items()]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def column_contract(df: DataFrame, not_null: list[str], max_length: dict[str, int]) -> DataFrame:
    """One row per (row, broken rule): ``<col>_null`` or ``<col>_length``.

    Lengths count Unicode code points; a NULL breaks only a NOT NULL rule.
    Rows are exploded over the rules they break, so a row breaking two rules
    gives two rows.
    """
    return (df.withColumn("_rules", broken_rules(not_null, max_length)).where(F.size("_rules") > 0)
            .select(*df.columns, F.explode("_rules").alias("rule")))


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each absent column with its default; an explicit NULL stays NULL."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
    return df


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed (``{"id": "doc_id", ...}``), in mapping order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
