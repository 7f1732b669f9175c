"""Top-k rows per group and stable ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    ``row_number`` with a ``<= k`` filter lets Spark insert a group limit before
    the shuffle as well as after it, so each task sends at most ``k`` rows per
    group downstream; a group holding a third of all rows is cut down locally
    before it reaches one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows, in no promised order."""
    return df.limit(n)


def order_by_key(df: DataFrame, *cols: str) -> DataFrame:
    """Sort ascending by the given columns, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
