"""Daily price bars: merging landed series, keeping recent bars, replacing days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.topk import top_k_per_group

BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def latest_per_key(bars: DataFrame, keys: list[str], order_cols: list[str],
                   value_cols: list[str]) -> DataFrame:
    """For each key, the values of the row that is greatest in ``order_cols``.

    ``max_by`` over a struct is a partial aggregation: each task keeps one
    candidate per key before the shuffle, so a key holding a third of all rows
    is reduced locally first.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    values = F.struct(*[F.col(c) for c in value_cols])
    return (bars.groupBy(*keys).agg(F.max_by(values, order).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))


def merge_price_history(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date), from the latest fetch containing it
    (ties to the larger response id).  Input: rows from ``series_bars``."""
    return latest_per_key(bars, ["symbol", "date"], ["fetched_at", "response_id"],
                          BAR_FIELDS + ["fetched_at", "response_id"])


def latest_n_bars(bars: DataFrame, n: int = 90) -> DataFrame:
    """The ``n`` most recent dates per symbol (all if fewer)."""
    return top_k_per_group(bars, ["symbol"], [F.col("date").desc()], n, "_rank").drop("_rank")


def latest_response_per_symbol(responses: DataFrame) -> DataFrame:
    """Ids of each symbol's latest good response (ties to the larger id)."""
    return (responses.groupBy("symbol")
            .agg(F.max(F.struct("fetched_at", "response_id")).alias("_latest"))
            .select(F.col("_latest.response_id").alias("response_id")))


def latest_fetch_per_symbol_day(first_bars: DataFrame) -> DataFrame:
    """For each (symbol, logical_date), the first-bar row of the latest fetch."""
    cols = ["n_bars", "open", "close", "high", "low", "volume", "fetched_at"]
    return latest_per_key(first_bars, ["symbol", "logical_date"], ["fetched_at"], cols)


def daily_bars_or_fail(latest: DataFrame) -> DataFrame:
    """Daily price rows; the job fails if any latest fetch has no bar.

    The check is an expression inside the plan, so a write of this frame
    fails before committing and leaves the target table as it was.
    """
    ok = F.col("n_bars") > 0
    fail = F.raise_error(F.concat(F.lit("no bar in latest fetch for "), F.col("symbol"),
                                  F.lit(" on "), F.col("logical_date").cast("string")))
    return latest.select(
        F.when(ok, F.col("logical_date")).otherwise(fail.cast("date")).alias("date"),
        "open", "close", "high", "low", "volume", "symbol")


def split_days(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars of days whose every symbol has a bar, days that fail).

    A day fails when any symbol's latest fetch for it has empty lists.  Days
    are few compared with rows, so the failing-day list is small.
    """
    failed = (latest.groupBy("logical_date")
              .agg(F.sum(F.when(F.col("n_bars") == 0, 1).otherwise(0)).alias("n_missing"),
                   F.count(F.lit(1)).alias("n_symbols"))
              .where(F.col("n_missing") > 0))
    good = latest.join(failed.select("logical_date"), "logical_date", "left_anti")
    bars = good.select(F.col("logical_date").alias("date"),
                       "open", "close", "high", "low", "volume", "symbol")
    return bars, failed.withColumnRenamed("logical_date", "date")
