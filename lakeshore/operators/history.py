"""Type-2 history snapshots with the timestamp strategy.

A history row is a version of a source row with four extra columns:
``scd_id`` (MD5 of the key and the formatted timestamp), ``updated_at``,
``valid_from`` and ``valid_to`` (NULL while the version is open).

Rules, comparing the source with the open versions:

* no open version for a key (new or returning key): insert a version with
  ``valid_from = updated_at = ts``;
* source ``ts`` later than the open version's ``updated_at``: close the open
  version at the source ``ts`` and insert a new one;
* equal, earlier or NULL ``ts``: nothing changes, even if other columns did;
* with hard deletes, a key missing from the source is closed at ``run_ts``
  (a parameter, never the clock);
* a NULL or repeated source key fails the run before anything is written.

Closed versions are never touched: only open versions and the source are
shuffled (one full outer join on the key); closed ones pass straight through.
Chained runs over sources that are dealt by key shuffle only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import ntz_literal

HISTORY_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class SnapshotSourceError(ValueError):
    """The snapshot source has a NULL or repeated key."""


def scd_id(key: str, updated_at: str) -> F.Column:
    """Lower-case hex MD5 of ``key|timestamp`` with the timestamp to microseconds."""
    return F.md5(F.concat_ws("|", F.col(key), F.date_format(F.col(updated_at), HISTORY_TS_FORMAT)))


def check_snapshot_source(source: DataFrame, key: str) -> None:
    """Raise if any key is NULL or occurs twice (one aggregation over the source)."""
    bad = (source.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if bad:
        raise SnapshotSourceError(f"snapshot source key {key!r} is NULL or repeated: {bad[0][key]!r}")


def _new_versions(rows: DataFrame, columns: list[str], key: str, updated_at: str) -> DataFrame:
    return rows.select(*columns,
                       scd_id(key, updated_at).alias("scd_id"),
                       F.col(updated_at).alias("updated_at"),
                       F.col(updated_at).alias("valid_from"),
                       F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def _snapshot_in_place(history: DataFrame, source: DataFrame, key: str, updated_at: str,
                       run_ts: dt.datetime | None, hard_deletes: bool) -> DataFrame:
    """One run that compares each key's rows where they are.

    A union and a window leave rows in the partition of their key, which a full outer join doesn't.
    """
    stamp = F.col(updated_at)
    candidates = source.select("*", F.lit(None).cast("string").alias("scd_id"), stamp.alias("updated_at"),
                               stamp.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    rows = (history.select(*candidates.columns, F.lit(False).alias("_in_source"))
            .union(candidates.select("*", F.lit(True).alias("_in_source"))))
    in_source, same_key = F.col("_in_source"), Window.partitionBy(key)
    is_open = ~in_source & F.col("valid_to").isNull()
    compared = rows.select("*", F.bool_or(in_source).over(same_key).alias("_present"),
                           F.max(F.when(in_source, F.col("updated_at"))).over(same_key).alias("_source_at"),
                           F.max(F.when(is_open, F.col("updated_at"))).over(same_key).alias("_open_at"))

    opens = F.col("updated_at").isNotNull() & (F.col("_open_at").isNull() | (F.col("updated_at") > F.col("_open_at")))
    valid_to = F.when(is_open & (F.col("_source_at") > F.col("updated_at")), F.col("_source_at"))
    if hard_deletes:
        valid_to = valid_to.when(is_open & ~F.col("_present"), ntz_literal(run_ts))
    return compared.where(~in_source | opens).select(
        *source.columns, F.when(in_source, scd_id(key, "updated_at")).otherwise(F.col("scd_id")).alias("scd_id"),
        "updated_at", "valid_from", valid_to.otherwise(F.col("valid_to")).alias("valid_to"))


def snapshot(history: DataFrame | None, source: DataFrame, key: str, updated_at: str = "ts",
             run_ts: dt.datetime | None = None, hard_deletes: bool = False,
             check: bool = True, single_scan: bool = False, changes_only: bool = False) -> DataFrame:
    """The full history after one snapshot run of ``source``.

    ``history`` is ``None`` on the first run.  The result is meant to replace
    the stored history in one step (see ``Warehouse.replace_table``).

    Open versions are full-outer-joined with the source on the key, and every
    joined row emits its (possibly closed) old version and its new version in
    one ``inline``, so the join is evaluated once.  Closed versions bypass the
    join.  With ``changes_only`` the result holds just the versions that this
    run closes or opens.

    With ``single_scan`` the history is read once and every row stays in the
    partition of its key.  Chained runs that are not written out between them
    then build a plan that grows linearly, and only the first one shuffles if the
    sources are dealt by the key into as many partitions as a shuffle has.
    """
    if check:
        check_snapshot_source(source, key)
    columns = source.columns
    if hard_deletes and run_ts is None:
        raise ValueError("hard deletes need run_ts")
    if history is None:
        return _new_versions(source.where(F.col(updated_at).isNotNull()), columns, key, updated_at)

    if single_scan and not changes_only:
        return _snapshot_in_place(history, source, key, updated_at, run_ts, hard_deletes)

    hist_cols = columns + ["scd_id", "updated_at", "valid_from", "valid_to"]
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    if changes_only:
        o = history.select(*[F.col(c).alias(f"o_{c}") for c in hist_cols])
        cond = (F.col(f"o_{key}") == F.col(f"s_{key}")) & F.col("o_valid_to").isNull()
        closed = None
    else:
        o = history.where(F.col("valid_to").isNull()).select(*[F.col(c).alias(f"o_{c}") for c in hist_cols])
        cond = F.col(f"o_{key}") == F.col(f"s_{key}")
        closed = history.where(F.col("valid_to").isNotNull()).select(*hist_cols)
    j = o.join(s, cond, "full_outer")

    s_ts = F.col(f"s_{updated_at}")
    has_old = F.col("o_scd_id").isNotNull()
    is_open = has_old & F.col("o_valid_to").isNull()
    in_source = F.col(f"s_{key}").isNotNull()
    advanced = is_open & in_source & (s_ts > F.col("o_updated_at"))
    missing = is_open & ~in_source
    close_at = F.when(advanced, s_ts)
    if hard_deletes:
        close_at = close_at.when(missing, ntz_literal(run_ts))
    old_valid_to = F.when(is_open, close_at).otherwise(F.col("o_valid_to"))
    old = F.when(is_open & close_at.isNotNull() if changes_only else has_old, F.struct(*[F.col(f"o_{c}").alias(c) for c in hist_cols[:-1]],
                                   old_valid_to.alias("valid_to")))
    opens = in_source & s_ts.isNotNull() & (~is_open | advanced)
    new_id = F.md5(F.concat_ws("|", F.col(f"s_{key}"), F.date_format(s_ts, HISTORY_TS_FORMAT)))
    new = F.when(opens, F.struct(*[F.col(f"s_{c}").alias(c) for c in columns],
                                 new_id.alias("scd_id"), s_ts.alias("updated_at"),
                                 s_ts.alias("valid_from"),
                                 F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    versions = j.select(F.inline(F.filter(F.array(old, new), lambda v: v.isNotNull())))
    return versions if closed is None else closed.unionByName(versions)
