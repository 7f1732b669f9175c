import datetime as dt

import pytest

from lakeshore.operators.history import SnapshotSourceError, snapshot
from lakeshore.operators.sessions import dedup_session_summary, session_join
from lakeshore.tables import Warehouse

T1, T2, T3 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 3)
RUN = dt.datetime(2024, 7, 1)


def test_dedup_cases(spark):
    channels = spark.createDataFrame(
        [(1, "a", "web"), (2, "b", "web"), (3, "c", "web"), (3, "c", "web"), (4, "d", "web"), (5, "d", "app"),
         (6, "e", "web"), (7, "f", None), (8, None, "web"), (9, "g", "b"), (9, "g", "z"), (9, "g", "z")],
        "userId long, sessionId string, channel string")
    stamps = spark.createDataFrame(
        [("a", T1), ("b", T1), ("b", T2), ("c", T1), ("d", T1), ("f", None), (None, T1), ("g", T1)],
        "sessionId string, ts timestamp_ntz")
    assert session_join(channels, stamps).count() == 1 + 2 + 2 + 2 + 1 + 3
    got = {r["sessionId"]: (r["userId"], r["channel"], r["ts"]) for r in
           dedup_session_summary(channels, stamps).collect()}
    assert got == {"a": (1, "web", T1), "d": (4, "web", T1), "f": (7, None, None), "g": (9, "b", T1)}


def _src(spark, rows):
    return spark.createDataFrame(rows, "userId long, sessionId string, channel string, ts timestamp_ntz")


def _versions(df):
    rows = [(r["sessionId"], r["valid_from"], r["valid_to"], r["channel"]) for r in df.collect()]
    return sorted(rows, key=lambda v: tuple((x is None, x or 0) if not isinstance(x, (str, dt.datetime))
                                            else (False, x) for x in v[:2]) + (v[2] is None, v[2] or T1))


def test_snapshot_cases(spark):
    first = snapshot(None, _src(spark, [(1, "k", "web", T2)]), "sessionId")
    assert _versions(first) == [("k", T2, None, "web")]
    newer = snapshot(first, _src(spark, [(1, "k", "app", T3)]), "sessionId", run_ts=RUN)
    assert _versions(newer) == [("k", T2, T3, "web"), ("k", T3, None, "app")]
    same = snapshot(first, _src(spark, [(1, "k", "app", T2)]), "sessionId", run_ts=RUN)
    assert _versions(same) == [("k", T2, None, "web")]
    older = snapshot(first, _src(spark, [(1, "k", "app", T1), ]), "sessionId", run_ts=RUN)
    assert _versions(older) == [("k", T2, None, "web")]
    gone = snapshot(first, _src(spark, []), "sessionId", run_ts=RUN, hard_deletes=True)
    assert _versions(gone) == [("k", T2, RUN, "web")]
    kept = snapshot(first, _src(spark, []), "sessionId", run_ts=RUN)
    assert _versions(kept) == [("k", T2, None, "web")]
    back = snapshot(gone, _src(spark, [(1, "k", "web", T2)]), "sessionId", run_ts=RUN, hard_deletes=True)
    assert _versions(back) == [("k", T2, RUN, "web"), ("k", T2, None, "web")]
    assert back.select("scd_id").distinct().count() == 1
    single = snapshot(gone, _src(spark, [(1, "k", "web", T2)]), "sessionId", run_ts=RUN,
                      hard_deletes=True, single_scan=True)
    assert _versions(single) == _versions(back)
    with pytest.raises(SnapshotSourceError):
        snapshot(first, _src(spark, [(1, "k", "web", T3), (2, "k", "web", T3)]), "sessionId")
    with pytest.raises(SnapshotSourceError):
        snapshot(first, _src(spark, [(1, None, "web", T3)]), "sessionId")


def test_scd_id_format(spark):
    import hashlib
    ts = dt.datetime(2024, 6, 1, 8, 0, 0, 5)
    row = snapshot(None, _src(spark, [(1, "k", "web", ts)]), "sessionId").first()
    assert row["scd_id"] == hashlib.md5(b"k|2024-06-01 08:00:00.000005").hexdigest()


def test_chained_runs_shuffle_only_once(spark, capsys):
    wh = Warehouse.scratch(spark, "history")
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    rows = [(i, f"k{i}", "web", T1 + dt.timedelta(days=i % 8)) for i in range(80)]
    source = wh.read(wh.create_dealt_table(wh.table("analytics", "summary"), _src(spark, rows), "sessionId", 8))
    current = snapshot(None, source.where("ts < '2024-06-03'"), "sessionId")
    for day in range(3, 8):
        window = source.where(f"ts >= '2024-06-0{day - 2}' AND ts < '2024-06-0{day + 1}'")
        current = snapshot(current, window, "sessionId", run_ts=dt.datetime(2024, 6, day + 1), hard_deletes=True,
                           check=False, single_scan=True)
    current.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    closed = {i: dt.datetime(2024, 6, i + 5) for i in range(4)}
    expected = [(key, ts, closed.get(i % 8), "web") for i, key, _, ts in rows if i % 8 < 7]
    assert _versions(current) == sorted(expected, key=lambda v: v[:2])
