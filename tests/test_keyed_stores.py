import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.history import SnapshotSourceError, snapshot
from lakeshore.operators.history_store import HistoryStore
from lakeshore.operators.keyed_store import KeyedStore
from lakeshore.tables import Warehouse

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 6, 1)


def _files(df):
    return {f for f, in df.select("_metadata.file_path").distinct().collect()}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_rewrites_only_touched_buckets(spark):
    wh = Warehouse.scratch(spark, "keyed")
    first = spark.range(400).select(F.col("id").alias("k"), F.lit(1).alias("at"), F.lit("old").alias("v"))
    store = KeyedStore(wh, wh.table("raw", "t"), first.schema, ["k"], buckets=20)
    assert len(store.keep_latest(first, ["at"])) == 20
    before = _files(wh.read(store.table))
    delivery = spark.createDataFrame([(7, 2, "new"), (7, 1, "late"), (8, 0, "late"), (None, 1, "odd")], "k long, at int, v string")
    assert len(store.keep_latest(delivery, ["at"])) == 2
    after = _files(wh.read(store.table))
    assert len(before - after) == 2 and len(before) == 20
    assert store.keep_latest(delivery, ["at"]) == [] and _files(wh.read(store.table)) == after
    expected = [(k, 2 if k == 7 else 1, "new" if k == 7 else "old") for k in range(400)] + [(None, 1, "odd")]
    assert _rows(store.rows()) == sorted(expected, key=repr)
    # A store opened again keeps its number of buckets, and a bucket may lose all its rows.
    again = KeyedStore(wh, store.table, first.schema, ["k"], buckets=3)
    again.put(delivery.limit(0), replacing=spark.range(400).select(F.col("id").alias("k")))
    assert _rows(again.rows()) == [(None, 1, "odd")]
    assert again.put(delivery.limit(0)) == []


def test_plain_table_is_refused(spark):
    wh = Warehouse.scratch(spark, "keyed")
    table = wh.table("raw", "plain")
    wh.replace_table(table, spark.range(3))
    with pytest.raises(ValueError):
        KeyedStore(wh, table, spark.range(3).schema, ["id"])


def _source(spark, rows):
    return spark.createDataFrame(rows, "userId long, sessionId string, channel string, ts timestamp_ntz")


def _days(spark):
    """Sources of four runs: keys come, advance, stay, go and come back."""
    start = [(i, f"s{i}", "web", START) for i in range(60)]
    moved = [(i, s, "app", t + DAY if i < 3 else t) for i, s, _, t in start if i != 5]
    return [_source(spark, rows) for rows in (start, moved, moved + [(5, "s5", "web", START), (99, "s99", None, START + DAY), (98, "s98", "web", None)], [])]


@pytest.mark.parametrize("hard_deletes", [False, True])
def test_history_in_two_parts_equals_whole_history(spark, hard_deletes):
    wh = Warehouse.scratch(spark, "history")
    sources, whole = _days(spark), None
    store = HistoryStore(wh, "snapshots", "s", sources[0].schema, "sessionId", buckets=20)
    for day, source in enumerate(sources):
        run_ts = START + (day + 10) * DAY
        files = _files(wh.read(store.open.table)), _files(wh.read(store.closed))
        store.snapshot(source, run_ts, hard_deletes)
        whole = snapshot(whole, source, "sessionId", run_ts=run_ts, hard_deletes=hard_deletes)
        assert _rows(store.versions()) == _rows(whole)
        if day == 1:
            assert len(files[0] - _files(wh.read(store.open.table))) <= 4
        assert files[1] <= _files(wh.read(store.closed))
    with pytest.raises(SnapshotSourceError):
        store.snapshot(_source(spark, [(1, "a", "web", START), (2, "a", "web", START)]), START)
    assert _rows(store.versions()) == _rows(whole)


@pytest.mark.parametrize("step", ["set_properties", "stage", "commit", "overwrite_partitions", "_point_partition", "drop_partition"])
def test_stopped_run_is_undone_or_completed(spark, monkeypatch, step):
    wh = Warehouse.scratch(spark, "history")
    first = _source(spark, [(1, "a", "web", START), (2, "b", "web", START), (3, "c", "web", START)])
    second = _source(spark, [(1, "a", "app", START + DAY), (2, "b", "web", START)])
    store = HistoryStore(wh, "snapshots", "s", first.schema, "sessionId", buckets=50)
    store.snapshot(first, START + DAY, hard_deletes=True)
    before = _rows(store.versions())

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(wh, step, stop)
        with pytest.raises(RuntimeError):
            store.snapshot(second, START + 2 * DAY, hard_deletes=True)
    store.finish()
    after = _rows(snapshot(snapshot(None, first, "sessionId"), second, "sessionId", run_ts=START + 2 * DAY, hard_deletes=True))
    assert _rows(store.versions()) == (before if step == "set_properties" else after)
