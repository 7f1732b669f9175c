import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.plans.prices import replace_day
from lakeshore.tables import Warehouse

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_replace_and_delete(spark):
    wh = Warehouse.scratch(spark, "t")
    t = wh.table("raw", "t")
    wh.replace_table(t, spark.createDataFrame([(1, "a"), (2, None)], SCHEMA))
    wh.replace_table(t, spark.createDataFrame([(3, "c")], SCHEMA))
    assert [tuple(r) for r in wh.read(t).collect()] == [(3, "c")]
    with pytest.raises(Exception):
        wh.replace_table(t, spark.createDataFrame([(4, "d")], SCHEMA)
                         .withColumn("k", F.raise_error(F.lit("boom")).cast("long")))
    assert [tuple(r) for r in wh.read(t).collect()] == [(3, "c")]


def test_atomic_load_and_partition_delete(spark):
    wh = Warehouse.scratch(spark, "t")
    a, b = wh.table("raw", "a"), wh.table("raw", "b")
    wh.create_append_table(a, SCHEMA)
    wh.create_append_table(b, SCHEMA)
    wh.atomic_load({a: spark.createDataFrame([(1, "x"), (2, "y")], SCHEMA),
                    b: spark.createDataFrame([(1, "x")], SCHEMA)})
    bad = spark.createDataFrame([(9, "z")], SCHEMA).withColumn("v", F.raise_error(F.lit("bad file")).cast("string"))
    with pytest.raises(Exception):
        wh.atomic_load({a: spark.createDataFrame([(3, "w")], SCHEMA), b: bad})
    assert wh.read(a).count() == 2 and wh.read(b).count() == 1
    wh.append(a, spark.createDataFrame([(5, None)], SCHEMA))
    wh.delete_rows(a, F.col("v") == "x")
    assert sorted(r["k"] for r in wh.read(a).collect()) == [2, 5]
    wh.delete_rows(a)
    assert wh.read(a).count() == 0 and wh.exists(a)


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "symbol string, logical_date date, fetched_at timestamp_ntz, "
                                       "Open array<double>, Close array<double>, High array<double>, "
                                       "Low array<double>, Volume array<bigint>")


def test_replace_day(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    f = dt.datetime(2024, 1, 3, 2, 30)
    good = _quotes(spark, [("AAAAA", d1, f, [1.0, 9.0], [2.0], [3.0], [0.5], [10]),
                           ("AAAAA", d1, f + dt.timedelta(days=1), [1.5], [float("nan")], [3.5], [1.0], [20]),
                           ("BBBBB", d2, f, [4.0], [5.0], [6.0], [3.0], [30])])
    wh = Warehouse.scratch(spark, "p")
    for _ in range(2):
        replace_day(wh, good, d1)
    replace_day(wh, good, d2)
    table = wh.table("raw", "stock_price")
    rows = {(r["symbol"], r["date"]): r for r in wh.read(table).collect()}
    assert len(rows) == 2 and rows[("AAAAA", d1)]["open"] == 1.5 and rows[("AAAAA", d1)]["volume"] == 20
    empty_later = _quotes(spark, [("BBBBB", d2, f + dt.timedelta(days=1), [], [], [], [], [])])
    with pytest.raises(Exception):
        replace_day(wh, good.unionByName(empty_later), d2)
    assert wh.read(table).count() == 2


def test_partitions_are_old_or_new_after_a_stop(spark, monkeypatch):
    wh = Warehouse.scratch(spark, "t")
    table = wh.create_table(wh.table("raw", "t"), SCHEMA, partition_by=["v"])
    wh.overwrite_partitions(table, spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA))
    point, done = wh._point_partition, []

    def stop_at(count):
        def pointed(*args):
            if len(done) == count:
                raise RuntimeError("stopped")
            done.append(point(*args))
        return pointed

    for count in (0, 1):
        monkeypatch.setattr(wh, "_point_partition", stop_at(count))
        with pytest.raises(RuntimeError):
            wh.overwrite_partitions(table, spark.createDataFrame([(10, "a"), (20, "b")], SCHEMA))
        spark.catalog.refreshTable(table)
        rows = {r["v"]: r["k"] for r in wh.read(table).collect()}
        assert rows[None] == 3 and sum(rows[v] in new for v, new in (("a", [10]), ("b", [20]))) == count and wh.read(table).count() == 3
    monkeypatch.setattr(wh, "_point_partition", point)
    wh.overwrite_partitions(table, spark.createDataFrame([(10, "a"), (20, "b"), (40, "d")], SCHEMA))
    assert {tuple(r) for r in wh.read(table).collect()} == {(10, "a"), (20, "b"), (3, None), (40, "d")}
