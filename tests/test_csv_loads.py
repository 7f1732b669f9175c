"""Loads of CSV files: quoted fields, column rules, once-only files and malformed records.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from lakeshore.operators.loads import loaded_files_table
from lakeshore.plans import sessions
from lakeshore.plans.nps import append_nps_csv
from lakeshore.plans.sessions import load_session_csv
from lakeshore.session import scratch_path
from lakeshore.tables import Warehouse


def _write(spark, folder, name, text):
    """One text file, through Spark so that the folder may be on any storage."""
    path = f"{folder}/{name}"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    return path


def test_session_files_load_whole_or_not_at_all(spark):
    wh, folder = Warehouse.scratch(spark, "csv"), scratch_path(spark, "landing")
    channels = _write(spark, folder, "c", 'userId,sessionId,channel\n"1","a","say ""hi"", twice\nand on"\n2,b,\n"3","",""')
    stamps = _write(spark, folder, "t", 'sessionId,ts\n"a","2024-06-01 09:00:00.123456"\n"b",')
    broken = _write(spark, folder, "b", 'userId,sessionId,channel\n"4","d","web"\n,"e","web"')
    more = _write(spark, folder, "m", 'sessionId,ts\n"d","2024-06-02 09:00:00.000000"')

    names = load_session_csv(wh, channels, stamps)
    with pytest.raises(ValueError, match="userId_null"):
        load_session_csv(wh, broken, more)
    load_session_csv(wh, channels, stamps)

    got = {tuple(r) for r in wh.read(names["channel"]).select("userId", "sessionId", "channel").collect()}
    assert got == {(1, "a", 'say "hi", twice\nand on'), (2, "b", None), (3, "", "")}
    assert wh.read(names["channel"]).count() == 3
    assert sorted(tuple(r) for r in wh.read(names["timestamp"]).select("sessionId", "ts").collect()) == [
        ("a", dt.datetime(2024, 6, 1, 9, 0, 0, 123456)), ("b", None)]


def test_session_rows_are_read_to_check_and_to_store_them_and_loaded_ones_never(spark, monkeypatch):
    wh, folder = Warehouse.scratch(spark, "csv"), scratch_path(spark, "landing")
    channels = _write(spark, folder, "c", 'userId,sessionId,channel\n"1","a","web"')
    stamps = _write(spark, folder, "t", 'sessionId,ts\n"a",\n"b",\n,')
    read, strict = spark.sparkContext.accumulator(0), sessions.read_csv_strict
    count = F.udf(lambda *_: read.add(1) or True, "boolean")

    def counted(session, path, schema, **options):
        rows = strict(session, path, schema, **options)
        return rows.where(count("sessionId")) if "ts" in schema.names else rows

    monkeypatch.setattr(sessions, "read_csv_strict", counted)
    names = load_session_csv(wh, channels, stamps)
    assert wh.read(names["timestamp"]).count() == 3 and read.value == 2 * 3
    load_session_csv(wh, channels, stamps)
    assert wh.read(names["timestamp"]).count() == 3 and read.value == 2 * 3


def test_session_files_without_rows_are_no_load(spark):
    wh, folder = Warehouse.scratch(spark, "csv"), scratch_path(spark, "landing")
    channels = _write(spark, folder, "c", "userId,sessionId,channel")
    stamps = _write(spark, folder, "t", 'sessionId,ts\n"a",')
    names = load_session_csv(wh, channels, channels)
    assert wh.read(loaded_files_table(names["channel"])).count() == 0
    load_session_csv(wh, channels, stamps)
    assert [wh.read(names[n]).count() for n in names] == [0, 1, 0, 0]
    assert [r.n_rows for r in wh.read(loaded_files_table(names["channel"])).collect()] == [0]


def test_survey_files_append_once_and_malformed_ones_not_at_all(spark):
    wh, folder = Warehouse.scratch(spark, "csv"), scratch_path(spark, "landing")

    def arrive(name, rows):
        lines = spark.createDataFrame(rows, "id long, created string, score string")
        lines.coalesce(1).write.option("header", True).option("quote", "").csv(f"{folder}/{name}")

    arrive("first", [(1, "2024-01-05 00:00:00.000000", "10"), (2, "2024-01-06 00:00:00.000000", None)])
    raw = append_nps_csv(wh, folder)
    arrive("second", [(3, "2024-02-05 00:00:00.000000", "0")])
    append_nps_csv(wh, folder)
    append_nps_csv(wh, folder)
    assert sorted(r.id for r in wh.read(raw).collect()) == [1, 2, 3]

    arrive("third", [(4, "2024-03-05 00:00:00.000000", "9"), (5, "2024-03-06 00:00:00.000000", "9,9")])
    with pytest.raises(Exception, match="(?i)malformed"):
        append_nps_csv(wh, folder)
    assert sorted(r.id for r in wh.read(raw).collect()) == [1, 2, 3]
    summary = wh.read(wh.table("analytics", "nps_summary"))
    assert {r.month: r.average_nps for r in summary.collect()} == {"2024-01": 50.0, "2024-02": -100.0}
