"""Loads that stop between two commits, and staged lines that are hard to parse."""

import datetime as dt

import pytest

from lakeshore.plans import prices, sessions, trips
from lakeshore.schemas import TRIP_COLUMNS
from lakeshore.sources import stage
from lakeshore.tables import Warehouse

STAMP = dt.datetime(2024, 3, 1)


def staged(spark, lines):
    """Made-up staged lines; their numbers are unknown, as for files read from a folder."""
    return spark.createDataFrame([(path, 10, STAMP, None, line) for path, line in lines],
                                 "file_path string, file_size long, modified_at timestamp_ntz, line_no long, line string")


@pytest.mark.parametrize("commits", [0, 1, 2, 3])
def test_a_stopped_load_is_finished_or_repeated(spark, monkeypatch, commits):
    wh = Warehouse.scratch(spark, "restart")
    lines = staged(spark, [("a.csv", "60"), ("a.csv", "broken"), ("b.csv", "70"), ("c.csv", "also broken")])
    trips.prepare_trip_tables(wh, replace=True)
    commit = Warehouse.commit

    def stop(self, loads):
        commit(self, loads[:commits])
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        trips.load_staged_trips(wh, lines, force=False)
    monkeypatch.setattr(Warehouse, "commit", commit)
    for _ in range(2):
        trips.load_staged_trips(wh, lines, force=False)
    table, quarantine = trips.prepare_trip_tables(wh)
    assert sorted(r.trip_duration for r in wh.read(table).collect()) == [60, 70]
    assert sorted(r.line for r in wh.read(quarantine).collect()) == ["also broken", "broken"]


def test_a_very_long_field_parses(spark):
    name = [n for n, _ in TRIP_COLUMNS].index("start_station_name")
    for field, text in (('"' + "x" * 100_000 + '"', "x" * 100_000), ("y" * 100_000, "y" * 100_000)):
        row = stage.lenient_trip_records(staged(spark, [("a.csv", "," * name + field)])).first()
        assert row.start_station_name == text


def test_earlier_rejected_responses_stay_in_quarantine(spark):
    wh = Warehouse.scratch(spark, "rejects")
    for response_id in (1, 2, 2):
        responses = spark.createDataFrame([(response_id, "AAAAA", STAMP, '{"Note": "later"}')],
                                          "response_id long, symbol string, fetched_at timestamp_ntz, body string")
        prices.merge_series_into_history(wh, responses)
    assert sorted(r.response_id for r in wh.read(wh.table("quarantine", "series_responses")).collect()) == [1, 2]


def test_a_strict_session_load_fails_on_a_broken_rule(spark):
    wh = Warehouse.scratch(spark, "strict")
    stamp = "file_path string, file_size long, modified_at timestamp_ntz"

    def load(users, session="s1"):
        path = f"{len(users)}.csv"
        channels = spark.createDataFrame([(user, "s1", "web", path, 1, STAMP) for user in users],
                                         f"userId int, sessionId string, channel string, {stamp}")
        timestamps = spark.createDataFrame([(session, STAMP, f"ts-{path}", 1, STAMP)], f"sessionId string, ts timestamp_ntz, {stamp}")
        return sessions.load_sessions(wh, channels, timestamps, strict=True)

    names = load([1])
    for users, session, rule in (([1, None], "s1", "userId_null"), ([1, 2], "s" * 33, "sessionId_length")):
        with pytest.raises(ValueError, match=rule):
            load(users, session)
    assert [wh.read(names[n]).count() for n in names] == [1, 1, 0, 0]
    load([1, 2])
    assert [wh.read(names[n]).count() for n in names] == [3, 2, 0, 0]
