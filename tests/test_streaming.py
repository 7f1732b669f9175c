import datetime as dt


from lakeshore.operators.reports import finish_nps, monthly_nps
from lakeshore.session import scratch_path
from lakeshore.streaming.jobs import monthly_nps_stream
from lakeshore.tables import Warehouse

SCHEMA = "id long, created timestamp_ntz, score long"


def test_stream_resumes_without_loss_or_repeat(spark):
    landing = scratch_path(spark, "landing")
    checkpoint = scratch_path(spark, "checkpoint")
    wh = Warehouse.scratch(spark, "s")
    first = [(1, dt.datetime(2024, 1, 5), 10), (2, dt.datetime(2024, 1, 6), None), (3, None, 0)]
    later = [(4, dt.datetime(2024, 1, 9), 9), (4, dt.datetime(2024, 1, 9), 9), (5, dt.datetime(2023, 12, 31), 11)]
    spark.createDataFrame(first, SCHEMA).write.parquet(f"{landing}/part=1")
    stream = lambda: spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    table = monthly_nps_stream(wh, stream(), checkpoint)
    spark.createDataFrame(later, SCHEMA).write.parquet(f"{landing}/part=2")
    table = monthly_nps_stream(wh, stream(), checkpoint)
    table = monthly_nps_stream(wh, stream(), checkpoint)
    got = sorted((tuple(r) for r in finish_nps(wh.read(table)).collect()), key=repr)
    expected = sorted((tuple(r) for r in monthly_nps(spark.createDataFrame(first + later, SCHEMA)).collect()),
                      key=repr)
    assert got == expected


def test_session_summary_stream_over_several_batches(spark):
    from lakeshore.operators.sessions import dedup_session_summary
    from lakeshore.streaming.jobs import session_summary_stream

    c_schema = "userId long, sessionId string, channel string"
    t_schema = "sessionId string, ts timestamp_ntz"
    t1, t2 = dt.datetime(2024, 6, 1, 9), dt.datetime(2024, 6, 2, 9)
    channel_batches = [
        [(1, "a", "web"), (2, "b", "web"), (3, "c", "web"), (5, "e", "b"), (None, "f", None)],
        [(3, "c", "web"), (4, "d", "app"), (5, "e", "b"), (6, "g", "x")],
        [(0, "e", "a"), (7, None, "web")],
    ]
    stamp_batches = [
        [("a", t1), ("b", t1), ("c", t1), ("e", t1), ("f", None)],
        [("b", t2), ("d", t1)],
        [("g", t1), (None, t1)],
    ]
    landing_c, landing_t = scratch_path(spark, "landing-c"), scratch_path(spark, "landing-t")
    checkpoint = scratch_path(spark, "checkpoint")
    wh = Warehouse.scratch(spark, "s")
    for i, (cb, tb) in enumerate(zip(channel_batches, stamp_batches)):
        spark.createDataFrame(cb, c_schema).write.parquet(f"{landing_c}/part={i}")
        spark.createDataFrame(tb, t_schema).write.parquet(f"{landing_t}/part={i}")
        channels = spark.readStream.schema(c_schema).option("recursiveFileLookup", "true").parquet(landing_c)
        stamps = spark.readStream.schema(t_schema).option("recursiveFileLookup", "true").parquet(landing_t)
        table = session_summary_stream(wh, channels, stamps, checkpoint)
    got = sorted((tuple(r) for r in wh.read(table).collect()), key=repr)
    all_c = spark.createDataFrame([r for b in channel_batches for r in b], c_schema)
    all_t = spark.createDataFrame([r for b in stamp_batches for r in b], t_schema)
    expected = sorted((tuple(r) for r in dedup_session_summary(all_c, all_t)
                       .select("userId", "sessionId", "channel", "ts").collect()), key=repr)
    assert got == expected


def test_session_status_needs_no_python_per_session(spark):
    from lakeshore.streaming.jobs import session_status

    channels = spark.createDataFrame([(None, "a", "x"), (2, "a", None), (2, "a", "y"), (2, "a", "y"), (3, "b", None), (3, "b", None), (4, "c", "x")],
                                     "userId long, sessionId string, channel string")
    stamps = spark.createDataFrame([("a", dt.datetime(2024, 6, 1)), ("b", None), ("d", None)], "sessionId string, ts timestamp_ntz")
    status = session_status(channels, stamps)
    assert "Python" not in status._jdf.queryExecution().toString() and "Pandas" not in status._jdf.queryExecution().toString()
    assert {r.sessionId: r.present for r in status.collect()} == {"a": False, "b": False, "c": False, "d": False}
    more = session_status(channels.where("channel = 'y' OR userId IS NULL").distinct(), stamps).where("present").collect()
    assert [tuple(r) for r in more] == [("a", True, 2, "y", dt.datetime(2024, 6, 1))]


def test_quote_upsert_latest_fetch_wins_in_any_arrival_order(spark):
    from lakeshore.streaming.jobs import quote_upsert_stream

    schema = ("symbol string, logical_date date, fetched_at timestamp_ntz, Open array<double>, "
              "Close array<double>, High array<double>, Low array<double>, Volume array<bigint>")
    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    early, late = dt.datetime(2024, 2, 1, 2, 30), dt.datetime(2024, 5, 1, 2, 30)
    batches = [
        [("AAAAA", d1, late, [2.0], [2.5], [3.0], [1.0], [200]),      # a late re-fetch arrives first
         ("BBBBB", d2, early, [5.0], [float("nan")], [6.0], [4.0], [50])],
        [("AAAAA", d1, early, [1.0], [1.5], [2.0], [0.5], [100]),
         ("AAAAA", d2, early, [], [], [], [], [])],                     # no bar: skipped
    ]
    landing, checkpoint = scratch_path(spark, "landing-q"), scratch_path(spark, "checkpoint")
    wh = Warehouse.scratch(spark, "q")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/part={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        table = quote_upsert_stream(wh, stream, checkpoint)
    got = {(r["symbol"], r["date"]): r for r in wh.read(table).collect()}
    assert set(got) == {("AAAAA", d1), ("BBBBB", d2)}
    assert got[("AAAAA", d1)]["open"] == 2.0 and got[("AAAAA", d1)]["volume"] == 200
    assert got[("BBBBB", d2)]["close"] != got[("BBBBB", d2)]["close"]


def test_feed_stream_keeps_last_put_in_feed_order_not_arrival(spark):
    from lakeshore.streaming.jobs import feed_ingest_stream

    # Made-up review rows for the test.
    schema = ("id string, name string, categories string, review_date string, "
              "review_title string, review_text string")
    batches = [
        [("P1", "Lamp", "Home", "2021-05-01", "great", "bright lamp"),
         ("P2", None, None, None, None, None)],
        [("P1", "Lamp", "Home", "2020-01-01", "old", "older review"),
         ("P2", "Desk", "Office", "2019-01-01", "ok", "fine desk")],
    ]
    landing, checkpoint = scratch_path(spark, "landing-r"), scratch_path(spark, "checkpoint")
    wh = Warehouse.scratch(spark, "f")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/part={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        table = feed_ingest_stream(wh, stream, checkpoint)
    got = {r["doc_id"]: (r["title"], r["text"]) for r in wh.read(table).collect()}
    assert got == {"P1": ("Lamp", "great bright lamp Home"), "P2": ("Desk", "ok fine desk Office")}
