import datetime as dt

from lakeshore.sources import stage
from lakeshore.sources.stage import lenient_trip_records, rejected_trip_records

IDENTITY = ("stage/f.csv", 100, dt.datetime(2024, 1, 1))


def _lines(spark, lines):
    rows = [(*IDENTITY, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, file_size long, modified_at timestamp_ntz, "
                                       "line_no long, line string")


FULL = ('60,2024-03-01 08:15:22,2024-03-01T08:16:22.123,1,"Dock 1, ""N""",40.7,-74.0,2,'
        'Ave \\, St,40.8,-74.1,7,  member ,Subscriber,1980,1\r')


def test_lenient_parse_full_record(spark):
    row = lenient_trip_records(_lines(spark, [FULL])).first()
    assert row["trip_duration"] == 60
    assert row["start_time"] == dt.datetime(2024, 3, 1, 8, 15, 22)
    assert row["stop_time"] == dt.datetime(2024, 3, 1, 8, 16, 22, 123000)
    assert row["start_station_name"] == 'Dock 1, "N"'
    assert row["end_station_name"] == "Ave , St"
    assert row["membership"] == "  member "
    assert row["gender"] == 1


def test_lenient_parse_short_long_empty_and_bad(spark):
    lines = ["61,03/01/2024 08:15", FULL.rstrip("\r") + ",extra,fields", '62,"",,', "n/a,2024-03-01 08:15:22",
             "63,2024-13-01 08:15:22"]
    parsed = {r["line_no"]: r for r in lenient_trip_records(_lines(spark, lines)).collect()}
    assert parsed[1]["start_time"] == dt.datetime(2024, 3, 1, 8, 15) and parsed[1]["stop_time"] is None
    assert parsed[2]["gender"] == 1
    assert parsed[3]["trip_duration"] == 62 and parsed[3]["start_time"] is None
    assert 4 not in parsed and 5 not in parsed
    strict = {r["line_no"]: r["reason"] for r in rejected_trip_records(_lines(spark, lines), strict=True).collect()}
    assert strict == {1: "field_count", 2: "field_count", 3: "field_count", 4: "field_count", 5: "field_count"}
    lenient = {r["line_no"]: r["reason"] for r in rejected_trip_records(_lines(spark, lines), strict=False).collect()}
    assert lenient == {4: "conversion", 5: "conversion"}


def test_line_numbers_of_files_read_in_splits(spark, tmp_path):
    lines = {name: [f"{name},{'y' * (i % 7)}" if i % 5 else "" for i in range(n)] for name, n in (("a.csv", 400), ("b.csv", 3), ("c.csv", 90))}
    for name, content in lines.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" if name == "c.csv" else f"{line}\n" for line in content).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        read = stage.read_stage_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r["file_path"].rsplit("/", 1)[1], r["line_no"], r["line"].rstrip("\r")) for r in read.collect()}
    assert got == {(name, i, line) for name, content in lines.items() for i, line in enumerate(content, 1)}
