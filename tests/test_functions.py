import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.geo import haversine_km
from lakeshore.functions.nps import rounded_percent
from lakeshore.functions.text import combine_text, terms
from lakeshore.functions.time import hour_label, month_label, week_start
from lakeshore.functions.vectors import angular_closeness, to_bfloat16
from lakeshore.operators.reports import monthly_nps


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (40.7, -74.0, 40.7, -74.0),
                                (None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] == 0
    assert got[3] is None


def test_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 7, 7, 5),), (None,)], "ts timestamp_ntz")
    rows = df.select(hour_label(F.col("ts")), month_label(F.col("ts")), week_start(F.col("ts"))).collect()
    assert tuple(rows[0]) == ("07", "2024-03", dt.date(2024, 3, 4))
    assert tuple(rows[1]) == (None, None, None)


@pytest.mark.parametrize("scores,expected", [
    ([10, 9, 8, 7, 6, 0], 0.0),
    ([10, None], 50.0),
    ([11, -1, -1], -33.3),
    ([10] * 23 + [8] * 57, 28.8),
    ([0] + [8] * 15, -6.3),
])
def test_monthly_nps_rounding(spark, scores, expected):
    rows = [(i, dt.datetime(2024, 1, 1), s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id long, created timestamp_ntz, score long")
    assert monthly_nps(df).collect()[0]["average_nps"] == expected


def test_rounded_percent_small_negative_is_zero(spark):
    df = spark.createDataFrame([(-1, 10000)], "n long, d long")
    assert df.select(rounded_percent(F.col("n"), F.col("d"))).first()[0] == 0.0


def test_bfloat16(spark):
    df = spark.createDataFrame([([0.1, -0.3, 1.00390625, 1.01171875, 0.0],)], "v array<float>")
    got = df.select(to_bfloat16(F.col("v"))).first()[0]
    assert got == [0.10009765625, -0.30078125, 1.0, 1.015625, 0.0]
    twice = df.select(to_bfloat16(to_bfloat16(F.col("v")))).first()[0]
    assert twice == got


def test_closeness(spark):
    df = spark.createDataFrame([([1.0, 0.0], [2.0, 0.0]), ([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [-1.0, 0.0]),
                                ([1.0, 0.0], [0.0, 0.0]), ([1.0, 0.0], None)], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(angular_closeness(F.col("a"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(1.0)
    assert got[1] == pytest.approx(0.388985, abs=1e-6)
    assert got[2] == pytest.approx(0.241453, abs=1e-6)
    assert got[3] is None and got[4] is None


def test_terms_and_combine(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("Héllo, WORLD 42 🙂 héllo", "a", None, "c")], "t string, x string, y string, z string")
    row = df.select(terms(F.col("t")), combine_text(F.col("x"), F.col("y"), F.col("z"))).first()
    assert row[0] == ["héllo", "world", "42", "héllo"]
    assert row[1] == "a  c"
