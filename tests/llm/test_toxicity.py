import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import toxicity


def test_held_out_labels(spark, data_dir):
    """A model fitted on even ids grades documents with odd ids; some labelled toxic hold no telling word."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    toxicity.ship_package(spark)
    model = toxicity.fit(docs.repartition(8), labels.where("doc_id % 2 = 0"))
    odd = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").repartition(8)
    found = np.array(odd.select("toxic", toxicity.severity(F.col("text"), model)).collect())
    toxic, hit = found[:, 0] == 1, found[:, 1] >= toxicity.TOXIC_SEVERITY
    assert hit[toxic].mean() > 0.88
    assert hit[~toxic].mean() < 0.01
    assert (np.diff(model.thresholds) >= 0).all()


def test_more_telling_features_grade_higher():
    rows = [np.arange(n % 4) for n in range(400)]
    weights, thresholds = toxicity.fit_thresholds(rows, np.array([n % 4 for n in range(400)]), 3)
    model = toxicity.SeverityModel(dict(zip("abc", weights, strict=True)), thresholds)
    grades = [model.severity(t) for t in ("", "a", "a b", "a b c")]
    assert np.abs(np.array(grades) - np.arange(4)).max() < 0.3


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "x"), (3, "word " * 100_000), (3, "word"), (4, "\x00")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, spark.createDataFrame([(1, None), (2, 1), (3, 0), (None, 1)], "doc_id long, toxic int"))
    assert all(r[0] < 0.01 for r in docs.select(toxicity.severity(F.col("text"), model)).collect())
    assert toxicity.fit(docs.limit(0), docs.select("doc_id", "toxic").limit(0)).weights == {}
