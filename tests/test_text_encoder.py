import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.operators.text_encoder import DIMENSIONS, TextEncoder, train_text_encoder
from lakeshore.plans import search
from lakeshore.tables import Warehouse


def _cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_words_of_one_subject_come_close(spark):
    """Made-up texts of two subjects, each of which never holds two given words of its subject together."""
    sea, sky = ["boat", "harbour", "anchor", "tide", "sailor", "reef"], ["cloud", "wing", "pilot", "runway", "glider", "jet"]
    rng = np.random.default_rng(1)
    texts = [" ".join(w for w in rng.choice(words, 4, replace=False) if w != words[i % 2]) + " the"
             for i in range(300) for words in (sea, sky)]
    wh = Warehouse.scratch(spark, "encoder")
    rows = spark.createDataFrame([(t,) for t in texts + [None, "", "..."]], "text string").repartition(20)
    table = wh.table("search", "encoder")
    train_text_encoder(wh, rows).save(wh, table)
    asked = ["boat", "harbour", "cloud", "Boat!", "unseenword", "", None, "the boat " * 50_000]
    got = spark.createDataFrame(list(enumerate(asked)), "i int, t string") \
        .select("i", TextEncoder.load(wh, table).encode(F.col("t")).alias("v"))
    v = dict(map(tuple, got.collect()))
    assert _cosine(v[0], v[1]) > 0.25 > 0.1 > abs(_cosine(v[0], v[2]))
    assert v[3] == v[0] and len(v[0]) == DIMENSIONS
    assert v[4] == [0.0] * DIMENSIONS and v[5] is None and v[6] is None and np.isfinite(v[7]).all()


def test_empty_corpus_gives_zero_vectors(spark):
    encoder = train_text_encoder(Warehouse.scratch(spark, "encoder"), spark.createDataFrame([], "text string"))
    assert encoder.vectors.shape == (0, DIMENSIONS)
    assert spark.range(1).select(encoder.encode(F.lit("boat"))).first()[0] == [0.0] * DIMENSIONS


def test_held_out_titles_come_close_to_their_texts(spark, data_dir):
    rows = search.text_encoder_training_job(spark, os.path.join(data_dir, "sf0.1")).collect()
    rows = [r for r in rows if r["title_vector"] and r["text_vector"]]
    titles, texts = (np.array([r[c] for r in rows]) for c in ("title_vector", "text_vector"))
    closeness = 1 / (1 + np.arccos(np.clip(titles @ texts.T, -1, 1)))
    own = np.diag(closeness)
    others = (closeness.sum(axis=1) - own) / (len(rows) - 1)
    assert len(rows) >= 50 and np.mean((own > others) & titles.any(axis=1) & texts.any(axis=1)) >= 0.7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_with_trained_encoder(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    hits = search.semantic_search_with_encoder_job(spark, base).collect()
    assert hits and max(r["rank"] for r in hits) <= 5
