import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import top_inner


def by_hand(vectors, k, every):
    """(query, rank, vector, score) from all scores."""
    out = set()
    for q in (i for i in vectors if i % every == 0):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [3, 200])
def test_matches_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(top_inner, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(top_inner, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(spread)
    vectors = {i: (rng.normal(size=8) * spread).astype(int).tolist() for i in range(1_000)} | {2_000: [1, 2], 2_001: [3, -4], 2_010: [5]}
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + [(7, vectors[7], 1)], "vec_id long, v array<long>, rank int")
    got = top_inner.top_inner_products(frame, F.col("vec_id") % 10 == 0, 5)
    assert {tuple(r) for r in got.collect()} == by_hand(vectors, 5, 10)
    assert got.count() == len(by_hand(vectors, 5, 10))


def test_reading_stops_early_on_stored_embeddings(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where("forall(embedding, x -> x is not null and not isnan(x))")
    vectors = np.floor(np.array([v for v, in stored.orderBy("vec_id").select("embedding").collect()], float) * 256).astype(int)
    lists, every = top_inner.SortedLists(vectors), np.arange(len(vectors))
    shares, asked = [], every[::20]
    for query, found in zip(asked, lists.best(vectors[asked], asked[:, None] != every, 5, every), strict=True):
        scores = vectors @ vectors[query]
        assert found.best.tolist() == [i for i in np.lexsort((every, -scores)) if i != query][:5]
        shares.append(found.read)
    assert np.quantile(shares, 0.9) < 0.9


def test_ties_and_few_vectors():
    vectors = np.zeros((1_000, 2), int)
    vectors[:3] = [[900, 0], [800, 0], [900, 0]]
    every = np.arange(1_000)
    lists = top_inner.SortedLists(vectors)
    assert lists.best(np.array([[1, 0]]), every[None] >= 0, 5, every)[0].best.tolist() == [0, 2, 1, 3, 4]
    assert lists.best(np.array([[0, 0]]), every[None] > 900, 200, -every)[0].best.tolist() == list(range(999, 900, -1))


def test_repeated_ids_count_once_whatever_their_order(spark):
    rows = [(0, [1, 1]), (1, [5, 5]), (1, [2, 9]), (2, [3, 3])]
    for given in (rows, rows[::-1]):
        frame = spark.createDataFrame(given, "vec_id long, v array<long>")
        assert [tuple(r) for r in top_inner.top_inner_products(frame, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == [(0, 1, 1, 11), (0, 2, 2, 6)]


def test_job_skips_unusable_embeddings(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (1, [0.999, -0.001]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]), (50, [-1.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {tuple(r) for r in top_inner.embedding_search_job(spark, str(tmp_path)).collect()}
    assert got == by_hand({0: [256, 128], 1: [255, -1], 50: [-256, 0]}, 5, 50)


def test_empty_table(spark):
    assert top_inner.top_inner_products(spark.createDataFrame([], "vec_id long, v array<long>"), F.lit(True), 5).count() == 0
