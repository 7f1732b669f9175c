import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshore.operators import vectors
from lakeshore.operators.search import keyword_search
from lakeshore.operators.vectors import approximate_nearest_neighbors, nearest_neighbors, usable_vectors
from lakeshore.plans import search as search_jobs


def test_bm25_case(spark):
    docs = spark.createDataFrame([("a", "red lamp", "red red desk lamp"), ("b", "blue lamp", "blue lamp"),
                                  ("c", "desk", "oak desk")], "doc_id string, title string, text string")
    queries = spark.createDataFrame([(1, "Red LAMP!"), (2, "???"), (3, "red lamp zzz")], "query_id long, query_text string")
    got = {(r["query_id"], r["doc_id"]): r["score"] for r in keyword_search(docs, queries, 5).collect()}
    assert got[(1, "a")] == pytest.approx(2.913667, abs=1e-6)
    assert got[(1, "b")] == pytest.approx(0.958005, abs=1e-6)
    assert (1, "c") not in got and not any(q == 2 for q, _ in got)
    strict = keyword_search(docs, queries, 5, require_all=True).collect()
    assert {(r["query_id"], r["doc_id"]) for r in strict} == {(1, "a")}


def _brute(docs, queries, k):
    out = {}
    for qid, qv in queries:
        q = np.asarray(qv, dtype=np.float64)
        scored = []
        for did, dv in docs:
            d = np.asarray(dv, dtype=np.float64)
            c = float(np.clip(q @ d / (np.linalg.norm(q) * np.linalg.norm(d)), -1, 1))
            scored.append((round(1 / (1 + math.acos(c)), 6), did))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[qid] = [d for _, d in scored[:k]]
    return out


@pytest.mark.parametrize("query_block", [None, 10])
def test_nearest_neighbors_equal_brute_force(spark, monkeypatch, query_block):
    if query_block:  # too small for the batch, so queries and documents meet in blocks
        monkeypatch.setattr(vectors, "QUERY_BLOCK", query_block)
    rng = np.random.default_rng(7)
    docs = [(f"d{i:03d}", rng.normal(size=8).astype(np.float32).tolist()) for i in range(120)]
    docs.append(("dup", docs[0][1]))  # an exact tie with d000
    docs.append(("zero", [0.0] * 8))
    queries = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(25)]
    ddf = usable_vectors(spark.createDataFrame(docs, "doc_id string, embedding array<float>").repartition(4))
    qdf = spark.createDataFrame(queries + [(99, None)], "query_id long, query_vector array<float>")
    found = nearest_neighbors(spark, ddf, qdf, 10)
    assert ("FlatMapCoGroups" in found._jdf.queryExecution().toString()) == bool(query_block)
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"]))
    expected = _brute([d for d in docs if d[0] != "zero"], queries, 10)
    assert {q: [d for _, d in sorted(v)] for q, v in got.items()} == expected


@pytest.mark.parametrize("block", [200, 16, 1])
def test_documents_find_each_other_and_meet_once(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vectors, "PEER_BLOCK", block)
    rng = np.random.default_rng(3)
    docs = [(f"d{i:02d}", rng.normal(size=8).astype(np.float32).tolist()) for i in range(40)]
    docs += [("same", docs[0][1]), docs[1], docs[1]]  # a tie, and an id that comes three times
    ddf = spark.createDataFrame(docs, "doc_id string, embedding array<float>").repartition(4)

    found = nearest_neighbors(spark, ddf, None, 5, key_col="seed", exclude_self=True)
    asked = ddf.select(F.col("doc_id").alias("seed"), "embedding")
    apart = nearest_neighbors(spark, ddf, asked, 5, key_col="seed", vec_col="embedding", exclude_self=True)
    rows, expected = ([(r.seed, r.rank, r.doc_id, round(r.closeness, 6)) for r in df.orderBy("seed", "rank").collect()] for df in (found, apart))
    assert rows == expected and len(rows) == 41 * 5

    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "CoGroup" not in plan  # one shuffle of vectors, not one for each side


def test_approximate_recall_on_clustered_vectors(spark):
    # Made-up vectors: 12 groups around random centres, like products of one category.
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 16))
    docs = [(f"d{i:04d}", (centres[i % 12] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist())
            for i in range(600)]
    queries = [(i, (centres[i % 12] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(40)]
    ddf = spark.createDataFrame(docs, "doc_id string, embedding array<float>").repartition(4)
    qdf = spark.createDataFrame(queries, "query_id long, query_vector array<float>")
    expected = _brute(docs, queries, 5)
    approx = approximate_nearest_neighbors(spark, ddf, qdf, 5).collect()
    hits = sum(1 for r in approx if r["doc_id"] in expected[r["query_id"]])
    assert len(approx) == 40 * 5 and len({(r["query_id"], r["doc_id"]) for r in approx}) == 200
    assert hits / len(approx) >= 0.9


def test_approximate_recall_on_many_vectors_in_dense_categories(spark, tmp_path):
    # Made-up vectors: 12 groups of over 4,000 products each, spread over many clusters.
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 64))
    docs, queries = ((centres[np.arange(n) % 12] + 0.3 * rng.normal(size=(n, 64))).astype(np.float32) for n in (50_000, 300))
    column = pa.ListArray.from_arrays(pa.array(np.arange(0, docs.size + 1, 64), pa.int32()), pa.array(docs.ravel()))
    pq.write_table(pa.table({"doc_id": [str(i) for i in range(len(docs))], "embedding": column}), tmp_path / "docs.parquet")
    ddf = spark.read.parquet(str(tmp_path / "docs.parquet")).repartition(8)
    qdf = spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(queries)], "query_id long, query_vector array<float>")
    cosines = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ (docs / np.linalg.norm(docs, axis=1, keepdims=True)).T
    expected = np.argsort(-cosines, axis=1)[:, :5]
    approx = approximate_nearest_neighbors(spark, ddf, qdf, 5).collect()
    assert len(approx) == 300 * 5
    assert sum(int(r["doc_id"]) in expected[r["query_id"]] for r in approx) / len(approx) >= 0.9


def test_unequal_lengths_fail(spark):
    ddf = spark.createDataFrame([("a", [1.0, 0.0, 0.0])], "doc_id string, embedding array<float>")
    qdf = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, query_vector array<float>")
    with pytest.raises(Exception):
        nearest_neighbors(spark, ddf, qdf, 3).collect()


def test_approximate_recall_on_tables(spark, sf001):
    exact = search_jobs.semantic_search_job(spark, sf001).select("query_id", "doc_id")
    approx = search_jobs.semantic_search_approximate_job(spark, sf001)
    n = approx.count()
    hits = approx.join(exact, ["query_id", "doc_id"], "left_semi").count()
    assert n == exact.count() and hits / n >= 0.9


def test_picked_rows_are_sorted_without_their_vectors(spark):
    from lakeshore.operators.vectors import _picked

    docs = spark.createDataFrame([(f"d{i % 40}" if i else None, [float(i), 1.0]) for i in range(50)], "doc_id string, embedding array<double>")
    picked = _picked(docs, "doc_id", 7)
    sorts = [line for line in picked._jdf.queryExecution().executedPlan().toString().split("\n") if "TakeOrdered" in line]
    assert sorts and not any("embedding" in line for line in sorts)
    assert picked.count() == 7 and _picked(docs, "doc_id", 99).count() == 50
