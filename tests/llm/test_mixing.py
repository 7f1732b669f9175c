import numpy as np
import pytest

from pyspark.sql import functions as F

from lakeshore.llm import mixing
from lakeshore.llm.common import count_words


def rows_of(spark, rows, **recipe):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, source string, text string, size int, pieces string")
    return docs, mixing.mix(docs, **recipe)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 10)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 16)
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 20)


def test_targets():
    sizes, weights = np.array([10, 100, 1_000, 0]), np.array([5.0, 2.0, 1.0, 5.0])
    got = mixing.fill_targets(sizes, weights, 1.5, 2)
    assert got.tolist() == [20, 200, 1_445, 0]
    assert mixing.fill_targets(np.array([100, 100]), np.array([1.0, 1.0]), 1.5, 2).tolist() == [150, 150]


def test_permutation_reaches_every_index_once():
    for n in (1, 2, 3, 17, 64, 1_000):
        out = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 5))
        assert sorted(out.tolist()) == list(range(n))
        assert n < 17 or out.tolist() != list(range(n))


def test_sources_meet_their_targets_and_no_text_is_used_thrice(spark, small_blocks):
    rng = np.random.default_rng(0)
    rows = [(i, ["a", "b", "ä", None, "hot", "hot", "hot"][i % 7], " ".join(["w"] * int(rng.integers(0, 60)))) for i in range(400)]
    _, mixed = rows_of(spark, rows)
    got = mixed.drop("mark").collect()
    assert sorted(r.doc_id for r in got) == list(range(400))
    source = {i: s for i, s, _ in rows}
    by_source = {}
    for r in got:
        assert r["size"] == len(next(t for i, _, t in rows if i == r.doc_id).split()) and r.taken <= 2 * r["size"]
        by_source.setdefault(source[r.doc_id], []).append(r)
    for held in by_source.values():
        assert sum(r["size"] for r in held) == held[0].source_size
        assert sum(r.taken for r in held) == int(held[0].target)
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in rows_of(spark, rows[::-1])[1].collect()}


def test_mixed_texts_hold_the_words_taken(spark, small_blocks):
    rows = [(i, "ab"[i % 2], f" doc{i}\n" + "  ".join(f"{i}w{j}" for j in range(i))) for i in range(60)] + [(1, "b", " doc1\n1w0")]
    docs, mixed = rows_of(spark, rows, share=1.3)
    texts = mixing.mixed_texts(docs, share=1.3).select("row.doc_id", "row.size", "text", count_words(F.col("text")).alias("n")).collect()
    taken = {}
    for r in texts:
        assert r["size"] == 7 and r.text in next(t for i, _, t in rows if i == r.doc_id)
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.n
    want = {}
    for r in mixed.collect():
        want[r.doc_id] = want.get(r.doc_id, 0) + r.taken
    assert taken == {d: n for d, n in want.items() if n}


def test_odd_rows(spark):
    _, mixed = rows_of(spark, [(None, None, None), (None, None, ""), (1, "", " "), (2, "a", "x " * 100_000), (2, "a", "x " * 100_000), (3, "b", "one")])
    taken = sorted(((r.doc_id, r["size"], r.taken) for r in mixed.collect()), key=str)
    assert [t[:2] for t in taken] == [(1, 0), (2, 100_000), (2, 100_000), (3, 1), (None, 0), (None, 0)]
    assert taken[1][2] + taken[2][2] == 299_999 and taken[3][2] == 2
    assert rows_of(spark, [(1, "a", None)])[1].first().taken == 0
    assert rows_of(spark, [])[1].count() == 0
