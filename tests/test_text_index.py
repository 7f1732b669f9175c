import os

import pytest

from lakeshore.operators.search import keyword_search, postings
from lakeshore.operators.text_index import TextIndex
from lakeshore.plans import search
from lakeshore.tables import Warehouse
from oracle import diff, duckdb_over, rows_of_duckdb, rows_of_spark

DOC = "doc_id string, title string, text string, put_date string"


def puts(spark, *rows):
    return spark.createDataFrame(rows, DOC)


def held(index):
    return {(r.doc_id, r.field, r.term, r.tf) for r in index.postings().collect()}


def test_later_puts_replace_documents(spark):
    index = TextIndex(Warehouse.scratch(spark, "index"))
    assert index.documents().count() == 0 and index.search(spark.createDataFrame([(1, "lamp")], "query_id long, query_text string")).count() == 0
    assert index.add(puts(spark, ("a", "Lamp", "red lamp", "2020"), ("a", "Lamp", "old lamp", "2019"), ("b", None, "", None)), "1")
    assert held(index) == {("a", "title", "lamp", 1), ("a", "text", "red", 1), ("a", "text", "lamp", 1)}
    for new in (True, False):  # the second run of a batch changes nothing
        assert index.add(puts(spark, ("a", "Lamp", "blue", "2021"), ("c", "Desk", "oak oak", "2021")), "2") is new
        assert held(index) == {("a", "title", "lamp", 1), ("a", "text", "blue", 1), ("c", "title", "desk", 1), ("c", "text", "oak", 2)}
    assert index.add(puts(spark, ("a", "Lamp", "late news of an older date", "2020-06")), "3")
    assert "late" not in {t for _, _, t, _ in held(index)} and index.documents().count() == 3


def test_a_batch_that_stops_changes_nothing(spark, monkeypatch):
    index = TextIndex(Warehouse.scratch(spark, "index"))
    index.add(puts(spark, ("a", "Lamp", "red", "2020")), "1")
    before = held(index)
    with monkeypatch.context() as stopped:
        stopped.setattr(index, "_list", lambda batches: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            index.add(puts(spark, ("a", "Lamp", "blue", "2021")), "2")
        assert held(index) == before
        with pytest.raises(ZeroDivisionError):
            index.merge_segments()
        assert held(index) == before
    index.add(puts(spark, ("a", "Lamp", "blue", "2021")), "2")
    assert ("a", "text", "blue", 1) in held(index) and len(held(index)) == 2


def test_a_search_skips_blocks_that_cannot_reach_its_best_hits(spark, monkeypatch):
    index, read = TextIndex(Warehouse.scratch(spark, "index")), []
    rows = [(f"d{i:03}", None, "lamp " * (1 + i % 2) + "word " * (i * 2), "2020") for i in range(200)]
    index.add(puts(spark, *rows[:150]), "1")
    index.add(puts(spark, *rows[150:], ("d003", None, "word", "2021"), ("d190", None, "lamp", "2021")), "2")
    queries = spark.createDataFrame([(1, "lamp"), (2, "lamp word"), (3, "absent"), (4, "")], "query_id long, query_text string")
    plain = index.block_postings
    monkeypatch.setattr(index, "block_postings", lambda *args: (read.append(plain(*args)), read[-1])[1])
    want = keyword_search(index.documents(), queries)
    assert {tuple(r)[:3] for r in index.search(queries).collect()} == {tuple(r)[:3] for r in want.collect()}
    common = sum(part.where("query_id = 1").count() for part in read)
    assert 5 <= common < 60


def test_index_equals_a_rebuild_and_search_agrees(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    index = TextIndex(Warehouse.scratch(spark, "index"))
    search.index_review_years(index, spark.read.parquet(f"{base}/reviews.parquet"))
    docs = search.corpus(spark, base)
    want = {tuple(r) for r in postings(docs).select("doc_id", "field", "term", "tf").collect()}
    queries = search.queries(spark, base)
    best = {tuple(r)[:3] for r in keyword_search(docs, queries).collect()}
    for merged in (False, True):
        if merged:
            index.merge_segments()
        assert held(index) == want
        assert {tuple(r)[:3] for r in index.search(queries).collect()} == best
    few = index.postings(spark.createDataFrame([("lamp",)], "term string"))
    assert "EqualTo(term,lamp)" in few._jdf.queryExecution().toString() or "In(term" in few._jdf.queryExecution().toString()


def test_search_matches_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = rows_of_spark(search.review_index_search_job(spark, base))
    assert diff(rows, rows_of_duckdb(duckdb_over(base), search.bm25_sql(require_all=False))) is None


def test_yearly_batches_match_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = rows_of_spark(search.review_index_update_job(spark, base))
    assert diff(rows, rows_of_duckdb(duckdb_over(base), search.REVIEW_INDEX_UPDATE_SQL)) is None
