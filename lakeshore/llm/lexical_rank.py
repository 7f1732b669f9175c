"""Rank documents for many queries at once by multiplying matrices.

The words of a tile of queries form a compact vocabulary of some thousand words.  A tile of documents
becomes a matrix that holds the impact of each of these words on each document, and one
multiplication with the queries' word weights scores every document for every query.  All numbers
are integers: as long as every partial sum stays below 2**53, float64 arithmetic is exact, whatever
order the multiplication adds in.  Tiles of words are made small enough for that.

Every task keeps the best documents of each query with exact ties in order, so only a few rows per
query and task meet in the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Documents and queries in a tile.
DOCUMENT_TILE, QUERY_TILE = 512, 64

#: Characters of queries that one pass over the documents answers; more queries take more passes.
PASS_CHARS = 8_000_000

#: No impact is larger, and sums up to this are exact.
MAX_IMPACT, EXACT = 10**6, 2**53

_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _OTHER, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_OTHER))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_TABLE).split()


class _Places(dict):
    def __missing__(self, term: bytes) -> int:
        return len(self)


def _term_counts(texts: list[bytes | None], places: _Places) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The length of each text, and (text, term, occurrences) for the terms that ``places`` knows."""
    found = [np.fromiter(map(places.__getitem__, terms(text)), np.int64) for text in texts]
    lengths = np.array([len(x) for x in found], np.int64)
    width = len(places) + 1
    keys, times = np.unique(np.concatenate([np.empty(0, np.int64), *(x + i * width for i, x in enumerate(found))]), return_counts=True)
    known = keys % width < width - 1
    return lengths, keys[known] // width, keys[known] % width, times[known]


def corpus_statistics(docs: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each word of ``vocabulary``."""
    places = docs.sparkSession.sparkContext.broadcast(_Places(zip(vocabulary, range(len(vocabulary)), strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places.value) + 2, np.int64)
        for batch in batches:
            lengths, _, term, _ = _term_counts(batch["text"].cast(pa.binary()).to_pylist(), places.value)
            total[:-2] += np.bincount(term, minlength=len(places.value))
            total[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

    out = np.zeros(len(vocabulary) + 2, np.int64)
    for at, n in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return int(out[-2]), int(out[-1]), out[:-2]


def term_weight(documents: int, held: int) -> int:
    """floor(1000 * ln((2 * documents + 2) / (2 * held + 1)))"""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What so many occurrences in a document of some length count, in millionths: the more the longer, with a limit."""
    shorter = 10 + 90 * lengths * documents // all_terms
    return 10**9 * times // (1000 * times + 8 * shorter)


def exact_product(weights: np.ndarray, impact: np.ndarray) -> np.ndarray:
    """``weights`` @ ``impact`` for non-negative integers, in float64 over so few columns at a time that no sum reaches 2**53.

    A single weight must stay below 2**32.
    """
    most = weights.max(axis=0, initial=0).astype(float).cumsum() * MAX_IMPACT
    part = (most // (EXACT // 2)).astype(int)
    total = np.zeros((len(weights), impact.shape[1]), np.int64)
    for start, end in zip(starts := np.flatnonzero(np.diff(part, prepend=-1)), [*starts[1:], len(part)], strict=True):
        total += (weights[:, start:end].astype(float) @ impact[start:end]).astype(np.int64)
    return total


class QueryTile:
    """Some queries with their compact vocabulary: its places in the whole vocabulary, and a weight per query and term."""

    def __init__(self, queries: list[tuple[int, np.ndarray]], weights: np.ndarray):
        self.first = queries[0][0]
        self.terms = np.unique(np.concatenate([held for _, held in queries]))
        self.weights = np.zeros((len(queries), len(self.terms)), np.int64)
        for row, (_, held) in enumerate(queries):
            at = np.searchsorted(self.terms, held)
            self.weights[row, at] = weights[held]


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0, equal ones by smaller id: (scores, ids)."""
    if len(scores) > k:
        able = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[able], ids[able]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _one_pass(docs: DataFrame, queries: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents for the queries, which are named by their place in the list."""
    sc = docs.sparkSession.sparkContext
    vocabulary = sorted(set().union(*(held for _, held in queries)))
    documents, all_terms, held_by = corpus_statistics(docs, vocabulary)
    weights = np.array([term_weight(documents, int(n)) if n else 0 for n in held_by], np.int64)
    place = _Places(zip(vocabulary, range(len(vocabulary)), strict=True))
    numbered = [(i, np.array([place[t] for t in sorted(held)], np.int64)) for i, (_, held) in enumerate(queries)]
    tiles = [QueryTile(numbered[i:i + QUERY_TILE], weights) for i in range(0, len(numbered), QUERY_TILE)]
    shared = sc.broadcast((place, tiles))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, tiles = shared.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (batch.slice(i, DOCUMENT_TILE) for batch in batches for i in range(0, batch.num_rows, DOCUMENT_TILE)):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            lengths, text, term, times = _term_counts(batch["text"].cast(pa.binary()).to_pylist(), places)
            impact = np.zeros((len(places), len(ids)))
            impact[term, text] = impacts(times, lengths[text], documents, all_terms)
            for tile in tiles:
                scores = exact_product(tile.weights, impact[tile.terms])
                for query, row in enumerate(scores, tile.first):
                    old = best.get(query, (np.empty(0, np.int64), np.empty(0, np.int64)))
                    able = row > (old[0][-1] - 1 if len(old[0]) == k else 0)
                    if able.any():
                        best[query] = best_of(np.concatenate([old[0], row[able]]), np.concatenate([old[1], ids[able]]), k)
        for query, (score, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids, pa.int64()), pa.array(score)], ["query", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(rank, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents (``doc_id`` long, ``text``) for each of ``items`` (``item_id`` long, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Only documents with a score above
    0 are ranked, equal ones by ascending ``doc_id``.  Each term of an item counts once.  Null and
    empty texts have no terms.  Rows with one ``item_id`` are one item with the terms of all of them;
    each row of ``docs`` is a document, and those without ``doc_id`` count in the statistics only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = 1 + (items.agg(F.sum(F.length("text") + 8)).first()[0] or 0) // PASS_CHARS
    found = []
    for number in range(passes):
        queries: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            queries.setdefault(item, set()).update(terms(text.encode()))
        asked = sorted(queries.items())
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], "query long, item_id long")
        found.append(_one_pass(docs, asked, k).join(names, "query").drop("query") if asked else names.selectExpr("item_id", "query AS doc_id", "query AS score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that share most with each benchmark item; see :func:`rank_documents`."""
    return rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
