"""Exact search for the vectors with the highest inner products, without random access.

Each component is a list of all vectors sorted by that component.  A query reads first the lists that
can contribute most, each from its high end where the query's component is positive and from its low
end where it is negative.  What has been read is added to the vectors' partial scores.  The rest of a
score is at most the product of the lengths of what is left of both vectors, which gives every vector a
lower and an upper bound.

The first lists can't rule out many vectors, so they are read whole, for many queries at once.  A later
one is left as soon as no vector further down can still be among the query's best.  Reading ends when
few vectors can be; their final scores are then computed in full.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Vectors and queries that one task compares, and queries whose scores it holds at a time.
VECTOR_BLOCK, QUERY_BLOCK, AT_ONCE = 8_192, 2_048, 256

#: Share of the lists that is read whole, and parts in which a later list is read.
WHOLE, PARTS = 3 / 4, 2

#: Stop once no more than so many times k vectors can qualify.
FEW = 8


class Found(NamedTuple):
    """Positions of a query's best vectors, best first, and the share of all lists read for them."""

    best: np.ndarray
    read: float


class SortedLists:
    """Vectors of integers (rows), and for each component the list of their values in order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.values = vectors, vectors.astype(float)
        self.places = np.ascontiguousarray(np.argsort(vectors, axis=0).T)
        self.squares = np.square(self.values)

    def best(self, queries: np.ndarray, allowed: np.ndarray, k: int, tie: np.ndarray) -> list[Found]:
        """Each query's k best vectors among those ``allowed`` for it; ``tie`` orders vectors of one score, smaller first."""
        weights = queries.astype(float)
        order = np.argsort(-np.abs(weights) * np.abs(self.values).max(axis=0), axis=1)
        whole = int(WHOLE * order.shape[1])
        begun = np.zeros(weights.shape)
        np.put_along_axis(begun, order[:, :whole], 1.0, axis=1)
        scores, left = (weights * begun) @ self.values.T, self.squares.sum(axis=1) - begun @ self.squares.T
        return [self._read_on(query, lists, whole, *state, k, tie) for query, lists, *state in zip(queries, order, allowed, scores, left, strict=True)]

    def _read_on(self, query: np.ndarray, lists: np.ndarray, done: int, able: np.ndarray, score: np.ndarray, left: np.ndarray, k: int, tie: np.ndarray) -> Found:
        """The result of one query whose first ``done`` lists are in ``score`` and no longer in ``left``."""
        able = able.copy()
        while True:
            open_to = np.flatnonzero(able)
            rest = _rest(query[lists[done:]], left[open_to])
            if len(open_to) > k:
                least = np.partition(score[open_to] - rest, -k)[-k]
                able[open_to] = score[open_to] + rest >= least
            if done == len(lists) or np.count_nonzero(able) <= FEW * k:
                break
            component, done = lists[done], done + 1
            weight = float(query[component])
            places = self.places[component][:: -1 if weight > 0 else 1]
            places = places[able[places]]
            for part in np.array_split(places, PARTS):
                values = self.values[part, component]
                score[part] += weight * values
                left[part] -= np.square(values)
                places = places[len(part):]
                if len(places) and np.all(score[places] + weight * values[-1] + _rest(query[lists[done:]], left[places]) < least):
                    able[places] = False
                    break
        found = np.flatnonzero(able)
        order = np.lexsort((tie[found], -(self.vectors[found] @ query)))
        return Found(found[order[:k]], done / len(lists))


def _rest(unread: np.ndarray, left: np.ndarray) -> np.ndarray:
    """What a query's unread components can add to scores at most, given the squared lengths left; one more makes up for rounding."""
    return np.sqrt(np.square(unread.astype(float)).sum() * left) * (1 + 1e-12) + 1


def _block(column: str, count: int, size: int) -> tuple[Column, int]:
    blocks = -(-count // size) or 1
    return F.pmod(F.xxhash64(F.col(column)), F.lit(blocks)).cast("int"), blocks


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best other vectors of every query, by inner product and then by smaller id.

    ``vectors`` has ``vec_id`` (long) and ``v`` (array of longs without nulls); ``is_query`` chooses
    the queries among them.  Scores and their partial sums must stay below 2**53.  Vectors meet those
    of their own length only, and never one with their own id.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; a query with fewer than k others gets all of them.  Repeated rows of
    one id count once, with the vector that is smallest in component order.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "v").where("vec_id IS NOT NULL")
    count, query_count = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    (own, blocks), (query, query_blocks) = _block("vec_id", count, VECTOR_BLOCK), _block("vec_id", query_count, QUERY_BLOCK)
    data = vectors.select("vec_id", "v", F.size("v").alias("size"), own.alias("block"), _each(query_blocks).alias("queries"))
    asked = vectors.where(is_query).select("vec_id", "v", F.size("v").alias("size"), _each(blocks).alias("block"), query.alias("queries"))
    key = ["size", "block", "queries"]

    def best(queries: pa.Table, others: pa.Table) -> pa.Table:
        (ids, all_vectors), (asking, all_queries) = _matrix(others), _matrix(queries)
        rows: list[tuple[int, int, int]] = []
        lists = SortedLists(all_vectors)
        for start in range(0, len(asking) if len(ids) else 0, AT_ONCE):
            part = slice(start, start + AT_ONCE)
            found = lists.best(all_queries[part], asking[part, None] != ids, k, ids)
            for query_id, query, (at, _) in zip(asking[part], all_queries[part], found, strict=True):
                rows += zip([query_id] * len(at), ids[at], all_vectors[at] @ query, strict=True)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 3)], ["query_id", "vec_id", "score"])

    found = asked.groupBy(key).cogroup(data.groupBy(key)).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, each once, and their vectors as rows."""
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty((0, 1), np.int64)
    ids, vectors = table["vec_id"].to_numpy(), table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    once, first = np.unique(ids[order], return_index=True)
    return once, vectors[order[first]]


def embedding_search_job(spark: SparkSession, base: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others.

    Components count in steps of 1/256, rounded down.  Embeddings that are null or hold null or
    non-finite components take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = read_table(spark, base, "embeddings").where(finite).select("vec_id", steps.alias("v"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
