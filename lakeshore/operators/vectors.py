"""Vector search: exact and approximate nearest neighbours by angular closeness.

``closeness = 1 / (1 + acos(c))`` with ``c`` the cosine of the two vectors
clamped to [-1, 1].  NULL and all-zero vectors take no part.

A small batch of queries is sent to the documents where they are.  Otherwise
queries and documents are dealt into blocks of bounded size, and blocks meet on
executors: each task scores one block of documents against one of queries with
a matrix product and keeps its local top ``k`` per query.  A final group limit
picks the global top ``k``.  Exact search pairs every block of queries with
every block of documents; approximate search pairs queries with the blocks of
their closest clusters only.  Where documents look for each other, two blocks
meet once and each finds its neighbours in the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.vectors import is_usable_vector
from lakeshore.session import ship_package
from lakeshore.operators.topk import top_k_per_group

# Documents and queries in a block, on average.
DOC_BLOCK = 8_192
QUERY_BLOCK = 1_024
# Documents in a block where they look for each other.
PEER_BLOCK = 4_096
ROUND_PLACES = 6

# Approximate search probes so many clusters at least, and as many as it takes to find this share of the
# true neighbours of so many queries.
LEAST_PROBES = 8
SAMPLE_RECALL = 0.95
SAMPLE_QUERIES = 100


def usable_vectors(vectors: DataFrame, corpus: DataFrame | None = None,
                   id_col: str = "doc_id", vec_col: str = "embedding") -> DataFrame:
    """(doc_id, embedding) rows with a non-NULL, non-zero vector, restricted to the corpus."""
    rows = vectors.where(is_usable_vector(F.col(vec_col))).select(id_col, vec_col)
    if corpus is not None:
        rows = rows.join(corpus.select(id_col), id_col, "left_semi")
    return rows


def _closeness_matrix(q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Closeness of every (query, document) pair; rows of ``q`` and ``d`` are unit length."""
    cos = np.clip(q @ d.T, -1.0, 1.0)
    return 1.0 / (1.0 + np.arccos(cos))


def _unit_rows(m: np.ndarray) -> np.ndarray:
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _matrix(rows: pd.Series) -> np.ndarray:
    lengths = {len(v) for v in rows}
    if len(lengths) != 1:
        raise ValueError(f"vectors of unequal length: {sorted(lengths)}")
    return _unit_rows(np.stack(rows.tolist()).astype(np.float64))


def _local_top(keys: np.ndarray, queries: np.ndarray, d: pd.DataFrame, k: int, exclude_self: bool) -> pd.DataFrame:
    """(query_key, doc_id, closeness): of the documents in ``d`` the best ``k`` for each query, and their ties."""
    documents, ids = _matrix(d["embedding"]), d["doc_id"].to_numpy(dtype=object)
    if queries.shape[1] != documents.shape[1]:
        raise ValueError(f"vectors of unequal length: queries have {queries.shape[1]}, documents {documents.shape[1]}")
    return _best_of_matrix(keys, ids, _closeness_matrix(queries, documents), k, exclude_self)


def _best_of_matrix(keys: np.ndarray, ids: np.ndarray, closeness: np.ndarray, k: int, exclude_self: bool) -> pd.DataFrame:
    """The same from the closeness of each query (row) to each document (column)."""
    rounded = np.round(closeness, ROUND_PLACES)
    if exclude_self:
        rounded[keys[:, None] == ids[None, :]] = -np.inf
    kth = -np.partition(-rounded, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    qi, di = np.nonzero((rounded >= kth[:, None]) & np.isfinite(rounded))
    return pd.DataFrame({"query_key": keys[qi], "doc_id": ids[di], "closeness": closeness[qi, di]})


def _top_k_of_blocks(docs: DataFrame, queries: DataFrame, blocks: list[str], k: int, exclude_self: bool) -> DataFrame:
    """(query_key, doc_id, closeness): per pair of blocks the best ``k`` documents of each query, and their ties."""

    def score(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return _nothing_found()
        return _local_top(q["query_key"].to_numpy(dtype=object), _matrix(q["query_vector"]), d, k, exclude_self)

    return queries.groupBy(*blocks).cogroup(docs.groupBy(*blocks)).applyInPandas(score, _scored_schema(queries))


def _top_k_among_peers(docs: DataFrame, peer_blocks: int, k: int, exclude_self: bool, schema: T.StructType) -> DataFrame:
    """The same where the documents are the queries too; a pair's closeness is worked out once, for both."""

    def score(pair: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        ids, units = rows["doc_id"].to_numpy(dtype=object), _matrix(rows["embedding"])
        one, other = (np.flatnonzero(rows["block"] == block) for block in pair)
        found = [_nothing_found()]
        for start in range(0, len(one) if len(other) else 0, QUERY_BLOCK):  # keeps the matrix small
            some = one[start:start + QUERY_BLOCK]
            closeness = _closeness_matrix(units[some], units[other])
            found.append(_best_of_matrix(ids[some], ids[other], closeness, k, exclude_self))
            if pair[0] != pair[1]:
                found.append(_best_of_matrix(ids[other], ids[some], closeness.T, k, exclude_self))
        return pd.concat(found[1:] or found)

    block = F.pmod(F.xxhash64("doc_id"), F.lit(peer_blocks)).cast("int").alias("block")
    dealt = docs.select("doc_id", "embedding", block, _all(peer_blocks).alias("met")).select(
        "doc_id", "embedding", "block", F.least("block", "met").alias("i"), F.greatest("block", "met").alias("j"))
    return dealt.groupBy("i", "j").applyInPandas(score, schema)


def _nothing_found() -> pd.DataFrame:
    return pd.DataFrame({"query_key": [], "doc_id": [], "closeness": []}, dtype=object)


def _top_k_of_batches(docs: DataFrame, queries: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """The same for a small batch of queries: they go to the documents, which aren't shuffled."""
    rows = queries.collect()
    keys = np.array([r["query_key"] for r in rows], dtype=object)
    asked = _matrix(pd.Series([r["query_vector"] for r in rows])) if rows else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for d in batches:
            if asked is not None and not d.empty:
                yield _local_top(keys, asked, d, k, exclude_self)

    return docs.select("doc_id", "embedding").mapInPandas(score, _scored_schema(queries))


def _scored_schema(queries: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("query_key", queries.schema["query_key"].dataType),
                         T.StructField("doc_id", T.StringType()), T.StructField("closeness", T.DoubleType())])


def _ranked(candidates: DataFrame, key_col: str, k: int) -> DataFrame:
    top = top_k_per_group(candidates, ["query_key"],
                          [F.round(F.col("closeness"), ROUND_PLACES).desc(), F.col("doc_id").asc()], k)
    return top.select(F.col("query_key").alias(key_col), "rank", "doc_id", "closeness")


def _usable_queries(queries: DataFrame, key_col: str, vec_col: str) -> DataFrame:
    return queries.where(is_usable_vector(F.col(vec_col))).select(
        F.col(key_col).alias("query_key"), F.col(vec_col).alias("query_vector"))


def _all(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbors(spark: SparkSession, docs: DataFrame, queries: DataFrame | None, k: int,
                      key_col: str = "query_id", vec_col: str = "query_vector",
                      exclude_self: bool = False) -> DataFrame:
    """(key, rank, doc_id, closeness): the ``k`` closest usable documents per query.

    ``docs`` has ``doc_id, embedding`` (usable vectors only); ``queries`` has a
    key and a vector.  Queries with NULL or zero vectors are skipped.  Without
    ``queries`` every document is one, with its ``doc_id`` as the key.  Ties are
    broken by closeness rounded to 6 places, descending, then ``doc_id``.
    With ``exclude_self`` a document is never its own neighbour (the key is a
    ``doc_id``).
    """
    ship_package(spark)
    asked = _usable_queries(docs, "doc_id", "embedding") if queries is None else _usable_queries(queries, key_col, vec_col)
    if (n_queries := asked.count()) <= QUERY_BLOCK:
        return _ranked(_top_k_of_batches(docs, asked, k, exclude_self), key_col, k)
    if queries is None:
        return _ranked(_top_k_among_peers(docs, math.ceil(n_queries / PEER_BLOCK), k, exclude_self, _scored_schema(asked)), key_col, k)
    doc_blocks, query_blocks = (max(1, math.ceil(n / size)) for n, size in ((docs.count(), DOC_BLOCK), (n_queries, QUERY_BLOCK)))
    dealt_docs = docs.select("doc_id", "embedding", F.pmod(F.xxhash64("doc_id"), F.lit(doc_blocks)).cast("int").alias("d"),
                             _all(query_blocks).alias("q"))
    dealt_queries = asked.select("*", F.pmod(F.xxhash64("query_key"), F.lit(query_blocks)).cast("int").alias("q"), _all(doc_blocks).alias("d"))
    return _ranked(_top_k_of_blocks(dealt_docs, dealt_queries, ["d", "q"], k, exclude_self), key_col, k)


def _picked(rows: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows that come first by a hash of their key.

    Keys are sorted without their vectors, so that only the picked vectors leave their executors.
    """
    first = rows.select(F.col(key).alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(n)
    return rows.join(F.broadcast(first), F.col(key).eqNullSafe(F.col("_key")), "left_semi").limit(n)


def _probes_needed(docs: DataFrame, asked: DataFrame, k: int, centroids: np.ndarray) -> int:
    """How many of its closest clusters a query has to probe, measured by exact search for a sample of ``asked``."""
    rows = _picked(asked, "query_key", SAMPLE_QUERIES).collect()
    if not rows:
        return LEAST_PROBES
    sample = _matrix(pd.Series([r["query_vector"] for r in rows]))
    # Place of each cluster in each query's order of probing.
    places = np.argsort(np.argsort(-(sample @ centroids.T), axis=1), axis=1)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for d in batches:
            if d.empty:
                continue
            documents = _matrix(d["embedding"])
            closeness = _closeness_matrix(sample, documents)
            di = np.argsort(-closeness, axis=1)[:, :k].ravel()
            qi = np.repeat(np.arange(len(sample)), len(di) // len(sample))
            clusters = np.argmax(documents[di] @ centroids.T, axis=1)
            yield pd.DataFrame({"query": qi, "doc_id": d["doc_id"].to_numpy(dtype=object)[di],
                                "closeness": closeness[qi, di], "place": places[qi, clusters]})

    found = docs.select("doc_id", "embedding").mapInPandas(nearest, "query int, doc_id string, closeness double, place int")
    top = top_k_per_group(found, ["query"], [F.col("closeness").desc(), F.col("doc_id").asc()], k)
    needed = np.quantile([r["place"] for r in top.select("place").collect()], SAMPLE_RECALL, method="higher") + 1
    return max(LEAST_PROBES, int(needed))


def approximate_nearest_neighbors(spark: SparkSession, docs: DataFrame, queries: DataFrame,
                                  k: int = 5, n_probe: int | None = None, n_clusters: int | None = None,
                                  key_col: str = "query_id",
                                  vec_col: str = "query_vector") -> DataFrame:
    """Nearest neighbours searched in a few clusters of the corpus only.

    Documents are assigned to the closest of ``n_clusters`` (default
    ``sqrt(#docs)``) centroids, which are documents picked by hash of their id.
    Each query scores only the documents of its ``n_probe`` closest clusters
    (default: as many as a sample of the queries needs to find 95% of its true
    neighbours, which takes less work than assigning a large corpus to clusters),
    saving roughly ``n_clusters / n_probe`` of the work; a query whose probed
    clusters hold fewer than ``k`` documents probes them all, so it still gets
    ``k`` results.  Returned closeness values are exact.
    """
    ship_package(spark)
    n_docs = docs.count()
    if n_docs == 0:
        return nearest_neighbors(spark, docs, queries, k, key_col, vec_col)
    c = n_clusters or max(1, int(math.sqrt(n_docs)))
    centroid_rows = _picked(docs.select("doc_id", "embedding"), "doc_id", c).collect()
    cent = _unit_rows(np.asarray([r["embedding"] for r in centroid_rows], dtype=np.float64))
    bc = spark.sparkContext.broadcast(cent)

    @F.pandas_udf("int")
    def nearest_centroid(vectors: pd.Series) -> pd.Series:
        m = _unit_rows(np.asarray(np.stack(vectors.tolist()), dtype=np.float64))
        return pd.Series(np.argmax(m @ bc.value.T, axis=1).astype("int32"))

    asked = _usable_queries(queries, key_col, vec_col)
    n_probe = n_probe or _probes_needed(docs, asked, k, cent)
    assigned = docs.select("doc_id", "embedding", nearest_centroid("embedding").alias("cluster"))
    sizes = np.zeros(len(cent), dtype=np.int64)
    for r in assigned.groupBy("cluster").count().collect():
        sizes[r["cluster"]] = r["count"]

    parts = np.maximum(1, -(-sizes // DOC_BLOCK))

    @F.pandas_udf("array<struct<cluster:int,part:int>>")
    def probed(vectors: pd.Series) -> pd.Series:
        closest = np.argsort(-(_matrix(vectors) @ bc.value.T), axis=1)
        short = sizes[closest[:, :n_probe]].sum(axis=1) < k
        return pd.Series([[{"cluster": int(c), "part": p} for c in (row if few else row[:n_probe]) for p in range(parts[c])]
                          for row, few in zip(closest, short)])

    in_cluster = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("cluster") + 1)
    dealt_docs = assigned.withColumn("part", F.pmod(F.xxhash64("doc_id"), in_cluster).cast("int"))
    dealt_queries = asked.select("*", F.explode(probed("query_vector")).alias("b")).select(
        "query_key", "query_vector", "b.cluster", "b.part")
    return _ranked(_top_k_of_blocks(dealt_docs, dealt_queries, ["cluster", "part"], k, exclude_self=False), key_col, k)
