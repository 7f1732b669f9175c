"""Keyword search over a document table: text index, term matching and BM25.

The index is three ordinary tables, each built with one pass of explode and
group-by over the corpus:

* postings ``(doc_id, field, term, tf)``;
* document frequencies ``(field, term, df)``;
* field lengths ``(doc_id, field, len)``.

A batch of queries is answered by joining its (query, term) pairs to the
postings on ``term``.  The query side is a bounded request batch; its size is
checked before it is broadcast, and a larger batch is joined with a shuffle.
Scores are summed per (query, document) and the best ``k`` per query are kept
with a group limit that runs before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import term_count, terms
from lakeshore.operators.topk import top_k_per_group

SEARCH_FIELDS = ("title", "text")
BM25_K1 = 1.2
BM25_B = 0.75
# Request batches up to this many (query, term) rows are broadcast to the postings join.
MAX_BROADCAST_QUERY_TERMS = 2_000_000


def _fields_long(docs: DataFrame, fields=SEARCH_FIELDS) -> DataFrame:
    """(doc_id, field, value) with one row per document and field."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                  for f in fields]))
    return docs.select("doc_id", stacked.alias("_f")).select("doc_id", "_f.field", "_f.value")


def postings(docs: DataFrame, fields=SEARCH_FIELDS, wanted: DataFrame | None = None) -> DataFrame:
    """(doc_id, field, term, tf): occurrences of each term in each field.

    NULL fields give no rows.  ``wanted`` (term) keeps only some terms, before
    anything is shuffled.
    """
    found = _fields_long(docs, fields).select("doc_id", "field", F.explode(terms(F.col("value"))).alias("term"))
    if wanted is not None:
        found = found.join(_bounded(wanted.select("term").distinct(), MAX_BROADCAST_QUERY_TERMS), "term", "left_semi")
    return (found.groupBy("doc_id", "field", "term").agg(F.count(F.lit(1)).alias("tf")))


def document_frequencies(post: DataFrame) -> DataFrame:
    """(field, term, df): documents whose field holds the term."""
    return post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def field_lengths(docs: DataFrame, fields=SEARCH_FIELDS) -> DataFrame:
    """(doc_id, field, len): term count of each field, 0 for NULL or term-less."""
    return _fields_long(docs, fields).select("doc_id", "field", term_count(F.col("value")).alias("len"))


def query_terms(queries: DataFrame, text_col: str = "query_text") -> DataFrame:
    """(query_id, term, n_terms): the distinct terms of every query."""
    return (queries.select("query_id", F.array_distinct(terms(F.col(text_col))).alias("_t"))
            .select("query_id", F.explode("_t").alias("term"), F.size("_t").alias("n_terms")))


def _bounded(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``limit``."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def match_terms(post: DataFrame, qterms: DataFrame) -> DataFrame:
    """Postings of the query terms: (query_id, n_terms, doc_id, field, term, tf)."""
    q = _bounded(qterms, MAX_BROADCAST_QUERY_TERMS)
    return post.join(q, "term", "inner")


def matched_term_counts(hits: DataFrame) -> DataFrame:
    """(query_id, doc_id, matched_terms, n_terms) for documents matching any term."""
    return (hits.groupBy("query_id", "doc_id")
            .agg(F.countDistinct("term").alias("matched_terms"), F.first("n_terms").alias("n_terms")))


def corpus_stats(docs: DataFrame, lengths: DataFrame) -> dict:
    """Corpus size and mean field lengths (one small aggregate row)."""
    n_docs = docs.count()
    means = lengths.groupBy("field").agg(F.avg("len").alias("avg")).collect()
    return {"n_docs": n_docs, "avglen": {r["field"]: r["avg"] for r in means}}


def bm25_scores(docs: DataFrame, queries: DataFrame, require_all: bool = False,
                k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """(query_id, doc_id, score): BM25 summed over fields and distinct query terms.

    ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))`` per field, with ``N`` the corpus
    size and ``n`` the documents whose field holds the term; the term weight is
    ``tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avglen))``.  With
    ``require_all`` a document must hold every query term in some field.
    """
    qterms = query_terms(queries)
    post = postings(docs, wanted=qterms)
    lengths = field_lengths(docs)
    stats = corpus_stats(docs, lengths)
    hits = match_terms(post, qterms)
    df_terms = document_frequencies(post)
    avglen = F.when(F.col("field") == "title", F.lit(stats["avglen"].get("title") or 0.0)) \
        .otherwise(F.lit(stats["avglen"].get("text") or 0.0))
    n = F.col("df")
    idf = F.log(F.lit(1.0) + (F.lit(float(stats["n_docs"])) - n + 0.5) / (n + 0.5))
    tf = F.col("tf").cast("double")
    norm = F.lit(1.0 - b) + F.lit(b) * F.try_divide(F.col("len").cast("double"), avglen)
    weight = tf * (k1 + 1.0) / (tf + F.lit(k1) * norm)
    scored = (hits.join(df_terms, ["field", "term"], "inner")
              .join(lengths, ["doc_id", "field"], "inner")
              .select("query_id", "doc_id", "term", "n_terms", (idf * weight).alias("s")))
    per_doc = scored.groupBy("query_id", "doc_id").agg(
        F.sum("s").alias("score"), F.countDistinct("term").alias("matched_terms"),
        F.first("n_terms").alias("n_terms"))
    if require_all:
        per_doc = per_doc.where(F.col("matched_terms") == F.col("n_terms"))
    return per_doc.select("query_id", "doc_id", "score")


def rank_hits(scored: DataFrame, score_col: str, k: int) -> DataFrame:
    """Best ``k`` per query by score rounded to 6 places, then ``doc_id``."""
    return top_k_per_group(scored, ["query_id"],
                           [F.round(F.col(score_col), 6).desc(), F.col("doc_id").asc()], k)


def keyword_search(docs: DataFrame, queries: DataFrame, k: int = 5,
                   require_all: bool = False) -> DataFrame:
    """(query_id, rank, doc_id, title, score) for the best ``k`` documents per query.

    Titles are joined on after the top-k, so only ids and scores travel
    through the ranking shuffle.
    """
    top = rank_hits(bm25_scores(docs, queries, require_all), "score", k)
    return (top.join(docs.select("doc_id", "title"), "doc_id", "inner")
            .select("query_id", "rank", "doc_id", "title", "score"))


def flatten_hits(responses: DataFrame, fields: list[str], hits_col: str = "hits",
                 keys: list[str] | None = None) -> DataFrame:
    """One row per hit of nested search responses, in hit order.

    ``responses`` has an array of hit structs with a ``fields`` struct inside;
    the output keeps ``keys``, the 1-based ``rank`` and the requested fields.
    """
    keys = keys or []
    exploded = responses.select(*keys, F.posexplode(hits_col).alias("_pos", "_hit"))
    return exploded.select(*keys, (F.col("_pos") + 1).cast("int").alias("rank"),
                           *[F.col(f"_hit.fields.{f}").alias(f) for f in fields])
