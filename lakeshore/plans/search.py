"""Search jobs over the review corpus: text index, keyword, vector and similar items.

The corpus is the document store the review feed produces (one document per
product, last put wins).  Each job builds it once per run and keeps it
cached, since the index, the scoring and the title lookups all read it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.encoders import QUERY_PREFIX, embed_column
from lakeshore.functions.text import pack_fields
from lakeshore.operators import search, vectors
from lakeshore.operators.feed import review_corpus, review_feed_order, reviews_to_feed
from lakeshore.operators.search import flatten_hits
from lakeshore.operators.text_encoder import TextEncoder, train_text_encoder
from lakeshore.operators.text_index import TextIndex
from lakeshore.operators.topk import top_k_per_group
from lakeshore.sources.tables import read_table
from lakeshore.tables import Warehouse


#: What a stored response holds of each hit besides its rank.
HIT_FIELDS = ["doc_id", "title", "score"]


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return review_corpus(read_table(spark, base, "reviews")).persist(StorageLevel.MEMORY_AND_DISK)


def queries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_queries")


# ------------------------------------------------------------- text index
def review_terms_job(spark: SparkSession, base: str) -> DataFrame:
    return search.postings(corpus(spark, base))


def review_term_document_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    return search.document_frequencies(search.postings(corpus(spark, base)))


def review_field_lengths_job(spark: SparkSession, base: str) -> DataFrame:
    return search.field_lengths(corpus(spark, base))


def review_puts(reviews: DataFrame) -> DataFrame:
    """The review feed as a text index takes it, with the year of each put."""
    return reviews_to_feed(reviews, keep=["review_date"]).select(
        "fields.*", F.col("review_date").alias("put_date"), F.substring("review_date", 1, 4).alias("year"))


def index_review_years(index: TextIndex, reviews: DataFrame) -> None:
    """Put the review feed into a text index year by year, undated reviews first; years it holds are skipped."""
    feed = review_puts(reviews)
    years = [year for year, in feed.select("year").distinct().collect()]
    for year in sorted(years, key=lambda y: (y is not None, y)):
        index.add(feed.where(F.col("year").eqNullSafe(F.lit(year))), "undated" if year is None else f"year {year}")


def review_index_update_job(spark: SparkSession, base: str) -> DataFrame:
    """What each yearly batch of reviews does to the stored text index, and what the index holds after it."""
    index = TextIndex(Warehouse.scratch(spark, "index"))
    index_review_years(index, read_table(spark, base, "reviews"))
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return index.batches().select(
        F.when(F.col("batch") != "undated", F.substring("batch", 6, 4)).alias("batch_year"), "docs_added", "docs_replaced",
        F.sum("docs_added").over(so_far).alias("docs_indexed"),
        F.sum(F.col("postings_added") - F.col("postings_replaced")).over(so_far).alias("postings"))


def review_index_search_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The best documents of every search request, from a stored text index of the reviews.

    The hits are those of :func:`keyword_search_bm25_job`; only blocks of postings that can hold one are read.
    """
    index = TextIndex(Warehouse.scratch(spark, "index"))
    index.add(review_puts(read_table(spark, base, "reviews")).drop("year"), "all")
    return index.search(queries(spark, base), k)


def query_term_match_job(spark: SparkSession, base: str) -> DataFrame:
    """(query_id, doc_id, matched_terms) for documents holding any query term."""
    wanted = search.query_terms(queries(spark, base))
    hits = search.match_terms(search.postings(corpus(spark, base), wanted=wanted), wanted)
    return search.matched_term_counts(hits).select("query_id", "doc_id", "matched_terms")


def keyword_search_bm25_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return search.keyword_search(corpus(spark, base), queries(spark, base), k)


def keyword_search_all_terms_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return search.keyword_search(corpus(spark, base), queries(spark, base), k, require_all=True)


# ------------------------------------------------------------ vector search
def doc_vectors(spark: SparkSession, base: str, docs: DataFrame) -> DataFrame:
    """Usable vectors of corpus documents, cached for repeated scans."""
    return vectors.usable_vectors(read_table(spark, base, "review_vectors"), docs) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def vector_nearest_neighbors_job(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    docs = corpus(spark, base)
    return vectors.nearest_neighbors(spark, doc_vectors(spark, base, docs), queries(spark, base), k)


def semantic_search(spark: SparkSession, docs: DataFrame, vecs: DataFrame, qs: DataFrame,
                    k: int = 5, target_hits: int = 100) -> DataFrame:
    """Best ``k`` of the ``target_hits`` nearest documents, with titles.

    The search is exact, so the candidate count cannot change the top ``k``;
    only ``k`` rows per query travel to the title join.
    """
    top = vectors.nearest_neighbors(spark, vecs, qs, min(k, target_hits))
    return (top.join(docs.select("doc_id", "title"), "doc_id", "inner")
            .select("query_id", "rank", "doc_id", "title", "closeness"))


def semantic_search_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    docs = corpus(spark, base)
    return semantic_search(spark, docs, doc_vectors(spark, base, docs), queries(spark, base), k)


def semantic_search_approximate_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    docs = corpus(spark, base)
    return vectors.approximate_nearest_neighbors(spark, doc_vectors(spark, base, docs),
                                                 queries(spark, base), k) \
        .select("query_id", "rank", "doc_id", "closeness")


def doc_lookup(docs: DataFrame, vecs: DataFrame, qs: DataFrame) -> DataFrame:
    """For each query's anchor id, the document with that id ignoring case.

    An exact-case match wins, else the smallest ``doc_id``; unknown ids give
    no row.  The match is on the whole id, never a substring.  Documents are
    joined on their lower-cased id, so each anchor meets only its candidates.
    """
    anchors = qs.where(F.col("anchor_doc_id").isNotNull()) \
        .select("query_id", "anchor_doc_id", F.lower("anchor_doc_id").alias("_k"))
    cands = docs.select("doc_id", "title", "text", F.lower("doc_id").alias("_k"))
    joined = anchors.join(cands, "_k", "inner")
    w = Window.partitionBy("query_id").orderBy((F.col("doc_id") == F.col("anchor_doc_id")).desc(),
                                               F.col("doc_id").asc())
    best = joined.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return (best.join(vecs.select("doc_id", "embedding"), "doc_id", "left")
            .select("query_id", "doc_id", "title", "text", "embedding"))


def doc_lookup_by_id_job(spark: SparkSession, base: str) -> DataFrame:
    docs = corpus(spark, base)
    all_vectors = read_table(spark, base, "review_vectors").select("doc_id", "embedding")
    return doc_lookup(docs, all_vectors, queries(spark, base))


def recommend_similar(spark: SparkSession, docs: DataFrame, vecs: DataFrame, qs: DataFrame,
                      k: int = 5, exclude_seed: bool = False) -> DataFrame:
    """For each query's seed product, the ``k`` documents closest to the seed's vector.

    The seed is resolved as in ``doc_lookup``; seeds without a usable vector
    give no rows.  The seed itself is included unless ``exclude_seed``.
    """
    seeds = doc_lookup(docs, vecs, qs).where(F.col("embedding").isNotNull()) \
        .select("query_id", F.col("doc_id").alias("seed_id"), F.col("embedding").alias("seed_vector"))
    top = vectors.nearest_neighbors(spark, vecs, seeds.select("query_id", "seed_vector"), k + int(exclude_seed),
                                    key_col="query_id", vec_col="seed_vector")
    if exclude_seed:
        top = (top.join(seeds.select("query_id", "seed_id"), "query_id")
               .where(F.col("doc_id") != F.col("seed_id")).drop("seed_id")
               .withColumn("rank", F.row_number().over(
                   Window.partitionBy("query_id").orderBy("rank")).cast("int"))
               .where(F.col("rank") <= k))
    return (top.join(docs.select("doc_id", "title", "text"), "doc_id", "inner")
            .select("query_id", "rank", "doc_id", "title", "text", "closeness"))


def recommend_similar_for_seeds_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    docs = corpus(spark, base)
    return recommend_similar(spark, docs, doc_vectors(spark, base, docs), queries(spark, base), k)


def similar_items_all_products_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For every product with a vector, its ``k`` most similar other products."""
    docs = corpus(spark, base)
    vecs = doc_vectors(spark, base, docs)
    top = vectors.nearest_neighbors(spark, vecs, None, k, key_col="seed", exclude_self=True)
    return top.select(F.col("seed").alias("doc_id"), "rank", F.col("doc_id").alias("similar_doc_id"),
                      "closeness")


def search_request_batch_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Every request answered three ways in one run: keyword, semantic and similar."""
    docs = corpus(spark, base)
    vecs = doc_vectors(spark, base, docs)
    qs = queries(spark, base)
    keyword = search.keyword_search(docs, qs, k).select(
        "query_id", F.lit("keyword").alias("kind"), "rank", "doc_id", "title", "score")
    semantic = semantic_search(spark, docs, vecs, qs, k).select(
        "query_id", F.lit("semantic").alias("kind"), "rank", "doc_id", "title",
        F.col("closeness").alias("score"))
    similar = recommend_similar(spark, docs, vecs, qs, k).select(
        "query_id", F.lit("similar").alias("kind"), "rank", "doc_id", "title",
        F.col("closeness").alias("score"))
    return keyword.unionByName(semantic).unionByName(similar)


def fuse_rankings(rankings: list[DataFrame], k: int = 5, offset: int = 60) -> DataFrame:
    """Merge rankings of documents per query by reciprocal rank.

    Each ranking has ``query_id``, ``rank`` (from 1) and ``doc_id``.  A document
    scores 1 / (``offset`` + rank) in each ranking that holds it.  Returns the
    ``k`` best per query; scores that agree to 9 decimals stand by ``doc_id``.
    """
    parts = [r.select("query_id", "doc_id", (1 / (offset + F.col("rank"))).alias("part")) for r in rankings]
    scores = reduce(DataFrame.unionByName, parts).groupBy("query_id", "doc_id").agg(F.sum("part").alias("score"))
    return top_k_per_group(scores, ["query_id"], [F.round("score", 9).desc(), F.col("doc_id").asc()], k)


def store_responses(wh: Warehouse, hits: DataFrame) -> str:
    """Store each query's hits as one nested response, in order of rank."""
    table = wh.table("search", "responses")
    hit = F.struct("rank", pack_fields(**{name: F.col(name) for name in HIT_FIELDS}).alias("fields"))
    wh.replace_table(table, hits.groupBy("query_id").agg(F.sort_array(F.collect_list(hit)).alias("hits")))
    return table


def hybrid_search_job(spark: SparkSession, base: str, k: int = 5, depth: int = 100) -> DataFrame:
    """The best documents of keyword and semantic search together, for every request."""
    docs, qs = corpus(spark, base), queries(spark, base)
    keyword = search.keyword_search(docs, qs, depth)
    semantic = vectors.nearest_neighbors(spark, doc_vectors(spark, base, docs), qs, depth)
    best = fuse_rankings([keyword, semantic], k).join(docs.select("doc_id", "title"), "doc_id")
    wh = Warehouse.scratch(spark, "hybrid")
    return flatten_hits(wh.read(store_responses(wh, best)), HIT_FIELDS, keys=["query_id"])


def product_review_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, mean rating and share of recommendations per product, with its document's title.

    One aggregation gives the title too: that of the last put in feed order.
    """
    feed = reviews_to_feed(read_table(spark, base, "reviews"), keep=["review_date", "review_rating", "review_do_recommend"])
    return feed.groupBy(F.col("fields.doc_id").alias("doc_id")).agg(
        F.max_by("fields", review_feed_order(feed)).getField("title").alias("title"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("review_rating").alias("avg_rating"),
        F.avg(F.col("review_do_recommend").cast("int")).alias("recommend_share"))


# ---------------------------------------------------------------- encoders
def whole_text() -> Column:
    """A document's title, a space and its text."""
    return F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("text", F.lit("")))


def train_review_encoder(wh: Warehouse, docs: DataFrame) -> TextEncoder:
    """Train an encoder on title and text of documents and store it for later ones."""
    table = wh.table("search", "text_encoder")
    train_text_encoder(wh, docs.select(whole_text().alias("text"))).save(wh, table)
    return TextEncoder.load(wh, table)


def review_encoder(spark: SparkSession, base: str) -> Callable[[Column], Column]:
    """The encoder that the embedding jobs use unless they are given another."""
    return train_review_encoder(Warehouse.scratch(spark, "encoder"), review_corpus(read_table(spark, base, "reviews"))).encode


def text_encoder_training_job(spark: SparkSession, base: str) -> DataFrame:
    """Train an encoder on most documents, and encode titles and texts of the others with it.

    Documents whose id ends in a digit are held out.  Their titles should come closer to their
    own texts than to other texts, which shows what the encoder has learned.
    """
    docs = review_corpus(read_table(spark, base, "reviews"))
    held_out = F.col("doc_id").rlike("[0-9]$")
    encoder = train_review_encoder(Warehouse.scratch(spark, "encoder"), docs.where(~held_out))
    return docs.where(held_out).select("doc_id", encoder.encode(F.col("title")).alias("title_vector"),
                                       encoder.encode(F.col("text")).alias("text_vector"))


def embed_review_documents_job(spark: SparkSession, base: str,
                               encode: Callable[[Column], Column] | None = None) -> DataFrame:
    """(doc_id, embedding): title, a space and text of every document, encoded."""
    encode = encode or review_encoder(spark, base)
    return review_corpus(read_table(spark, base, "reviews")).select(
        "doc_id", embed_column(whole_text(), encode).alias("embedding"))


def embed_search_queries_job(spark: SparkSession, base: str,
                             encode: Callable[[Column], Column] | None = None) -> DataFrame:
    """(query_id, query_vector): each query text with the query instruction prefix, encoded."""
    return queries(spark, base).select("query_id", embed_column(
        F.col("query_text"), encode or review_encoder(spark, base), QUERY_PREFIX).alias("query_vector"))


def semantic_search_with_encoder_job(spark: SparkSession, base: str, k: int = 5,
                                     encode: Callable[[Column], Column] | None = None) -> DataFrame:
    """Encode documents and queries with the same encoder, then search by closeness."""
    encode = encode or review_encoder(spark, base)
    docs = corpus(spark, base)
    doc_vecs = vectors.usable_vectors(embed_review_documents_job(spark, base, encode)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    return semantic_search(spark, docs, doc_vecs, embed_search_queries_job(spark, base, encode), k)


# DuckDB statements of what the search jobs return, used to check the jobs.
CORPUS_SQL = """
SELECT doc_id, title, text FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id
                               ORDER BY review_date DESC NULLS LAST, text DESC NULLS LAST,
                                        title DESC NULLS LAST) AS rn
  FROM (SELECT id AS doc_id, name AS title, review_date,
               concat_ws(' ', coalesce(review_title, ''), coalesce(review_text, ''),
                         coalesce(categories, '')) AS text
        FROM reviews))
WHERE rn = 1
"""

TERMS_SQL = "list_transform(regexp_extract_all({col}, '[\\pL\\pN]+'), lambda t: lower(t))"

POSTINGS_SQL = f"""
SELECT doc_id, field, term, count(*) AS tf FROM (
  SELECT doc_id, 'title' AS field, unnest({TERMS_SQL.format(col='title')}) AS term FROM ({CORPUS_SQL})
  UNION ALL
  SELECT doc_id, 'text' AS field, unnest({TERMS_SQL.format(col='text')}) AS term FROM ({CORPUS_SQL}))
GROUP BY ALL
"""

DOCUMENT_FREQUENCY_SQL = f"SELECT field, term, count(*) AS df FROM ({POSTINGS_SQL}) GROUP BY ALL"

FIELD_LENGTHS_SQL = f"""
SELECT doc_id, 'title' AS field, coalesce(len({TERMS_SQL.format(col='title')}), 0) AS len FROM ({CORPUS_SQL})
UNION ALL
SELECT doc_id, 'text' AS field, coalesce(len({TERMS_SQL.format(col='text')}), 0) AS len FROM ({CORPUS_SQL})
"""

REVIEW_INDEX_UPDATE_SQL = f"""
WITH puts AS (SELECT *, substr(review_date, 1, 4) AS y, id AS doc_id, name AS title,
                     concat_ws(' ', coalesce(review_title, ''), coalesce(review_text, ''), coalesce(categories, '')) AS text
              FROM reviews),
     last AS (SELECT * FROM puts QUALIFY row_number() OVER (
                PARTITION BY doc_id, y ORDER BY review_date DESC NULLS LAST, text DESC NULLS LAST, title DESC NULLS LAST) = 1),
     sized AS (SELECT doc_id, y, len(list_distinct(coalesce({TERMS_SQL.format(col='title')}, [])))
                                 + len(list_distinct({TERMS_SQL.format(col='text')})) AS n FROM last),
     changes AS (SELECT y, n - coalesce(lag(n) OVER w, 0) AS more, lag(n) OVER w IS NULL AS new
                 FROM sized WINDOW w AS (PARTITION BY doc_id ORDER BY y NULLS FIRST))
SELECT y AS batch_year, count(*) FILTER (new) AS docs_added, count(*) FILTER (NOT new) AS docs_replaced,
       CAST(sum(count(*) FILTER (new)) OVER o AS BIGINT) AS docs_indexed, CAST(sum(sum(more)) OVER o AS BIGINT) AS postings
FROM changes GROUP BY y WINDOW o AS (ORDER BY y NULLS FIRST)
"""

QUERY_TERMS_SQL = f"""
SELECT query_id, unnest(list_distinct({TERMS_SQL.format(col='query_text')})) AS term FROM search_queries
"""

QUERY_TERM_MATCH_SQL = f"""
SELECT q.query_id, p.doc_id, count(DISTINCT q.term) AS matched_terms
FROM ({QUERY_TERMS_SQL}) q JOIN ({POSTINGS_SQL}) p USING (term) GROUP BY ALL
"""


def bm25_sql(require_all: bool, k: int = 5) -> str:
    """BM25 top-k per query (k1 = 1.2, b = 0.75)."""
    having = "WHERE m = n_terms" if require_all else ""
    return f"""
WITH corpus AS ({CORPUS_SQL}),
     post AS ({POSTINGS_SQL}),
     df AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL),
     lens AS ({FIELD_LENGTHS_SQL}),
     avgl AS (SELECT field, avg(len) AS avglen FROM lens GROUP BY field),
     n AS (SELECT count(*) AS n_docs FROM corpus),
     q AS ({QUERY_TERMS_SQL}),
     qn AS (SELECT query_id, count(*) AS n_terms FROM q GROUP BY query_id),
     s AS (SELECT q.query_id, p.doc_id, q.term,
                  ln(1 + (n.n_docs - df.df + 0.5) / (df.df + 0.5))
                    * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * l.len / a.avglen)) AS s
           FROM q JOIN post p USING (term) JOIN df USING (field, term)
                JOIN lens l USING (doc_id, field) JOIN avgl a USING (field), n),
     per AS (SELECT query_id, doc_id, sum(s) AS score, count(DISTINCT term) AS m
             FROM s GROUP BY ALL),
     ranked AS (SELECT per.*, qn.n_terms,
                       row_number() OVER (PARTITION BY per.query_id ORDER BY round(score, 6) DESC, doc_id)
                         AS rank
                FROM per JOIN qn USING (query_id) {having})
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, title, score
FROM ranked JOIN corpus USING (doc_id) WHERE rank <= {k}
"""


USABLE_VECTORS_SQL = f"""
SELECT doc_id, CAST(embedding AS DOUBLE[]) AS embedding FROM review_vectors
WHERE doc_id IN (SELECT doc_id FROM ({CORPUS_SQL})) AND embedding IS NOT NULL
  AND list_max(list_transform(embedding, lambda x: abs(x))) > 0
"""


def nearest_sql(k: int) -> str:
    """Exact top-k documents per query vector by angular closeness."""
    return f"""
WITH v AS ({USABLE_VECTORS_SQL}),
     q AS (SELECT query_id, CAST(query_vector AS DOUBLE[]) AS qv FROM search_queries
           WHERE query_vector IS NOT NULL AND list_max(list_transform(query_vector, lambda x: abs(x))) > 0),
     p AS (SELECT query_id, doc_id,
                  1 / (1 + acos(greatest(-1.0, least(1.0, list_cosine_similarity(qv, embedding)))))
                    AS closeness
           FROM q, v),
     r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(closeness, 6) DESC, doc_id)
                       AS rank FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, closeness FROM r WHERE rank <= {k}
"""


SEMANTIC_SEARCH_SQL = f"""
SELECT n.query_id, n.rank, n.doc_id, c.title, n.closeness
FROM ({nearest_sql(5)}) n JOIN ({CORPUS_SQL}) c USING (doc_id)
"""

DOC_LOOKUP_SQL = f"""
WITH c AS ({CORPUS_SQL}),
     m AS (SELECT q.query_id, c.doc_id, c.title, c.text,
                  row_number() OVER (PARTITION BY q.query_id
                                     ORDER BY (c.doc_id = q.anchor_doc_id) DESC, c.doc_id) AS rn
           FROM search_queries q JOIN c ON lower(c.doc_id) = lower(q.anchor_doc_id))
SELECT m.query_id, m.doc_id, m.title, m.text, v.embedding
FROM m LEFT JOIN review_vectors v USING (doc_id) WHERE rn = 1
"""

RECOMMEND_SIMILAR_SQL = f"""
WITH v AS ({USABLE_VECTORS_SQL}),
     c AS ({CORPUS_SQL}),
     seeds AS (SELECT l.query_id, v.embedding AS sv FROM ({DOC_LOOKUP_SQL}) l JOIN v USING (doc_id)),
     p AS (SELECT s.query_id, v.doc_id,
                  1 / (1 + acos(greatest(-1.0, least(1.0, list_cosine_similarity(s.sv, v.embedding)))))
                    AS closeness
           FROM seeds s, v),
     r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(closeness, 6) DESC, doc_id)
                       AS rank FROM p)
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.doc_id, c.title, c.text, r.closeness
FROM r JOIN c USING (doc_id) WHERE rank <= 5
"""

SIMILAR_ITEMS_SQL = f"""
WITH v AS ({USABLE_VECTORS_SQL}),
     p AS (SELECT a.doc_id, b.doc_id AS similar_doc_id,
                  1 / (1 + acos(greatest(-1.0, least(1.0, list_cosine_similarity(a.embedding, b.embedding)))))
                    AS closeness
           FROM v a, v b WHERE a.doc_id <> b.doc_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(closeness, 6) DESC, similar_doc_id)
                       AS rank FROM p)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, similar_doc_id, closeness FROM r WHERE rank <= 5
"""

SEARCH_REQUEST_BATCH_SQL = f"""
SELECT query_id, 'keyword' AS kind, rank, doc_id, title, score FROM ({bm25_sql(require_all=False)})
UNION ALL
SELECT query_id, 'semantic' AS kind, rank, doc_id, title, closeness AS score FROM ({SEMANTIC_SEARCH_SQL})
UNION ALL
SELECT query_id, 'similar' AS kind, rank, doc_id, title, closeness AS score FROM ({RECOMMEND_SIMILAR_SQL})
"""

HYBRID_SEARCH_SQL = f"""
WITH f AS (SELECT query_id, doc_id, sum(1 / (60 + rank)) AS score
           FROM (SELECT query_id, doc_id, rank FROM ({bm25_sql(require_all=False, k=100)})
                 UNION ALL SELECT query_id, doc_id, rank FROM ({nearest_sql(100)}))
           GROUP BY query_id, doc_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM f)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, title, score
FROM r JOIN ({CORPUS_SQL}) USING (doc_id) WHERE rank <= 5
"""

PRODUCT_REVIEW_SUMMARY_SQL = f"""
SELECT doc_id, title, n_reviews, avg_rating, recommend_share
FROM ({CORPUS_SQL}) JOIN (
  SELECT id AS doc_id, count(*) AS n_reviews, avg(review_rating) AS avg_rating,
         avg(CAST(review_do_recommend AS INTEGER)) AS recommend_share
  FROM reviews GROUP BY id) USING (doc_id)
"""
