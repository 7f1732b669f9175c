"""Review feed jobs: export the review table as a document feed and ingest it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import feed as feed_ops
from lakeshore.operators.keyed_store import KeyedStore
from lakeshore.sources.csvfiles import read_csv_inferred
from lakeshore.sources.tables import read_table
from lakeshore.tables import Warehouse
from lakeshore.session import scratch_path

FEED_SCHEMA = T.StructType([
    T.StructField("put", T.StringType()),
    T.StructField("fields", T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ])),
])
REVIEW_EXPORT_COLUMNS = ["id", "name", "review_title", "review_text", "categories"]


def write_jsonl_feed(feed: DataFrame, path: str) -> None:
    """One JSON object per line with ``put`` and ``fields``; NULLs are written as null."""
    feed.select("put", "fields").write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_jsonl_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).json(path)


def reviews_feed_export_job(spark: SparkSession, base: str,
                            namespace: str = feed_ops.DEFAULT_NAMESPACE) -> DataFrame:
    """Write the review table as a JSON Lines feed and read it back."""
    path = scratch_path(spark, "feed")
    write_jsonl_feed(feed_ops.reviews_to_feed(read_table(spark, base, "reviews"), namespace), path)
    return read_jsonl_feed(spark, path)


def ingest_feed(wh: Warehouse, feed: DataFrame, order_key: F.Column) -> str:
    """Upsert feed records into the document store; the last put of an id wins.

    The store keeps each document's order key so that a later ingest can be
    merged with it, and lies in buckets of the put id: an ingest rewrites only
    the buckets of documents that it changes, so the same feed again writes nothing.
    """
    docs = feed.select("put", F.col("fields.doc_id").alias("doc_id"), F.col("fields.title").alias("title"),
                       F.col("fields.text").alias("text"), order_key.alias("feed_order"))
    store = KeyedStore(wh, wh.table("search", "documents"), docs.schema, ["put"])
    store.keep_latest(docs, ["feed_order"])
    return store.table


def feed_ingest_last_put_job(spark: SparkSession, base: str) -> DataFrame:
    """The document store after ingesting the review feed."""
    wh = Warehouse.scratch(spark, "feed")
    feed = feed_ops.reviews_to_feed(read_table(spark, base, "reviews"), keep=["review_date"])
    store = ingest_feed(wh, feed, feed_ops.review_feed_order(feed))
    return wh.read(store).select("put", "doc_id", "title", "text")


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """The review export CSV with inferred types, keeping the searchable columns."""
    return read_csv_inferred(spark, path).select(*REVIEW_EXPORT_COLUMNS)


# DuckDB statements of what the feed jobs return, used to check the jobs.
REVIEWS_FEED_SQL = """
SELECT 'id:product-reviews:doc::' || id AS put,
       {'doc_id': id, 'title': name,
        'text': concat_ws(' ', coalesce(review_title, ''), coalesce(review_text, ''),
                          coalesce(categories, ''))} AS fields
FROM reviews
"""

FEED_INGEST_LAST_PUT_SQL = """
SELECT 'id:product-reviews:doc::' || doc_id AS put, doc_id, title, text FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id
                               ORDER BY review_date DESC NULLS LAST, text DESC NULLS LAST,
                                        title DESC NULLS LAST) AS rn
  FROM (SELECT id AS doc_id, name AS title, review_date,
               concat_ws(' ', coalesce(review_title, ''), coalesce(review_text, ''),
                         coalesce(categories, '')) AS text
        FROM reviews))
WHERE rn = 1
"""
