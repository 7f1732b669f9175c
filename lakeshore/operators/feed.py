"""Review export to document feed, and feed ingestion with last-put-wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import combine_text, document_put_id, pack_fields

DEFAULT_NAMESPACE = "product-reviews"


def reviews_to_feed(reviews: DataFrame, namespace: str = DEFAULT_NAMESPACE,
                    keep: list[str] | None = None) -> DataFrame:
    """One put record per review row, repeats included.

    ``title`` is the product name and ``text`` joins the review title, review
    text and categories with single spaces (NULL parts become empty strings).
    ``keep`` carries extra input columns along, such as the feed-order key.
    """
    fields = pack_fields(
        doc_id=F.col("id"),
        title=F.col("name"),
        text=combine_text(F.col("review_title"), F.col("review_text"), F.col("categories")),
    )
    return reviews.select(document_put_id(F.col("id"), namespace).alias("put"),
                          fields.alias("fields"), *(keep or []))


def feed_order_key(*cols) -> F.Column:
    """Ascending feed order with NULLs first, as one comparable struct."""
    parts = []
    for c in cols:
        parts += [c.isNotNull(), F.coalesce(c, F.lit(""))]
    return F.struct(*parts)


def ingest_last_put(feed: DataFrame, order_key: F.Column) -> DataFrame:
    """One document per put id: the record that is last in feed order.

    ``max_by`` is a partial aggregation, so a product with a third of all
    reviews is reduced to one candidate per task before the shuffle.
    Re-ingesting the same feed gives the same documents.
    """
    return (feed.groupBy("put")
            .agg(F.max_by(F.col("fields"), order_key).alias("fields"))
            .select("put", F.col("fields.doc_id").alias("doc_id"),
                    F.col("fields.title").alias("title"), F.col("fields.text").alias("text")))


def review_feed_order(reviews_feed: DataFrame) -> F.Column:
    """Feed order: review date (as text), then document text, then title."""
    return feed_order_key(F.col("review_date"), F.col("fields.text"), F.col("fields.title"))


def review_corpus(reviews: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The searchable corpus: one document (doc_id, title, text) per product."""
    feed = reviews_to_feed(reviews, namespace, keep=["review_date"])
    return ingest_last_put(feed, review_feed_order(feed)).select("doc_id", "title", "text")
