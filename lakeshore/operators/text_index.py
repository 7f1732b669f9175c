"""A text index kept in the warehouse, which grows by segments.

Each batch of documents adds one segment to three tables and rewrites none:

* **documents** ``(doc_id, title, text, put_date, title_len, text_len, n_postings, replaces)``;
* **postings** ``(term, field, block, doc_id, tf, len)``, sorted by term and block, so that a search for
  a few terms skips all other parts of the files.  A block is a class of documents of similar length;
* **blocks** ``(term, field, block, n, max_tf, min_len)``, what a block's postings of one term hold at
  most.  That bounds the scores in a block, so a search skips the blocks that can't reach its best hits.

A document that is put again stays in its old segment.  Its new row names that segment in
``replaces``, and readers leave out what has been replaced.  A small fourth table lists the batches
and the segment that holds each.  It is replaced in one step when a segment is complete; a run that
stops before leaves the index as it was.  ``merge_segments`` writes what is left of all segments as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.text import term_count
from lakeshore.operators.feed import feed_order_key
from lakeshore.operators.search import (BM25_B, BM25_K1, MAX_BROADCAST_QUERY_TERMS, postings, query_terms, rank_hits)
from lakeshore.tables import LOAD_ID, Warehouse, new_load_id

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("title", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("put_date", T.StringType()), T.StructField("title_len", T.LongType()), T.StructField("text_len", T.LongType()),
    T.StructField("n_postings", T.LongType()), T.StructField("replaces", T.StringType()), T.StructField("replaced_postings", T.LongType()),
])
POSTINGS = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("field", T.StringType()), T.StructField("block", T.IntegerType()),
    T.StructField("doc_id", T.StringType()), T.StructField("tf", T.LongType()), T.StructField("len", T.LongType()),
])
#: Rows without a block take back postings of documents that have been put again: their ``n`` is negative.
BLOCKS = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("field", T.StringType()), T.StructField("block", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("max_tf", T.LongType()), T.StructField("min_len", T.LongType()),
])
BATCHES = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("segment", T.StringType()), T.StructField("place", T.LongType()),
    T.StructField("docs_added", T.LongType()), T.StructField("docs_replaced", T.LongType()),
    T.StructField("postings_added", T.LongType()), T.StructField("postings_replaced", T.LongType()),
])

#: Searches for up to so many terms name them to the file reader, which then skips the others.
MAX_NAMED_TERMS = 10

#: A search first scores its most promising blocks, with so many times the wanted hits.
FIRST_LOOK = 4

#: Hits are ranked by scores of six places, so a block counts if it comes this close.
ROUNDING = 2e-6


class TextIndex:
    """The tables of one index, created empty if absent."""

    def __init__(self, wh: Warehouse, name: str = "reviews"):
        self.wh = wh
        self.documents_table = wh.create_append_table(wh.table("search", f"{name}_documents"), DOCUMENTS)
        self.postings_table = wh.create_append_table(wh.table("search", f"{name}_postings"), POSTINGS)
        self.blocks_table = wh.create_append_table(wh.table("search", f"{name}_blocks"), BLOCKS)
        self.batches_table = wh.create_table(wh.table("search", f"{name}_batches"), BATCHES)

    def batches(self) -> DataFrame:
        """One row per batch, in order of ``place``: its documents and postings, new ones and ones that replace others."""
        return self.wh.read(self.batches_table)

    def _listed(self, table: str) -> DataFrame:
        segments = [segment for segment, in self.batches().select("segment").distinct().collect()]
        return self.wh.read(table).where(F.col(LOAD_ID).isin(segments))

    def _current(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those whose document has been put again since."""
        replaced = self._listed(self.documents_table).where("replaces IS NOT NULL").select("doc_id", F.col("replaces").alias(LOAD_ID))
        return rows.join(replaced, ["doc_id", LOAD_ID], "left_anti")

    def documents(self) -> DataFrame:
        """The current documents, with their segment."""
        return self._current(self._listed(self.documents_table))

    def postings(self, wanted: DataFrame | None = None) -> DataFrame:
        """(doc_id, field, term, tf, len) of the current documents; ``wanted`` (term) restricts what is read."""
        return self._current(self._of_terms(self.postings_table, wanted)).select("doc_id", "field", "term", "tf", "len")

    def _of_terms(self, table: str, wanted: DataFrame | None) -> DataFrame:
        rows = self._listed(table)
        if wanted is None:
            return rows
        terms = wanted.select("term").distinct()
        some = [term for term, in terms.limit(MAX_NAMED_TERMS + 1).collect()]
        if len(some) <= MAX_NAMED_TERMS:
            return rows.where(F.col("term").isin(some))
        return rows.join(F.broadcast(terms) if terms.count() <= MAX_BROADCAST_QUERY_TERMS else terms, "term", "left_semi")

    def add(self, puts: DataFrame, batch: str) -> bool:
        """Index a batch of puts (``doc_id, title, text, put_date``) as one new segment; returns whether it was new.

        Of several puts of one document the last in feed order counts (by date, then text, then title),
        also across batches.  A ``batch`` that the index holds already is skipped.
        """
        listed = self.batches().collect()
        if batch in {row["batch"] for row in listed}:
            return False
        last = puts.groupBy("doc_id").agg(F.max_by(F.struct("title", "text", "put_date"), _put_order()).alias("d")).select("doc_id", "d.*")
        known = self.documents().select("doc_id", F.struct("title", "text", "put_date").alias("old"),
                                        F.col(LOAD_ID).alias("replaces"), F.col("n_postings").alias("replaced_postings"))
        newer = last.join(known, "doc_id", "left").where(F.col("replaces").isNull() | (_put_order() >= _put_order("old.")))
        lengths = [term_count(F.col(field)).alias(f"{field}_len") for field in ("title", "text")]
        staged = self.wh.spark.read.parquet(self.wh.write_scratch(newer.select("*", *lengths), "index-batch"))

        segment = new_load_id()
        length = F.when(F.col("field") == "title", F.col("title_len")).otherwise(F.col("text_len")).alias("len")
        found = postings(staged).join(staged.select("doc_id", "title_len", "text_len"), "doc_id").select(
            "term", "field", _block().alias("block"), "doc_id", "tf", length)
        written = self.wh.stage(self.postings_table, _by_term(found), segment)
        stored = self.wh.spark.read.schema(POSTINGS).parquet(written.location)
        gone = postings(staged.where("replaces IS NOT NULL").select("doc_id", "old.title", "old.text")).groupBy("term", "field").agg((-F.count("*")).alias("n"))
        blocks = self.wh.stage(self.blocks_table, _blocks(stored).unionByName(gone, allowMissingColumns=True), segment)
        counts = stored.groupBy("doc_id").agg(F.count("*").alias("n_postings"))
        rows = staged.drop("old").join(counts, "doc_id", "left").withColumn("n_postings", F.coalesce("n_postings", F.lit(0)))
        self.wh.commit([written, blocks, self.wh.stage(self.documents_table, rows, segment)])
        totals = self.wh.read(self.documents_table).where(F.col(LOAD_ID) == segment).agg(
            F.count_if(F.col("replaces").isNull()), F.count("replaces"),
            F.coalesce(F.sum("n_postings"), F.lit(0)), F.coalesce(F.sum("replaced_postings"), F.lit(0))).first()
        self._list([*map(tuple, listed), (batch, segment, len(listed), *totals)])
        return True

    def _list(self, batches: list[tuple]) -> None:
        self.wh.replace_table(self.batches_table, self.wh.spark.createDataFrame(batches, BATCHES).coalesce(1))

    def merge_segments(self) -> None:
        """Write the current rows of all segments as one, so that searches open fewer files; then forget the old ones."""
        listed, merged = self.batches().collect(), new_load_id()
        kept = self.documents().withColumns({"replaces": F.lit(None).cast("string"), "replaced_postings": F.lit(None).cast("long")})
        left = self._current(self._listed(self.postings_table)).select(POSTINGS.names)
        written = self.wh.stage(self.postings_table, _by_term(left), merged)
        blocks = self.wh.stage(self.blocks_table, _blocks(self.wh.spark.read.schema(POSTINGS).parquet(written.location)), merged)
        self.wh.commit([written, blocks, self.wh.stage(self.documents_table, kept, merged)])
        self._list([(row["batch"], merged, *row[2:]) for row in listed])
        for table in (self.postings_table, self.blocks_table, self.documents_table):
            self.wh.delete_rows(table, F.col(LOAD_ID) != merged)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """(query_id, rank, doc_id, title, score): the ``k`` best current documents of each query by BM25.

        The same ranking as :func:`lakeshore.operators.search.keyword_search` gives on the documents.  The
        most promising blocks are scored first.  Others are read only if they can hold a better hit than
        the ``k``-th best so far.
        """
        asked = query_terms(queries)
        documents = self.documents()
        n, *means = documents.agg(F.count("*"), F.avg("title_len"), F.avg("text_len")).first()
        blocks = self._of_terms(self.blocks_table, asked)
        weights = blocks.groupBy("field", "term").agg(F.sum("n").alias("df")).where("df > 0").join(asked, "term").select(
            "query_id", "field", "term", F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
        weights = self._kept(weights, "query-terms")
        most = blocks.where("block IS NOT NULL").join(weights, ["field", "term"]).groupBy("query_id", "block", "field", "term").agg(
            F.sum("n").alias("n"), (F.first("idf") * F.max(_saturation("max_tf", "min_len", *means))).alias("most"))
        bounds = most.groupBy("query_id", "block").agg(F.sum("most").alias("most"), F.max("n").alias("n"))
        before = Window.partitionBy("query_id").orderBy(F.desc("most"), "block").rowsBetween(Window.unboundedPreceding, -1)
        bounds = self._kept(bounds.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)) < FIRST_LOOK * k), "query-blocks")

        early = self._kept(rank_hits(self._scores(weights, bounds.where("first"), means), "score", k), "first-hits")
        least = early.where(F.col("rank") == k).select("query_id", (F.round("score", 6) - ROUNDING).alias("least"))
        able = bounds.where("NOT first").join(least, "query_id", "left").where("least IS NULL OR most >= least")
        late = self._scores(weights, self._kept(able, "other-blocks"), means)
        best = rank_hits(early.select("query_id", "doc_id", "score").unionByName(late), "score", k)
        return best.join(documents.select("doc_id", "title"), "doc_id").select("query_id", "rank", "doc_id", "title", "score")

    def _kept(self, rows: DataFrame, label: str) -> DataFrame:
        """``rows`` written once, for several readers."""
        return self.wh.spark.read.schema(rows.schema).parquet(self.wh.write_scratch(rows, label))

    def block_postings(self, weights: DataFrame, chosen: DataFrame) -> DataFrame:
        """Current postings of each query's terms (``query_id, field, term``) in its ``chosen`` blocks (``query_id, block``).

        The blocks are named to the file reader; there are no more of them than classes of length.
        """
        blocks = [block for block, in chosen.select("block").distinct().collect()]
        rows = self._current(self._of_terms(self.postings_table, weights).where(F.col("block").isin(blocks)))
        return rows.join(weights, ["field", "term"]).join(chosen.select("query_id", "block"), ["query_id", "block"], "left_semi")

    def _scores(self, weights: DataFrame, chosen: DataFrame, means: list[float | None]) -> DataFrame:
        score = F.sum(F.col("idf") * _saturation("tf", "len", *means)).alias("score")
        return self.block_postings(weights, chosen).groupBy("query_id", "doc_id").agg(score)


def _block() -> Column:
    """A document's class of length; lengths within one differ by less than a fifth, short ones apart."""
    return F.floor(4 * F.log2(1 + F.col("text_len"))).cast("int")


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term", "field", "block").agg(F.count("*").alias("n"), F.max("tf").alias("max_tf"), F.min("len").alias("min_len"))


def _saturation(tf: str, length: str, title: float | None, text: float | None) -> Column:
    """BM25's weight of a term that occurs ``tf`` times; it grows with ``tf`` and falls with the field's length."""
    mean = F.when(F.col("field") == "title", F.lit(title)).otherwise(F.lit(text))
    norm = 1 - BM25_B + BM25_B * F.try_divide(F.col(length).cast("double"), mean)
    return F.col(tf) * (BM25_K1 + 1) / (F.col(tf) + BM25_K1 * norm)


def _by_term(rows: DataFrame) -> DataFrame:
    """Rows in files that each hold a range of terms, in order; a very common term may fill several files."""
    return rows.repartitionByRange("term", "block", "doc_id").sortWithinPartitions("term", "block", "doc_id")


def _put_order(prefix: str = "") -> Column:
    return feed_order_key(*[F.col(prefix + c) for c in ("put_date", "text", "title")])
