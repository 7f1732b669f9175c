"""Judge the quality of documents by plain rules and by how much they resemble trusted ones.

Words and pairs of neighbouring words are hashed into a fixed number of buckets.  Two multinomials over
the buckets, one of trusted documents and one of the whole corpus, give each bucket the logarithm of
its likelihood ratio.  A document's score is the mean over its n-grams, so length doesn't matter, and
every document is kept or dropped by the same threshold.  Each trusted document counts for both the
ratios and the threshold: for the latter it is scored by ratios of the half that it isn't in.  All of it
is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import settle
from lakeshore.sources.tables import read_table

#: Buckets of the multinomials, and the count that each bucket has besides its own.
BUCKETS, PRIOR = 10_000, 1.0

#: The threshold lies this far below the score that all but this share of the trusted documents reach.
MARGIN, MISSED_SHARE = 0.02, 0.001

#: Bits for each trusted id in the bitmaps that find their documents, the bits of one bitmap, and the most bitmaps (128 MB).
BITS_PER_ID, BITMAP_BITS, MAX_BITMAPS = 32, 32_768, 32_768

#: Places that scores are rounded to for the threshold, so that its state stays small whatever their number.
SCORE_PLACES = 3

#: A text fails with fewer words, or with more than this share of them inside repeated three-word windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

#: In texts with more words, three-word windows are compared by their whole hashes.
LONG_TEXT = 4_096

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _hashed_windows(hashes: Column, width: int, use: Callable[[Column, Column], Column] = lambda h, i: h) -> Column:
    """``use(hash, place)`` for each run of ``width`` neighbours in an array of hashes."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: use(F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))), i))


def _repeated_places(hashes: Column) -> Column:
    """Places of the three-word windows that occur at least twice, compared by their whole hashes."""
    windows = F.sort_array(_hashed_windows(hashes, 3, lambda h, i: F.struct(h.alias("window"), i.cast("long").alias("place"))))

    def repeated(held: Column) -> Column:
        return F.filter(held, lambda w, i: (w["window"] == F.get(held, i - 1)["window"]) | (w["window"] == F.get(held, i + 1)["window"]))

    return F.transform(_let(windows, repeated), lambda w: w["place"])


def _with_repeated_words(hashed: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that the text holds at least twice.

    A window becomes one number, its place in the low bits and its hash above them.  In order, equal
    windows are neighbours, and plain numbers sort fast.  The places of a long text would leave too few
    bits to tell its many windows apart, so there hash and place stay separate.
    """
    places = F.expr("shiftleft(1L, cast(ceil(log2(size(hashes) + 1)) as int)) - 1")
    windows = _hashed_windows(F.col("hashes"), 3, lambda h, i: h.bitwiseAND(F.bitwise_not("places")).bitwiseOR(i.cast("long")))
    ordered = hashed.withColumn("places", places).withColumn("windows", windows).withColumn("windows", F.sort_array("windows"))

    def same(window: Column, other: Column) -> Column:
        return window.bitwiseOR(F.col("places")) == other.bitwiseOR(F.col("places"))

    repeated = F.filter("windows", lambda w, i: same(w, F.get("windows", i - 1)) | same(w, F.get("windows", i + 1)))
    placed = ordered.withColumn("repeated", repeated).withColumn(
        "repeated", F.sort_array(F.when(F.size("hashes") > LONG_TEXT, _repeated_places(F.col("hashes"))).otherwise(
            F.transform("repeated", lambda w: w.bitwiseAND(F.col("places"))))))
    covered = F.aggregate(F.transform("repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, step: total + step)
    return placed.withColumn("n_repeat_words", covered).drop("places", "windows", "repeated")


def with_hashes(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``words`` and ``hashes`` of each text's words."""
    worded = docs.select(F.struct("*").alias("row"), words_of(F.col("text")).alias("words"))
    return worded.select("row", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))


def _ngrams(hashes: Column) -> Column:
    """Hashes of all words and word pairs."""
    return F.concat(hashes, _hashed_windows(hashes, 2))


def _bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def _mark_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``found``, whether their ``doc_id`` is among ``ids``; no text is shuffled to tell.

    Each id sets the bit that its hash points to.  Documents that meet such a bit by chance are few; a join
    of ids alone lists them.
    """
    bitmaps = min(MAX_BITMAPS, ids.count() * BITS_PER_ID // BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS).alias("bitmap"), F.pmod(place, F.lit(BITMAP_BITS)).alias("bit")
    held = ids.select(bitmap, bit).groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("held"))
    byte = F.conv(F.hex(F.substring("held", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = F.col("doc_id").isNotNull() & F.col("held").isNotNull() & (F.getbit(byte, F.pmod("bit", F.lit(8)).cast("int")) == 1)
    marked = docs.select("*", bitmap, bit).join(F.broadcast(held), "bitmap", "left").select(*docs.columns, met.alias("met"))
    by_chance = settle(marked.where("met").select("doc_id").distinct().join(ids, "doc_id", "left_anti"), "untrusted-ids")
    return marked.join(by_chance.withColumn("by_chance", F.lit(True)), "doc_id", "left").select(
        *docs.columns, (F.col("met") & F.col("by_chance").isNull()).alias("found"))


def _trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(half, text) of all documents; ``half`` is 0 or 1 by a hash of the id for trusted ones, and null for others."""
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    half = F.when(F.col("found"), F.pmod(F.xxhash64(F.lit("trusted"), "doc_id"), F.lit(2)).cast("int")).alias("half")
    return _mark_ids(docs.select("doc_id", "text"), ids).select(half, "text")


def _bucket_counts(hashed: DataFrame, part: Column, parts: int = 2) -> list[list[int]]:
    """For each part, numbered from 0, the number of n-grams in every bucket."""
    ngrams = hashed.select(part.alias("part"), F.explode(_ngrams(F.col("hashes"))).alias("ngram"))
    counts = [[0] * BUCKETS for _ in range(parts)]
    # One number as the key costs less than two.
    for r in ngrams.groupBy((F.col("part") * BUCKETS + _bucket(F.col("ngram"))).alias("place")).agg(F.count("*").alias("n")).collect():
        counts[r.place // BUCKETS][r.place % BUCKETS] = r.n
    return counts


def log_ratios(good: list[int], every: list[int]) -> Column:
    """The log-likelihood ratio of every bucket as an array, from the counts of trusted and of all documents."""
    goods, all_ = (sum(counts) + PRIOR * BUCKETS for counts in (good, every))
    ratios = ",".join(f"{math.log((g + PRIOR) / goods) - math.log((n + PRIOR) / all_):.5f}" for g, n in zip(good, every))
    return F.split(F.lit(ratios), ",").cast("array<double>")


def _score(ratios: Column) -> Column:
    """The mean ratio over a text's n-grams; 0 without words."""
    total = F.aggregate(_ngrams(F.col("hashes")), F.lit(0.0), lambda sum_, ngram: sum_ + F.get(ratios, _bucket(ngram)))
    return F.when(F.size("words") > 0, total / (2 * F.size("words") - 1)).otherwise(0.0)


def _threshold(good: DataFrame, halves: list[list[int]], every: list[int]) -> float:
    """The least score to keep, from all trusted documents, each scored by the ratios of the other half."""
    if not all(map(any, halves)):
        return -math.inf
    first, second = (log_ratios(half, every) for half in halves)
    score = F.when(F.col("row.half") == 0, _score(second)).otherwise(_score(first))
    reached = good.where(F.size("words") >= MIN_WORDS).agg(F.percentile(F.round(score, SCORE_PLACES), F.lit(MISSED_SHARE))).first()[0]
    return -math.inf if reached is None else reached - MARGIN


def judge_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of documents known to be good.
    Returns ``row`` (a struct of all columns of ``docs``); ``n_words``; ``word_chars``, code points in
    words; ``n_symbols``, characters that prose rarely has; ``n_dup_lines``, lines with a word that
    repeat an earlier line; ``n_repeat_words``, words inside three-word windows that the text holds
    twice or more; ``base_failed``, whether the plain rules drop the text; ``score``; ``kept``.

    A null text has no words and fails.  Without trusted documents only the plain rules count.
    """
    hashed = with_hashes(docs)
    marked = with_hashes(_trusted_texts(docs, trusted))
    *halves, others = _bucket_counts(marked, F.coalesce("row.half", F.lit(2)), parts=3)
    good = [sum(counts) for counts in zip(*halves)]
    every = [sum(counts) for counts in zip(good, others)]
    ratios = log_ratios(good, every)
    threshold = _threshold(marked.where("row.half IS NOT NULL"), halves, every)
    text = F.coalesce("row.text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = _with_repeated_words(hashed).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _score(ratios).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = F.struct("row", *MEASURES, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept"))
    # A filter on the result can't move below this step, where it would compute the measures once more.
    return measured.select(F.explode(F.array(judged)).alias("judged")).select("judged.*")


def trusted_labels(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose label says that their quality is good."""
    return read_table(spark, base, "labels").where("quality = 1").select("doc_id")


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdicts for all documents; documents labelled as good are the trusted ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return judge_documents(docs, trusted_labels(spark, base)).select("row.doc_id", *MEASURES, "base_failed", "kept", "score")
