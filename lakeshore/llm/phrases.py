"""Find phrases of two to five words that occur far more often than their parts would lead one to expect.

All phrases of a corpus form the suffix tree of its words, cut off at five levels.  The tree is far
too large for one task, so it is partitioned vertically: suffixes are dealt out by the words they
begin with, in groups that fit a memory budget, and every group builds its part of the tree alone.

1. Frequent words get numbers, the most frequent first.  A rarer word can't be part of a phrase.
2. A suffix that begins with an ordinary word goes to the group of that word.  Very frequent words
   would exceed the budget, so their prefixes are extended by another word or two.
3. A group sorts its suffixes, which puts the leaves of its subtree in order.  A phrase's count is the
   total of the leaves below it.
4. Only the counts of frequent phrases leave a group.  Joins on them find the parts of each phrase,
   its score, and the longer phrases that make it redundant.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.common import release_memory, settle
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Words in the longest phrase, the fewest occurrences of a candidate, and phrases reported per language.
LONGEST, MIN_COUNT, TOP = 5, 100, 2_000

#: Suffixes that a group should hold, and that a task takes from its texts at a time.
GROUP_SUFFIXES, CHUNK_WORDS = 1_500_000, 500_000

#: A larger vocabulary isn't broadcast: words then meet their numbers in a join.
MAX_BROADCAST_WORDS = 2_000_000

_DISTINCT_WORDS = 200_000
_BREAK = b"\xff"  # not a byte of UTF-8
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)


def split_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text, and a break between any two pieces."""
    return (text or b"").translate(_TABLE).replace(_BREAK, b" \xff ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n): occurrences of every word of ``docs`` (lang, text) in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                words.pop(_BREAK, None)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                                                  pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                found.setdefault(lang, Counter()).update(split_words(text.as_py()))
                if len(found[lang]) > _DISTINCT_WORDS:
                    yield from flush()
        yield from flush()
        release_memory()

    return docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(frequent: DataFrame) -> DataFrame:
    """``frequent`` (lang, word, n) with numbers from 1, the most frequent word first."""
    rows = frequent.select("lang", "word", "n").orderBy(F.desc("n"), "lang", "word").rdd.zipWithIndex()
    schema = T.StructType([*frequent.select("lang", "word", "n").schema.fields, T.StructField("id", T.IntegerType())])
    return settle(rows.map(lambda x: (*x[0], x[1] + 1)).toDF(schema), "phrase-words")


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        return 0


def _word_numbers(docs: DataFrame, words: DataFrame, size: int) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """Rows, and a function that turns batches of them into ``ids``: per text the numbers of its words as 32-bit integers, 0 for rare words and breaks."""
    if size <= MAX_BROADCAST_WORDS:
        numbers: dict[str, _Numbers] = {}
        for lang, word, number in words.select("lang", "word", "id").toLocalIterator():
            numbers.setdefault(lang, _Numbers())[word.encode()] = number
        known = docs.sparkSession.sparkContext.broadcast(numbers)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [np.fromiter(map(known.value.get(lang, _Numbers()).__getitem__, split_words(text.as_py())), np.int32).tobytes()
                       for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["ids"])

        return docs.select("lang", "text"), look_up

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([[None if w == _BREAK else w.decode() for w in split_words(t.as_py())] for t in texts.cast(pa.binary())], pa.list_(pa.string()))

    @F.arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        return pa.array([np.array(x, np.int32).tobytes() for x in ids.to_pylist()], pa.binary())

    numbered = docs.select("lang", split("text").alias("words"), F.monotonically_increasing_id().alias("text_id"))
    placed = numbered.select("lang", "text_id", F.posexplode("words").alias("at", "word"))
    joined = placed.join(words.select("lang", "word", "id"), ["lang", "word"], "left")
    in_order = F.array_sort(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).alias("id"))))
    return joined.groupBy("text_id").agg(in_order.alias("words")).select(pack(F.col("words.id")).alias("ids")), iter


def _subtree(suffixes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different suffixes (rows of word numbers) in order, how often each occurs, and how many words it shares with the one before."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, times = suffixes[order], times[order]
    shared = np.zeros(len(suffixes), np.int8)
    if len(suffixes):
        shared[1:] = np.logical_and.accumulate(suffixes[1:] == suffixes[:-1], axis=1).sum(axis=1)
    leaves = np.flatnonzero(shared < LONGEST)
    return suffixes[leaves], np.add.reduceat(times, leaves) if len(leaves) else times, shared[leaves]


def _suffixes(ids: np.ndarray, places: int) -> np.ndarray:
    """The suffix at each of the first ``places`` places of ``ids``: up to five numbers before the next 0, two at least."""
    padded = np.concatenate([ids, np.zeros(LONGEST - 1, np.int32)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, LONGEST)[:places]
    rows = rows[(rows[:, 0] > 0) & (rows[:, 1] > 0)].copy()
    for level in range(2, LONGEST):
        rows[rows[:, level - 1] == 0, level] = 0
    return rows


def _group_of(rows: np.ndarray, counts: np.ndarray, budget: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each suffix, and over how many groups its pair of first words is spread.

    ``counts`` has the occurrences of the most frequent words, from word 1 on, down to an eighth of the
    budget.  A prefix is as long as it has to be: one of these words takes in the next, and a pair that
    may exceed the budget by itself is spread by its third word.
    """
    times = np.append(counts, 0)
    rarer = np.minimum(rows[:, :2].max(axis=1) - 1, len(counts))
    spread = 1 + times[rarer] // budget
    frequent = rows[:, 0] <= len(counts)
    third = _scattered(rows[:, 2]) % spread.astype(np.uint64)
    pair = _scattered(rows[:, 0]) ^ _scattered(np.where(frequent, rows[:, 1], 0)) >> np.uint64(1)
    return ((_scattered(pair) + third) % np.uint64(groups)).astype(np.int64), spread


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)


def _dealt_suffixes(rows: DataFrame, read: Callable, counts: np.ndarray, budget: int, groups: int) -> DataFrame:
    """(grp, suffixes, times): the suffixes of all texts by group; equal ones are counted before they are shuffled.

    ``rows`` and ``read`` come from :func:`_word_numbers`.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            everything = np.concatenate([*held, np.zeros(1, np.int32)])
            for start in range(0, len(everything), CHUNK_WORDS):
                rows = _suffixes(everything[start:start + CHUNK_WORDS + LONGEST - 1], CHUNK_WORDS)
                if not len(rows):
                    continue
                rows, times, _ = _subtree(rows, np.ones(len(rows), np.int64))
                group, _ = _group_of(rows, counts, budget, groups)
                order = np.argsort(group, kind="stable")
                rows, times, group = rows[order], times[order].astype(np.int32), group[order]
                found, starts = np.unique(group, return_index=True)
                ends = [*starts[1:], len(group)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found, pa.int64()),
                    pa.array([rows[a:b].T.tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    pa.array([times[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())], ["grp", "suffixes", "times"])
            held.clear()

        for batch in read(batches):
            for text in batch["ids"]:
                held += [np.frombuffer(text.as_py(), np.int32), np.zeros(1, np.int32)]
                size += len(held[-2])
                if size >= CHUNK_WORDS:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()
        release_memory()

    return rows.mapInArrow(deal, "grp long, suffixes binary, times binary")


def count_phrases(dealt: DataFrame, counts: np.ndarray, budget: int, min_count: int) -> DataFrame:
    """(words, a): every phrase of two to five word numbers that occurs ``min_count`` times or more."""

    def count(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_py(), np.int32).reshape(LONGEST, -1).T for x in table["suffixes"]])
        times = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in table["times"]]).astype(np.int64)
        leaves, times, shared = _subtree(rows, times)
        _, spread = _group_of(leaves, counts, budget, 1)
        parts = []
        for length in range(2, LONGEST + 1):
            nodes = np.flatnonzero(shared < length)
            total = np.add.reduceat(times, nodes)
            # Other groups hold the rest of a pair that is spread.
            wanted = (total >= min_count) | ((length == 2) & (spread[nodes] > 1))
            wanted &= leaves[nodes, length - 1] > 0
            found = leaves[nodes[wanted], :length]
            offsets = np.arange(len(found) + 1, dtype=np.int32) * length
            parts.append(pa.table([pa.ListArray.from_arrays(offsets, found.ravel()), pa.array(total[wanted])], ["words", "a"]))
        return pa.concat_tables(parts)

    counted = dealt.groupBy("grp").applyInArrow(count, "words array<int>, a long")
    return counted.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exactly."""
    a, n, left, right = (x.cast("decimal(20,0)") for x in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def _with_scores(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, n, score): each phrase cut where its parts explain it best."""
    parts = phrases.unionByName(words.select(F.array("id").alias("words"), F.col("n").alias("a")))
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    known = cuts.join(parts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left").join(
        parts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    of_lang = words.select(F.col("id").alias("first"), "lang").join(totals, "lang")
    scored = known.withColumn("first", F.col("words")[0]).join(of_lang, "first").withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    return scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def _not_redundant(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that never occur without one more word on the same side."""
    shorter = F.size("words") - 1
    inner = phrases.where(shorter > 1).select("a", F.explode(F.array(F.slice("words", F.lit(1), shorter), F.slice("words", F.lit(2), shorter))).alias("words"))
    return phrases.join(inner, ["words", "a"], "left_anti")


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with the column ``phrase``, their words joined by spaces."""
    placed = phrases.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
    in_order = F.array_sort(F.collect_list(F.struct("at", "word")))
    return phrases.join(placed.groupBy("words").agg(F.array_join(in_order.getField("word"), " ").alias("phrase")), "words")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than their parts suggest.

    Takes ``text`` and ``lang`` from ``docs``.  Words are runs of characters other than spaces and tabs, with A-Z
    in lower case; phrases don't cross ``. , ; : ! ?`` or line ends.  A null text has no words, and a null
    language is ``und``.  Rows count each time they occur.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts
    of its lowest-scoring cut, all words of the language ``n`` and ``score`` = floor(1000 * a * n / (l * r)).
    A phrase that always occurs inside one longer candidate is left out.  Equal scores stand by ``a``,
    largest first, then by phrase.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = settle(count_words(docs), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = _numbered(counted.where(F.col("n") >= min_count))
    size, places = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most eight words for each group.
    often = np.array([n for n, in words.where(F.col("n") > GROUP_SUFFIXES // 8).orderBy("id").select("n").collect()], np.int64)
    groups = 1 + places // GROUP_SUFFIXES
    dealt = _dealt_suffixes(*_word_numbers(docs, words, size), often, GROUP_SUFFIXES, groups)
    phrases = settle(count_phrases(dealt, often, GROUP_SUFFIXES, min_count), "phrase-counts")

    order = [F.desc("score"), F.desc("a")]
    scored = _not_redundant(phrases).select("words").join(_with_scores(phrases, words, totals), "words")
    best = settle(scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top), "best-phrases")
    ranked = _spelled(best, words).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_job(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in ``documents``; see :func:`mine_phrases`."""
    return mine_phrases(read_table(spark, base, "documents"))
