"""Mix sources so that each contributes its target number of words.

The words of a source, one document after another, are packed into blocks of fixed length.  The mix
is written in shards of a fixed number of slots, and a multinomial draw says how many slots of a
shard go to each source.  The slots of a source are numbered over all shards; each number leads through
a pseudorandom permutation of the source's blocks to the block that fills it, so every block is used
once before any is used again.  Slots and documents then meet in a join on the block's index.

Draws scatter around their mean, so slots that one source drew beyond its target pass to sources that
drew too few, and the last slot of a source is cut where the target is reached.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import WORD, count_words, settle
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Words in a block, and slots (blocks) in a shard of the mix.
BLOCK_WORDS, SHARD_SLOTS = 1_024, 1_024

#: Documents of one source whose words are summed up by one task, on average.
BUCKET_ROWS = 2_000

SEED = 20_240_607


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    """Weights that repeat a cycle over the sources in the order given."""
    return [cycle[i % len(cycle)] for i in range(len(sources))]


def fill_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words that each source should contribute.

    Sources share ``share`` times all words by weight.  None gives more than ``most`` times its own
    words; what is left over goes to the others by weight, until no target is too high.
    """
    limits, targets = most * sizes, np.zeros(len(sizes))
    free, left = np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        targets[free] = left * weights[free] / weights[free].sum()
        high = free & (targets > limits)
        if not high.any():
            break
        targets[high] = limits[high]
        left, free = left - limits[high].sum(), free & ~high
    return targets


@dataclass(frozen=True)
class Recipe:
    """Per source, in order: its name, its words and its target; the arrays go to executors."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // BLOCK_WORDS)

    @property
    def slots(self) -> np.ndarray:
        """Slots that each source needs: whole passes over its blocks, then part of one."""
        passes, rest = np.divmod(self.targets.astype(np.int64), np.maximum(self.sizes, 1))
        return passes * self.blocks + -(-rest // BLOCK_WORDS)


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each index below its ``count`` in a pseudorandom order that ``key`` chooses.

    Four Feistel rounds permute a power of four; an index that leaves the range goes through again.
    """
    half = (np.ceil(np.log2(np.maximum(count, 2))).astype(np.int64) + 1) // 2
    mask, out, todo = (1 << half) - 1, index.copy(), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for i in range(4):
            mixed = (right.astype(np.uint64) + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(31)
            left, right = right, left ^ (mixed.astype(np.int64) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = out >= count
    return out


def _drawn_slots(spark: SparkSession, recipe: Recipe) -> DataFrame:
    """(shard, source, first, n): how many slots of a shard each source draws, and the number of its first."""
    slots = recipe.slots
    total = int(slots.sum())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                size = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                counts = np.random.default_rng([SEED, shard]).multinomial(size, slots / total)
                held = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(held), shard), "source": held, "n": counts[held]})

    drawn = spark.range(-(-total // SHARD_SLOTS)).mapInArrow(draw, "shard long, source long, n long")
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return drawn.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))


def _filled_slots(drawn: DataFrame, recipe: Recipe) -> DataFrame:
    """(shard, source, pass, block, words): the block that fills each slot, and how many of its words count."""
    slots, blocks, sizes, targets = recipe.slots, recipe.blocks, recipe.sizes, recipe.targets.astype(np.int64)
    counts = np.zeros(len(slots), np.int64)
    for source, n in drawn.groupBy("source").agg(F.sum("n")).collect():
        counts[source] = n
    over, under = np.maximum(counts - slots, 0), np.maximum(slots - counts, 0)
    over_start, under_end = np.cumsum(over) - over, np.cumsum(under)

    @F.arrow_udf("source long, pass long, block long, words long")
    def fill(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            source, number = (a.to_numpy(zero_copy_only=False).copy() for a in batch)
            extra = number >= slots[source]
            passed_on = over_start[source[extra]] + number[extra] - slots[source[extra]]
            taker = np.searchsorted(under_end, passed_on, side="right")
            source[extra], number[extra] = taker, counts[taker] + passed_on - (under_end - under)[taker]
            turn, index = np.divmod(number, blocks[source])
            full = sizes[source] // BLOCK_WORDS
            block = np.where(index < full, permuted(np.minimum(index, np.maximum(full - 1, 0)), np.maximum(full, 1), source), full)
            words = np.minimum(targets[source] - turn * sizes[source] - index * BLOCK_WORDS, BLOCK_WORDS)
            yield pa.StructArray.from_arrays([pa.array(c) for c in (source, turn, block, words)], ["source", "pass", "block", "words"])

    numbered = drawn.select("shard", "source", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("number"))
    return numbered.select("shard", fill("source", "number").alias("slot")).select("shard", "slot.*")


def _placed(sized: DataFrame, rows: int) -> DataFrame:
    """Add ``start``, the words of the same source before each document.

    Sums run within buckets of a source, then over the buckets, so no task sees a whole source.
    """
    bucketed = sized.withColumn("bucket", F.pmod("mark", F.lit(1 + rows // BUCKET_ROWS)))
    sums = bucketed.groupBy("source_index", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source_index").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_index", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_index", "bucket").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    return summed.join(offsets, ["source_index", "bucket"]).withColumn("start", F.col("start") + F.col("offset")).drop("bucket", "offset")


def _mark() -> Column:
    return F.xxhash64("doc_id", "source", "text").alias("mark")


def mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycled_weights, share: float = 1.5, most: float = 2) -> DataFrame:
    """What the mix takes from every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` gets the sources in order of code
    points, null last, and gives their weights.  Names, sizes and weights of the sources pass through
    the driver.  See :func:`fill_targets` for ``share`` and ``most``.

    Returns one row for each row of ``docs``: ``doc_id``; ``size``, its words; ``source_size`` and
    ``target`` of its source; ``taken``, the words that the mix takes, repeats counted; ``mark``, a
    hash of the row; ``pieces`` (shard, pass, first word, words), the places they go to.  A null or
    empty text has no words.  Reruns over the same rows agree.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = settle(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), _mark()), "mix-sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, (r[0] or "").encode()))
    names, sizes = [r[0] for r in totals], np.array([r[1] for r in totals], np.int64)
    recipe = Recipe(names, sizes, fill_targets(sizes, np.array(weights(names), float), share, most))
    listed = spark.createDataFrame([(n, i, int(s), float(t)) for i, (n, s, t) in enumerate(zip(names, sizes, recipe.targets, strict=True))],
                                   "name string, source_index long, source_size long, target double")
    placed = _placed(sized.join(listed, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"), sum(r[2] for r in totals))

    slots = _filled_slots(_drawn_slots(spark, recipe), recipe).withColumnRenamed("source", "slot_source")
    end = F.col("start") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}")))
    parts = placed.select("*", F.explode(blocks).alias("part")).withColumn("at", F.greatest("start", F.col("part") * BLOCK_WORDS))
    held = F.least(end, (F.col("part") + 1) * BLOCK_WORDS) - F.col("at")
    words = F.least(held, F.col("words") - (F.col("at") - F.col("part") * BLOCK_WORDS))
    met = parts.join(slots, (F.col("source_index") == F.col("slot_source")) & (F.col("part") == F.col("block")), "left")
    piece = F.when(F.col("words").isNotNull() & (words > 0), F.struct("shard", "pass", (F.col("at") - F.col("start")).alias("first"), words.alias("words")))
    keys = ["source_index", "start", "mark", "doc_id", "size", "source_size", "target"]
    # A start belongs to one document of its source, except among those without words.
    taken = met.groupBy(keys).agg(F.collect_list(piece).alias("pieces"))
    none = placed.where("size = 0").select(*keys, F.array().cast(taken.schema["pieces"].dataType).alias("pieces"))
    total = F.aggregate("pieces", F.lit(0).cast("long"), lambda sum_, p: sum_ + p.words)
    return taken.unionByName(none).select("doc_id", "size", "source_size", "target", total.alias("taken"), "mark", "pieces")


def cut_pieces(text: Column, pieces: Column) -> Column:
    """The texts of a document's pieces; neighbours of one pass stay together."""

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find = re.compile(WORD).finditer
        for texts, lists in batches:
            out = []
            for text, wanted in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
                places = [m.span() for m in find(text)] if wanted else []
                runs: list[list[int]] = []
                for turn, first, words in sorted((p["pass"], p["first"], p["words"]) for p in wanted or ()):
                    if runs and runs[-1][0] == turn and runs[-1][2] == first:
                        runs[-1][2] += words
                    else:
                        runs.append([turn, first, first + words])
                out.append([text if b - a == len(places) else text[places[a][0]:places[b - 1][1]] for _, a, b in runs])
            yield pa.array(out, pa.list_(pa.string()))

    return cut(text, pieces)


def mixed_texts(docs: DataFrame, **recipe: object) -> DataFrame:
    """The mix as documents: ``row`` (a struct of all columns of ``docs``) and ``text``, a stretch that the mix takes.

    A document comes as often as it is taken, whole or in parts.  Rows that agree in ``doc_id``,
    ``source`` and ``text`` are taken together, with the other columns of one of them.  Takes the
    arguments of :func:`mix`.
    """
    taken = mix(docs, **recipe).where("taken > 0").groupBy(F.col("mark").alias("taken_mark"), F.col("doc_id").alias("taken_id")).agg(
        F.flatten(F.collect_list("pieces")).alias("pieces"))
    rows = docs.select(F.struct("*").alias("row"), _mark())
    one = Window.partitionBy("mark", "row.doc_id").orderBy("mark")
    rows = rows.withColumn("number", F.row_number().over(one)).where("number = 1")
    joined = rows.join(taken, (F.col("mark") == F.col("taken_mark")) & F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return joined.select("row", F.explode(cut_pieces(F.col("row.text"), F.col("pieces"))).alias("text"))


def mixing_job(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of 150% of all words takes from every document.

    Sources weigh 5, 2 and 1 in turn, and no text is used more than twice.  Columns: ``doc_id``,
    ``size``, ``source_size``, ``target`` and ``taken``; see :func:`mix`.
    """
    return mix(read_table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")
