"""Join documents whose sets of word shingles are alike, by prefixes under several orders of the shingles.

Two sets that are similar enough differ in few members.  So whatever order all shingles are put in,
the first few of each set must have one in common.  One order lets through many chance meetings; a
pair that passes under several different orders is seldom one.

1. The first order is pseudo-random.  Each document shows somewhat more of its first shingles than it
   has to, so that a similar one shares several of them.
2. The second order puts rare ones first, and applies to what was shown.  Most shingles occur in one
   text only, and those can't meet: an ordinary document drops out here, even if it quotes others.
3. The whole sets of documents that still meet are cut into parts by hash, a few more parts than
   members in which similar sets can differ.  So these have whole parts in common, which texts that
   only quote the same passages hardly ever have.
4. Documents with a common part form clusters, each of which goes to a task.  There, pairs are compared
   in full if they also meet under each of three more orders of their whole sets.
5. A cluster too large for one task is cut into blocks.  Some leaders join every block, so that a
   large group of copies finds itself without all its pairs.  Only documents outside the largest group
   then visit all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import settle
from lakeshore.llm.components import connected_components
from lakeshore.llm.near_dups import _FACTOR, Shingler, _mix
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Words in a shingle, and the least similarity (intersection by union, in percent) of a link.
SHINGLE_WORDS = 5
MIN_PERCENT = 80

#: Shingles that a task holds of one block, and what a document counts besides its own.
BLOCK_SHINGLES, DOCUMENT_WEIGHT = 1_000_000, 250

#: Documents of a large cluster that are compared with all others of it.
LEADERS = 32

#: Hash buckets of the clustered documents, which are broadcast so that most other texts needn't be shuffled.
CLUSTER_BUCKETS = 2**20


def most_missing(size, min_percent: int):
    """How many members of a set of this size a similar set may lack; for numbers, arrays and columns."""
    product = (100 - min_percent) * size
    return F.floor(product / 100) if isinstance(size, Column) else product // 100


def _shared_shown(size, min_percent: int):
    """How many of the shown shingles two similar sets have in common, if the smaller has this size."""
    missing = most_missing(size, min_percent)
    return 1 + (F.floor(missing / 2) if isinstance(size, Column) else missing // 2)


def _shown(text: Column, width: int, min_percent: int) -> Column:
    """(digest, n_shingles, shown) of each text: its first shingles under the pseudo-random order of their hashes."""

    @F.arrow_udf("digest binary, n_shingles long, shown array<long>")
    def show(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(width)
        for batch in batches:
            digests, sizes, shown = [], [], [np.empty(0, np.uint64)]
            for text in batch.cast(pa.binary()):
                words = shingler.words(text.as_py())
                shingles = shingler.shingles(words)
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                sizes.append(len(shingles))
                shown.append(shingles[:most_missing(len(shingles), min_percent) + _shared_shown(len(shingles), min_percent)])
            offsets = np.cumsum([len(x) for x in shown], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(shown).view(np.int64))],
                ["digest", "n_shingles", "shown"])

    return show(text)


def _meeting(signed: DataFrame, min_percent: int) -> DataFrame:
    """``doc_id`` of the documents that meet another one under the first two orders."""
    shown = signed.select("doc_id", F.col("n_shingles").cast("int").alias("n_shingles"), F.explode("shown").alias("shingle"))
    shared = shown.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    document = Window.partitionBy("doc_id")
    ranked = shown.join(shared, "shingle").select(
        "doc_id", "n_shingles", "shingle", F.count("*").over(document).alias("held"), F.row_number().over(document.orderBy("n", "shingle")).alias("at"))
    smallest_partner = F.col("n_shingles") - most_missing(F.col("n_shingles"), min_percent)
    prefix = ranked.where(F.col("at") <= F.col("held") - _shared_shown(smallest_partner, min_percent) + 1).select("doc_id", "shingle")
    prefix = settle(prefix, "rare-prefixes")
    places = prefix.groupBy("shingle").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return prefix.join(places, "shingle", "left_semi").select("doc_id").distinct()


def part_keys(shingles: np.ndarray, min_percent: int) -> np.ndarray:
    """Keys of parts of a set (not empty), of which any two sets that are similar enough share at least one.

    Similar sets lie in the same band of sizes or in neighbouring ones, so a set is cut once for its band
    with the next and once for the previous band with its own.  Of the parts that two sets have in
    common, the largest is never among the ``spare`` smallest parts of either, which are left out.
    """
    step = math.log(100 / min_percent) + 0.01
    band = int(math.log(len(shingles)) / step)
    before, keys = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)]), []
    for lower in (band - 1, band):
        differing = int((100 - min_percent) / min_percent * math.exp((lower + 1) * step) + 1e-6)
        spare = (differing + 3) // 4
        parts = differing + 1 + spare
        sizes = np.bincount(((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), minlength=parts)
        ends = np.cumsum(sizes)
        label = np.arange(parts, dtype=np.uint64) + np.uint64((lower + 1) << 32)
        key = _mix((before[ends] - before[ends - sizes]) * _FACTOR + label)
        keys.append(key[np.argsort(sizes, kind="stable")[spare:]])
    return np.concatenate(keys)


def _sharing_parts(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """(node, first): pairs that connect all texts which have a part of their sets in common."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(width)
        for batch in batches:
            sets = (shingler.shingles(shingler.words(text.as_py())) for text in batch.cast(pa.binary()))
            found = [np.empty(0, np.uint64), *(part_keys(s, min_percent) if len(s) else s for s in sets)]
            yield pa.ListArray.from_arrays(np.cumsum([len(k) for k in found], dtype=np.int32), np.concatenate(found).view(np.int64))

    parts = texts.select("node", F.explode(keys("text")).alias("part"))
    return parts.select("node", F.min("node").over(Window.partitionBy("part")).alias("first")).where("node != first").distinct()


class _Prefixes:
    """An index of the first members of some sets under one order."""

    def __init__(self, members: np.ndarray, owner: np.ndarray, first: np.ndarray, length: np.ndarray, rank: np.ndarray):
        order = np.lexsort((rank[members], owner))
        within = np.arange(len(members)) - first[owner]
        chosen = order[within < length[owner]]
        self.members, self.first, self.length = members[chosen], np.cumsum(length) - length, length
        self.posting = owner[chosen][np.argsort(self.members, kind="stable")]
        self.held = np.bincount(self.members, minlength=len(rank))
        self.starts = np.cumsum(self.held) - self.held

    def meeting(self, i: int, sets: int) -> np.ndarray:
        """Which sets share a first member with set ``i``."""
        own = self.members[self.first[i]:self.first[i] + self.length[i]]
        n = self.held[own]
        out = np.zeros(sets, bool)
        out[self.posting[np.repeat(self.starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        return out


def linked_groups(sets: list[np.ndarray], min_percent: int, asking: np.ndarray | None = None) -> np.ndarray:
    """For each set (not empty) the index of a member of its group; sets are linked if they are similar enough.

    With ``asking`` (a mask) only links with one of these sets are looked for.  Without it, sets that have
    a link are looked up only outside the largest group: any link between two groups has such an end.
    """
    sizes = np.array([len(s) for s in sets])
    first, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sets)), sizes)
    _, members, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ascending = np.arange(len(times), dtype=np.uint64)
    shuffled = ascending * np.uint64(0x9E3779B97F4A7C15) % np.uint64(2**61 - 1)
    length = most_missing(sizes, min_percent) + 1
    orders = [_Prefixes(members, owner, first, length, rank) for rank in (times, ascending, shuffled)]
    group, looked_up = np.arange(len(sets)), np.zeros(len(sets), bool)
    mine = np.zeros(len(times), bool)

    def look_up(i: int) -> None:
        looked_up[i] = True
        able = group != group[i]
        for order in orders:
            able &= order.meeting(i, len(sets))
        others = np.flatnonzero(able)
        if not len(others):
            return
        own, n = members[first[i]:first[i] + sizes[i]], sizes[others]
        mine[own] = True
        ends = np.cumsum(n)
        common = np.add.reduceat(mine[members[np.repeat(first[others] - ends + n, n) + np.arange(ends[-1])]], ends - n, dtype=np.int64)
        mine[own] = False
        similar = others[100 * common >= min_percent * (sizes[i] + n - common)]
        group[np.isin(group, group[similar])] = group[i]

    for i in range(len(sets)) if asking is None else np.flatnonzero(asking):
        if asking is not None or np.count_nonzero(group == group[i]) == 1:
            look_up(i)
    if asking is None:
        for i in np.flatnonzero(~looked_up & (group != np.bincount(group).argmax())):
            look_up(i)
    return group


def _links(dealt: DataFrame, width: int, min_percent: int) -> DataFrame:
    """(node, other): links that connect the groups within each task of ``dealt`` (task columns, node, asks, text)."""

    def link(table: pa.Table) -> pa.Table:
        shingler = Shingler(width)
        sets = [shingler.shingles(shingler.words(text.as_py())) for text in table["text"].cast(pa.binary())]
        full = np.array([i for i, s in enumerate(sets) if len(s)], int)
        nodes, asks = table["node"].to_numpy()[full], table["asks"].to_numpy()[full]
        if len(full):
            group = linked_groups([sets[i] for i in full], min_percent, None if asks.all() else asks)
            others = nodes[group]
        else:
            others = nodes
        return pa.table({"node": nodes[others != nodes], "other": others[others != nodes]})

    return dealt.groupBy("packed", "task", "i", "j").applyInArrow(link, "node long, other long")


def _verified(members: DataFrame, texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """(node, other): links that connect all groups of similar texts; ``members`` has node, root (its cluster) and n_shingles."""
    totals = members.groupBy("root").agg(F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"))
    packs = 1 + (totals.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES
    sized = members.select("node", "root").join(totals.select("root", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int").alias("blocks")), "root")
    sized = settle(sized.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "cluster-blocks")
    small, large = sized.where("blocks = 1"), sized.where("blocks > 1")
    zero = F.lit(0)
    packed = small.select("node", F.lit(True).alias("packed"), F.pmod(F.xxhash64("root"), F.lit(packs)).alias("task"), zero.alias("i"), zero.alias("j"), F.lit(True).alias("asks"))
    order = Window.partitionBy("root").orderBy(F.xxhash64("node", F.lit(1)), "node")
    leaders = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS).select(
        "node", "root", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"))
    alone = large.select("node", "root", "block").unionByName(leaders).distinct().select(
        "node", F.lit(False).alias("packed"), F.col("root").alias("task"), F.col("block").alias("i"), zero.alias("j"), F.lit(True).alias("asks"))
    links = settle(_links(texts.join(packed.unionByName(alone), "node"), width, min_percent), "cluster-links")
    if large.isEmpty():
        return links

    found = connected_components(links).withColumnRenamed("root", "part")
    grouped = settle(large.join(found, "node", "left").withColumn("part", F.coalesce("part", "node")), "cluster-parts")
    largest = grouped.groupBy("root", "part").agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    rest = grouped.join(largest, "root").where("part != largest").select("node", "root", "blocks")
    asked = rest.join(rest.groupBy("root").agg(F.ceil(F.count("*") / (BLOCK_SHINGLES // DOCUMENT_WEIGHT)).cast("int").alias("lots")), "root")
    visits = asked.select("node", "root", F.pmod(F.xxhash64("node", F.lit(2)), F.col("lots")).cast("int").alias("i"),
                          F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("j"), F.lit(True).alias("asks"))
    hosts = large.join(asked.select("root", "lots").distinct(), "root").select(
        "node", "root", F.explode(F.sequence(zero, F.col("lots") - 1)).alias("i"), F.col("block").alias("j"), F.lit(False).alias("asks"))
    met = visits.unionByName(hosts).groupBy("node", "root", "i", "j").agg(F.max("asks").alias("asks"))
    dealt = met.select("node", F.lit(False).alias("packed"), F.col("root").alias("task"), "i", "j", "asks")
    return links.unionByName(_links(texts.join(dealt, "node"), width, min_percent))


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of every document under links of at least ``min_percent`` similarity; no link is missed.

    Takes ``doc_id`` (long) and ``text`` from ``docs``.  Returns one row for each row of ``docs``:
    ``doc_id``, ``n_shingles`` (different shingles) and ``component_id`` (the smallest ``doc_id`` that
    links lead to, itself included).

    Texts without words have no shingles and no links; texts with fewer words than ``width`` have one.
    Rows with one ``doc_id`` are one document with several texts.  Rows without ``doc_id`` take no part.
    """
    ship_package(docs.sparkSession)
    signed = settle(docs.select("doc_id", _shown(F.col("text"), width, min_percent).alias("s")).select("doc_id", "s.*"), "shown-shingles")
    known = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    bucket = F.pmod(F.xxhash64("node"), F.lit(CLUSTER_BUCKETS)).alias("bucket")

    def texts_of(nodes: DataFrame) -> DataFrame:
        """(node, text) of these documents, and of few others."""
        return docs.select(F.col("doc_id").alias("node"), "text").select("*", bucket).join(
            F.broadcast(nodes.select(bucket).distinct()), "bucket", "left_semi").drop("bucket")

    ids = known.select("doc_id", "digest", "n_shingles")
    same_words = ids.groupBy("digest").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"))
    met = _meeting(known, min_percent).withColumnRenamed("doc_id", "node")
    met = settle(met.join(same_words.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node"), "meeting-documents")
    clusters = connected_components(_sharing_parts(texts_of(met), width, min_percent))
    members = settle(clusters.join(met, "node"), "cluster-members")
    copies = ids.join(same_words.select("digest", "node"), "digest").where("doc_id != node").select("node", "doc_id")
    groups = connected_components(copies.union(_verified(members, texts_of(members), width, min_percent)))
    return signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles; see :func:`similar_documents`."""
    return similar_documents(read_table(spark, base, "documents"), width=4, min_percent=85)
