"""Group documents whose sets of word shingles are nearly equal.

1. Texts with the same words become one node, so thousands of plain copies cost no comparisons.
2. Fast similarity sketching summarises a node's shingles: in each round every shingle falls into a
   hashed bin, and a bin keeps the smallest hash of the first round that reached it; after as many
   rounds as there are bins, the bins are filled one by one, so every coordinate has a value.
3. Nodes that agree on all coordinates of a band are candidates.  Each points to the smallest node of
   its band, and the components of these edges are clusters that hold every probable link.
4. Clusters are verified on full shingle sets with an inverted index.  Small ones are packed together,
   large ones are cut into blocks that are compared pair by pair.  Only links between nodes leave a
   task, never all pairs, and their components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import settle, shuffle_partitions
from lakeshore.llm.components import connected_components
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Words in a shingle, and the least similarity (intersection by union, in percent) of a link.
SHINGLE_WORDS = 5
MIN_PERCENT = 80

#: Bands and coordinates in each: a pair at 80% shares no band once in two million times.
BANDS, ROWS = 28, 4
COORDINATES = BANDS * ROWS

#: Shingles that a verifying task holds of one block, and what a document counts besides its own.
BLOCK_SHINGLES, DOCUMENT_WEIGHT = 1_000_000, 250

#: Hash buckets of the candidates, which are broadcast so that most other texts needn't be shuffled.
CANDIDATE_BUCKETS = 2**20

_WORDS_REMEMBERED = 100_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORDS_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Turns texts (UTF-8) into hashed shingles of lower-cased words."""

    def __init__(self, width: int):
        self.width, self.hashes = width, _WordHashes()

    def words(self, text: bytes | None) -> list[bytes]:
        return (text or b"").lower().split()  # bytes: A-Z and ASCII white space only

    def shingles(self, words: list[bytes]) -> np.ndarray:
        """The different shingles; fewer words than the width make one, no words none."""
        if not words:
            return np.empty(0, np.uint64)
        hashed = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        out = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            out = _mix(out * _FACTOR + hashed[i:len(hashed) - width + 1 + i])
        return np.unique(out)


_ROUND_SEEDS = _mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * _FACTOR)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The similarity sketch of a set that isn't empty; two sets agree on a coordinate as often as they are similar."""
    t, low = COORDINATES, np.uint64(2**56 - 1)
    out, done = np.zeros(t, np.uint64), np.zeros(t, bool)
    step, start = -(-5 * t // len(shingles)), 0
    bounds = np.arange(t, dtype=np.uint64) << np.uint64(56)
    while not done.all():
        rounds = np.arange(start, min(start + step, 2 * t), dtype=np.uint64)
        hashed = _mix(shingles[:, None] ^ _ROUND_SEEDS[rounds])
        bins = np.where(rounds < t, (hashed >> np.uint64(32)) * np.uint64(t) >> np.uint64(32), rounds - np.uint64(t))
        keys = np.sort((bins << np.uint64(56) | rounds << np.uint64(48) | hashed & np.uint64(2**48 - 1)).ravel())
        first = keys[np.minimum(np.searchsorted(keys, bounds), len(keys) - 1)]
        new = ~done & (first >> np.uint64(56) == np.arange(t))
        out[new], done[new], start = first[new] & low, True, start + step
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        key = _mix(key * _FACTOR + column)
    return key.view(np.int64)


def signature(text: Column, width: int) -> Column:
    """(digest, n_shingles, bands) of each text; a text without words has no digest and no bands."""

    @F.arrow_udf("digest binary, n_shingles long, bands array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(width)
        for batch in batches:
            digests, sizes, bands = [], [], [np.empty(0, np.int64)]
            for text in batch.cast(pa.binary()).to_pylist():
                words = shingler.words(text)
                shingles = shingler.shingles(words)
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                sizes.append(len(shingles))
                if words:
                    bands.append(band_keys(sketch(shingles)))
            offsets = np.cumsum([0] + [BANDS * (n > 0) for n in sizes], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(bands))],
                ["digest", "n_shingles", "bands"])

    return sign(text)


def similar_groups(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the index of its group's first member; sets are linked if they are similar enough.

    A set's overlaps with all others come from an inverted index.  Sets that already have a link are
    looked up only if they are outside the largest group: any link between groups has such an end.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, ids, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posting = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ids, kind="stable")]
    starts = np.cumsum(held) - held
    group = np.arange(len(sets))
    looked_up = np.zeros(len(sets), bool)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def look_up(i: int) -> np.ndarray:
        own = ids[ends[i] - sizes[i]:ends[i]]
        n = held[own]
        at = np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        others, common = np.unique(posting[at], return_counts=True) if len(at) < len(sets) else (slice(None), np.bincount(posting[at], minlength=len(sets)))
        linked = np.arange(len(sets))[others][100 * common >= min_percent * (sizes[i] + sizes[others] - common)]
        looked_up[i] = True
        for j in linked:
            a, b = sorted((root(i), root(int(j))))
            group[b] = a
        return linked

    reached = np.zeros(len(sets), bool)
    for i in range(len(sets)):
        if not reached[i]:
            reached[look_up(i)] = True
    roots = np.array([root(i) for i in range(len(sets))])
    for i in np.flatnonzero(~looked_up & (roots != np.bincount(roots).argmax())):
        look_up(int(i))
    return np.array([root(i) for i in range(len(sets))])


def _verified_links(candidates: DataFrame, width: int, min_percent: int) -> DataFrame:
    """(node, to): links within each verifying group of ``candidates`` (task columns, node, text)."""

    def verify(table: pa.Table) -> pa.Table:
        shingler = Shingler(width)
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        texts = table["text"].cast(pa.binary()).to_pylist()
        sets = [shingler.shingles(shingler.words(texts[i])) for i in order]
        full = [i for i, s in enumerate(sets) if len(s)]
        nodes = nodes[order][full]
        roots = nodes[similar_groups([sets[i] for i in full], min_percent)] if full else nodes
        return pa.table({"node": nodes[roots != nodes], "to": roots[roots != nodes]})

    return candidates.groupBy("packed", "task", "i", "j").applyInArrow(verify, "node long, to long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of every document under links of at least ``min_percent`` similarity.

    Takes ``doc_id`` (long) and ``text`` from ``docs``.  Returns one row for each row of ``docs``:
    ``doc_id``, ``n_shingles`` (different shingles), ``component_id`` (the smallest ``doc_id`` that
    links lead to, itself included) and ``kept`` (whether that is the document itself).

    Texts without words have no shingles and no links.  Rows with one ``doc_id`` are one document with
    several texts.  Rows without ``doc_id`` can't be told apart: they take no part and are kept.
    """
    ship_package(docs.sparkSession)
    signed = settle(docs.select("doc_id", signature(F.col("text"), width).alias("s")).select("doc_id", "s.*"), "shingle-sketches")
    same_words = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))

    nodes = signed.join(same_words, "digest").where(F.col("doc_id") == F.col("node"))
    # Dealt by band once, both to find the hubs and to join them; with a given number, parts aren't merged into larger ones.
    banded = nodes.select("node", F.explode("bands").alias("band")).repartition(shuffle_partitions(docs.sparkSession), "band")
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    clusters = connected_components(banded.join(hubs, "band").select("node", "hub"))

    weighed = settle(clusters.join(nodes.groupBy("node").agg(F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")), "node"), "near-clusters")
    totals = weighed.groupBy("root").agg(F.sum("weight").alias("weight"))
    packs = 1 + (totals.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES
    sized = weighed.drop("weight").join(totals.select("root", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int").alias("blocks")), "root")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = sized.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node",
        (F.col("blocks") == 1).alias("packed"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(packs))).otherwise(F.col("root")).alias("task"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    bucket = F.pmod(F.xxhash64("node"), F.lit(CANDIDATE_BUCKETS)).alias("bucket")
    probable = docs.select(F.col("doc_id").alias("node"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(CANDIDATE_BUCKETS)).alias("bucket")).join(
        F.broadcast(weighed.select(bucket).distinct()), "bucket", "left_semi")
    candidates = probable.select("node", "text").join(tasks, "node")
    copies = signed.join(same_words, "digest").where("doc_id != node").select("node", F.col("doc_id").alias("to"))
    groups = connected_components(copies.unionByName(_verified_links(candidates, width, min_percent)))

    component = F.coalesce("root", "doc_id")
    return signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles; see :func:`near_duplicates`."""
    return near_duplicates(read_table(spark, base, "documents"), width=4)
