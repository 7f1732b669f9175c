"""A text encoder that learns from a corpus which terms belong together.

Terms of a text are hashed to a fixed number of slots and weighted by how often
the text holds them and how few documents do.  Training finds the directions in
which the weighted documents vary most: a randomised singular value
decomposition, by a few passes over all documents.  Words that occur in the same
documents thus get similar vectors, so texts without a common word can be close.

A pass multiplies the slots' matrix by the documents where they are; tasks send
on one partial sum each, and rounds of small groups add these up.  The model has at
most ``SLOTS`` rows of ``DIMENSIONS`` numbers (50 MB), however large the corpus,
which is why it may be collected and broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import terms
from lakeshore.session import ship_package
from lakeshore.tables import Warehouse

DIMENSIONS = 384
SLOTS = 1 << 15
#: Slots whose sums travel together.
_BLOCK = 1 << 10
#: Partial sums that one task adds up.
_FAN_IN = 16
#: Passes over all documents; more of them separate directions of similar variance better.
PASSES = 4


def term_slots(text: Column) -> Column:
    """The hash slots of a text's terms, repeats kept; NULL text has none."""
    return F.transform(F.coalesce(terms(text), F.array().cast("array<string>")),
                       lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int"))


def _weighted(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of one text, each with a weight that grows slowly with its repeats."""
    distinct, counts = np.unique(slots, return_counts=True)
    return distinct, (1 + np.log(counts)).astype(np.float32)


def _rows_of(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``asked`` slots are known, and the rows of those in the sorted array ``known``."""
    rows = np.searchsorted(known, asked)
    hit = rows < len(known)
    hit[hit] = known[rows[hit]] == asked[hit]
    return hit, rows[hit]


class TextEncoder:
    """A trained encoder: the vectors of all slots that the corpus uses, in order of slot."""

    def __init__(self, spark: SparkSession, slots: np.ndarray, vectors: np.ndarray):
        self.spark, self.slots, self.vectors = spark, slots, vectors
        self._shared = None

    def save(self, wh: Warehouse, table: str) -> str:
        """Store the encoder, in place of an earlier one, so that later texts can be encoded alike."""
        rows = pa.table({"slot": pa.array(self.slots, pa.int32()),
                         "vector": pa.array(list(self.vectors), pa.list_(pa.float32()))})
        return wh.replace_table(table, self.spark.createDataFrame(rows))

    @classmethod
    def load(cls, wh: Warehouse, table: str) -> "TextEncoder":
        rows = wh.read(table).orderBy("slot").toArrow()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return cls(wh.spark, rows["slot"].to_numpy(), vectors.astype(np.float32).reshape(-1, DIMENSIONS))

    def encode(self, text: Column) -> Column:
        """A text's vector of length 1; zeros if the corpus has none of its terms, NULL if it has no terms."""
        ship_package(self.spark)
        self._shared = shared = self._shared or self.spark.sparkContext.broadcast((self.slots, self.vectors))

        @F.pandas_udf("array<float>")
        def encoded(texts: pd.Series) -> pd.Series:
            known, vectors = shared.value
            out = []
            for slots in texts:
                if slots is None or not len(slots):
                    out.append(None)
                    continue
                distinct, weights = _weighted(slots)
                hit, rows = _rows_of(known, distinct)
                vector = weights[hit] @ vectors[rows]
                out.append(vector / max(np.linalg.norm(vector), 1e-30))
            return pd.Series(out, dtype=object)

        return encoded(term_slots(text))


def _slot_rarity(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The slots that tell documents apart, in order, and for each of them
    ln((1 + documents) / (1 + documents that hold it))."""
    held = documents.select(F.explode(F.array_distinct("slots")).alias("slot")).groupBy("slot").count()
    n = documents.count()
    rows = held.where(F.col("count") < n).orderBy("slot").collect()
    return (np.array([r["slot"] for r in rows], dtype=np.int32),
            np.array([math.log((1 + n) / (1 + r["count"])) for r in rows], dtype=np.float32))


def _covariance_times(documents: DataFrame, slots: np.ndarray, rarity: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """A'A times ``directions``, where A holds a row of length 1 for each document and a column for each slot."""
    shared = documents.sparkSession.sparkContext.broadcast((slots, rarity, directions))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rarity, directions = shared.value
        total = np.zeros_like(directions)
        for batch in batches:
            for held in batch["slots"]:
                distinct, weights = _weighted(held)
                hit, rows = _rows_of(known, distinct)
                weights = weights[hit] * rarity[rows]
                if length := np.linalg.norm(weights):
                    weights = weights / length
                    total[rows] += np.outer(weights, weights @ directions[rows])
        for start in range(0, len(total), _BLOCK):
            if (block := total[start:start + _BLOCK]).any():
                yield pd.DataFrame({"start": [start], "sums": [block.tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, dtype=np.float32) for v in parts["sums"])
        return pd.DataFrame({"start": parts["start"][:1], "part": parts["part"][:1], "sums": [total.tobytes()]})

    sums = documents.select("slots").mapInPandas(multiply, "start int, sums binary").withColumn("part", F.spark_partition_id())
    left = documents.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // _FAN_IN)
        sums = sums.withColumn("part", F.floor(F.col("part") / _FAN_IN).cast("int")) \
            .groupBy("start", "part").applyInPandas(add, "start int, part int, sums binary")
    product = np.zeros_like(directions)
    for start, data in sums.select("start", "sums").collect():
        product[start:start + _BLOCK] += np.frombuffer(bytes(data), dtype=np.float32).reshape(-1, directions.shape[1])
    shared.destroy()
    return product


def train_text_encoder(wh: Warehouse, texts: DataFrame, text_col: str = "text") -> TextEncoder:
    """Learn an encoder from every text; those without terms add nothing.

    A direction counts by the variance of the documents along it, which puts subjects
    that many documents share before chance meetings of words.  The same corpus gives
    the same encoder up to rounding, as the first directions are drawn from a fixed seed.
    """
    spark = wh.spark
    ship_package(spark)
    stored = wh.write_scratch(texts.select(term_slots(F.col(text_col)).alias("slots")).where(F.size("slots") > 0), "texts")
    documents = spark.read.schema("slots array<int>").parquet(stored)
    slots, rarity = _slot_rarity(documents)
    vectors = np.zeros((len(slots), DIMENSIONS), dtype=np.float32)
    if len(slots):
        width = min(DIMENSIONS, len(slots))  # a small vocabulary has no more directions
        directions = np.random.default_rng(0).standard_normal((len(slots), width)).astype(np.float32)
        for _ in range(PASSES - 1):
            directions = np.linalg.qr(_covariance_times(documents, slots, rarity, directions))[0]
        product = _covariance_times(documents, slots, rarity, directions)
        variances, turn = np.linalg.eigh((directions.T @ product).astype(np.float64))
        scale = np.maximum(variances, 0) / max(variances.max(), 1e-30)
        vectors[:, :width] = rarity[:, None] * (directions @ (turn * scale))
    return TextEncoder(spark, slots, vectors)
