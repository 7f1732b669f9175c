"""Drop lines that many documents share, keeping them in one document.

Nearly all lines occur once, so they should not be shuffled.  Two Bloom filters find the others: the
first holds hashes seen once, the second those seen again.  Tasks fill sparse parts of both, which
are merged segment by segment; only lines that the second filter holds go on to be counted exactly.
The filters have a largest size.  Beyond it more lines are suspected, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import settle, shuffle_partitions
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: A line counts if it has so many code points without white space at its ends ...
MIN_CHARS = 40
#: ... and goes if so many documents hold it.
MIN_DOCS = 5

#: Filter bits for each line that may count, and the most bits of a filter (128 MB).
BITS_PER_LINE = 12
MAX_FILTER_BITS = 2**30
SEGMENT_BITS = 2**20

_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str) -> bytes | None:
    """The digest of a line's key (ends stripped, A-Z lower-cased), or None if it is too short."""
    line = line.strip(_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= MIN_CHARS else None


def _keys(text: str | None) -> list[bytes]:
    """Digests of the different keys of a text."""
    return list({key for line in (text or "").split("\n") if (key := line_key(line))})


def _positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two filter positions of each key, given as pairs of 64-bit numbers."""
    return (keys & np.uint64(bits - 1)).astype(np.int64)


def _filter_bits(docs: DataFrame) -> int:
    """Bits for a filter of these documents' lines: a power of two within the limits."""
    newlines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    most = docs.agg(F.sum(F.least(newlines + 1, F.length("text") / MIN_CHARS))).first()[0] or 0
    return min(MAX_FILTER_BITS, max(SEGMENT_BITS, 1 << int(most * BITS_PER_LINE).bit_length()))


def repeated_line_filter(docs: DataFrame) -> np.ndarray:
    """The Bloom filter, as packed bits, of line keys that more than one document holds.

    It comes to the driver, at ``MAX_FILTER_BITS`` at most.
    """
    bits = _filter_bits(docs)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Positions seen once and seen again among this task's documents, by segment."""
        found = [b"".join(key for text in batch.column(0).to_pylist() for key in _keys(text)) for batch in batches]
        keys, times = np.unique(np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2), axis=0, return_counts=True)
        once, again = (np.unique(_positions(k, bits)) for k in (keys, keys[times > 1]))
        for segment in np.unique(once // SEGMENT_BITS):
            low, high = segment * SEGMENT_BITS, (segment + 1) * SEGMENT_BITS
            parts = [(p[np.searchsorted(p, low):np.searchsorted(p, high)] - low).astype(np.int32).tobytes() for p in (once, again)]
            yield pa.RecordBatch.from_pydict({"segment": [int(segment)], "once": [parts[0]], "again": [parts[1]]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What two tasks have each seen once has been seen again; one segment is held at a time."""
        current, once, again = None, np.zeros(0, bool), np.zeros(0, bool)

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"segment": [current], "again": [np.packbits(again).tobytes()]})

        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["segment"] != current:
                if current is not None:
                    yield packed()
                current, once, again = row["segment"], np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
            new = np.frombuffer(row["once"], np.int32)
            again[new[once[new]]] = True
            again[np.frombuffer(row["again"], np.int32)] = True
            once[new] = True
        if current is not None:
            yield packed()

    marked = docs.select("text").mapInArrow(mark, "segment long, once binary, again binary")
    merged = marked.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment long, again binary")
    out = np.zeros(bits // 8, np.uint8)
    for segment, again in merged.collect():
        out[segment * SEGMENT_BITS // 8:(segment + 1) * SEGMENT_BITS // 8] = np.frombuffer(again, np.uint8)
    return out


def _suspects(docs: DataFrame) -> DataFrame:
    """(doc_id, key) of every line that may stand in more than one document."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs))

    @F.arrow_udf("array<binary>")
    def suspected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        again = shared.value
        for batch in batches:
            out = []
            for keys in map(_keys, batch.to_pylist()):
                at = _positions(np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2), len(again) * 8)
                held = (again[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
                out.append([key for key, hit in zip(keys, held, strict=True) if hit])
            yield pa.array(out, pa.list_(pa.binary()))

    return docs.select("doc_id", F.explode(suspected("text")).alias("key")).repartition(
        shuffle_partitions(docs.sparkSession), "doc_id", "key").distinct()


def lines_to_drop(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, keys): the keys whose lines each document loses; documents that lose none are absent."""
    suspects = settle(_suspects(docs), "line-suspects")
    repeated = suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    dropped = suspects.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def without_lines(text: Column, keys: Column) -> Column:
    """(n_lines, n_dropped, kept): a text's line count and the text without lines of the given keys."""

    @F.arrow_udf("n_lines long, n_dropped long, kept string")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, drops in batches:
            counts, dropped, kept = [], [], []
            for text, keys in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
                lines = (text or "").split("\n")
                left = [line for line in lines if line_key(line) not in gone] if (gone := set(keys or ())) else lines
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
                kept.append("\n".join(left))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                                             ["n_lines", "n_dropped", "kept"])

    return remove(text, keys)


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every document with the lines that it keeps.

    A line's key is the line without white space at its ends and with A-Z in lower case.  Keys of at
    least ``MIN_CHARS`` code points that ``min_docs`` documents hold lose all their lines, except in
    the largest ``doc_id`` that holds them.  Rows with one ``doc_id`` count as one document, and so do
    rows without; those keep a line only where no other document holds it.  A null text is one empty line.

    Returns ``row`` (a struct of all columns of ``docs``), ``n_lines``, ``n_dropped`` and ``kept``.
    """
    ship_package(docs.sparkSession)
    drops = lines_to_drop(docs.select("doc_id", "text"), min_docs).withColumnRenamed("doc_id", "drop_id")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(drops, F.col("row.doc_id").eqNullSafe(F.col("drop_id")), "left")
    return joined.select("row", without_lines(F.col("row.text"), F.col("keys")).alias("lines")).select("row", "lines.*")


def line_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Line deduplication of all documents.

    Columns: ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept_sha256``, the digest
    of the lines that stay.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
