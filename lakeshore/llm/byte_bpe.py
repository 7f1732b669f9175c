"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

A rank file lists each token's bytes (base64) and its rank.  The model's pieces are those tokens
with every byte written as one character, scored by negative rank, so the model merges the pair with
the lowest rank first, as byte-level BPE does.  Normalisation is the identity.  Nothing is trained.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import release_memory
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character with this code point plus b; none of them is white space.
BYTE_BASE = 0x100

#: Pre-tokens remembered by a Python worker before it starts afresh.
CACHE_SIZE = 100_000


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _piece(text: str, score: float, kind: int) -> bytes:
    return _block(1, _block(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """A sentencepiece BPE model (a serialised ModelProto) whose ids are the ranks.

    ``ranks`` holds each token's bytes at the index of its rank.  The unknown piece that the format
    asks for gets the first id after them; encoding never returns it, since every byte has a piece.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_piece("".join(chr(BYTE_BASE + b) for b in token), -rank, normal) for rank, token in enumerate(ranks)]
    trainer = _number(3, bpe) + _number(4, len(ranks) + 1) + _number(40, len(ranks))
    trainer += b"".join(_varint(field << 3) + _varint(2**64 - 1) for field in (41, 42, 43))  # -1: no <s>, </s>, <pad>
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join([*pieces, _piece("<unk>", 0, unknown), _block(2, trainer), _block(3, normalizer)])


def read_ranks(path: str) -> list[bytes]:
    """Each token's bytes in order of rank, from a rank file; ranks must run from 0 without a gap."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))) or not {bytes([b]) for b in range(256)} <= set(tokens.values()):
        raise ValueError(f"{path} must rank every single byte, and its ranks must run from 0 without a gap")
    return [tokens[rank] for rank in range(len(tokens))]


class Encoder:
    """Encodes texts with one model, remembering the pre-tokens that it has seen."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.pieces.unk_id()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.seen: dict[str, list[int]] = {}

    def encode(self, text: str) -> np.ndarray:
        words = self.split(text)
        if len(self.seen) > CACHE_SIZE:
            self.seen = {}
        new = list({w for w in words if w not in self.seen})
        if new:
            mapped = [w.encode().decode("latin-1").translate(_TO_PIECE) for w in new]
            whole = self.pieces.piece_to_id(mapped)
            merged = self.pieces.encode(mapped, num_threads=1)
            # A pre-token that is itself a token stays whole, even if no chain of merges leads to it.
            self.seen.update((w, m if i == self.unknown else [i]) for w, i, m in zip(new, whole, merged, strict=True))
        return np.fromiter(chain.from_iterable(map(self.seen.__getitem__, words)), np.int32)


_TO_PIECE = {b: BYTE_BASE + b for b in range(256)}


def _encoded(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    ids = [encoder.encode(text or "") for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))


def encode_text(text: Column, model: bytes) -> Column:
    """Token ids of each text as an array of ints; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for batch in batches:
            yield _encoded(encoder, batch)

    return encode(text)


class Decoder:
    """Turns arrays of token ids into the bytes that they stand for."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = pieces.id_to_piece(list(range(pieces.vocab_size() - 1)))
        self.tokens = pa.array([bytes(ord(c) - BYTE_BASE for c in name) for name in names], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = self.tokens.take(ids.flatten())
        starts = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
        ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1, flat.offset * 4)
        offsets = pa.py_buffer(np.ascontiguousarray(ends[starts], np.int32))
        valid = ids.is_valid()
        return pa.Array.from_buffers(pa.binary(), len(ids), [
            None if not ids.null_count else pa.array(valid.to_pylist(), pa.bool_()).buffers()[1],
            offsets, flat.buffers()[2]])


def decode_ids(ids: Column, model: bytes) -> Column:
    """The bytes that each array of token ids stands for; null gives null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            yield decoder.decode(batch)

    return decode(ids)


def encode_and_check(text: Column, model: bytes) -> Column:
    """(ids, decodes): token ids of each text as by :func:`encode_text`, and whether they decode to the same bytes.

    Both happen in one Python worker, so a task needs no second one for the check.
    """

    @F.arrow_udf("ids array<int>, decodes boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in batches:
            ids = _encoded(encoder, batch)
            same = pc.equal(decoder.decode(ids), pc.fill_null(batch, "").cast(pa.binary()))
            yield pa.StructArray.from_arrays([ids, same], ["ids", "decodes"])
        del encoder, decoder
        release_memory()

    return encode(text)


def tokenize_documents_job(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    Columns: ``doc_id``; ``n_tokens``; ``ids_sha256``, over the decimal ids joined by commas;
    ``decoded_sha256``, over the decoded bytes.  A null text counts as empty.  ``rank_file`` defaults
    to the many-language vocabulary in the folder that TOKENIZER_DIR names.
    """
    ship_package(spark)
    model = sentencepiece_model(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    encoded = read_table(spark, base, "documents").select("doc_id", encode_text(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"),
    )
