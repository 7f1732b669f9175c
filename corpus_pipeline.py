"""Prepare a corpus for training: five steps over the ``documents`` table, each written before the next.

Quality rules drop poor documents, lines that many documents share go, one document of each group of
near duplicates stays, sources are mixed to their target weights, and the texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import byte_bpe, line_dedup, mixing, near_dups, quality
from lakeshore.llm.common import settle
from lakeshore.session import ship_package


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` taken from the struct ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.judge_documents(docs, quality.trusted_labels(spark, sf_dir)).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; a document that held nothing else keeps an empty text."""
    return line_dedup.drop_repeated_lines(docs).select(_with_text(docs, F.col("kept")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    dropped = near_dups.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop stretches of documents so that sources meet their target weights."""
    return mixing.mixed_texts(docs).select(_with_text(docs, F.col("text")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    ship_package(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    model = byte_bpe.sentencepiece_model(byte_bpe.read_ranks(path))
    encoded = docs.select("doc_id", "source", byte_bpe.encode_and_check(F.col("text"), model).alias("e")).select("doc_id", "source", "e.*")
    return encoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the token ids."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
