"""Grade how toxic texts are by cumulative-link ordinal regression on sparse text features.

Features are words and word beginnings.  Grades are ordered, and one weight per feature serves every
threshold between them: the chance that a text exceeds grade k is the logistic function of its summed
weights less the k-th threshold.  The expected severity is the sum of these chances.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import settle
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: The most labelled documents that the model is fitted on, chosen by a hash of their id.
MAX_LABELLED = 20_000

#: The most features, the share of toxic documents that must hold each, and how much commoner it must be in them.
MAX_FEATURES, MIN_SHARE, MIN_LIFT = 4_000, 0.02, 8.0

#: Grades above clean; toxic documents are spread over them by how many telling features they hold.
GRADES = 3

#: Expected severity from which a document counts as toxic.
TOXIC_SEVERITY = 0.4

PREFIX = 4
_WORDS = re.compile(r"\w+")


def features(text: str | None) -> set[str]:
    """Lower-cased words of a text, and beginnings of the longer ones, marked by a final hyphen."""
    words = set(_WORDS.findall((text or "").lower()))
    return words | {f"{w[:PREFIX]}-" for w in words if len(w) > PREFIX}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, and the thresholds between grades in ascending order."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, text: str | None) -> float:
        held = self.weights.keys() & features(text)
        return float((1 / (1 + np.exp(self.thresholds - sum(self.weights[f] for f in held)))).sum())


def fit_thresholds(rows: list[np.ndarray], grades: np.ndarray, n_features: int, rounds: int = 1_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from the feature numbers and the grade of each document.

    Gradient steps with momentum on the summed logistic loss of all thresholds, lightly regularised.
    Features are chosen because they tell toxic texts, so no weight may fall below 0.
    """
    at, doc = np.concatenate([*rows, np.empty(0, int)]).astype(int), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    above = grades[:, None] > np.arange(GRADES)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    parameters = np.concatenate([np.full(n_features, 4.0), np.log((1 - share) / share)])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        score = np.bincount(doc, parameters[at], len(rows))
        error = 1 / (1 + np.exp(parameters[n_features:] - score[:, None])) - above
        slope = np.concatenate([np.bincount(at, error.sum(axis=1)[doc], n_features), -error.sum(axis=0)]) / len(rows)
        slope[:n_features] += 1e-5 * parameters[:n_features]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        parameters[:n_features] = np.maximum(parameters[:n_features], 0)
    return parameters[:n_features], np.sort(parameters[n_features:])


def fit(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit a model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no
    label).  Without toxic documents the model finds nothing toxic.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select((F.col("toxic") > 0).alias("toxic"), "text"), "toxicity-sample")

    @F.arrow_udf("array<string>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([list(features(text)) for text in batch.to_pylist()], pa.list_(pa.string()))

    toxic, clean = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    counts = sample.select("toxic", F.explode(listed("text")).alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).where(F.col("toxic") >= max(2, MIN_SHARE * toxic))
    lift = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    telling = [r[0] for r in counts.where(lift > MIN_LIFT).orderBy(F.desc("toxic"), "feature").select("feature").limit(MAX_FEATURES).collect()]
    number = {feature: i for i, feature in enumerate(telling)}

    @F.arrow_udf("array<int>")
    def numbered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sorted(number[f] for f in number.keys() & features(text)) for text in batch.to_pylist()], pa.list_(pa.int32()))

    held = sample.select("toxic", numbered("text").alias("held")).collect()
    if not telling:
        return SeverityModel({}, np.full(GRADES, 20.0))
    sizes = np.array([len(r.held) for r in held])
    is_toxic = np.array([r.toxic for r in held])
    steps = np.quantile(sizes[is_toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(is_toxic, 1 + (sizes[:, None] > steps).sum(axis=1), 0)
    weights, thresholds = fit_thresholds([np.array(r.held, int) for r in held], grades, len(telling))
    return SeverityModel(dict(zip(telling, weights.tolist(), strict=True)), thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected grade of each text, from 0 (clean) to ``GRADES``; null counts as empty."""

    @F.arrow_udf("double")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.severity(text) for text in batch.to_pylist()], pa.float64())

    return grade(text)


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id``, expected ``severity`` and ``toxic`` of every document, by a model fitted on the labels."""
    ship_package(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("severity")).withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY)
