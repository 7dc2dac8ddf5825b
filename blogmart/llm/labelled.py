"""Bounded samples of labelled texts, and turning raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from 0 to ``folds - 1``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


@dataclass
class LabelledTexts:
    """Texts as UTF-8 bytes with labels, and how many such rows each label has in all."""

    texts: list[bytes]
    labels: np.ndarray
    totals: dict[int, int]

    def both_classes(self) -> bool:
        return len(set(self.labels.tolist())) == 2

    def share(self) -> float:
        """The share of label 1, 0 if there are no labels."""
        return self.totals.get(1, 0) / max(1, sum(self.totals.values()))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_bytes: int) -> LabelledTexts:
    """At most ``per_class`` labelled documents of each class and ``max_bytes`` of text.

    Documents are taken whole, in the order of a hash of their id, so the sample is
    the same on every run.  Ids with conflicting or null labels are left out; an id
    that occurs in several documents stands for one of them.  Only ids and lengths
    are sorted; texts are read for the chosen ids alone.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")) \
        .where("label = other").select("doc_id", "label")
    sizes = docs.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size")).join(known, "doc_id")
    totals = {row["label"]: row["count"] for row in sizes.groupBy("label").count().collect()}
    chosen, room = [], {0: max_bytes // 2, 1: max_bytes // 2}
    for value in (0, 1):
        for row in sizes.where(F.col("label") == value) \
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect():
            if (row["size"] or 0) <= room[value]:
                room[value] -= row["size"] or 0
                chosen.append((row["doc_id"], value))
    picked = spark.createDataFrame(chosen, "doc_id bigint, label int")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .groupBy("doc_id", "label").agg(F.min("text").alias("text")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return LabelledTexts([(row["text"] or "").encode() for row in rows],
                         np.array([row["label"] for row in rows], np.int64), totals)


@dataclass
class Calibration:
    """A logistic curve from raw scores to the probability of label 1."""

    slope: float
    offset: float

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -40, 40)))

    @classmethod
    def fit(cls, raw: np.ndarray, labels: np.ndarray, totals: dict[int, int]) -> Calibration:
        """Newton steps on the log loss.  Rows count as their class does among all
        labelled rows, and targets are drawn in from 0 and 1 by a pseudo-count, so
        classes that separate perfectly still give a finite slope."""
        sampled = np.bincount(labels, minlength=2)
        weight = np.array([totals[0], totals[1]])[labels] / sampled[labels]
        weight *= len(labels) / weight.sum()
        target = np.where(labels == 1, (sampled[1] + 1) / (sampled[1] + 2), 1 / (sampled[0] + 2))
        center, scale = raw.mean(), raw.std() + 1e-12
        x = np.stack([(raw - center) / scale, np.ones(len(raw))])
        theta = np.zeros(2)
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(theta @ x, -40, 40)))
            slope = x @ (weight * (p - target))
            curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))) @ x.T + 1e-6 * np.eye(2)
            step = np.clip(np.linalg.solve(curve, slope), -1, 1)
            theta -= step
            if np.abs(step).max() < 1e-7:
                break
        return cls(theta[0] / scale, theta[1] - theta[0] * center / scale)


def with_verdicts(docs: DataFrame, score: Column, held_out: Column, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out`` (false for a null id), ``score`` and ``predicted``: 1 from
    ``threshold`` on, else 0."""
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
