"""Bounded samples of labelled documents, and the calibration of scores by logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.scratch import stored


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id, as text, falls into the given fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


@dataclass(frozen=True)
class Sample:
    """Labelled texts (doc_id, text, label 0 or 1), and how many labelled documents stand behind each label."""

    rows: DataFrame
    totals: tuple[int, int]

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """A weight per label so that the sample counts like all labelled documents."""
        return np.array([self.totals[label] / max(1, int((labels == label).sum())) for label in labels])


def labelled_sample(docs: DataFrame, labels: DataFrame, most_per_label: int) -> Sample:
    """At most `most_per_label` documents for each label, chosen by a hash of their id.

    `labels` has doc_id and label.  Rows with nulls are skipped; a document
    with several labels has the highest.
    """
    known = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    totals = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = [
        known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_label) for label in (0, 1)
    ]
    texts = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    rows = stored(texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id"), "labelled")
    return Sample(rows, (totals.get(0, 0), totals.get(1, 0)))


@dataclass(frozen=True)
class Calibration:
    """Turns rows of features into probabilities of label 1."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        sides = np.clip((features - self.centre) / self.spread, -20, 20)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + sides @ self.weights[1:], -40, 40)))


def calibrate(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 0.1) -> Calibration:
    """Fit by Newton's method with a small ridge penalty; `counts` weigh the rows."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    sides = np.column_stack([np.ones(len(features)), np.clip((features - centre) / spread, -20, 20)])
    weights = np.zeros(sides.shape[1])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(sides @ weights, -40, 40)))
        slope = sides.T @ (counts * (expected - labels)) + penalty * weights
        bend = (sides * (counts * expected * (1 - expected))[:, None]).T @ sides + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(centre, spread, weights)
