"""Logistic regression on hashed features, fitted with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import blocks

#: A text's features: their indexes (each once) and values.
Sparse = tuple[np.ndarray, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class Ftrl:
    """Per-coordinate FTRL-proximal; l1 sets weights without enough evidence to exactly zero."""

    size: int
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01

    def fit(self, examples: list[tuple[Sparse, int]], epochs: int = 4, seed: int = 7) -> tuple[np.ndarray, float]:
        """Weights and bias. Without examples all are zero, so every score is one half."""
        z, n = np.zeros(self.size + 1), np.zeros(self.size + 1)
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                (index, value), label = examples[k]
                index, value = np.append(index, self.size), np.append(value, 1.0)
                w = self._weights(z[index], n[index], index)
                g = (sigmoid(w @ value) - label) * value
                total = n[index] + g * g
                z[index] += g - (np.sqrt(total) - np.sqrt(n[index])) / self.alpha * w
                n[index] = total
        w = self._weights(z, n, np.arange(self.size + 1))
        return w[:-1].astype(np.float32), float(w[-1])

    def _weights(self, z: np.ndarray, n: np.ndarray, index: np.ndarray) -> np.ndarray:
        l1 = np.where(index == self.size, 0.0, self.l1)  # the bias is not regularised
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``rows`` labelled documents as (label, text), chosen by a hash of the id."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id"))
              .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("__id"), "__id").limit(rows))
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "__id").select("label", "text")


def examples(sample: DataFrame, features: Callable[[pa.RecordBatch], list[Sparse]]) -> list[tuple[Sparse, int]]:
    """Work out the features of a bounded sample of (label, text) on the executors and fetch them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                found = features(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array([i.astype("<i4").tobytes() for i, _ in found], pa.binary()),
                     pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())], ["label", "index", "value"])

    fetched = sample.mapInArrow(run, "label int, index binary, value binary").toArrow()
    rows = sorted(zip(*(fetched.column(c).to_pylist() for c in ("label", "index", "value"))))
    return [((np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4").astype(float)), label) for label, i, v in rows]


def score_texts(docs: DataFrame, score: Callable[[pa.RecordBatch], np.ndarray], id_col: str, text_col: str) -> DataFrame:
    """One row (id, score) per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score(batch), pa.float64())], ["id", "score"])

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))
