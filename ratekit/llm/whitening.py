"""Whitening of embeddings: projections on principal components, scaled to variance one.

Covariances come from variances alone: cov(a, b) is half of var(a + b) - var(a) -
var(b). So the executors add up squares of centred whole numbers, for every
dimension and every sum of two dimensions, and these sums are exact in any order.
The driver gets one number for each pair of dimensions, however many vectors there are.

Equal vectors count once in the fit, which keeps a vector copied everywhere from
bending the components. Vectors that are null or hold null or non-finite
components are left out; rows that are repeated or lack an id are kept. An empty
table gives no rows. Vectors of different lengths are an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.vectors import common_width, fixed_point, matrix
from ratekit.workspace import Workspace

#: Vectors are rounded down to multiples of one in so many.
SCALE = 256
#: Components with less than this part of the total variance are rounding errors.
LEAST_SHARE = 1e-13


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values``, as Python's unbounded integers if their squares, ``factor`` times over, might not fit 64 bits."""
    peak = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    return values.astype(object) if factor * peak * peak >= 1 << 63 else values


def _totals(distinct: DataFrame, width: int, measure: Callable[[np.ndarray], Iterator[np.ndarray]]) -> list[int]:
    """Exact sums of the whole numbers that ``measure`` gives for blocks of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + np.concatenate([part.astype(object) for part in measure(matrix(batch.column("x"), width))])
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["at", "total"])

    found = distinct.select("x").mapInArrow(run, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(row["total"]) for row in sorted(found.collect())]


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors, whose mean in dimension i is base[i] + rest[i] / n."""

    n: int
    base: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of vectors, a column for each component."""
        return (x - self.base - self.rest / self.n) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distances of vectors from the mean, times n squared."""
        d, rest = _exact(x - self.base, x.shape[1]), _exact(self.rest, x.shape[1])
        squares, products = (d * d).sum(axis=1).astype(object), (d * rest).sum(axis=1).astype(object)
        return (self.n * self.n * squares - 2 * self.n * products + int((rest * rest).sum())).tolist()


def fit(vectors: DataFrame, ws: Workspace, components: int) -> tuple[Whitening | None, DataFrame]:
    """Fit the first ``components`` components to the distinct vectors of (id, x); also returns these vectors.

    Components without variance are left out. No vectors give no model.
    """
    distinct = ws.write(vectors.select("x").distinct(), "distinct")
    n, smallest, largest = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    width = common_width(smallest, largest)
    if not width:
        return None, distinct
    sums = _totals(distinct, width, lambda x: iter([x.sum(axis=0)]))
    base, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])

    def squares(x: np.ndarray) -> Iterator[np.ndarray]:
        """For each dimension its own square, then those of its sums with later ones."""
        d = _exact(x - base, 4 * len(x))
        for i in range(width):
            both = d[:, i:] + d[:, i:i + 1]
            both[:, 0] = d[:, i]
            yield (both * both).sum(axis=0)

    # Values were centred on the whole part of the mean. This takes off the rest: n times a sum of squares, less the squared sum.
    rows, columns = np.triu_indices(width)
    spread = np.zeros((width, width), object)
    for i, j, total in zip(rows.tolist(), columns.tolist(), _totals(distinct, width, squares)):
        left = int(rest[i]) + (int(rest[j]) if i != j else 0)
        spread[i, j] = n * total - left * left
    covariance = np.zeros((width, width))
    for i, j in zip(rows.tolist(), columns.tolist()):
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    values, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    first = [k for k in range(width - 1, -1, -1)[:components] if values[k] > LEAST_SHARE * trace]
    return Whitening(n, base, rest, directions[:, first], values[first], trace), distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """How far the covariance matrix of the whitened vectors is from the identity, at its worst entry."""
    count, width = len(model.variances), len(model.base)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.project(matrix(batch.column("x"), width))  # centred already
            yield pa.RecordBatch.from_arrays([pa.array(range(count * count), pa.int32()), pa.array((values.T @ values).ravel())], ["at", "total"])

    found = distinct.mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    products = np.array([row["total"] for row in sorted(found)]).reshape(count, count)
    return float(np.abs(products / model.n - np.eye(count)).max(initial=0.0))


def whiten(table: DataFrame, ws: Workspace, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, n, deviation, whitened and explained (an array entry per component), identity_error.

    ``deviation`` is the squared distance from the mean times n squared, and
    ``explained`` each component's share of the total variance.
    """
    vectors = ws.write(fixed_point(table, SCALE, id_col, vector_col), "vectors")
    model, distinct = fit(vectors, ws, components)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        scored, explained, error, n = ws.spark.createDataFrame([], schema), [], 0.0, 0
    else:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column("x"), len(model.base))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(Decimal, model.deviations(x)), pa.decimal128(38, 0)),
                                                  pa.array(list(model.project(x)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

        scored, n, error = vectors.mapInArrow(run, schema), model.n, identity_error(model, distinct)
        explained = (model.variances / model.total_variance).tolist() if model.total_variance else []
    return scored.select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
