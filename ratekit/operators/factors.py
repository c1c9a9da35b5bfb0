"""Latent factors: a vector per user and per film whose inner product is the rating.

The vectors start from effects fitted jointly, and alternating least squares adds
factors for what these leave. With the vectors of one side held fixed, each
vector of the other side solves a small linear system. Its coefficients are sums
over the ratings. They are many more numbers than a rating and the vector it needs, so
most ratings are shuffled as they are and summed where they meet. A film with a
tenth of all ratings is summed before the shuffle instead: it is one row per task,
and no task sees all its raters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectModel
from ratekit.operators.joins import lookup
from ratekit.operators.joint import rating_matrix
from ratekit.workspace import Workspace

#: Ratings from which on those of one key are summed before they are shuffled.
MANY = 10_000


@dataclass
class FactorModel:
    """mu and a table (key, vector) for each of the two keys; all vectors have one length."""

    mu: float
    keys: list[str]
    tables: list[DataFrame]

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Score ``df``; NULL where a key was not in the fit."""
        length = self.tables[0].select(F.size("vector")).first()[0]
        scored = df
        for i, (key, table) in enumerate(zip(self.keys, self.tables)):
            scored = lookup(scored, table.select(key, F.col("vector").alias(f"_v{i}")), key)
        total = F.lit(self.mu)
        for i in range(length):
            total = total + F.col("_v0")[i] * F.col("_v1")[i]
        return scored.withColumn(output, total).drop("_v0", "_v1")


def solve_side(cells: DataFrame, key: str, other: str, vectors: DataFrame, rank: int, penalty: float) -> DataFrame:
    """The best vector (key, factors) of each ``key`` given the factors of ``other``.

    ``cells`` has n ratings with a mean error e for each pair of keys; ``many_<key>`` tells
    whether ``key`` has so many ratings that they are summed before the shuffle.
    """
    f = [F.col(f"f{i}") for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]

    def known(some: DataFrame) -> DataFrame:
        return lookup(some.select(key, other, "n", "e"), vectors, other).select(key, "n", "e", *[F.col("factors")[i].alias(f"f{i}") for i in range(rank)])

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(F.col("n") * f[i] * f[j]).alias(f"p{i}_{j}") for i, j in pairs],
                                     *[F.sum(F.col("n") * F.col("e") * f[i]).alias(f"q{i}") for i in range(rank)])
    many = F.col(f"many_{key}")
    sums = summed(known(cells.where(~many)).repartition(key)).unionByName(summed(known(cells.where(many))))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = np.zeros((batch.num_rows, rank, rank))
            for i, j in pairs:
                left[:, i, j] = left[:, j, i] = batch.column(f"p{i}_{j}").to_numpy()
            right = np.stack([batch.column(f"q{i}").to_numpy() for i in range(rank)], axis=1)
            found = np.linalg.solve(left + penalty * np.eye(rank), right[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(list(found), pa.list_(pa.float64()))], [key, "factors"])

    return sums.mapInArrow(solve, f"{key} {cells.schema[key].dataType.simpleString()}, factors array<double>")


def fit_factors(train: DataFrame, effects: EffectModel, rank: int, penalty: float, rounds: int, workspace: Workspace,
                label: str = "rating") -> FactorModel:
    """Add ``rank`` factors to a fit of two keys; vectors are written as ``vectors_<key>``.

    The first two entries of a vector carry the effects: the first key's vectors
    are (effect, 1, factors), the second's (1, effect, factors). A tenth of the
    pairs of keys is kept out of the factors' fit and tells how far to trust them: all
    factors are scaled by the number that predicts these pairs best, which is near
    0 where the ratings hold no more than the effects.
    """
    first, second = effects.keys
    error = F.col("s") / F.col("n") - F.col("_b0") - F.col("_b1")
    cells = rating_matrix(train, (first, second), effects.mu, label)
    for i, (key, table) in enumerate(zip(effects.keys, effects.tables)):
        cells = lookup(cells, table.select(key, F.col("effect").alias(f"_b{i}"), (F.col("n") >= MANY).alias(f"many_{key}")), key)
    kept_out = F.pmod(F.xxhash64(first, second), F.lit(10)) == 0
    cells = workspace.write(cells.select(first, second, "n", error.alias("e"), kept_out.alias("kept_out"), f"many_{first}", f"many_{second}"), "errors")
    # Any start that differs between keys will do; a hash gives the same one on every run.
    start = [F.xxhash64(first, F.lit(i)) / F.lit(float(1 << 63)) for i in range(rank)]
    tables = {first: workspace.write(effects.tables[0].select(first, F.array(*start).alias("factors")), "factors_0")}
    for step in range(1, 2 * rounds + 1):
        key, other = (second, first) if step % 2 else (first, second)
        tables[key] = workspace.write(solve_side(cells.where("not kept_out"), key, other, tables[other], rank, penalty), f"factors_{step}")
    tried = cells.where("kept_out")
    for i, key in enumerate((first, second)):
        tried = lookup(tried, tables[key].select(key, F.col("factors").alias(f"_f{i}")), key)
    product = sum((F.col("_f0")[i] * F.col("_f1")[i] for i in range(rank)), F.lit(0.0))
    scale = F.sum(F.col("n") * F.col("e") * product) / F.nullif(F.sum(F.col("n") * product * product), F.lit(0.0))
    trust = tried.agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(scale, F.lit(0.0))))).first()[0]
    out = []
    for key, effect, head, size in [(first, effects.tables[0], ["effect", F.lit(1.0)], trust), (second, effects.tables[1], [F.lit(1.0), "effect"], 1.0)]:
        # A key whose every pair was kept out has no factors.
        factors = [F.coalesce(F.col("factors")[i] * F.lit(size), F.lit(0.0)) for i in range(rank)]
        out.append(workspace.write(lookup(effect, tables[key], key).select(key, F.array(*head, *factors).alias("vector")), f"vectors_{key}"))
    return FactorModel(effects.mu, [first, second], out)
