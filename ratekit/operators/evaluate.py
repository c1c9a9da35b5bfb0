"""Model evaluation: RMSE with a missing-prediction guard, sweeps, arg-min."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectGrid

# 0, 0.25, ..., 10: exact multiples of 0.25 as doubles.
LAMBDA_GRID = [i * 0.25 for i in range(41)]


def rmse_columns(prediction: str = "prediction", label: str = "rating") -> list:
    """Aggregates giving ``rmse``, ``n`` and ``n_missing`` of one prediction."""
    err = F.col(prediction) - F.col(label)
    n = F.count(F.lit(1))
    missing = F.count_if(F.col(prediction).isNull())
    sse = F.sum(err * err)
    return [F.when((missing == 0) & (n > 0), F.sqrt(sse / n)).alias("rmse"),
            n.alias("n"), missing.alias("n_missing")]


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: rmse, n, n_missing. rmse is NULL when any prediction is NULL.

    Spark's ``avg`` would skip NULL predictions silently; counting them keeps
    an unscorable row from flattering the error.
    """
    return df.agg(*rmse_columns(prediction, label))


def grid_rmse(grid: EffectGrid, holdout: DataFrame, label: str = "rating") -> DataFrame:
    """Holdout RMSE at every lambda of the grid in one scoring pass.

    Returns one row per lambda: lambda, rmse, n_missing.
    """
    scored = grid.attach(holdout)
    missing = F.lit(False)
    for i in range(len(grid.keys)):
        missing = missing | F.col(f"_e{i}").isNull()
    aggs = []
    for j in range(len(grid.lambdas)):
        err = grid.prediction(j) - F.col(label)
        aggs.append(F.sum(F.when(~missing, err * err)).alias(f"_sse{j}"))
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("n_missing"), *aggs)
    curve = F.array(*[F.struct(F.lit(lam).alias("lambda"), F.col(f"_sse{j}").alias("sse"))
                      for j, lam in enumerate(grid.lambdas)])
    return (totals.select("n", "n_missing", F.explode(curve).alias("p"))
            .select(F.col("p.lambda").alias("lambda"),
                    F.when((F.col("n_missing") == 0) & (F.col("n") > 0), F.sqrt(F.col("p.sse") / F.col("n")))
                    .alias("rmse"),
                    "n_missing"))


def best_lambda(curve: DataFrame) -> DataFrame:
    """The row with the smallest non-NULL rmse; a tie goes to the smaller lambda.

    No row when every rmse is NULL.
    """
    best = (curve.where(F.col("rmse").isNotNull())
            .agg(F.min(F.struct("rmse", "lambda")).alias("b")))
    return best.where(F.col("b").isNotNull()).select(F.col("b.lambda").alias("lambda"), F.col("b.rmse").alias("rmse"))


def grid_summary(grid: EffectGrid, holdout: DataFrame, at: int = 0, label: str = "rating"):
    """One scoring pass giving the full-key curve and every key prefix at grid point ``at``.

    Returns (curve rows [(lambda, rmse, n_missing)], prefix rmses [k = 1..K]).
    A one-pass fit's first k effect tables are the fit of the first k keys,
    so the grid also holds the shorter models.
    """
    scored = grid.attach(holdout)
    keys = len(grid.keys)
    missing = [F.lit(False)]
    for i in range(keys):
        missing.append(missing[-1] | F.col(f"_e{i}").isNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(missing[k]).alias(f"_m{k}") for k in range(1, keys + 1)]
    for j in range(len(grid.lambdas)):
        err = grid.prediction(j) - F.col(label)
        aggs.append(F.sum(F.when(~missing[keys], err * err)).alias(f"_sse{j}"))
    for k in range(1, keys):
        err = grid.prediction(at, k) - F.col(label)
        aggs.append(F.sum(F.when(~missing[k], err * err)).alias(f"_p{k}"))
    row = scored.agg(*aggs).first()
    n = row["n"]

    def root(sse, n_missing):
        return None if n == 0 or n_missing > 0 or sse is None else math.sqrt(sse / n)
    curve = [(lam, root(row[f"_sse{j}"], row[f"_m{keys}"]), row[f"_m{keys}"]) for j, lam in enumerate(grid.lambdas)]
    prefixes = [root(row[f"_p{k}"], row[f"_m{k}"]) for k in range(1, keys)] + [curve[at][1]]
    return curve, prefixes
