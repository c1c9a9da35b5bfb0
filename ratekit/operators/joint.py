"""Two sets of effects fitted together, so that the order of the keys doesn't matter.

A one-pass fit gives the first key all that it can explain and leaves the rest
to the second. Here both are chosen at once: they minimise the squared errors
plus lambda times all squared effects, which has one solution.

Given the effects of one key, those of the other follow from a grouped mean. What
is left is a linear system in the first key's effects, solved with conjugate
gradients. A step joins one number per film to the ratings, brings these together
by user for the users' means, and sums the means by film. The last sums are combined
before they are shuffled, and the join splits hot films. Only totals over all effects
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectModel
from ratekit.operators.joins import lookup
from ratekit.workspace import Workspace

#: The largest error of a prediction that the fit may stop at.
TOLERANCE = 1e-5
MAX_STEPS = 1000


def rating_matrix(train: DataFrame, keys: tuple[str, str], mu: float, label: str) -> DataFrame:
    """Rows with the same two keys as one: n, and the sum s of the label less ``mu``."""
    return train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label) - F.lit(mu)).alias("s"))


def fit_joint_effects(train: DataFrame, keys: tuple[str, str], lam: float, workspace: Workspace, label: str = "rating",
                      tolerance: float = TOLERANCE) -> EffectModel:
    """Fit mu (the mean label) and the effects of both keys, written as ``effects_<key>``.

    ``lam`` must be above 0. NULL is a key value of its own.
    """
    if lam <= 0:
        raise ValueError("lambda must be above 0; without it the effects have no single solution")
    total = train.agg(F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n")).first()
    if not total["n"]:
        raise ValueError("cannot fit on an empty table")
    first, second = keys
    cells = workspace.write(rating_matrix(train, keys, total["mu"], label), "cells")

    def sum_by_first(cells: DataFrame, **values: Column) -> DataFrame:
        """Per value of the first key, the sums of what the second key's means of ``values`` take from its ratings."""
        same = Window.partitionBy(second)
        means = {name: F.sum(value).over(same) / (F.sum("n").over(same) + F.lit(lam)) for name, value in values.items()}
        shares = cells.select(first, *[(F.col("n") * mean).alias(name) for name, mean in means.items()])
        return shares.groupBy(first).agg(*[F.sum(name).alias(name) for name in values])

    sums = cells.groupBy(first).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    left = F.col("s") - F.col("taken")
    weight = F.col("n") + F.lit(lam)
    # effect: the solution so far; left: what it leaves unexplained; way: the direction of the next step; slack: see below
    state = lookup(sums, sum_by_first(cells, taken=F.col("s"), shared=F.col("n")), first).select(
        first, "n", (weight - F.col("shared")).alias("slack"), F.lit(0.0).alias("effect"), left.alias("left"), (left / weight).alias("way"))
    state = workspace.write(state, "step_0")
    for step in range(1, MAX_STEPS + 1):
        taken = sum_by_first(lookup(cells.select(first, second, "n"), state.select(first, "way"), first), taken=F.col("n") * F.col("way"))
        moved = lookup(state, taken, first).withColumn("change", weight * F.col("way") - F.col("taken"))
        state = workspace.write(moved.drop("taken"), f"step_{step}")
        a, b = F.col("left"), F.col("change")
        t = state.agg(F.sum(F.col("way") * b).alias("slope"), *[F.sum(x * y / weight).alias(name) for name, x, y in [("aa", a, a), ("ab", a, b), ("bb", b, b)]]).first()
        if not t["slope"]:  # nothing was left to explain
            break
        size = t["aa"] / t["slope"]
        rest = max(0.0, t["aa"] - 2 * size * t["ab"] + size * size * t["bb"])
        new_left = a - F.lit(size) * b
        state = state.select(first, "n", "slack", (F.col("effect") + F.lit(size) * F.col("way")).alias("effect"), new_left.alias("left"),
                             (new_left / weight + F.lit(rest / t["aa"]) * F.col("way")).alias("way"))
        # In each equation of the system, an effect's own coefficient exceeds all others together by its slack, which is at least lambda.
        # So no effect of either key is off by more than the largest left / slack, however many effects there are.
        if 2 * state.agg(F.max(F.abs("left") / F.col("slack"))).first()[0] <= tolerance:
            break
    else:
        raise RuntimeError(f"no solution within {MAX_STEPS} steps")
    effects = workspace.write(state.select(first, "effect", "n"), f"effects_{first}")
    rest = F.sum(F.col("s") - F.col("n") * F.col("effect"))
    other = (lookup(cells, effects.select(first, "effect"), first).groupBy(second)
             .agg((rest / (F.sum("n") + F.lit(lam))).alias("effect"), F.sum("n").alias("n")))
    return EffectModel(mu=float(total["mu"]), n=int(total["n"]), keys=[first, second], lam=float(lam),
                       tables=[effects, workspace.write(other, f"effects_{second}")])
