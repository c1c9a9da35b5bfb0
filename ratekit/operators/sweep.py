"""The keyed model at many values of lambda, scored without storing every user's effect at each.

A user effect differs at every lambda, and there are nearly as many users as
ratings, so a table of all effects would be far larger than the ratings. Here the
ratings are brought together by user, where the effects of all lambdas are worked out
and used up at once. What leaves that step are sums per combination of the later
keys (release and rating years, say): the errors and squared errors that the first two
keys leave, for train and holdout. The later effects follow from these, and so does
the holdout error: a later effect t turns the squared errors of n rows with errors e
into sum(e * e) - 2 * t * sum(e) + n * t * t.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectModel
from ratekit.operators.joins import lookup
from ratekit.workspace import Workspace


#: Ratings in a part of the users, about. A user's row has a sum for every lambda, and these are sorted and held in memory.
PART_ROWS = 1_000_000


@dataclass
class Sweep:
    """The holdout error at each lambda, and what is needed to give the model at any of them.

    ``curve`` has (lambda, rmse, number of rows without a prediction); ``prefixes`` the rmse of the
    first 1, 2, ... keys at the first lambda.
    """

    mu: float
    n: int
    keys: list[str]
    lambdas: list[float]
    curve: list[tuple[float, float | None, int]]
    prefixes: list[float | None]
    workspace: Workspace
    first: DataFrame
    rows: DataFrame
    later: list[DataFrame]

    def models_at(self, *points: int) -> list[EffectModel]:
        """The model at each of the given positions in ``lambdas``; user effects are summed in one pass for all."""
        second = self.keys[1]
        effects = [(F.sum(F.col("_left") - _first_effect(self.lambdas[j])) / (F.count(F.lit(1)) + F.lit(self.lambdas[j]))).alias(f"effect{j}")
                   for j in dict.fromkeys(points)]
        users = self.workspace.write(self.rows.where("not _held").groupBy(second).agg(F.count(F.lit(1)).alias("n"), *effects),
                                     f"{second}_at_" + "_".join(map(str, points)))
        return [EffectModel(self.mu, self.n, list(self.keys), self.lambdas[j], [
            self.first.select(self.keys[0], _first_effect(self.lambdas[j]).alias("effect"), F.col("_n").alias("n")),
            users.select(second, F.col(f"effect{j}").alias("effect"), "n"),
            *[t.select(k, F.col("effects")[j].alias("effect"), "n") for k, t in zip(self.keys[2:], self.later)]]) for j in points]


def _first_effect(lam: float) -> Column:
    return F.col("_s") / (F.col("_n") + F.lit(lam))


def _root(squares: float | None, n: int, missing: int) -> float | None:
    return None if not n or missing or squares is None else math.sqrt(max(0.0, squares) / n)


def sweep_lambdas(train: DataFrame, holdout: DataFrame, keys: list[str], lambdas: list[float], workspace: Workspace,
                  label: str = "rating") -> Sweep:
    """Fit ``keys`` (two or more) on ``train`` at every lambda and score ``holdout`` with each fit.

    The model is that of ``fit_effects``; a row with a key value that ``train`` lacks has no prediction.
    """
    if len(keys) < 2 or not lambdas or min(lambdas) < 0:
        raise ValueError("a sweep needs two keys or more, and lambdas of 0 or more")
    total = train.agg(F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n"), F.count(label).alias("labels")).first()
    if not total["n"] or total["labels"] != total["n"]:
        raise ValueError(f"cannot fit on an empty table or on missing values of {label}")
    first, second, *tail = keys
    points = range(len(lambdas))
    left = (F.col(label) - F.lit(total["mu"])).alias("_left")
    films = workspace.write(train.groupBy(first).agg(F.sum(left).alias("_s"), F.count(F.lit(1)).alias("_n")), first)
    both = train.select(*keys, left, F.lit(False).alias("_held")).unionByName(holdout.select(*keys, left, F.lit(True).alias("_held")))
    rows = workspace.write(lookup(both, films, first).select(second, *tail, "_left", "_held", "_s", "_n"), "rows")

    # NULL is a key value of its own. As two plain columns it keeps sums and rows of a user in one place, so only narrow rows are moved.
    kind = rows.schema[second].dataType
    user = {"_user": F.coalesce(F.col(second), F.lit(0).cast(kind)), "_no_user": F.col(second).isNull()}
    # The number of parts is fixed, as parts of a size that suits the narrow rows would be too large for the sums.
    parts = max(8, math.ceil(total["n"] / PART_ROWS))
    placed = rows.withColumns(user).drop(second)
    sums = (placed.where("not _held").select(*user, "_left", "_s", "_n").repartition(parts, *user).groupBy(*user)
            .agg(F.count(F.lit(1)).alias("_rated"), *[F.sum(F.col("_left") - _first_effect(lambdas[j])).alias(f"_u{j}") for j in points]))
    scored = placed.repartition(parts, *user).join(sums.hint("merge"), list(user), "left")
    errors = [F.col("_left") - _first_effect(lambdas[j]) - F.col(f"_u{j}") / (F.col("_rated") + F.lit(lambdas[j])) for j in points]
    alone = F.col("_left") - _first_effect(lambdas[0])
    groups = workspace.write(scored.groupBy("_held", *tail).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_n").isNull()).alias("_m1"), F.count_if(F.col("_n").isNull() | F.col("_rated").isNull()).alias("_m2"),
        F.sum(alone * alone).alias("_alone"), *[F.sum(e).alias(f"_e{j}") for j, e in enumerate(errors)],
        *[F.sum(e * e).alias(f"_q{j}") for j, e in enumerate(errors)]), "groups")

    later: list[DataFrame] = []

    def with_later(df: DataFrame) -> DataFrame:
        for i, table in enumerate(later):
            df = lookup(df, table.select(tail[i], F.col("effects").alias(f"_t{i}")), tail[i])
        return df

    def shift(j: int, upto: int) -> Column:
        return sum((F.col(f"_t{i}")[j] for i in range(upto)), F.lit(0.0))
    for i, key in enumerate(tail):
        rest = [F.sum(F.col(f"_e{j}") - F.col("_rows") * shift(j, i)) / (F.sum("_rows") + F.lit(lambdas[j])) for j in points]
        table = with_later(groups.where("not _held")).groupBy(key).agg(F.array(*rest).alias("effects"), F.sum("_rows").alias("n"))
        later.append(workspace.write(table, f"later_{i}_{key}"))

    def squares(j: int, upto: int) -> Column:
        t = shift(j, upto)
        return F.sum(F.col(f"_q{j}") - 2 * t * F.col(f"_e{j}") + F.col("_rows") * t * t)

    def missing(upto: int) -> Column:
        unseen = F.lit(False)
        for i in range(upto):
            unseen = unseen | F.col(f"_t{i}").isNull()
        return F.sum(F.when(unseen, F.col("_rows")).otherwise(F.col("_m2")))
    found = with_later(groups.where("_held")).agg(
        F.sum("_rows").alias("n"), F.sum("_m1").alias("m1"), F.sum("_alone").alias("alone"),
        *[missing(k).alias(f"m{k + 2}") for k in range(len(tail) + 1)], *[squares(0, k).alias(f"p{k + 2}") for k in range(len(tail))],
        *[squares(j, len(tail)).alias(f"q{j}") for j in points]).first()
    n, lost = found["n"] or 0, found[f"m{len(keys)}"] or 0
    curve = [(float(lam), _root(found[f"q{j}"], n, lost), lost) for j, lam in enumerate(lambdas)]
    prefixes = [_root(found["alone"], n, found["m1"]), *[_root(found[f"p{k}"], n, found[f"m{k}"]) for k in range(2, len(keys))], curve[0][1]]
    return Sweep(float(total["mu"]), int(total["n"]), list(keys), [float(x) for x in lambdas], curve, prefixes, workspace, films, rows, later)
