"""Additive bias models over an ordered list of keys.

For keys k1..kK and shrinkage lambda, fitted in one pass in key order:

    mu       = mean(label) over train
    b_k[g]   = sum over rows with key k = g of (label - mu - b_1 - ... - b_(k-1))
               / (rows with key k = g + lambda)
    predict  = mu + b_1 + ... + b_K          (NULL when a key value has no effect)

NULL is a key value of its own. Each stage is one join chain and one grouped
aggregate; every effect table is written to the workspace before the next
stage, so lineage stays flat and later joins see the table's true size. The
planner broadcasts a written table only when its size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks it
at run time); user and film tables grow with the data and otherwise take a
shuffle join, where adaptive execution splits hot keys. A caller that knows
a table's row count can pass it to force the checked broadcast of
``ratekit.operators.joins.lookup``.

``fit_effect_grid`` fits the same model for a whole grid of lambdas at once:
each effect table holds an array with one effect per lambda, so a sweep costs
one aggregate per key instead of one per key and lambda.

Trailing keys with few value combinations (release and rating years, say)
are fitted from a grouped table instead of the rows: one pass sums the
residuals left by the earlier keys per combination of the trailing keys, and
every later stage reads only that small table. The sum over rows of
(residual - later effect) is the group's residual sum minus its row count
times the effect, so the result is the same while the large film and user
tables are joined to the rows once instead of once per later key. The cut is
chosen from approximate distinct counts taken in the same job as mu.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.operators.joins import lookup
from ratekit.workspace import Workspace

ON_UNSEEN = ("null", "zero")
# Trailing keys whose value combinations number at most this are fitted from a grouped table.
MAX_TAIL_GROUPS = 200_000


def _train_stats(train: DataFrame, label: str, keys: list[str]) -> tuple[float, int, list[int]]:
    """mu, row count and approximate distinct counts of the keys, in one job."""
    row = train.agg(F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n"), F.count(label).alias("n_label"),
                    *[F.approx_count_distinct(k).alias(f"_d{i}") for i, k in enumerate(keys)]).first()
    if row["n"] == 0:
        raise ValueError("cannot fit on an empty table")
    if row["n_label"] != row["n"]:
        raise ValueError(f"{label} has NULL values; drop or fill them before fitting")
    return float(row["mu"]), int(row["n"]), [int(row[f"_d{i}"]) for i in range(len(keys))]


def tail_cut(distinct: list[int], limit: int = MAX_TAIL_GROUPS) -> int:
    """First key index from which the remaining keys are fitted from a grouped table.

    Returns len(distinct) when no such tail of two or more keys exists. Each
    count gets one more for a possible NULL value.
    """
    for k in range(len(distinct) - 1):
        combos = 1.0
        for d in distinct[k:]:
            combos *= d + 1
        if combos <= limit:
            return k
    return len(distinct)


def _check_lambda(lam: float) -> None:
    if lam is None or lam < 0:
        raise ValueError("lambda must be >= 0")


@dataclass
class EffectModel:
    """mu plus one effect table per key (columns: key, ``effect``, ``n``)."""

    mu: float
    n: int
    keys: list[str]
    lam: float
    tables: list[DataFrame] = field(default_factory=list)

    def attach(self, df: DataFrame, upto: int | None = None) -> DataFrame:
        """Add one column ``_b<i>`` per key with that row's effect (or NULL)."""
        upto = len(self.keys) if upto is None else upto
        out = df
        for i in range(upto):
            k = self.keys[i]
            t = self.tables[i].select(k, F.col("effect").alias(f"_b{i}"))
            out = lookup(out, t, k)
        return out

    def _sum(self, upto: int, on_unseen: str) -> Column:
        total = F.lit(self.mu)
        for i in range(upto):
            b = F.col(f"_b{i}")
            total = total + (F.coalesce(b, F.lit(0.0)) if on_unseen == "zero" else b)
        return total

    def transform(self, df: DataFrame, on_unseen: str = "null", output: str = "prediction",
                  upto: int | None = None) -> DataFrame:
        """Score ``df``: ``output`` = mu plus the row's effects, not clamped.

        ``on_unseen="null"`` gives NULL when a key value has no effect,
        ``"zero"`` lets it contribute 0. ``upto`` scores with the first keys only.
        """
        if on_unseen not in ON_UNSEEN:
            raise ValueError(f"on_unseen must be one of {ON_UNSEEN}")
        upto = len(self.keys) if upto is None else upto
        scored = self.attach(df, upto)
        return scored.withColumn(output, self._sum(upto, on_unseen)).drop(*[f"_b{i}" for i in range(upto)])

    def transform_prefixes(self, df: DataFrame, on_unseen: str = "null", prefix: str = "prediction_") -> DataFrame:
        """Score with every key prefix at once: ``prediction_0`` (mu) to ``prediction_K``.

        The stage-k effects of a one-pass fit do not depend on later keys, so
        one fit and one scoring pass give the models of all prefixes.
        """
        scored = self.attach(df)
        cols = {f"{prefix}{k}": self._sum(k, on_unseen) for k in range(len(self.keys) + 1)}
        return scored.withColumns(cols).drop(*[f"_b{i}" for i in range(len(self.keys))])

    def effects_long(self, value_type: str = "bigint") -> DataFrame:
        """All effect tables stacked: stage (1-based), key, value, effect, n."""
        parts = [t.select(F.lit(i + 1).alias("stage"), F.lit(k).alias("key"),
                          F.col(k).cast(value_type).alias("value"), "effect", "n")
                 for i, (k, t) in enumerate(zip(self.keys, self.tables))]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def fit_effects(train: DataFrame, keys: list[str], lam: float = 0.0, label: str = "rating",
                workspace: Workspace | None = None, name: str = "effects",
                max_tail_groups: int = MAX_TAIL_GROUPS) -> EffectModel:
    """Fit mu and one (shrunk) effect table per key, in the order given."""
    _check_lambda(lam)
    mu, n, distinct = _train_stats(train, label, list(keys))
    ws = workspace or Workspace.create(train.sparkSession, name)
    model = EffectModel(mu=mu, n=n, keys=list(keys), lam=float(lam))
    cut = tail_cut(distinct, max_tail_groups)
    shrink = F.lit(float(lam))
    for i, k in enumerate(keys[:cut]):
        scored = model.attach(train, i)
        resid = F.col(label) - F.lit(mu)
        for j in range(i):
            resid = resid - F.col(f"_b{j}")
        table = (scored.groupBy(k)
                 .agg(F.sum(resid).alias("_s"), F.count(F.lit(1)).alias("n"))
                 .select(k, (F.col("_s") / (F.col("n") + shrink)).alias("effect"), "n"))
        model.tables.append(ws.write(table, f"{name}_{i + 1}_{k}"))
    if cut < len(keys):
        tail = list(keys[cut:])
        scored = model.attach(train, cut)
        resid = F.col(label) - F.lit(mu)
        for j in range(cut):
            resid = resid - F.col(f"_b{j}")
        groups = ws.write(scored.groupBy(*tail).agg(F.sum(resid).alias("_s"), F.count(F.lit(1)).alias("_n")),
                          f"{name}_tail")
        for i in range(cut, len(keys)):
            k = keys[i]
            g = groups
            later = F.lit(0.0)
            for j in range(cut, i):
                g = lookup(g, model.tables[j].select(keys[j], F.col("effect").alias(f"_b{j}")), keys[j])
                later = later + F.col(f"_b{j}")
            table = (g.groupBy(k)
                     .agg(F.sum(F.col("_s") - F.col("_n") * later).alias("_s"), F.sum("_n").alias("n"))
                     .select(k, (F.col("_s") / (F.col("n") + shrink)).alias("effect"), "n"))
            model.tables.append(ws.write(table, f"{name}_{i + 1}_{k}"))
    return model


@dataclass
class EffectGrid:
    """Effect tables for a grid of lambdas: key, ``effects``, ``n``.

    ``effects`` is an array with one effect per lambda. The first key needs none: its
    residuals are the same at every lambda, so ``effects`` holds their sum ``s`` and
    number ``n``, and rows carry these two numbers through shuffles instead of an array.
    """

    mu: float
    n: int
    keys: list[str]
    lambdas: list[float]
    tables: list[DataFrame] = field(default_factory=list)

    def attach(self, df: DataFrame, upto: int | None = None) -> DataFrame:
        upto = len(self.keys) if upto is None else upto
        out = df
        for i in range(upto):
            k = self.keys[i]
            t = self.tables[i].select(k, F.col("effects").alias(f"_e{i}"))
            out = lookup(out, t, k)
        return out

    def effect(self, i: int, j: int, effects: Column | None = None) -> Column:
        """Effect of key ``i`` at grid point ``j``, from an attached row or the given ``effects``."""
        effects = F.col(f"_e{i}") if effects is None else effects
        return effects[j] if i else effects["s"] / (effects["n"] + F.lit(self.lambdas[j]))

    def prediction(self, j: int, upto: int | None = None) -> Column:
        """Prediction at grid point ``j`` after ``attach`` (arrays indexed directly)."""
        upto = len(self.keys) if upto is None else upto
        total = F.lit(self.mu)
        for i in range(upto):
            total = total + self.effect(i, j)
        return total

    def model_at(self, j: int) -> EffectModel:
        """The single-lambda model at grid point ``j``."""
        tables = [t.select(k, self.effect(i, j, F.col("effects")).alias("effect"), "n")
                  for i, (k, t) in enumerate(zip(self.keys, self.tables))]
        return EffectModel(mu=self.mu, n=self.n, keys=list(self.keys), lam=self.lambdas[j], tables=tables)


def fit_effect_grid(train: DataFrame, keys: list[str], lambdas: list[float], label: str = "rating",
                    workspace: Workspace | None = None, name: str = "grid",
                    max_tail_groups: int = MAX_TAIL_GROUPS) -> EffectGrid:
    """Fit the keyed model for every lambda of ``lambdas`` in one pass per key.

    Stage k joins the earlier array tables once and aggregates one residual
    sum per lambda; the arrays are indexed directly so the expressions stay in
    generated code.
    """
    for lam in lambdas:
        _check_lambda(lam)
    mu, n, distinct = _train_stats(train, label, list(keys))
    ws = workspace or Workspace.create(train.sparkSession, name)
    grid = EffectGrid(mu=mu, n=n, keys=list(keys), lambdas=[float(x) for x in lambdas])
    cut = tail_cut(distinct, max_tail_groups)
    m = len(lambdas)

    def residual(j: int, upto: int) -> Column:
        resid = F.col(label) - F.lit(mu)
        for e in range(upto):
            resid = resid - grid.effect(e, j)
        return resid

    def effects_of(i: int) -> Column:
        if i == 0:
            return F.struct(F.col("_s0").alias("s"), F.col("n").alias("n")).alias("effects")
        return F.array(*[F.col(f"_s{j}") / (F.col("n") + F.lit(float(lam))) for j, lam in enumerate(lambdas)]).alias("effects")

    for i, k in enumerate(keys[:cut]):
        scored = grid.attach(train, i)
        agg = scored.groupBy(k).agg(*[F.sum(residual(j, i)).alias(f"_s{j}") for j in range(m if i else 1)],
                                    F.count(F.lit(1)).alias("n"))
        table = agg.select(k, effects_of(i), "n")
        grid.tables.append(ws.write(table, f"{name}_{i + 1}_{k}"))
    if cut < len(keys):
        tail = list(keys[cut:])
        scored = grid.attach(train, cut)
        groups = ws.write(scored.groupBy(*tail).agg(*[F.sum(residual(j, cut)).alias(f"_s{j}") for j in range(m)],
                                                    F.count(F.lit(1)).alias("_n")), f"{name}_tail")
        for i in range(cut, len(keys)):
            k = keys[i]
            g = groups
            for e in range(cut, i):
                g = lookup(g, grid.tables[e].select(keys[e], F.col("effects").alias(f"_e{e}")), keys[e])

            def later(j: int) -> Column:
                total = F.lit(0.0)
                for e in range(cut, i):
                    total = total + grid.effect(e, j)
                return total
            agg = g.groupBy(k).agg(*[F.sum(F.col(f"_s{j}") - F.col("_n") * later(j)).alias(f"_s{j}")
                                     for j in range(m)], F.sum("_n").alias("n"))
            table = agg.select(k, effects_of(i), "n")
            grid.tables.append(ws.write(table, f"{name}_{i + 1}_{k}"))
    return grid
