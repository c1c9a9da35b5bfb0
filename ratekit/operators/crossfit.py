"""Cross-validation of the one-pass models by group, with all folds fitted at once.

Every fold's model is fitted on the rows of the other folds. A group's sum without
a fold is one more column of the same aggregate, so ten folds cost one aggregate per
key rather than ten fits, and each row is scored once, by its own fold's model.

The first two keys are fitted from the rows. Then the rows are read once more and summed per
fold and combination of the later keys (release and rating years, say). The later
effects follow from these sums, and so do the errors: an effect t turns the squared errors
of n rows with errors e into sum(e * e) - 2 * t * sum(e) + n * t * t.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.operators.joins import lookup
from ratekit.workspace import Workspace

FIRST = 2  # keys that are fitted from the rows


def attach(df: DataFrame, keys: list[str], tables: list[DataFrame]) -> DataFrame:
    """Add ``_e<i>``, the effects of key i in each fold's model; the last key, with the largest table, comes first while rows are narrow."""
    for i, (key, table) in reversed(list(enumerate(zip(keys, tables)))):
        df = lookup(df, table.select(key, F.col("effects").alias(f"_e{i}")), key)
    return df


def cross_errors(rows: DataFrame, keys: list[str], fold: str, folds: int, workspace: Workspace, name: str, label: str = "rating") -> DataFrame:
    """Score every row with the model fitted without its fold; ``fold`` runs from 0 to ``folds`` - 1.

    One row per number of keys used: keys, n, n_unseen (rows with a key value that their fit lacks) and rmse.
    Key values that the fit lacks add nothing to a prediction.
    """
    sums = {r[fold]: (r["s"], r["n"]) for r in rows.groupBy(fold).agg(F.sum(label).alias("s"), F.count(F.lit(1)).alias("n")).collect()}
    totals = [[part for f, part in sums.items() if f != left_out] for left_out in range(folds)]
    mu = [sum(s for s, _ in t) / sum(n for _, n in t) if t else None for t in totals]
    own, tables = F.col(fold), []

    def kept(f: int, value: Column) -> Column:
        return F.sum(F.when(own != f, value))

    def effects(start: int, stop: int, f: int | Column) -> Column:
        return sum((F.coalesce(F.col(f"_e{i}")[f], F.lit(0.0)) for i in range(start, stop)), F.lit(0.0))

    def unseen(start: int, stop: int) -> Column:
        found = F.lit(False)
        for i in range(start, stop):
            found = found | F.col(f"_e{i}")[own].isNull()
        return found
    first, later = keys[:FIRST], keys[FIRST:]
    for k, key in enumerate(first):
        left = [F.col(label) - F.lit(mu[f]).cast("double") - effects(0, k, f) for f in range(folds)]
        means = F.array(*[kept(f, left[f]) / kept(f, F.lit(1)) for f in range(folds)])
        tables.append(workspace.write(attach(rows, keys, tables).groupBy(key).agg(means.alias("effects")), f"{name}_{k + 1}_{key}"))
    base = F.col(label) - F.array(*[F.lit(m).cast("double") for m in mu])[own]
    errors = [base - effects(0, k, own) for k in range(len(first) + 1)]
    groups = workspace.write(attach(rows, keys, tables).groupBy(fold, *later).agg(
        F.count(F.lit(1)).alias("_n"), F.array(*[F.sum(F.col(label) - F.lit(mu[f]).cast("double") - effects(0, len(first), f)) for f in range(folds)]).alias("_left"),
        *[F.sum(e * e).alias(f"_q{k}") for k, e in enumerate(errors)], *[F.count_if(unseen(0, k)).alias(f"_u{k}") for k in range(len(errors))]), f"{name}_groups")

    def with_later(upto: int) -> DataFrame:
        df = groups
        for i in range(len(first), upto):
            df = lookup(df, tables[i].select(keys[i], F.col("effects").alias(f"_e{i}")), keys[i])
        return df
    for k in range(len(first), len(keys)):
        means = F.array(*[kept(f, F.col("_left")[f] - F.col("_n") * effects(len(first), k, f)) / kept(f, F.col("_n")) for f in range(folds)])
        tables.append(workspace.write(with_later(k).groupBy(keys[k]).agg(means.alias("effects")), f"{name}_{k + 1}_{keys[k]}"))
    parts = []
    for k in range(len(keys) + 1):
        rowwise, t = min(k, len(first)), effects(len(first), k, own)
        squares = F.col(f"_q{rowwise}") - 2 * t * F.col("_left")[own] + F.col("_n") * t * t if k > len(first) else F.col(f"_q{k}")
        lost = F.when(unseen(len(first), k), F.col("_n")).otherwise(F.col(f"_u{rowwise}"))
        parts.append(F.struct(F.lit(k).alias("keys"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n"), F.coalesce(F.sum(lost), F.lit(0)).alias("n_unseen"),
                              F.sqrt(F.greatest(F.lit(0.0), F.sum(squares)) / F.sum(F.when(squares.isNotNull(), F.col("_n")))).alias("rmse")))
    return with_later(len(keys)).agg(F.array(*parts).alias("all")).select(F.inline("all"))
