"""Reproducible holdouts: exact stratified split, sampled split, coverage repair.

The stratified split takes, in each stratum of the label, the first
ceil(n * p) rows in the order of a seeded md5 of the row's id text. Ranking a
whole stratum with a window would put every row of it on one task, so the
rows are first counted per stratum and hash prefix; whole prefixes below the
quota are taken, and only the single prefix that straddles it is ranked. The
prefix is lengthened until that straddling bucket is small, so the ranked
part stays bounded however large the input grows. The outcome depends only on
the data, not on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.joins import lookup
from ratekit.operators.quantiles import exact_quantiles, quantiles_from_counts

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
HASH_HEAD = "_hash_head"  # column with the first PREFIX_STEP characters of a row's hash
PREFIX_STEP = 3          # hex characters added per refinement level (4096 buckets)
MAX_RANKED_ROWS = 200_000  # rows of one straddling bucket ranked in one task
MAX_LABEL_GROUPS = 100_000  # (label value, prefix) groups collected for a small label domain


def hash_text(seed: int | str, cols: list[str]) -> Column:
    """Lower-case hex md5 of ``'<seed>|<col1>|<col2>...'`` in decimal text."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def with_hash_head(df: DataFrame, hash_cols: tuple[str, ...] = ("rating_id",), seed: int = 1) -> DataFrame:
    """Add the first characters of each row's hash, so that a stored table can be split without hashing its rows again."""
    return df.withColumn(HASH_HEAD, F.substring(hash_text(seed, list(hash_cols)), 1, PREFIX_STEP))


def strata_cuts(df: DataFrame, label: str) -> list[float]:
    """Distinct 0/25/50/75/100% quantiles of ``label``, ascending."""
    res = exact_quantiles(df, label, QUARTILES)
    if not res:
        return []
    return sorted(set(res[()]["q"]))


def stratum_of(label: Column | str, cuts: list[float]) -> Column:
    """Stratum index: [c0, c1] is 0, (c1, c2] is 1, ... (right-closed)."""
    label = F.col(label) if isinstance(label, str) else label
    expr = F.lit(0)
    for c in cuts[1:-1]:
        expr = expr + F.when(label > F.lit(c), 1).otherwise(0)
    return expr


@dataclass
class _Boundary:
    prefix: str | None   # rows whose hash prefix sorts below are taken whole
    quota: int           # rows to take from the rows carrying ``prefix``
    take_all: bool = False


def _first_level(work: DataFrame) -> dict[int, list[tuple[str, int]]]:
    """Row counts per stratum and leading hash characters."""
    level = work.groupBy("_stratum", F.col(HASH_HEAD).alias("_b")).count().collect()
    by_stratum: dict[int, list] = {}
    for r in level:
        by_stratum.setdefault(r["_stratum"], []).append((r["_b"], r["count"]))
    return by_stratum


def _find_boundaries(work: DataFrame, p: float,
                     by_stratum: dict[int, list[tuple[str, int]]]) -> dict[int, _Boundary]:
    """Locate, per stratum, the hash prefix that straddles ceil(n * p)."""
    out = {}
    for s, buckets in by_stratum.items():
        n = sum(c for _, c in buckets)
        k = math.ceil(n * p)
        if k <= 0:
            out[s] = _Boundary(prefix=None, quota=0)
            continue
        if k >= n:
            out[s] = _Boundary(prefix=None, quota=0, take_all=True)
            continue
        need, length = k, PREFIX_STEP
        while True:
            cum = 0
            chosen = None
            for b, c in sorted(buckets):
                if cum + c >= need:
                    chosen = (b, c)
                    break
                cum += c
            b, c = chosen
            need -= cum
            if c <= MAX_RANKED_ROWS or length >= 32:
                out[s] = _Boundary(prefix=b, quota=need)
                break
            # refine inside the straddling bucket with a longer prefix
            length += PREFIX_STEP
            rows = (work.where((F.col("_stratum") == s) & (F.col(HASH_HEAD) == b[:PREFIX_STEP]) & F.col("_h").startswith(b))
                    .groupBy(F.substring("_h", 1, length).alias("_b")).count().collect())
            buckets = [(r["_b"], r["count"]) for r in rows]
    return out


def _cuts_and_counts(df: DataFrame, label: str, hashed: DataFrame):
    """Cuts and first-level bucket counts, from one aggregate when the label domain is small.

    Ratings take a handful of values, so counting rows per (label value, hash
    prefix) gives both the exact quartiles and each stratum's prefix counts
    in a single pass. A label with many distinct values falls back to the
    quantile search and a second counting pass.
    """
    groups = (hashed.where(F.col(label).isNotNull())
              .groupBy(F.col(label).alias("_v"), F.col(HASH_HEAD).alias("_b"))
              .count().limit(MAX_LABEL_GROUPS + 1).collect())
    if len(groups) <= MAX_LABEL_GROUPS:
        totals: dict[float, int] = {}
        for g in groups:
            totals[float(g["_v"])] = totals.get(float(g["_v"]), 0) + g["count"]
        q = quantiles_from_counts(list(totals.items()), QUARTILES)
        cuts = sorted(set(q)) if q else []
        interior = cuts[1:-1]
        by_stratum: dict[int, dict[str, int]] = {}
        for g in groups:
            s = sum(1 for c in interior if float(g["_v"]) > c)
            bucket = by_stratum.setdefault(s, {})
            bucket[g["_b"]] = bucket.get(g["_b"], 0) + g["count"]
        return cuts, {s: list(b.items()) for s, b in by_stratum.items()}
    cuts = strata_cuts(df, label)
    work = hashed.where(F.col(label).isNotNull()).withColumn("_stratum", stratum_of(label, cuts))
    return cuts, _first_level(work)


def stratified_split(df: DataFrame, label: str = "rating", hash_cols: tuple[str, ...] = ("rating_id",),
                     order_cols: tuple[str, ...] = ("rating_id", "genres", "year_release"),
                     p: float = 0.1, seed: int = 1, split_col: str = "split",
                     holdout: str = "holdout", rest: str = "train",
                     store: Callable[[DataFrame], DataFrame] = lambda ranked: ranked) -> DataFrame:
    """Label every row ``holdout`` or ``rest``, exact in size per stratum.

    Strata are cut at the distinct quartiles of ``label``. In a stratum of n
    rows the first ceil(n * p) rows ordered by md5 of ``'<seed>|<hash_cols>'``,
    then ``order_cols`` (NULLs first), are the holdout. Rows without a label
    belong to no stratum and are labelled ``rest``. ``df`` is scanned
    several times, so pass a materialized table, best one with the column of
    ``with_hash_head``, which the result leaves out. ``store`` may write the few
    rows whose order decides; the labels of all others follow from their own columns.
    """
    if not 0 <= p <= 1:
        raise ValueError("p must lie in [0, 1]")
    cols = [c for c in df.columns if c != HASH_HEAD]
    hashed = (df if HASH_HEAD in df.columns else with_hash_head(df, hash_cols, seed)).withColumn("_h", hash_text(seed, list(hash_cols)))
    cuts, first = _cuts_and_counts(df, label, hashed)
    work = hashed.withColumn("_stratum", F.when(F.col(label).isNotNull(), stratum_of(label, cuts)))
    bounds = _find_boundaries(work, p, first)
    taken = F.lit(False)
    on_edge = F.lit(False)
    quota = F.lit(0)
    for s, b in bounds.items():
        in_s = F.col("_stratum").eqNullSafe(s)
        if b.take_all:
            taken = taken | in_s
        elif b.prefix is not None:
            start, longer = b.prefix[:PREFIX_STEP], F.substring("_h", 1, len(b.prefix))
            near = in_s & (F.col(HASH_HEAD) == F.lit(start))
            refined = len(b.prefix) > PREFIX_STEP
            taken = taken | (in_s & (F.col(HASH_HEAD) < F.lit(start)))
            if refined:
                taken = taken | (near & (longer < F.lit(b.prefix)))
            on_edge = on_edge | (near & (longer == F.lit(b.prefix)) if refined else near)
            quota = F.when(in_s, F.lit(b.quota)).otherwise(quota)
    inner = work.where(~on_edge).select(
        *cols, F.when(taken, F.lit(holdout)).otherwise(F.lit(rest)).alias(split_col))
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in order_cols]
    edge = (work.where(on_edge)
            .withColumn("_rn", F.row_number().over(Window.partitionBy("_stratum").orderBy(*order)))
            .select(*cols, F.when(F.col("_rn") <= quota, F.lit(holdout)).otherwise(F.lit(rest)).alias(split_col)))
    return inner.unionByName(store(edge))


def sampled_split(df: DataFrame, id_cols: tuple[str, ...] = ("rating_id",), p: float = 0.1, seed: int = 1,
                  split_col: str = "split", holdout: str = "holdout", rest: str = "train") -> DataFrame:
    """Label each row ``holdout`` independently with probability ``p``.

    The draw is a uniform number made from a seeded hash of the row's id, so
    a rerun gives the same rows whatever the partitioning. Sizes vary a little
    around n * p; a single narrow pass with no shuffle.
    """
    digest = hash_text(f"sample{seed}", list(id_cols))
    u = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))
    return df.withColumn(split_col, F.when(u < F.lit(p), F.lit(holdout)).otherwise(F.lit(rest)))


def coverage_flags(holdout: DataFrame, train: DataFrame, keys: tuple[str, ...] = ("item_id", "user_id"),
                   flag: str = "covered") -> DataFrame:
    """Add ``flag``: true when every key value of the row occurs in ``train``.

    Each key's distinct train values are a partial aggregate; the lookup is a
    NULL-matching left join, broadcast or shuffled as the planner sees fit.
    """
    out = holdout
    seen_cols = []
    for k in keys:
        seen = train.select(k).distinct().withColumn(f"_seen_{k}", F.lit(True))
        out = lookup(out, seen, k)
        seen_cols.append(F.coalesce(F.col(f"_seen_{k}"), F.lit(False)))
    covered = F.lit(True)
    for c in seen_cols:
        covered = covered & c
    return out.withColumn(flag, covered).drop(*[f"_seen_{k}" for k in keys])


def holdout_covered(split: DataFrame, keys=("item_id", "user_id"), split_col="split",
                    holdout="holdout", rest="train") -> DataFrame:
    """Holdout rows whose every key value occurs in the ``rest`` part."""
    flagged = coverage_flags(split.where(F.col(split_col) == holdout), split.where(F.col(split_col) == rest), keys)
    return flagged.where("covered").drop("covered", split_col)


def holdout_uncovered(split: DataFrame, keys=("item_id", "user_id"), split_col="split",
                      holdout="holdout", rest="train") -> DataFrame:
    """Holdout rows with some key value that the ``rest`` part never shows."""
    flagged = coverage_flags(split.where(F.col(split_col) == holdout), split.where(F.col(split_col) == rest), keys)
    return flagged.where(~F.col("covered")).drop("covered", split_col)


def checked_holdout(split: DataFrame, keys=("item_id", "user_id"), split_col="split",
                    holdout="holdout", rest="train", train="train", validation="validation") -> DataFrame:
    """Holdout rows alone: covered ones are ``validation``, all others ``train``."""
    flagged = coverage_flags(split.where(F.col(split_col) == holdout), split.where(F.col(split_col) == rest), keys)
    return flagged.select(*[c for c in split.columns if c != split_col],
                          F.when(F.col("covered"), F.lit(validation)).otherwise(F.lit(train)).alias(split_col))


def ensure_coverage(split: DataFrame, keys=("item_id", "user_id"), split_col="split",
                    holdout="holdout", rest="train", train="train", validation="validation") -> DataFrame:
    """Final parts: covered holdout rows are ``validation``, all others ``train``.

    Coverage is tested once against the ``rest`` part before any row moves,
    so rows moved back cause no further moves. No row is lost or doubled.
    """
    kept = split.where(F.col(split_col) == rest).withColumn(split_col, F.lit(train))
    return kept.unionByName(checked_holdout(split, keys, split_col, holdout, rest, train, validation))
