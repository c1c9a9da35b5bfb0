"""Stratified split, coverage repair and sampled split."""

import math
import os

from pyspark.sql import functions as F

from ratekit.operators import split as split_operators
from ratekit.operators.split import ensure_coverage, sampled_split, stratified_split, strata_cuts
from ratekit.plans.datasets import split_prepared
from ratekit.workspace import Workspace


def test_coverage_repair(spark):
    rows = [(1, 1, 10, "train"), (2, 2, 20, "train"), (3, 1, 20, "holdout"), (4, 3, 10, "holdout"),
            (5, 3, 20, "holdout"), (6, 2, 30, "holdout")]
    split = spark.createDataFrame(rows, "rating_id bigint, user_id bigint, item_id bigint, split string")
    out = {r["rating_id"]: r["split"] for r in ensure_coverage(split).collect()}
    assert out == {1: "train", 2: "train", 3: "validation", 4: "train", 5: "train", 6: "train"}


def _ratings(spark, n=3000):
    rows = [(i, i % 97, i % 31, float(1 + (i * 7919) % 10) / 2, None if i % 13 == 0 else "G%d" % (i % 5),
             None if i % 17 == 0 else 1990 + i % 20, 2000 + i % 10) for i in range(1, n + 1)]
    rows += rows[:40]  # repeated rows stay repeated
    return spark.createDataFrame(rows, "rating_id bigint, user_id bigint, item_id bigint, rating double, "
                                       "genres string, year_release int, year_eval int")


def test_stratified_split_exact_sizes_and_order(spark):
    df = _ratings(spark)
    out = stratified_split(df).cache()
    assert out.count() == df.count()
    cuts = strata_cuts(df, "rating")
    pdf = out.toPandas()
    import hashlib
    pdf["h"] = ["%s" % hashlib.md5(f"1|{r}".encode()).hexdigest() for r in pdf["rating_id"]]
    interior = cuts[1:-1]
    pdf["stratum"] = [sum(1 for c in interior if x > c) for x in pdf["rating"]]
    for _, g in pdf.groupby("stratum"):
        k = math.ceil(len(g) * 0.1)
        g = g.sort_values(["h", "rating_id"])
        assert (g["split"] == "holdout").sum() == k
        assert set(g["split"].iloc[:k]) == {"holdout"}


def test_stratified_split_independent_of_partitioning(spark):
    df = _ratings(spark)
    a = sorted(tuple(r) for r in stratified_split(df).collect())
    b = sorted(tuple(r) for r in stratified_split(df.repartition(7, "user_id")).collect())
    assert a == b


def test_refined_prefix_matches_single_level(spark, monkeypatch):
    import ratekit.operators.split as split_mod
    df = _ratings(spark)
    a = sorted(tuple(r) for r in stratified_split(df).collect())
    monkeypatch.setattr(split_mod, "MAX_RANKED_ROWS", 3)
    b = sorted(tuple(r) for r in stratified_split(df).collect())
    assert a == b


def test_constant_label_is_one_stratum(spark):
    df = spark.createDataFrame([(i, 4.0) for i in range(1, 101)], "rating_id bigint, rating double")
    out = stratified_split(df, order_cols=("rating_id",))
    assert out.where(F.col("split") == "holdout").count() == 10


def test_sampled_split_is_repeatable(spark):
    df = _ratings(spark)
    a = sorted(tuple(r) for r in sampled_split(df).collect())
    b = sorted(tuple(r) for r in sampled_split(df.repartition(5)).collect())
    assert a == b
    n = df.count()
    k = df.transform(sampled_split).where(F.col("split") == "holdout").count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_missing_labels_are_treated_alike_for_small_and_large_label_domains(spark, monkeypatch):
    rows = [(i, "g", 2000, None if i % 3 == 0 else float(i % 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "rating_id long, genres string, year_release int, rating double")

    def holdout():
        return sorted(r["rating_id"] for r in stratified_split(df).where("split = 'holdout'").collect())

    few = holdout()
    monkeypatch.setattr(split_operators, "MAX_LABEL_GROUPS", 1)
    assert few and all(i % 3 for i in few) and holdout() == few


def test_split_writes_train_once_unless_asked_to_store_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(split_operators, "MAX_RANKED_ROWS", 3)
    df, ws = _ratings(spark), Workspace(spark, scratch)
    split = split_prepared(df, ws)

    def rows(labelled):
        return sorted(map(str, labelled.select(*df.columns, F.col("split").cast("string")).collect()))
    written = sum(spark.read.parquet(ws.path(name)).count() for name in os.listdir(scratch))
    assert written < 1.2 * df.count()
    assert rows(split.labelled()) == rows(ensure_coverage(stratified_split(df))) == rows(split.stored().labelled())
    assert spark.read.parquet(ws.path("split_stratified")).where("split = 'train'").count() > 0.8 * df.count()
