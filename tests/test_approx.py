"""Approximate profiles stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from ratekit.plans import profiling, splits


def test_approx_distinct_counts_within_five_percent(spark, small):
    exact = profiling.distinct_counts(spark, small).first().asDict()
    approx = profiling.approx_distinct_counts(spark, small).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
        assert v < 1 or approx[k] >= 1


def test_approx_summary_quartiles_are_near_ranks(spark, small):
    exact = {(r["split"], r["column"]): r for r in profiling.column_summary(spark, small).collect()}
    approx = {(r["split"], r["column"]): r for r in profiling.approx_column_summary(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        for c in ("min", "max", "n_null"):
            assert a[c] == e[c]
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-12)
    labelled = splits.coverage_split(spark, small).toPandas()
    for (part, column), a in approx.items():
        values = sorted(labelled.loc[labelled["split"] == part, column].dropna().astype(float))
        m = len(values)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            pos = 1 + q * (m - 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == a[name]]
            assert ranks and min(abs(r - pos) for r in ranks) <= 0.01 * m


def test_approx_top_items_close_to_exact(spark, small):
    counts = {r["item_id"]: r["n"] for r in profiling.item_counts(spark, small).collect()}
    n = sum(counts.values())
    top = profiling.approx_top_items(spark, small).collect()
    assert len({r["item_id"] for r in top}) == len(top) <= 5
    for r in top:
        assert abs(r["count"] - counts[r["item_id"]]) <= 0.001 * n
    fifth = sorted(counts.values(), reverse=True)[4]
    must = {i for i, c in counts.items() if c > fifth + 0.002 * n}
    assert must <= {r["item_id"] for r in top}


def test_sampled_split_sizes_per_stratum(spark, small):
    out = splits.sampled_split(spark, small).cache()
    strata = splits.stratified_split(spark, small).select("rating_id", "rating").distinct()
    total = out.count()
    assert total == splits.stratified_split(spark, small).count()
    held = out.where(F.col("split") == "holdout")
    mean_all = out.agg(F.avg("rating")).first()[0]
    assert abs(held.agg(F.avg("rating")).first()[0] - mean_all) <= 0.05
    by_rating = {r["rating"]: (r["n"], r["h"]) for r in out.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "holdout").alias("h")).collect()}
    n, h = sum(v[0] for v in by_rating.values()), sum(v[1] for v in by_rating.values())
    assert abs(h - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert strata.count() > 0


def test_profile_training_writes_every_table(spark, small):
    written = profiling.profile_training(spark, small).collect()
    index = {r["table"]: r["rows"] for r in written}
    assert {"column_summary", "distinct_counts", "item_counts", "user_counts", "top_items", "top_genres",
            "hist_rating", "hist_item_activity", "hist_user_activity"} <= set(index)
    assert index["column_summary"] == 10 and index["distinct_counts"] == 1
    assert {f"validation_{name}" for name in index if not name.startswith("validation_")} - set(index) == {"validation_column_summary"}
    path = {r["table"]: r["path"] for r in written}
    sizes = [spark.read.parquet(path[f"{part}hist_rating"]).agg(F.sum("count")).first()[0] for part in ("", "validation_")]
    assert 0 < sizes[1] < 0.2 * sizes[0]
