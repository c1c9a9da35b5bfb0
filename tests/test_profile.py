"""Profiling operators on hand-sized inputs."""

import numpy as np
import pytest

from ratekit.operators.profile import column_summary, histogram, top_k
from ratekit.operators.quantiles import exact_quantiles


def test_summary_quartiles(spark):
    df = spark.createDataFrame([(5.0,), (3.0,), (4.0,), (2.0,), (4.0,), (3.0,)], "rating double")
    row = column_summary({"train": df}, ["rating"]).first()
    assert (row["min"], row["q1"], row["median"], row["q3"], row["mean"], row["max"]) == (2, 3, 3.5, 4, 3.5, 5)


def test_exact_quantiles_on_wide_ids(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 10**9, 5000), np.full(3000, 50)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0])[()]["q"]
    want = np.quantile(values.astype(float), [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0])
    assert got == pytest.approx(list(want), rel=1e-12)


def test_top_k_ties_to_smaller_key(spark):
    df = spark.createDataFrame([(5.0,), (3.0,), (4.0,), (2.0,), (4.0,), (3.0,)], "rating double")
    assert [tuple(r) for r in top_k(df, "rating", 2).collect()] == [(1, 3.0, 2), (2, 4.0, 2)]
    nulls = spark.createDataFrame([("b",), (None,), ("a",)], "g string")
    assert [r["g"] for r in top_k(nulls, "g", 3).orderBy("rank").collect()] == ["a", "b", None]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    rows = [tuple(r) for r in histogram(df, "x", bins=3).orderBy("bin").collect()]
    assert rows == [(0, -1.0, 1.0, 3), (1, 1.0, 3.0, 2), (2, 3.0, 5.0, 1)]
    logs = spark.createDataFrame([(1,), (1,), (10,), (100,)], "n bigint")
    rows = [tuple(r) for r in histogram(logs, "n", bins=3, log10=True).orderBy("bin").collect()]
    assert [(b, c) for b, _, _, c in rows] == [(0, 2), (1, 1), (2, 1)]
    assert rows[0][1] == pytest.approx(-0.5) and rows[2][2] == pytest.approx(2.5)
