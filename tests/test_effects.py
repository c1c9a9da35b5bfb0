"""Keyed bias models on hand-sized tables with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from ratekit.operators.effects import fit_effect_grid, fit_effects
from ratekit.operators.evaluate import best_lambda, grid_rmse, rmse

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 4.0), (3, 10, 3.0)]
VALID = [(1, 30, 3.0), (2, 20, 2.5), (3, 30, 1.5)]
SCHEMA = "user_id bigint, item_id bigint, rating double"


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(VALID, SCHEMA)


def _effects(model, i):
    return {r[0]: r["effect"] for r in model.tables[i].collect()}


def _preds(model, valid):
    return [r["prediction"] for r in model.transform(valid).orderBy("user_id").collect()]


@pytest.mark.parametrize("keys, lam, item, user, preds, expected", [
    ([], 0.0, None, None, [3.5, 3.5, 3.5], 1.322876),
    (["item_id"], 0.0, {10: 0.5, 20: 0.0, 30: -1.5}, None, [2.0, 3.5, 2.0], 0.866025),
    (["item_id", "user_id"], 0.0, {10: 0.5, 20: 0.0, 30: -1.5}, {1: 0.25, 2: 0.0, 3: -0.25},
     [2.25, 3.5, 1.75], 0.735980),
    (["user_id", "item_id"], 0.0, {10: 0.5, 20: -0.25, 30: -1.0}, {1: 0.5, 2: -0.5, 3: 0.0},
     [3.0, 2.75, 2.5], 0.595119),
    (["item_id", "user_id"], 1.0, {10: 0.375, 20: 0.0, 30: -0.75}, {1: 0.208333, 2: -0.208333, 3: -0.125},
     [2.958333, 3.291667, 2.625], 0.794585),
])
def test_effects_and_rmse(spark, tables, scratch, keys, lam, item, user, preds, expected):
    from ratekit.workspace import Workspace
    train, valid = tables
    model = fit_effects(train, keys, lam, workspace=Workspace(spark, scratch))
    assert model.mu == pytest.approx(3.5)
    if item is not None:
        got = _effects(model, keys.index("item_id"))
        assert got == pytest.approx(item, abs=1e-6)
    if user is not None:
        got = _effects(model, keys.index("user_id"))
        assert got == pytest.approx(user, abs=1e-6)
    assert _preds(model, valid) == pytest.approx(preds, abs=1e-6)
    row = rmse(model.transform(valid)).first()
    assert row["rmse"] == pytest.approx(expected, abs=1e-6)
    assert (row["n"], row["n_missing"]) == (3, 0)


def test_grid_matches_separate_fits_and_picks_best(spark, tables, scratch):
    from ratekit.workspace import Workspace
    train, valid = tables
    lambdas = [0.0, 0.25, 0.5, 0.75, 1.0]
    grid = fit_effect_grid(train, ["item_id", "user_id"], lambdas, workspace=Workspace(spark, scratch + "/g"))
    curve = {r["lambda"]: r["rmse"] for r in grid_rmse(grid, valid).collect()}
    assert [curve[x] for x in lambdas] == pytest.approx([0.735980, 0.670108, 0.694439, 0.743479, 0.794585], abs=1e-6)
    for j, lam in enumerate(lambdas):
        single = fit_effects(train, ["item_id", "user_id"], lam, workspace=Workspace(spark, f"{scratch}/s{j}"))
        assert rmse(single.transform(valid)).first()["rmse"] == pytest.approx(curve[lam], abs=1e-12)
    best = best_lambda(grid_rmse(grid, valid)).first()
    assert best["lambda"] == 0.25


def test_best_lambda_tie_goes_to_smaller(spark):
    curve = spark.createDataFrame([(0.5, 1.0), (0.25, 1.0), (0.75, None)], "lambda double, rmse double")
    assert best_lambda(curve).first()["lambda"] == 0.25
    empty = spark.createDataFrame([(0.5, None)], "lambda double, rmse double")
    assert best_lambda(empty).count() == 0


def test_null_key_is_a_group_and_unseen_keys(spark, tables, scratch):
    from ratekit.workspace import Workspace
    train = spark.createDataFrame([(None, 4.0), (None, 5.0), (1995, 3.0)], "year_release int, rating double")
    model = fit_effects(train, ["year_release"], 0.0, workspace=Workspace(spark, scratch + "/y"))
    assert model.mu == pytest.approx(4.0)
    effects = {r["year_release"]: r["effect"] for r in model.tables[0].collect()}
    assert effects[None] == pytest.approx(0.5)
    probe = spark.createDataFrame([(None, 4.0)], "year_release int, rating double")
    assert model.transform(probe).first()["prediction"] == pytest.approx(4.5)

    t, _ = tables
    item = fit_effects(t, ["item_id"], 0.0, workspace=Workspace(spark, scratch + "/i"))
    unseen = spark.createDataFrame([(1, 99, 3.0)], SCHEMA)
    row = rmse(item.transform(unseen)).first()
    assert row["rmse"] is None and row["n_missing"] == 1
    assert item.transform(unseen, on_unseen="zero").first()["prediction"] == pytest.approx(3.5)


def test_rejects_null_labels_and_negative_lambda(spark, scratch):
    from ratekit.workspace import Workspace
    train = spark.createDataFrame([(1, None), (2, 3.0)], "item_id bigint, rating double")
    with pytest.raises(ValueError):
        fit_effects(train, ["item_id"], 0.0, workspace=Workspace(spark, scratch))
    ok = spark.createDataFrame([(1, 4.0)], "item_id bigint, rating double")
    with pytest.raises(ValueError):
        fit_effects(ok, ["item_id"], -1.0, workspace=Workspace(spark, scratch))


def test_prefix_scoring_equals_shorter_fits(spark, tables, scratch):
    from ratekit.workspace import Workspace
    train, valid = tables
    full = fit_effects(train, ["item_id", "user_id"], 0.0, workspace=Workspace(spark, scratch + "/f"))
    scored = full.transform_prefixes(valid)
    row = scored.agg(*[F.sqrt(F.avg((F.col(f"prediction_{k}") - F.col("rating")) ** 2)).alias(f"r{k}")
                       for k in range(3)]).first()
    assert [row["r0"], row["r1"], row["r2"]] == pytest.approx([1.322876, 0.866025, 0.735980], abs=1e-6)
    assert math.isfinite(row["r2"])


def test_grouped_tail_equals_row_stages(spark, scratch):
    from ratekit.workspace import Workspace
    rows = [(u, i, float(1 + (u * 3 + i * 7) % 9) / 2, None if (u + i) % 5 == 0 else 1990 + i % 4, 2000 + u % 3)
            for u in range(1, 30) for i in range(1, 12) if (u * i) % 4 != 1]
    train = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, year_release int, "
                                        "year_eval int")
    keys = ["item_id", "user_id", "year_release", "year_eval"]
    for lam in (0.0, 2.5):
        plain = fit_effects(train, keys, lam, workspace=Workspace(spark, f"{scratch}/p{lam}"), max_tail_groups=0)
        grouped = fit_effects(train, keys, lam, workspace=Workspace(spark, f"{scratch}/g{lam}"),
                              max_tail_groups=10**9)
        for i, k in enumerate(keys):
            a = {r[k]: (r["effect"], r["n"]) for r in plain.tables[i].collect()}
            b = {r[k]: (r["effect"], r["n"]) for r in grouped.tables[i].collect()}
            assert a.keys() == b.keys()
            for key in a:
                assert a[key][1] == b[key][1]
                assert a[key][0] == pytest.approx(b[key][0], abs=1e-12)
    lambdas = [0.0, 1.0, 4.0]
    g_plain = fit_effect_grid(train, keys, lambdas, workspace=Workspace(spark, scratch + "/gp"), max_tail_groups=0)
    g_tail = fit_effect_grid(train, keys, lambdas, workspace=Workspace(spark, scratch + "/gt"), max_tail_groups=10**9)
    for i, k in enumerate(keys):
        a = {r[k]: r["effects"] for r in g_plain.tables[i].collect()}
        b = {r[k]: r["effects"] for r in g_tail.tables[i].collect()}
        assert a.keys() == b.keys()
        for key in a:
            assert a[key] == pytest.approx(b[key], abs=1e-12)
