"""The lambda sweep against separate fits of the same model, and what it writes."""

import pytest

from ratekit.operators.effects import fit_effects
from ratekit.operators.evaluate import rmse
from ratekit.operators.sweep import sweep_lambdas
from ratekit.workspace import Workspace

KEYS = ["item_id", "user_id", "year_release", "year_eval"]
SCHEMA = "user_id bigint, item_id bigint, rating double, year_release int, year_eval int"


def _rows(keep):
    return [(None if u == 7 else u, i, float(1 + (u * 3 + i * 7) % 9) / 2, None if i % 5 == 0 else 1990 + i % 4, 2000 + u % 3)
            for u in range(1, 30) for i in range(1, 12) if keep(u * i)]


def test_sweep_equals_separate_fits(spark, scratch):
    train = spark.createDataFrame(_rows(lambda x: x % 4 != 1), SCHEMA)
    holdout = spark.createDataFrame(_rows(lambda x: x % 4 == 1), SCHEMA)
    lambdas = [0.0, 1.0, 4.0]
    found = sweep_lambdas(train, holdout, KEYS, lambdas, Workspace(spark, scratch + "/sweep"))
    models = found.models_at(0, 1, 2)
    for j, lam in enumerate(lambdas):
        single = fit_effects(train, KEYS, lam, workspace=Workspace(spark, f"{scratch}/single{j}"))
        assert found.curve[j] == (lam, pytest.approx(rmse(single.transform(holdout)).first()["rmse"], rel=1e-12), 0)
        for key, a, b in zip(KEYS, single.tables, models[j].tables):
            expected = {r[key]: (r["effect"], r["n"]) for r in a.collect()}
            got = {r[key]: (r["effect"], r["n"]) for r in b.collect()}
            assert got.keys() == expected.keys()
            assert all(got[k] == (pytest.approx(expected[k][0], abs=1e-12), expected[k][1]) for k in got)
    for k, prefix in enumerate(found.prefixes, 1):
        single = fit_effects(train, KEYS[:k], 0.0, workspace=Workspace(spark, f"{scratch}/prefix{k}"))
        assert prefix == pytest.approx(rmse(single.transform(holdout)).first()["rmse"], rel=1e-12)


@pytest.mark.parametrize("new, lost", [((99, 1, 3.0, 1991, 2000), [0, 1, 1, 1]), ((1, 99, 3.0, 1991, 2000), [1, 1, 1, 1]),
                                       ((1, 1, 3.0, 1800, 2000), [0, 0, 1, 1]), ((1, 1, 3.0, 1991, 1800), [0, 0, 0, 1])])
def test_unseen_keys_leave_no_error(spark, scratch, new, lost):
    train = spark.createDataFrame(_rows(lambda x: True), SCHEMA)
    holdout = spark.createDataFrame([(2, 2, 3.0, 1992, 2001), new], SCHEMA)
    found = sweep_lambdas(train, holdout, KEYS, [0.0, 2.0], Workspace(spark, scratch))
    assert found.curve == [(0.0, None, 1), (2.0, None, 1)]
    assert [p is None for p in found.prefixes] == [bool(x) for x in lost]


def test_no_table_holds_an_effect_of_every_user_for_every_lambda(spark, scratch):
    train = spark.createDataFrame(_rows(lambda x: True), SCHEMA)
    ws = Workspace(spark, scratch)
    sweep_lambdas(train, train, KEYS, [j / 4 for j in range(41)], ws).models_at(3)
    for name in ("item_id", "rows", "user_id_at_3"):
        assert len(ws.read(name).columns) <= 7
    assert ws.read("groups").count() < 40
