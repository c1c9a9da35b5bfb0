"""Tastes of users for single genres against a plain sum over scored ratings."""

from collections import defaultdict

import pytest

from ratekit.operators.effects import fit_effects
from ratekit.plans.evaluations import tastes
from ratekit.workspace import Workspace


def test_tastes_are_what_the_model_leaves_and_users_move_once(spark, scratch):
    texts = ["Drama", "Drama|Comedy", None, "Comedy|Comedy"]
    rows = [(None if i % 9 == 4 else i % 9, i % 7, float(1 + i * i % 9) / 2, texts[i % 4]) for i in range(150)]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double, genres string")
    model = fit_effects(train, ["item_id", "user_id"], 2.0, workspace=Workspace(spark, scratch))
    sums = defaultdict(list)
    for r in model.transform(train).collect():
        for genre in {None} if r.genres is None else set(r.genres.split("|")):
            sums[r.user_id, genre].append(r.rating - r.prediction)
    found = tastes(train, model, 2.0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert {(r.user_id, r.genre): (r.taste, r.n) for r in found.collect()} == \
        {k: (pytest.approx(sum(v) / (len(v) + 2), abs=1e-12), len(v)) for k, v in sums.items()}
    assert sum("Exchange hashpartitioning(user_id" in line for line in plan.splitlines()) == 1
