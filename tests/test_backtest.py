"""The history of yearly refits against separate fits, and how often it moves the ratings."""

import pytest
from pyspark.sql import functions as F

from ratekit.operators.backtest import yearly_refits
from ratekit.operators.effects import fit_effects
from ratekit.workspace import Workspace

SCHEMA = "rating_id long, user_id long, item_id long, rating double, year int"


def _ratings(spark):
    rows = [(i, i * 7 % 13, i * 5 % 11, float(1 + i * i % 9) / 2, 2001 + i * 3 % 5 + (i % 4 == 0)) for i in range(200)]
    return spark.createDataFrame(rows + rows[:20], SCHEMA)  # some are delivered twice


def test_refits_equal_separate_fits(spark, scratch):
    rows, found = _ratings(spark), {r["year"]: r for r in yearly_refits(_ratings(spark), 3.0, Workspace(spark, scratch)).collect()}
    once = rows.dropDuplicates(["rating_id"])
    assert sorted(found) == [2002, 2003, 2004, 2005, 2006]
    for year, row in found.items():
        asked = once.where(F.col("year") == year)
        for back, name in ((0, "rmse_refit"), (1, "rmse_stale")):
            before = once.where(F.col("year") < year - back)
            if before.isEmpty():
                assert row[name] is None
                continue
            model = fit_effects(before, ["item_id", "user_id"], 3.0, workspace=Workspace(spark, f"{scratch}/{year}-{back}"))
            error = F.col("prediction") - F.col("rating")
            want = model.transform(asked, on_unseen="zero").agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse")).first()
            assert (row["n"], row[name]) == (want["n"], pytest.approx(want["rmse"], rel=1e-9))


def test_ratings_go_to_their_film_and_their_user_once(spark, scratch):
    plan = yearly_refits(_ratings(spark), 3.0, Workspace(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("user_id" in line for line in moves) == 1 and len(moves) <= 4
