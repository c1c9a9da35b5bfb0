"""Cross-validation with all folds at once against a separate fit for each fold."""

import math

from pyspark.sql import functions as F

from ratekit.operators.crossfit import cross_errors
from ratekit.operators.effects import fit_effects
from ratekit.workspace import Workspace

KEYS = ["item_id", "user_id", "year_release", "year_eval"]


def test_folds_equal_separate_fits_and_later_keys_need_only_sums(spark, scratch):
    made_up = [(u, i, float(1 + (u * 3 + i * 7) % 9) / 2, None if i % 5 == 0 else 1990 + i % 4, 2000 + u % 3, u % 3)
               for u in range(1, 25) for i in range(1, 9) if (u * i) % 4 != 1]
    rows = spark.createDataFrame(made_up, "user_id long, item_id long, rating double, year_release int, year_eval int, fold int")
    ws = Workspace(spark, scratch + "/all")
    got = {r["keys"]: r for r in cross_errors(rows, KEYS, "fold", 3, ws, "x").collect()}
    squares, unseen = [0.0] * 5, [0] * 5
    for fold in range(3):
        model = fit_effects(rows.where(F.col("fold") != fold), KEYS, workspace=Workspace(spark, f"{scratch}/{fold}"))
        for r in model.attach(rows.where(F.col("fold") == fold)).collect():
            for k in range(5):
                effects = [r[f"_b{i}"] for i in range(k)]
                squares[k] += (model.mu + sum(e or 0.0 for e in effects) - r["rating"]) ** 2
                unseen[k] += None in effects
    for k in range(5):
        assert (got[k]["n"], got[k]["n_unseen"]) == (len(made_up), unseen[k])
        assert math.isclose(got[k]["rmse"], math.sqrt(squares[k] / len(made_up)), rel_tol=1e-12)
    assert ws.read("x_groups").count() < len(made_up) / 4
