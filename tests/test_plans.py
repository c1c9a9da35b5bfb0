"""Plan checks: no Python UDFs, pushed-down scans, a sweep whose work does not grow with the grid."""

from ratekit.operators.effects import fit_effect_grid
from ratekit.operators.evaluate import grid_rmse
from ratekit.plans import catalog, datasets
from ratekit.workspace import Workspace


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_core_plans(spark, small):
    split = datasets.coverage_split(spark, small, Workspace.create(spark, "plan"))
    for df in [catalog.prepare_ratings(spark, small), catalog.latest_ratings(spark, small), split.train]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, small):
    plan = _plan(catalog.rating_year(spark, small))
    assert "ReadSchema: struct<rating_id:bigint,rated_at:bigint>" in plan
    plan = _plan(catalog.release_year(spark, small))
    assert "ReadSchema: struct<item_id:bigint,title:string>" in plan


def test_sweep_jobs_do_not_grow_with_grid(spark, small):
    split = datasets.coverage_split(spark, small, Workspace.create(spark, "jobs"))
    tracker = spark.sparkContext.statusTracker()

    def jobs_for(lambdas, name):
        spark.sparkContext.setJobGroup(name, name)
        grid = fit_effect_grid(split.train, ["item_id", "user_id"], lambdas, workspace=split.workspace.sub(name))
        grid_rmse(grid, split.validation).collect()
        return len(tracker.getJobIdsForGroup(name))

    assert jobs_for([0.0, 1.0], "g2") == jobs_for([i * 0.25 for i in range(41)], "g41")
