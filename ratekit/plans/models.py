"""Model jobs: keyed bias models, the lambda sweep, the report, predictions.

All of them fit on the train part of the coverage split and score its
validation part. Models whose keys are prefixes of one list share a single
fit and a single scoring pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectModel, fit_effects
from ratekit.operators.evaluate import LAMBDA_GRID, best_lambda as pick_best, rmse, rmse_columns
from ratekit.operators.recommend import recommend
from ratekit.operators.sweep import Sweep, sweep_lambdas
from ratekit.plans.datasets import SplitTables, coverage_split, prepared, split_prepared
from ratekit.workspace import Workspace

GENRE_KEYS = ["genres", "user_id", "year_release", "year_eval"]
ITEM_KEYS = ["item_id", "user_id", "year_release", "year_eval"]
FINAL_KEYS = ITEM_KEYS

# Report rows in build order: (model name, key list, or None for the tuned model).
REPORT_MODELS = [
    ("model_mean", []),
    ("model_genre", GENRE_KEYS[:1]),
    ("model_genre_user", GENRE_KEYS[:2]),
    ("model_genre_user_release", GENRE_KEYS[:3]),
    ("model_genre_user_release_eval", GENRE_KEYS),
    ("model_item", ITEM_KEYS[:1]),
    ("model_item_user", ITEM_KEYS[:2]),
    ("model_item_user_release", ITEM_KEYS[:3]),
    ("model_item_user_release_eval", ITEM_KEYS),
    ("model_regularized", None),
]


def _split(spark: SparkSession, tables_dir: str) -> SplitTables:
    return coverage_split(spark, tables_dir, Workspace.create(spark, "models"))


def keyed_rmse(split: SplitTables, keys: list[str], lam: float = 0.0) -> DataFrame:
    """Validation rmse, n, n_missing of the model with ``keys`` at ``lam``."""
    model = fit_effects(split.train, keys, lam, workspace=split.workspace.sub("fit"))
    return rmse(model.transform(split.validation))




def model_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the training mean for every validation rating."""
    return keyed_rmse(_split(spark, tables_dir), [])


def model_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean plus one effect per genres text."""
    return keyed_rmse(_split(spark, tables_dir), ["genres"])


def model_genre_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres, then user."""
    return keyed_rmse(_split(spark, tables_dir), ["genres", "user_id"])


def model_genre_user_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres, user, then release year."""
    return keyed_rmse(_split(spark, tables_dir), ["genres", "user_id", "year_release"])


def model_genre_user_release_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres, user, release year, then rating year."""
    return keyed_rmse(_split(spark, tables_dir), GENRE_KEYS)


def model_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film effect."""
    return keyed_rmse(_split(spark, tables_dir), ["item_id"])


def model_item_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film, then user."""
    return keyed_rmse(_split(spark, tables_dir), ["item_id", "user_id"])


def model_item_user_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film, user, then release year."""
    return keyed_rmse(_split(spark, tables_dir), ["item_id", "user_id", "year_release"])


def model_item_user_release_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film, user, release year, then rating year."""
    return keyed_rmse(_split(spark, tables_dir), ITEM_KEYS)


def model_user_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User, then film: the key order changes the model."""
    return keyed_rmse(_split(spark, tables_dir), ["user_id", "item_id"])


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mu and the number of train rows."""
    train = _split(spark, tables_dir).train
    return train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def group_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unshrunk film and user effect tables of the film-then-user fit."""
    split = _split(spark, tables_dir)
    model = fit_effects(split.train, ["item_id", "user_id"], 0.0, workspace=split.workspace.sub("fit"))
    return model.effects_long().select("key", "value", "effect", "n")


def shrunk_effects(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Shrunk effect tables of the four-key film model at ``lam``."""
    split = _split(spark, tables_dir)
    model = fit_effects(split.train, FINAL_KEYS, lam, workspace=split.workspace.sub("fit"))
    return model.effects_long().select("key", "value", "effect", "n")


def sweep_grid(split: SplitTables, keys: list[str] = FINAL_KEYS, lambdas: list[float] = LAMBDA_GRID,
               name: str = "sweep") -> tuple[Sweep, DataFrame]:
    """Fit the whole lambda grid and write its validation curve."""
    grid = sweep_lambdas(split.train, split.validation, keys, lambdas, split.workspace.sub(name))
    curve = split.spark.createDataFrame(grid.curve, "lambda double, rmse double, n_missing bigint")
    return grid, split.workspace.write(curve, f"{name}_curve")


def sweep(split: SplitTables, keys: list[str] = FINAL_KEYS, lambdas: list[float] = LAMBDA_GRID,
          name: str = "sweep") -> DataFrame:
    """Validation lambda, rmse, n_missing for every lambda, written as a table."""
    return sweep_grid(split, keys, lambdas, name)[1]


def lambda_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shrunk four-key model's validation RMSE at 41 lambdas, 0 to 10."""
    return sweep(_split(spark, tables_dir))


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lambda with the smallest validation RMSE (ties to the smaller)."""
    return pick_best(sweep(_split(spark, tables_dir)))


def tuned(split: SplitTables, keys: list[str] = FINAL_KEYS) -> tuple[float, float, EffectModel]:
    """Best lambda, its validation rmse and the model fitted at it.

    The sweep keeps what the fits at all lambdas share, so the chosen model
    needs only its user effects summed.
    """
    grid, curve = sweep_grid(split, keys)
    best = pick_best(curve).first()
    if best is None:
        raise ValueError("every lambda gives a NULL rmse; no model can be chosen")
    lam = float(best["lambda"])
    return lam, float(best["rmse"]), grid.models_at(grid.lambdas.index(lam))[0]


def _tuned(split: SplitTables) -> tuple[float, EffectModel]:
    lam, _, model = tuned(split)
    return lam, model


def model_regularized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-key model at the best lambda: lambda, rmse, n, n_missing."""
    split = _split(spark, tables_dir)
    lam, model = _tuned(split)
    return rmse(model.transform(split.validation)).select(F.lit(lam).alias("lambda"), "rmse", "n", "n_missing")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation rating scored by the tuned four-key model (written)."""
    split = _split(spark, tables_dir)
    _, model = _tuned(split)
    scored = model.transform(split.validation).select("rating_id", "user_id", "item_id", "rating", "prediction")
    return split.workspace.write(scored, "predictions")


def rmse_by_rating_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the tuned model per year the ratings were given."""
    split = _split(spark, tables_dir)
    _, model = _tuned(split)
    scored = model.transform(split.validation)
    return scored.groupBy("year_eval").agg(*rmse_columns()).select("year_eval", "n", "n_missing", "rmse")


def prefix_rmses(split: SplitTables, keys: list[str], name: str) -> list[DataFrame]:
    """rmse of every key prefix of one fit, from a single scoring pass."""
    model = fit_effects(split.train, keys, 0.0, workspace=split.workspace.sub(name))
    scored = model.transform_prefixes(split.validation)
    row = scored.agg(*[c.alias(f"{c_name}_{k}") for k in range(len(keys) + 1)
                       for c, c_name in zip(rmse_columns(f"prediction_{k}"), ("rmse", "n", "n_missing"))])
    return row


def report(split: SplitTables) -> DataFrame:
    """Ten rows step, model, rmse in build order, written as a table.

    The genre-first models share one fit; the film-first models are the
    lambda-0 point of the sweep, scored in the same pass as the curve.
    """
    spark = split.spark
    genre = prefix_rmses(split, GENRE_KEYS, "genre_fit").first()
    grid, curve = sweep_grid(split, ITEM_KEYS)
    best = pick_best(curve).first()
    values = [genre["rmse_0"]] + [genre[f"rmse_{k}"] for k in range(1, 5)] + grid.prefixes + \
        [None if best is None else best["rmse"]]
    rows = [(i + 1, name, None if v is None else float(v)) for i, ((name, _), v) in enumerate(zip(REPORT_MODELS, values))]
    table = spark.createDataFrame(rows, "step int, model string, rmse double")
    return split.workspace.write(table, "report").orderBy("step")


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-row comparison of all models by validation RMSE."""
    return report(_split(spark, tables_dir))


def store_model(model: EffectModel, workspace: Workspace) -> DataFrame:
    """Write mu, lambda and one effect table per key; return them stacked.

    Rows: stage 0 (key 'mu', value NULL, effect mu, n train rows), then one
    row per stage and key value, years widened to bigint.
    """
    spark = workspace.spark
    meta = spark.createDataFrame([(model.mu, model.lam, model.n, ",".join(model.keys))],
                                 "mu double, lambda double, n bigint, keys string")
    workspace.write(meta, "model_meta")
    for i, (k, t) in enumerate(zip(model.keys, model.tables), start=1):
        workspace.write(t.select(k, "effect", "n"), f"effects_{i}_{k}")
    head = spark.createDataFrame([(0, "mu", None, model.mu, model.n)],
                                 "stage int, key string, value bigint, effect double, n bigint")
    stacked = EffectModel(mu=model.mu, n=model.n, keys=model.keys, lam=model.lam,
                          tables=[workspace.read(f"effects_{i}_{k}") for i, k in enumerate(model.keys, start=1)]).effects_long()
    return head.unionByName(stacked.select(F.col("stage").cast("int"), "key", "value", "effect", "n"))


def load_model(spark: SparkSession, folder: str) -> EffectModel:
    """Read a model written by ``store_model``."""
    ws = Workspace(spark, folder)
    meta = ws.read("model_meta").first()
    keys = meta["keys"].split(",") if meta["keys"] else []
    tables = [ws.read(f"effects_{i}_{k}") for i, k in enumerate(keys, start=1)]
    return EffectModel(mu=float(meta["mu"]), n=int(meta["n"]), keys=keys, lam=float(meta["lambda"]),
                       tables=tables)


def final_model(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> tuple[Workspace, EffectModel]:
    """Tune lambda, take the four-key model at it and store it; return its folder."""
    ws = workspace or Workspace.create(spark, "final_model")
    split = coverage_split(spark, tables_dir, ws)
    _, _, model = tuned(split)
    store = ws.sub("model")
    store_model(model, store)
    return store, load_model(spark, store.root)


def fit_final_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned four-key model as stored: mu, then every effect row."""
    store, model = final_model(spark, tables_dir)
    head = spark.createDataFrame([(0, "mu", None, model.mu, model.n)],
                                 "stage int, key string, value bigint, effect double, n bigint")
    return head.unionByName(model.effects_long().select(F.col("stage").cast("int"), "key", "value", "effect", "n"))


def tune_lambda_inner_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune lambda on an inner split of train, then score validation honestly."""
    split = _split(spark, tables_dir)
    inner = split_prepared(split.train, split.workspace.sub("inner"))
    inner_grid, inner_curve = sweep_grid(inner, FINAL_KEYS, LAMBDA_GRID, "inner_sweep")
    best = pick_best(inner_curve).first()
    if best is None:
        raise ValueError("every lambda gives a NULL rmse on the inner split")
    lam = float(best["lambda"])
    model = fit_effects(split.train, FINAL_KEYS, lam, workspace=split.workspace.sub("refit"))
    scored = rmse(model.transform(split.validation))
    return scored.select(F.lit(lam).alias("lambda"), F.lit(float(best["rmse"])).alias("inner_rmse"),
                         "rmse", "n_missing")


# Ratings that arrived before this instant fit the model; later ones are scored.
SCORE_CUTOFF_MICROS = 1577836800 * 1_000_000  # 2020-01-01 00:00 UTC


def score_new_ratings(spark: SparkSession, tables_dir: str, cutoff_micros: int = SCORE_CUTOFF_MICROS) -> DataFrame:
    """Fit film and user effects on older arrivals and score later ones.

    Unseen films and users contribute 0. One row: n, n_unseen_user,
    n_unseen_item, rmse.
    """
    ws = Workspace.create(spark, "score_new")
    table = ws.write(prepared(spark, tables_dir, keep=("loaded_at",)), "prepared")
    early = F.col("loaded_at") < F.timestamp_micros(F.lit(cutoff_micros))
    model = fit_effects(table.where(early), ["item_id", "user_id"], 0.0, workspace=ws.sub("fit"))
    scored = model.attach(table.where(~early))
    pred = F.lit(model.mu) + F.coalesce(F.col("_b0"), F.lit(0.0)) + F.coalesce(F.col("_b1"), F.lit(0.0))
    err = pred - F.col("rating")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_b1").isNull()).alias("n_unseen_user"),
                      F.count_if(F.col("_b0").isNull()).alias("n_unseen_item"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


def recommend_top_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten unrated films per user with the highest film-plus-user prediction."""
    split = _split(spark, tables_dir)
    _, _, model = tuned(split)
    item_user = EffectModel(mu=model.mu, n=model.n, keys=model.keys[:2], lam=model.lam,
                            tables=model.tables[:2])
    recs = recommend(split.train, item_user, split.workspace.sub("recommend"), n)
    return split.workspace.write(recs, "recommendations")


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the tuned model per decade of the user's train activity.

    A user with n train ratings falls in bin floor(log10(n)): 0 for 1-9
    ratings, 1 for 10-99, and so on. Rows: activity_bin, n_users, n, n_missing,
    rmse. The per-user counts are an aggregate joined to validation by user.
    """
    split = _split(spark, tables_dir)
    _, model = _tuned(split)
    activity = split.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    binned = activity.select("user_id", F.floor(F.log10("_n")).cast("int").alias("activity_bin"))
    scored = model.transform(split.validation.join(binned, "user_id", "left"))
    return scored.groupBy("activity_bin").agg(F.count_distinct("user_id").alias("n_users"), *rmse_columns()) \
        .select("activity_bin", "n_users", "n", "n_missing", "rmse")


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film in train: ratings, mean rating, and its shrunk effect in the tuned model.

    ``shrunk_mean`` is mu plus the film effect, the model's rating for the
    film before user and year terms; films with few ratings are pulled
    toward mu.
    """
    split = _split(spark, tables_dir)
    _, model = _tuned(split)
    stats = split.train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    effect = model.tables[0].select("item_id", "effect")
    return (stats.join(effect, "item_id", "left")
            .select("item_id", "n", "mean_rating", "effect", (F.lit(model.mu) + F.col("effect")).alias("shrunk_mean")))


def rmse_by_film_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the tuned model per decade of the film's train rating count.

    The film-side twin of ``rmse_by_user_activity``: bin floor(log10(n)) of
    the film's train ratings. Rows: activity_bin, n_items, n, n_missing, rmse.
    """
    split = _split(spark, tables_dir)
    _, model = _tuned(split)
    activity = split.train.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    binned = activity.select("item_id", F.floor(F.log10("_n")).cast("int").alias("activity_bin"))
    scored = model.transform(split.validation.join(binned, "item_id", "left"))
    return scored.groupBy("activity_bin").agg(F.count_distinct("item_id").alias("n_items"), *rmse_columns()) \
        .select("activity_bin", "n_items", "n", "n_missing", "rmse")
