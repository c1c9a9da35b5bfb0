"""Jobs that ask how good the models are: on new films, over the years, beyond chance, and with tastes added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.functions.years import epoch_year, utc_epoch_seconds
from ratekit.operators.backtest import yearly_refits
from ratekit.operators.crossfit import cross_errors
from ratekit.operators.effects import EffectModel, fit_effects
from ratekit.operators.evaluate import LAMBDA_GRID, best_lambda, rmse_columns
from ratekit.plans.datasets import coverage_split, prepared
from ratekit.plans.models import GENRE_KEYS, ITEM_KEYS, REPORT_MODELS, sweep_grid, tuned
from ratekit.sources.tables import read_rating_events
from ratekit.workspace import Workspace

FOLDS = 10


def model_gain_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model of the report, its mean gain in squared error over the model before it, and how sure that gain is.

    All ten models score a validation row in the same pass, so gains are paired.
    """
    split = coverage_split(spark, tables_dir, Workspace.create(spark, "gains"))
    genre = fit_effects(split.train, GENRE_KEYS, workspace=split.workspace.sub("genre_fit"))
    grid, curve = sweep_grid(split, ITEM_KEYS)
    best = best_lambda(curve).first()
    plain, tuned_model = grid.models_at(LAMBDA_GRID.index(0.0), 0 if best is None else LAMBDA_GRID.index(best["lambda"]))
    scored = plain.transform_prefixes(genre.transform_prefixes(split.validation, prefix="_genre"), prefix="_film")
    scored = tuned_model.transform(scored, output="_tuned")
    predictions = [F.col(f"_genre{k}") for k in range(len(GENRE_KEYS) + 1)] + [F.col(f"_film{k}") for k in range(1, len(ITEM_KEYS) + 1)]
    predictions.append(F.lit(None).cast("double") if best is None else F.col("_tuned"))
    errors = [(p - F.col("rating")) * (p - F.col("rating")) for p in predictions]
    rows = []
    for step, ((name, _), before, after) in enumerate(zip(REPORT_MODELS[1:], errors, errors[1:]), 2):
        gain = before - after
        rows.append(F.struct(F.lit(step).alias("step"), F.lit(name).alias("model"), F.count(gain).alias("n"), F.avg(gain).alias("mean_gain"),
                             (F.stddev_samp(gain) / F.sqrt(F.count(gain))).alias("std_error")))
    tests = scored.agg(F.array(*rows).alias("all")).select(F.inline("all"))
    return tests.withColumn("z", F.col("mean_gain") / F.nullif("std_error", F.lit(0.0)))


def single_genre() -> Column:
    """A row for each distinct genre of the text."""
    return F.explode(F.coalesce(F.array_distinct(F.split("genres", r"\|")), F.array(F.lit(None).cast("string")))).alias("genre")


def tastes(train: DataFrame, model: EffectModel, lam: float) -> DataFrame:
    """What ``model`` leaves of each user's ratings per single genre: user_id, genre, taste, n. A missing genres text counts as a genre.

    Ratings and user effects come together by user in one shuffle, and nothing of a user moves after that.
    """
    at = model.keys.index("user_id")
    others = EffectModel(model.mu, model.n, model.keys[:at] + model.keys[at + 1:], model.lam, model.tables[:at] + model.tables[at + 1:])
    rows = others.transform(train).select("user_id", "genres", (F.col("rating") - F.col("prediction")).alias("left"))
    rows = rows.unionByName(model.tables[at].select("user_id", "effect"), allowMissingColumns=True).repartition("user_id")
    own = F.max("effect").over(Window.partitionBy("user_id"))
    # Rows are summed per genres text first, so each text is split up once per user.
    texts = rows.withColumn("own", own).where("effect is null").groupBy("user_id", "genres").agg(F.sum(F.col("left") - F.col("own")).alias("s"), F.count(F.lit(1)).alias("n"))
    return texts.select("user_id", single_genre(), "s", "n").groupBy("user_id", "genre").agg((F.sum("s") / (F.sum("n") + F.lit(lam))).alias("taste"), F.sum("n").alias("n"))


def taste_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the tuned model alone and with each user's taste for the film's genres added.

    Writes the tastes, a row for each user and single genre. A missing genres text counts as a genre.
    """
    split = coverage_split(spark, tables_dir, Workspace.create(spark, "tastes"))
    lam, _, model = tuned(split)
    taste = split.workspace.write(tastes(split.train, model, lam), "tastes")
    wanted = split.validation.select("user_id", "genres").distinct().select("user_id", "genres", single_genre()).alias("w")
    same = (F.col("w.user_id") == F.col("t.user_id")) & F.col("w.genre").eqNullSafe(F.col("t.genre"))
    added = wanted.join(taste.alias("t"), same, "left").groupBy("w.user_id", "w.genres").agg(F.avg(F.coalesce("taste", F.lit(0.0))).alias("added")).alias("a")
    rows = model.transform(split.validation).alias("v")
    scored = rows.join(added, (F.col("v.user_id") == F.col("a.user_id")) & F.col("v.genres").eqNullSafe(F.col("a.genres")), "left")
    scored = scored.select("rating", "prediction", (F.col("prediction") + F.col("added")).alias("with_taste"))
    without, n, missing = rmse_columns()
    return scored.agg(n, missing, without.alias("rmse_without"), rmse_columns("with_taste")[0].alias("rmse_with"))


def new_film_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the nine unshrunk models on films that they have never seen, in ten folds by film."""
    ws = Workspace.create(spark, "new-films")
    fold = F.pmod("item_id", F.lit(FOLDS)).cast("int")
    rows = ws.write(prepared(spark, tables_dir).select("rating", *dict.fromkeys(GENRE_KEYS + ITEM_KEYS), fold.alias("fold")), "prepared")
    genre = cross_errors(rows, GENRE_KEYS, "fold", FOLDS, ws, "genre")
    film = cross_errors(rows, ITEM_KEYS, "fold", FOLDS, ws, "film").where("keys > 0")
    names = F.array(*[F.lit(name) for name, _ in REPORT_MODELS])
    steps = genre.withColumn("step", F.col("keys") + 1).unionByName(film.withColumn("step", F.col("keys") + 1 + len(GENRE_KEYS)))
    return steps.select("step", names[F.col("step") - 1].alias("model"), "n", "n_unseen", "rmse")


def retraining_backtest(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Refit the film and user model every new year, score that year's arrivals, and show what a year-old model would have lost."""
    rows = read_rating_events(spark, tables_dir).select("rating_id", "user_id", "item_id", "rating", epoch_year(utc_epoch_seconds("loaded_at")).alias("year"))
    return yearly_refits(rows, lam, Workspace.create(spark, "backtest"))
