"""A history of yearly refits, without refitting.

The film and user model of a year is fitted on all that arrived before it. Sums per
film and year are added up once and carried forward, which gives the film effects
of every year's model. User effects depend on those, so they are worked out from the
user's own ratings, but only for the models that score the user: those of the
years in which the user is active, and of the years before these.

A rating meets its film once and takes the effects of all the models that ask for it
along. It then goes to its user's sums for each of these models. The same sums give the user
effect and the errors: an effect t turns the squared errors of n ratings with errors e
into sum(e * e) - 2 * t * sum(e) + n * t * t.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.workspace import Workspace


def carry_forward(yearly: DataFrame, key: str, last: int) -> DataFrame:
    """Running totals of (key, year, n, s) for each later year, up to and including the next one with rows: (key, model, n, s)."""
    years = Window.partitionBy(key).orderBy("year")
    following = F.coalesce(F.lead("year").over(years), F.lit(max(last, 0)))
    totals = yearly.select(key, "year", following.alias("next"), F.sum("n").over(years).alias("n"), F.sum("s").over(years).alias("s"))
    return totals.where("next > year").select(key, F.explode(F.sequence(F.col("year") + 1, "next")).alias("model"), "n", "s")


def yearly_refits(ratings: DataFrame, lam: float, workspace: Workspace) -> DataFrame:
    """Score each year's ratings with the model of that year and with the one before it.

    ``ratings`` has rating_id, user_id, item_id, rating and year; rows with one rating_id are copies and count once.
    Returns, for each year with earlier ratings: year, n, n_new_users, n_new_items, rmse_refit and rmse_stale.
    """
    # Copies share their user, so one shuffle by user serves to drop them, to sum ratings and to list the user's years.
    once = ratings.repartition("user_id").dropDuplicates(["user_id", "rating_id"])
    cells = once.groupBy("user_id", "item_id", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("s2"))
    active = F.array_sort(F.collect_set("year").over(Window.partitionBy("user_id")))
    # The models that ask for a rating: of its own year and the year before for its error, and later ones of the user to learn from it.
    asking = F.filter(F.array_union("active", F.transform("active", lambda y: y - 1)), lambda m: m >= F.col("year") - 1)
    cells = workspace.write(cells.withColumn("active", active).withColumn("asking", asking).drop("active"), "cells")
    per_year = {r["year"]: (r["n"], r["s"]) for r in cells.groupBy("year").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()}
    means = []
    for model in sorted({y - back for y in per_year for back in (0, 1)}):
        before = [part for year, part in per_year.items() if year < model]
        if before:
            means.append((model, math.fsum(s for _, s in before) / sum(n for n, _ in before)))
    spark = ratings.sparkSession
    models = F.broadcast(spark.createDataFrame(means, "model int, mu double"))  # a row for each year
    shrunk = (F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(lam))
    films = cells.groupBy("item_id", "year").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    films = carry_forward(films, "item_id", max(per_year, default=0)).join(models, "model").select("item_id", "model", shrunk.alias("film_effect"))
    by_model = F.map_from_entries(F.collect_list(F.struct("model", "film_effect"))).alias("film_effects")
    films = workspace.write(films.groupBy("item_id").agg(by_model), "film_effects")

    year, model, n, s, film_effect = (F.col(c) for c in ("year", "model", "n", "s", "film_effect"))
    effects = F.transform("asking", lambda m: F.col("film_effects")[m]).alias("effects")
    # Ratings go to their users as one row each, and only there become a row for each model.
    met = cells.join(films, "item_id", "left").select("user_id", "year", "n", "s", "s2", "asking", effects).repartition("user_id")
    asked = met.select("user_id", "year", "n", "s", "s2", F.inline(F.arrays_zip(F.col("asking").alias("model"), F.col("effects").alias("film_effect")))).join(models, "model")
    p = F.col("mu") + F.coalesce(film_effect, F.lit(0.0))
    parts = asked.select("user_id", "model", (year - model).alias("role"), "n", (s - n * p).alias("e"), film_effect.isNull().alias("new_item"),
                         F.when(year >= model, n * p * p - 2 * p * s + F.col("s2")).alias("e2"))
    fitted, fresh, stale = F.col("role") < 0, F.col("role") == 0, F.col("role") == 1

    def total(of: Column, value: Column | str) -> Column:
        return F.sum(F.when(of, F.col(value) if isinstance(value, str) else value))
    known = fitted & ~F.col("new_item") & F.col("user_id").isNotNull()
    users = parts.groupBy("user_id", "model").agg(
        (total(known, "e") / (total(known, "n") + F.lit(lam))).alias("user_effect"), total(fresh & F.col("new_item"), "n").alias("new_items"),
        *[total(of, value).alias(f"{value}_{name}") for name, of in (("fresh", fresh), ("stale", stale)) for value in ("n", "e", "e2")])
    t = F.coalesce("user_effect", F.lit(0.0))
    squares = {name: F.col(f"e2_{name}") - 2 * t * F.col(f"e_{name}") + F.col(f"n_{name}") * t * t for name in ("fresh", "stale")}
    none = F.lit(None)
    scored = users.select(F.inline(F.array(
        F.struct(model.alias("year"), F.col("n_fresh").alias("n"), F.when(F.col("user_effect").isNull(), F.col("n_fresh")).alias("new_users"),
                 F.col("new_items"), squares["fresh"].alias("refit"), none.cast("double").alias("stale")),
        F.struct((model + 1).alias("year"), none.cast("long").alias("n"), none.cast("long").alias("new_users"), none.cast("long").alias("new_items"),
                 none.cast("double").alias("refit"), squares["stale"].alias("stale")))))
    return scored.groupBy("year").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum("new_users"), F.lit(0)).alias("n_new_users"), F.coalesce(F.sum("new_items"), F.lit(0)).alias("n_new_items"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum("refit")) / F.sum("n")).alias("rmse_refit"),
        F.sqrt(F.when(F.sum("stale").isNotNull(), F.greatest(F.lit(0.0), F.sum("stale"))) / F.sum("n")).alias("rmse_stale")).where("n is not null")
