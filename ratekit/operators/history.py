"""Operators over the delivered rating log: repeats, re-ratings, orphans, lateness.

All are grouped aggregates with map-side partial aggregation, so a hot film
or user collapses before the shuffle. None ranks rows with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.years import utc_epoch_seconds

LATE_SECONDS = 86400


def dedupe(ratings: DataFrame, key: str = "rating_id") -> DataFrame:
    """One row per ``key``; repeats are exact copies, so any copy will do."""
    return ratings.dropDuplicates([key])


def latest_per_pair(ratings: DataFrame, pair=("user_id", "item_id"), time: str = "rated_at",
                    rid: str = "rating_id") -> DataFrame:
    """Current rating per pair: the latest ``time``, ties to the larger id.

    ``n_versions`` counts the distinct ids of the pair. Repeated deliveries of
    one id are collapsed first (an aggregate by id), then one aggregate per
    pair keeps the maximum of (time, id, rating).
    """
    one_per_id = ratings.groupBy(rid).agg(*[F.first(c).alias(c) for c in (*pair, time, "rating")])
    best = F.max(F.struct(F.col(time).alias("t"), F.col(rid).alias("id"), F.col("rating").alias("r")))
    agg = one_per_id.groupBy(*pair).agg(best.alias("b"), F.count(F.lit(1)).alias("n_versions"))
    return agg.select(*pair, F.col("b.id").alias(rid), F.col("b.r").alias("rating"), F.col("b.t").alias(time),
                      "n_versions")


def orphans(ratings: DataFrame, films: DataFrame, key: str = "item_id") -> DataFrame:
    """Per film id absent from the catalogue: rows, distinct users, first and last time.

    The ratings are summed per film and user before they meet the catalogue, so
    the rows of a hot film are spread over its users and never join as one group.
    """
    per_user = ratings.groupBy(key, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    per_film = per_user.groupBy(key).agg(
        F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_users"),
        F.min("first").alias("first_rated_at"), F.max("last").alias("last_rated_at"))
    return per_film.join(films.select(key), key, "left_anti")


def delay_micros() -> F.Column:
    """loaded_at minus rated_at, in microseconds."""
    return F.unix_micros(F.col("loaded_at")) - F.col("rated_at") * F.lit(1_000_000)


def is_late(threshold_s: int = LATE_SECONDS) -> F.Column:
    """True when the row arrived more than ``threshold_s`` seconds after it was given."""
    return delay_micros() > F.lit(threshold_s * 1_000_000)


def late_arrivals(ratings: DataFrame, threshold_s: int = LATE_SECONDS) -> DataFrame:
    """Per UTC day of arrival: rows, late rows and the largest delay in whole seconds."""
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(utc_epoch_seconds("loaded_at") / F.lit(86400)).cast("int"))
    delay_s = F.floor(delay_micros() / F.lit(1_000_000)).cast("bigint")
    return ratings.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(is_late(threshold_s)).alias("n_late"),
        F.max(delay_s).alias("max_delay_s"))
