"""Jobs over the typed rating log and catalogue: features, repeats, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratekit.functions.years import epoch_year, release_year as title_year
from ratekit.operators import history
from ratekit.operators.enrich import enrich
from ratekit.plans.datasets import prepared
from ratekit.sources.tables import read_films, read_rating_events


def enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its catalogue title and genres (NULL for unknown films)."""
    ratings = read_rating_events(spark, tables_dir).drop("loaded_at")
    return enrich(ratings, read_films(spark, tables_dir))


def release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year of each catalogue row, read by position from its title."""
    return read_films(spark, tables_dir).select("item_id", "title", title_year("title").alias("year_release"))


def rating_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar year of each rating."""
    return read_rating_events(spark, tables_dir).select("rating_id", "rated_at",
                                                        epoch_year("rated_at").alias("year_eval"))


def prepare_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready ratings (P)."""
    return prepared(spark, tables_dir)


def dedupe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating log with repeated deliveries removed: one row per rating_id."""
    return history.dedupe(read_rating_events(spark, tables_dir))


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rating of each user for each film, with the number of versions."""
    return history.latest_per_pair(read_rating_events(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of films missing from the catalogue, summed per film id."""
    return history.orphans(read_rating_events(spark, tables_dir), read_films(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows and the largest delay per UTC day of arrival."""
    return history.late_arrivals(read_rating_events(spark, tables_dir))
