"""Profiling jobs over the train and validation parts of the coverage split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators import profile
from ratekit.plans.datasets import SplitTables, coverage_split
from ratekit.workspace import Workspace

SUMMARY_COLUMNS = ["user_id", "item_id", "rating", "year_release", "year_eval"]
DISTINCT_COLUMNS = {"n_genres": "genres", "n_items": "item_id", "n_users": "user_id",
                    "n_release_years": "year_release", "n_rating_years": "year_eval"}
TOP_KEYS = {"top_items": "item_id", "top_users": "user_id", "top_ratings": "rating",
            "top_release_years": "year_release", "top_rating_years": "year_eval", "top_genres": "genres"}


def _split(spark: SparkSession, tables_dir: str) -> SplitTables:
    return coverage_split(spark, tables_dir, Workspace.create(spark, "profile"))


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir).train


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary of each numeric column of train and validation."""
    s = _split(spark, tables_dir)
    return profile.column_summary({"train": s.train, "validation": s.validation}, SUMMARY_COLUMNS, workspace=s.workspace.sub("summary"))


def approx_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary with sketch quartiles, from a single aggregate."""
    s = _split(spark, tables_dir)
    return profile.column_summary({"train": s.train, "validation": s.validation}, SUMMARY_COLUMNS, approx=True)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of five train columns."""
    return profile.distinct_counts(_train(spark, tables_dir), DISTINCT_COLUMNS)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of five train columns."""
    return profile.distinct_counts(_train(spark, tables_dir), DISTINCT_COLUMNS, approx=True)


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per film in train."""
    return profile.counts(_train(spark, tables_dir), "item_id")


def genre_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per single genre in train; a rating counts once for each genre of its film.

    The rows are counted per genres text first, so only those few counts are split up.
    """
    texts = profile.counts(_train(spark, tables_dir), "genres")
    single = texts.select(F.explode_outer(F.array_distinct(F.split("genres", r"\|"))).alias("genre"), "n")
    return single.groupBy("genre").agg(F.sum("n").alias("n"))


def user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per user in train."""
    return profile.counts(_train(spark, tables_dir), "user_id")




def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-rated films in train."""
    return profile.top_k(_train(spark, tables_dir), "item_id", 5)


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active users in train."""
    return profile.top_k(_train(spark, tables_dir), "user_id", 5)


def top_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most common rating values in train."""
    return profile.top_k(_train(spark, tables_dir), "rating", 5)


def top_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five release years with most train ratings."""
    return profile.top_k(_train(spark, tables_dir), "year_release", 5)


def top_rating_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five years in which most train ratings were given."""
    return profile.top_k(_train(spark, tables_dir), "year_eval", 5)


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-rated genres texts in train."""
    return profile.top_k(_train(spark, tables_dir), "genres", 5)


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most-rated films from one frequent-items sketch pass."""
    return profile.approx_top_k(_train(spark, tables_dir), "item_id", 5)


def hist_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of train ratings."""
    return profile.histogram(_train(spark, tables_dir), "rating")


def hist_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of train ratings by release year."""
    return profile.histogram(_train(spark, tables_dir), "year_release")


def hist_rating_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of train ratings by the year they were given."""
    return profile.histogram(_train(spark, tables_dir), "year_eval")


def hist_item_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of log10 ratings per film."""
    return profile.histogram(profile.counts(_train(spark, tables_dir), "item_id"), "n", log10=True)


def hist_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of log10 ratings per user."""
    return profile.histogram(profile.counts(_train(spark, tables_dir), "user_id"), "n", log10=True)


def profile_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole profiling job: every profile table of train and validation written to the workspace.

    Returns an index of the written tables: table, rows, path. Those of
    validation start with ``validation_``; the column summary holds both parts.
    """
    s = _split(spark, tables_dir)
    ws = s.workspace.sub("profile")
    names = []

    def keep(name: str, table: DataFrame) -> DataFrame:
        names.append(name)
        return ws.write(table, name)

    keep("column_summary", profile.column_summary({"train": s.train, "validation": s.validation}, SUMMARY_COLUMNS, workspace=ws.sub("summary")))
    for prefix, part in (("", s.train), ("validation_", s.validation)):
        for key in ("item", "user"):
            counts = keep(f"{prefix}{key}_counts", profile.counts(part, f"{key}_id"))
            keep(f"{prefix}hist_{key}_activity", profile.histogram(counts, "n", log10=True))
        keep(f"{prefix}distinct_counts", profile.distinct_counts(part, DISTINCT_COLUMNS))
        for name, column in (("hist_rating", "rating"), ("hist_release_year", "year_release"), ("hist_rating_year", "year_eval")):
            keep(f"{prefix}{name}", profile.histogram(part, column))
        for name, key in TOP_KEYS.items():
            keep(f"{prefix}{name}", profile.top_k(part, key, 5))
    rows = [(name, ws.read(name).count(), ws.path(name)) for name in names]
    return spark.createDataFrame(rows, "table string, rows bigint, path string")
