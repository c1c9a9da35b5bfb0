"""Typed Parquet tables: the rating log and the film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

RATING_EVENTS_COLUMNS = ["rating_id", "user_id", "item_id", "rating", "rated_at", "loaded_at"]
FILMS_COLUMNS = ["item_id", "title", "genres"]


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one small file is read by a single task, which would
    then run every narrow step after it alone. Large inputs already have
    many splits and are left as they are, so this adds no shuffle at scale.
    Hashing on ``key`` is deterministic on a retry and lets the planner
    prune every other unused column.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_table(spark: SparkSession, folder: str, name: str, key: str | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``, spread on ``key`` if small."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df, key) if key else df


def read_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    """The rating log: one row per delivered rating (repeats included)."""
    return read_table(spark, folder, "rating_events", "rating_id").select(*RATING_EVENTS_COLUMNS)


def read_films(spark: SparkSession, folder: str) -> DataFrame:
    """The film catalogue; an id may be listed more than once.

    It is read as it lies: a fixed partitioning would keep the planner from
    splitting a film that holds a large share of the ratings joined to it.
    """
    return read_table(spark, folder, "films").select(*FILMS_COLUMNS)


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw text feed stored as a one-column ``line`` table."""
    return read_table(spark, folder, name, "line").select("line")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything is written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
