"""Inputs for later models, free of knowledge from after the rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.known import add_known
from ratekit.sources.tables import read_rating_events
from ratekit.workspace import Workspace


def rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rating, how many ratings of its user and of its film had arrived when it was given, and their means."""
    ws = Workspace.create(spark, "features")
    log, asked, arrived = read_rating_events(spark, tables_dir), F.col("rated_at") * 1_000_000, F.unix_micros("loaded_at")
    rows = log.select("rating_id", "user_id", "item_id", "rating", asked.alias("asked"), arrived.alias("arrived"))
    # Copies of a rating share its user, so they meet and are dropped there.
    rows = ws.write(add_known(rows, "user_id", F.col("asked"), F.col("arrived"), "rating", "user", ws, copies="rating_id"), "known_user")
    return add_known(rows, "item_id", F.col("asked"), F.col("arrived"), "rating", "item", ws).drop("asked", "arrived")
