"""Validation of parsed feed rows: valid rows load, the rest are quarantined.

Each row gets a ``reason``: NULL when valid, else the first check it fails.
Films are checked per id: identical copies collapse to one valid row, and an
id whose lines disagree is a conflict. That check is an aggregate per id and
per distinct line. It is written before it is joined back to the rows, so that
the planner can split the rows of a film id that is listed very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.workspace import Workspace

# Valid stars: 0.5 to 5 in half steps.
VALID_RATINGS = [i * 0.5 for i in range(1, 11)]
# Valid epoch seconds: 1970-01-01 up to the end of 2099 UTC.
MIN_RATED_AT = 0
MAX_RATED_AT = 4102444799


def rating_reason() -> F.Column:
    """First failing check of a parsed rating row (NULL when valid)."""
    return (F.when(F.col("n_fields") != 4, F.lit("fields"))
            .when(F.col("user_id").isNull(), F.lit("user_id"))
            .when(F.col("item_id").isNull(), F.lit("item_id"))
            .when(~F.col("rating").isin(VALID_RATINGS) | F.col("rating").isNull(), F.lit("rating"))
            .when(F.col("rated_at").isNull() | ~F.col("rated_at").between(MIN_RATED_AT, MAX_RATED_AT),
                  F.lit("rated_at")))


def validate_ratings(parsed: DataFrame) -> DataFrame:
    """line, user_id, item_id, rating, rated_at and reason for each parsed row."""
    return parsed.select("line", "user_id", "item_id", "rating", "rated_at", rating_reason().alias("reason"))


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Attach a unique row id; write the result before using it twice."""
    return df.withColumn(name, F.monotonically_increasing_id())


def validate_films(parsed: DataFrame, workspace: Workspace, row_id: str = "row_id") -> DataFrame:
    """item_id, title, genres and reason ('item_id', 'repeat', 'conflict' or NULL).

    ``row_id`` picks which of identical copies is the valid one, so it must
    be unique and stable: use ``with_row_id`` on the parsed rows and write
    them first.
    """
    rows = parsed.withColumnRenamed(row_id, "_row")
    variants = (rows.where(F.col("item_id").isNotNull())
                .groupBy("item_id", "title", "genres").agg(F.min("_row").alias("_first")))
    per_id = workspace.write(variants.groupBy("item_id").agg(F.count(F.lit(1)).alias("_variants"), F.min("_first").alias("_first")),
                             "films_by_id")
    # Rows without an id stay out of the join, where they would all meet in one task.
    joined = rows.where(F.col("item_id").isNotNull()).join(per_id, "item_id")
    reason = (F.when(F.col("_variants") > 1, F.lit("conflict"))
              .when(F.col("_row") != F.col("_first"), F.lit("repeat")))
    unnamed = rows.where(F.col("item_id").isNull())
    return (joined.select("item_id", "title", "genres", reason.alias("reason"))
            .unionByName(unnamed.select("item_id", "title", "genres", F.lit("item_id").alias("reason"))))
