"""A '::' text format for train and validation that reads back exactly.

One line per row: ``user_id::item_id::rating::year_release::year_eval::genres``.
A NULL year is an empty field. genres is everything after the fifth '::', so
any text survives; backslash, carriage return and line feed are written as
``\\\\``, ``\\r`` and ``\\n``. A NULL genres leaves out the last '::' too, so an
empty text and NULL stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_COLUMNS = ["user_id", "item_id", "rating", "genres", "year_release", "year_eval"]


def escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("\r"), F.lit("\\r")),
                     F.lit("\n"), F.lit("\\n"))


def unescape(c: Column) -> Column:
    """Inverse of ``escape``: split at escaped backslashes, decode the rest, rejoin."""
    pieces = F.split(c, r"\\\\", -1)
    decoded = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")),
                                                      F.lit("\\r"), F.lit("\r")))
    return F.array_join(decoded, "\\")


def to_lines(df: DataFrame) -> DataFrame:
    """One ``value`` text line per row."""
    def field(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    head = F.concat_ws("::", field("user_id"), field("item_id"), field("rating"),
                       field("year_release"), field("year_eval"))
    line = F.when(F.col("genres").isNull(), head).otherwise(F.concat(head, F.lit("::"), escape(F.col("genres"))))
    return df.select(line.alias("value"))


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new text folder at ``path`` (an existing folder is an error)."""
    to_lines(df).write.text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a folder written by ``write_text``."""
    parts = F.split(F.col("value"), "::", 6)

    def year(i: int) -> Column:
        return F.when(F.get(parts, i) != "", F.get(parts, i).cast("int"))
    return spark.read.text(path).select(
        F.get(parts, 0).cast("bigint").alias("user_id"),
        F.get(parts, 1).cast("bigint").alias("item_id"),
        F.get(parts, 2).cast("double").alias("rating"),
        F.when(F.size(parts) == 6, unescape(F.get(parts, 5))).alias("genres"),
        year(3).alias("year_release"),
        year(4).alias("year_eval"),
    )
