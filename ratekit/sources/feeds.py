"""Parsers for the raw '::'-delimited text feeds.

Both feeds arrive one line per row. A byte-order mark at the start of a line
and a trailing carriage return are transport artefacts, not data. Parsing is
a narrow projection (no shuffle) that never fails on a bad line: fields that
do not read become NULL, for the validators to label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.functions.numbers import decimal_number, whole_number, whole_seconds

BOM = "﻿"


def clean_line(line: Column | str) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "\\A" + BOM, ""), "\\r\\z", "")


def parse_rating_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed ratings from ``user::item::rating::epoch_seconds`` lines.

    Every '::' becomes a tab, then the line splits on runs of spaces and tabs,
    ignoring them at both ends. Lines with no field give no row. With exactly
    four fields the ids read as whole numbers, the rating as a decimal with a
    point and the time as whole seconds (a zero fraction allowed); a field
    that does not read is NULL, and any other field count gives NULL in all
    four. No range checks here. ``line`` is kept unchanged.
    """
    text = F.regexp_replace(F.regexp_replace(clean_line(line), "::", "\t"), "\\A[ \\t]+|[ \\t]+\\z", "")
    fields = F.split(text, "[ \\t]+")
    parsed = lines.select(F.col(line).alias("line"), text.alias("_t"), fields.alias("_f"))
    four = F.size("_f") == 4
    return (parsed.where(F.col("_t") != "")
            .select("line",
                    F.when(four, whole_number(F.col("_f")[0])).alias("user_id"),
                    F.when(four, whole_number(F.col("_f")[1])).alias("item_id"),
                    F.when(four, decimal_number(F.col("_f")[2])).alias("rating"),
                    F.when(four, whole_seconds(F.col("_f")[3])).alias("rated_at"),
                    F.size("_f").alias("n_fields")))


def parse_film_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Catalogue rows from ``id::title::genres`` lines, one per line.

    The line splits at its first two '::': the title is the text between
    them and genres everything after the second (further '::' included); a
    missing field is the empty string. The id is the first field trimmed of
    spaces and read as a whole number, else NULL. Title and genres are kept
    exactly as delivered.
    """
    parts = F.split(clean_line(line), "::", 3)
    return lines.select(
        whole_number(F.trim(F.get(parts, 0))).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def read_feed(spark, path: str) -> DataFrame:
    """Raw '::' text files as a one-column ``line`` table, blank lines kept.

    The text reader splits lines at LF, CR LF or CR (so ``line`` carries no
    trailing CR) and reads UTF-8; a file is split across tasks, so a large
    feed is parsed in parallel.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_rating_file(spark, path: str) -> DataFrame:
    """Typed ratings straight from ``user::item::rating::epoch_seconds`` files."""
    return parse_rating_lines(read_feed(spark, path)).drop("n_fields")


def read_film_file(spark, path: str) -> DataFrame:
    """Catalogue rows straight from ``id::title::genres`` files."""
    return parse_film_lines(read_feed(spark, path))
