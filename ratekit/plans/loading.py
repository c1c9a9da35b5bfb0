"""Load jobs from the raw '::' feeds to train and validation.

``load_and_split`` parses both feeds with fixed rules, quarantines bad lines
with reasons, joins the valid ratings to the valid catalogue, derives the
years and makes the coverage-safe stratified split. Ratings in the feed have
no id, so the split hashes the text ``'1|user|item|rated_at'``. A rerun on
the same input gives the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.enrich import with_years
from ratekit.operators.validate import validate_films as check_films
from ratekit.operators.validate import validate_ratings as check_ratings
from ratekit.operators.validate import with_row_id
from ratekit.plans.datasets import SplitTables, coverage_split, split_prepared
from ratekit.plans.models import report
from ratekit.sources.feeds import parse_film_lines, parse_rating_lines
from ratekit.sources.split_text import read_text, write_text
from ratekit.sources.tables import read_lines
from ratekit.workspace import Workspace

LOADED_COLUMNS = ["user_id", "item_id", "rating", "genres", "year_release", "year_eval"]


def scan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw rating feed, one per non-blank line."""
    return parse_rating_lines(read_lines(spark, tables_dir, "rating_lines")).drop("n_fields")


def scan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw catalogue feed, one per line."""
    return parse_film_lines(read_lines(spark, tables_dir, "film_lines"))


def checked_ratings(spark: SparkSession, tables_dir: str, ws: Workspace) -> DataFrame:
    """Validated rating lines, written: valid rows and a quarantine table."""
    checked = ws.write(check_ratings(parse_rating_lines(read_lines(spark, tables_dir, "rating_lines"))),
                       "ratings_checked")
    ws.write(checked.where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "rated_at"), "ratings")
    ws.write(checked.where(F.col("reason").isNotNull()).select("line", "reason"), "ratings_quarantine")
    return checked


def checked_films(spark: SparkSession, tables_dir: str, ws: Workspace) -> DataFrame:
    """Validated catalogue lines, written: catalogue and a quarantine table."""
    rows = ws.write(with_row_id(parse_film_lines(read_lines(spark, tables_dir, "film_lines"))), "films_parsed")
    checked = ws.write(check_films(rows, ws), "films_checked")
    ws.write(checked.where(F.col("reason").isNull()).select("item_id", "title", "genres"), "catalogue")
    ws.write(checked.where(F.col("reason").isNotNull()), "films_quarantine")
    return checked


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed rating line with its quarantine reason (NULL when valid)."""
    return checked_ratings(spark, tables_dir, Workspace.create(spark, "validate_ratings"))


def validate_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed catalogue line with its reason (NULL for the one valid row per id)."""
    return checked_films(spark, tables_dir, Workspace.create(spark, "validate_films"))


def load_split(spark: SparkSession, tables_dir: str, ws: Workspace) -> SplitTables:
    """Feeds to written train and validation tables."""
    checked_ratings(spark, tables_dir, ws)
    checked_films(spark, tables_dir, ws)
    ratings = ws.read("ratings")
    films = ws.read("catalogue")
    joined = with_years(ratings.join(films, "item_id", "left"))
    table = joined.select("user_id", "item_id", "rating", "rated_at", "genres", "year_release", "year_eval")
    return split_prepared(table, ws, "split", hash_cols=("user_id", "item_id", "rated_at"),
                          order_cols=("user_id", "item_id", "rated_at", "rating")).stored()


def load_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept rating once, with split 'train' or 'validation'."""
    split = load_split(spark, tables_dir, Workspace.create(spark, "load"))
    return split.labelled().select(*LOADED_COLUMNS, F.col("split").cast("string").alias("split"))


def rating_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feeds to the ten-model RMSE report, tuning lambda on the loaded split."""
    split = load_split(spark, tables_dir, Workspace.create(spark, "report_run"))
    return report(split)


def export_split_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write train and validation as '::' text folders and read them back."""
    split = coverage_split(spark, tables_dir, Workspace.create(spark, "export"))
    ws = split.workspace
    out = None
    for part in ("train", "validation"):
        path = ws.path(f"text/{part}")
        write_text(getattr(split, part), path)
        back = read_text(spark, path).withColumn("split", F.lit(part))
        out = back if out is None else out.unionByName(back)
    return out.select(*LOADED_COLUMNS, "split")
