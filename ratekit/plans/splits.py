"""Split jobs: the stratified holdout, its coverage check and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.enrich import PREPARED_COLUMNS
from ratekit.operators.split import holdout_covered as covered_rows
from ratekit.operators.split import holdout_uncovered as uncovered_rows
from ratekit.operators.split import sampled_split as sample_rows
from ratekit.plans.datasets import coverage_split as split_tables
from ratekit.plans.datasets import labelled_columns, prepared, stratified
from ratekit.workspace import Workspace

UNSEEN_KEYS = ["genres", "user_id", "item_id", "year_release", "year_eval"]


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P with split 'holdout' for an exact seeded 10% per rating stratum."""
    return labelled_columns(stratified(spark, tables_dir))


def holdout_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows whose film and user both occur in the train part."""
    return covered_rows(stratified(spark, tables_dir)).select(*PREPARED_COLUMNS)


def holdout_uncovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows with a film or user the train part lacks."""
    return uncovered_rows(stratified(spark, tables_dir)).select(*PREPARED_COLUMNS)


def coverage_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every P row once with split 'train' or 'validation' (both parts written)."""
    return labelled_columns(split_tables(spark, tables_dir, Workspace.create(spark, "coverage")).stored().labelled())


def sampled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P with split 'holdout' drawn independently per rating id (p = 0.1)."""
    return labelled_columns(sample_rows(prepared(spark, tables_dir)))


def unseen_keys(train: DataFrame, validation: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: validation rows, rows whose value train never shows, and such values."""
    n_val = validation.count()
    parts = []
    for k in keys:
        seen = train.select(k).distinct().withColumn("_seen", F.lit(True))
        tmp = f"__{k}"
        joined = validation.select(k).join(seen.withColumnRenamed(k, tmp),
                                           F.col(k).eqNullSafe(F.col(tmp)), "left")
        unseen = joined.where(F.col("_seen").isNull())
        parts.append(unseen.agg(
            F.lit(k).alias("key"), F.lit(n_val).cast("bigint").alias("n_validation"),
            F.count(F.lit(1)).alias("n_unseen"),
            (F.count_distinct(k) + F.coalesce(F.max(F.col(k).isNull().cast("int")), F.lit(0)))
            .cast("bigint").alias("n_unseen_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unseen_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many validation rows carry a key value that train never shows."""
    s = split_tables(spark, tables_dir, Workspace.create(spark, "unseen"))
    return unseen_keys(s.train, s.validation, UNSEEN_KEYS)
