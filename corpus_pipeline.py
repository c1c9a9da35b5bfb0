"""Turns the `documents` table into training data.

Each stage works on what the one before it kept: documents of poor quality go,
then exact copies, near copies and documents that hold benchmark items; the
rest is encoded as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm import decontamination, exact_dedup, pieces, quality, simhash
from ratekit.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half.

    The classifier learns from the labels of the whole `documents` table, and
    rows are judged by their own text, whatever their ids.
    """
    everything, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_above(docs, quality.fit(everything, labels), 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts, the one with the largest id."""
    return exact_dedup.drop_duplicates(docs, Workspace.create(spark, "pipeline-exact"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are 4 bits or fewer apart."""
    return simhash.keep_first(docs, Workspace.create(spark, "pipeline-near"), shingle=4, radius=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table, also a slightly edited one."""
    return decontamination.drop_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), Workspace.create(spark, "pipeline-leaks"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, path, Workspace.create(spark, "pipeline-pieces"), decoded="text")


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written before the next reads it."""
    ws = Workspace.create(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = ws.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
