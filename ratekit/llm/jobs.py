"""Each operator applied to the whole `documents` table of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm import decontamination, exact_dedup, lm_score, merkle, nearest, pieces, quality, sharding, simhash, substring_dedup, token_files, toxicity, whitening
from ratekit.workspace import Workspace


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts: which row stays, the group's size and the text's digest."""
    return exact_dedup.mark_duplicates(documents(spark, tables_dir), Workspace.create(spark, "exact-duplicates"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints over 4-word shingles and components at 4 bits or fewer apart."""
    return simhash.near_duplicates(documents(spark, tables_dir), Workspace.create(spark, "near-duplicates"))


def _scored(spark: SparkSession, tables_dir: str, model, threshold: float) -> DataFrame:
    """Fit on two thirds of the labels, chosen by a checksum of the id, and score every document."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = model.score(docs, model.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, predicted at one half or more."""
    return _scored(spark, tables_dir, quality, 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic once disguised words are spelled out, predicted at 0.7 or more."""
    return _scored(spark, tables_dir, toxicity, 0.7)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.balance(documents(spark, tables_dir), 24, Workspace.create(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, ended by id 1 each, and read back where each one lies."""
    ws, docs = Workspace.create(spark, "tokens"), documents(spark, tables_dir)
    files = token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ws.path("data"), ws, end_id=1)
    return token_files.read_tokens(files, docs.schema["doc_id"].dataType.simpleString(), ws).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to 50-word passages of earlier documents, and a digest of what stays."""
    kept = substring_dedup.remove_repeats(documents(spark, tables_dir), Workspace.create(spark, "passages"), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    return decontamination.find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents, learned from four fifths of them."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 1"
    found = lm_score.score(documents(spark, tables_dir), _model_path(), Workspace.create(spark, "lm"), f"not ({held_out})")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, and the text that these decode to."""
    return pieces.encode(documents(spark, tables_dir), _model_path(), Workspace.create(spark, "pieces"), decoded="text")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of all documents by language, held against a copy in which a third of the texts was lower-cased.

    Every document gets its digest, those of its language and of the table, and
    whether its row in the copy still proves to belong to the table.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = merkle.row_digest(fields)
    rows = documents(spark, tables_dir).select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
                                               F.when(changed, merkle.row_digest([*fields[:-1], lowered])).otherwise(leaf).alias("found"))
    ws = Workspace.create(spark, "manifest")
    manifest = merkle.build(rows, ws)
    return merkle.verify(manifest, ws).select(F.col("id").alias("doc_id"), "leaf", F.col("group_root").alias("subroot"), F.lit(manifest.root).alias("root"),
                                              "proof_sha256", "folded_root", "verified")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their first four principal components, scaled to variance one: a row for each vector and component."""
    found = whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), Workspace.create(spark, "whitening"), 4)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    return found.select("*", each).select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                                          F.col("one.whitened").alias("whitened"), F.col("one.explained").alias("explained"), "identity_error")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the highest inner products."""
    found = nearest.search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "id % 100 = 0", 10, Workspace.create(spark, "nearest"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
