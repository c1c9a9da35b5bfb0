"""Exact duplicates, found with a two-pass Bloom filter.

The first pass hashes every text to two positions of a bit array and keeps the
positions that were hit more than once. The second pass tests each row against
that filter: a row with a position that only it has hit is unique and passes
straight through. Only rows that may have an equal are shuffled and compared by
their SHA-256 digest, so false positives cost time but never change the result.

Texts are equal when identical; null counts as empty. Rows that agree in both
id and text are one document. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.workspace import Workspace

#: Upper bound of the filter. It is broadcast as rows of 64 positions, so as 2^21 rows of 16 bytes at most. Tables too
#: large for it have more rows that may repeat; those shuffle 40 bytes each, and the result stays the same.
MAX_FILTER_BITS = 1 << 27
BITS_PER_ROW = 32


def filter_bits(rows: int) -> int:
    """Size of the filter for so many rows, a power of two within the bound."""
    return min(MAX_FILTER_BITS, 1 << max(10, (rows * BITS_PER_ROW - 1).bit_length()))


def _positions(digest: str, bits: int) -> list:
    """Two independent positions of a digest in the filter."""
    return [F.pmod(F.xxhash64(F.lit(seed), F.col(digest)), F.lit(bits)) for seed in (1, 2)]


def repeated_positions(keys: DataFrame, digest: str, bits: int) -> DataFrame:
    """First pass: the filter as rows (word, mask) of the positions hit more than once."""
    hits = keys.select(F.explode(F.array(*_positions(digest, bits))).alias("position")).groupBy("position").count()
    return (hits.where("count > 1")
            .groupBy(F.shiftright("position", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("mask")))


def with_repeat_flag(rows: DataFrame, digest: str, hits: DataFrame, bits: int, flag: str) -> DataFrame:
    """Second pass: mark the rows whose positions were all hit more than once."""
    out, tests = rows, []
    for i, position in enumerate(_positions(digest, bits)):
        word, mask, at = (f"__{name}_{i}" for name in ("word", "mask", "at"))
        side = hits.select(F.col("word").alias(word), F.col("mask").alias(mask))
        out = out.withColumn(at, position)
        out = out.join(F.broadcast(side), F.shiftright(at, 6) == F.col(word), "left").drop(word)
        tests.append(F.coalesce(F.expr(f"(shiftright({mask}, cast({at} & 63 as int)) & 1) = 1"), F.lit(False)))
    return out.withColumn(flag, tests[0] & tests[1]).drop(*(f"__{n}_{i}" for n in ("mask", "at") for i in (0, 1)))


def text_digest(text: str) -> F.Column:
    """SHA-256 of the text in UTF-8 as 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _filter(keys: DataFrame, ws: Workspace) -> tuple[DataFrame, int]:
    bits = filter_bits(keys.count())
    return ws.write(repeated_positions(keys, "digest", bits), "filter"), bits


def mark_duplicates(docs: DataFrame, ws: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id (largest id of its group), group_size, kept, text_sha256.

    A null id is smaller than any other. An empty table gives no rows.
    """
    keys = ws.write(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    flagged = with_repeat_flag(keys, "digest", *_filter(keys, ws), "maybe")
    groups = ws.write(flagged.where("maybe").groupBy("digest")
                      .agg(F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id")).where("group_size > 1"), "groups")
    columns = [F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
               F.lower(F.hex("digest")).alias("text_sha256")]
    single = {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")}
    unique = flagged.where("not maybe").withColumns(single).select(columns)
    found = flagged.where("maybe").join(groups, "digest", "left")
    alone = F.col("group_size").isNull()
    shared = found.withColumns({name: F.when(alone, value).otherwise(F.col(name)) for name, value in single.items()})
    return unique.unionByName(shared.select(columns))


def drop_duplicates(docs: DataFrame, ws: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one whole row per distinct text, the one with the largest id, with all columns of ``docs``."""
    names = docs.columns
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), text_digest(text_col).alias("digest"),
                      F.struct(F.col(id_col)).alias("rank"))
    keys = ws.write(row.select("digest"), "digests")
    flagged = with_repeat_flag(row, "digest", *_filter(keys, ws), "maybe")
    best = flagged.where("maybe").groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return flagged.where("not maybe").select("row.*").unionByName(best.select("row.*"))
