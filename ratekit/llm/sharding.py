"""Shards of nearly equal size from groups of documents that must stay together.

Groups are the texts that are equal. Small groups are first gathered into a
fixed number of bundles by a hash; groups larger than a bundle stand alone, and
there can be only so many of those. Karmarkar-Karp differencing then divides
these few thousand sums: it repeatedly combines the two partial partitions with
the largest spread, the fullest shard of one with the emptiest of the other.
Only the sums reach the driver, whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratekit.workspace import Workspace

#: Bundles of small groups for each shard. A group above the size of a mean bundle stands alone.
BUNDLES_PER_SHARD = 64
#: Bytes that each document takes beside its text.
ROW_BYTES = 8
#: Rows that are numbered together.
SLOT_ROWS = 20_000


def differencing(sizes: list[int], shards: int) -> list[int]:
    """Karmarkar-Karp: the shard of each size, so that the shards' sums are nearly equal."""
    heap = []
    for i, size in enumerate(sizes):
        parts = [(0, ())] * (shards - 1) + [(size, (i, None))]
        heap.append((-size, i, parts))
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        joined = sorted(((x + y, (m, n)) for (x, m), (y, n) in zip(a, reversed(b))), key=lambda part: part[0])
        low = joined[0][0]
        joined = [(size - low, members) for size, members in joined]
        heapq.heappush(heap, (-joined[-1][0], count, joined))
        count += 1
    out = [0] * len(sizes)
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        stack = [members]
        while stack:
            node = stack.pop()
            if node and node[1] is None:
                out[node[0]] = shard
            elif node:
                stack.extend(node)
    return out


def balance(docs: DataFrame, shards: int, ws: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot, the row's place in its shard.

    A document's size is the UTF-8 length of its text plus ``ROW_BYTES``; a null
    text counts as empty. Equal texts share a shard. Slots run from 0 without
    gaps. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = ws.write(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("group")), "rows")
    bundles = shards * BUNDLES_PER_SHARD
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = ws.write(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))
    alone = F.col("size") * bundles >= total
    sums = (groups.groupBy(F.when(alone, F.col("group")).alias("group"), F.when(~alone, bundle).alias("bundle"))
            .agg(F.sum("size").alias("size")).orderBy("group", "bundle").collect())
    placed = [(r["group"], r["bundle"], s) for r, s in zip(sums, differencing([r["size"] for r in sums], shards))]
    spark = docs.sparkSession
    large = spark.createDataFrame([(g, s) for g, _, s in placed if g is not None], "group binary, large int")
    small = spark.createDataFrame([(b, s) for _, b, s in placed if b is not None], "bundle long, small int")
    sharded = (rows.withColumn("bundle", bundle).join(F.broadcast(large), "group", "left").join(F.broadcast(small), "bundle", "left")
               .withColumn("shard", F.coalesce("large", "small")).select("id", "size", "text_crc32", "shard"))
    return slots(sharded, max(1, count // (shards * SLOT_ROWS)), ws).withColumnRenamed("id", id_col)


def slots(rows: DataFrame, cells: int, ws: Workspace) -> DataFrame:
    """Number each shard's rows from 0 without gaps, in ``cells`` parts that are numbered on their own."""
    rows = ws.write(rows.withColumn("cell", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(cells))), "sharded")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ws.write(rows.groupBy("shard", "cell").count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
                       .drop("count"), "offsets")
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size")) - 1
    return rows.withColumn("within", within).join(offsets, ["shard", "cell"]).select(
        "id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot"))
