"""Merkle manifest of a table: one root digest vouches for every row.

Rows are hashed to leaves. Within each group (a language, say) the leaves
ascend by id, and every run of eight nodes is hashed to one node above it until
one is left. These group digests, in the order of the groups, give the root in
the same way. The manifest keeps one record for each run, linked to the record
above it, so a recursive query can climb from any leaf to the root: it needs the
row and its siblings only, not the other rows.

Null groups are a group of their own and come first, as do null ids. Repeated
rows are leaves of their own. An empty table has no root, and nothing to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.joins import lookup
from ratekit.operators.ranking import global_positions
from ratekit.workspace import Workspace

#: Neighbouring nodes that are hashed together.
FAN = 8
#: The upper levels of a manifest, but never the lowest, are broadcast if they have at most so many runs together.
BROADCAST_RUNS = 8192
NO_END = (1 << 63) - 1
#: Run ids are the level times this number plus the place in the level.
LEVEL = 1 << 48

#: From each start up to a node that is in none of the given runs. The siblings met are appended, unless the start has a null there.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT place, digest, up, slot, siblings FROM {start}
    UNION ALL
    SELECT place, sha2(concat(before, digest, after), 256), next_up, next_slot, concat(siblings, unhex(concat(before, after)))
    FROM (SELECT c.place, c.digest, c.siblings, r.up AS next_up, r.slot AS next_slot,
                 left(r.children, 64 * c.slot) AS before, substring(r.children, 64 * c.slot + 65) AS after
          FROM climb c JOIN {runs} r ON c.up = r.run)
)
SELECT place, digest, up, slot, siblings FROM climb WHERE up IS NULL OR up >= {end}
"""


def row_digest(columns: list[Column]) -> Column:
    """Hash the values of a row, each written as its length in bytes, a colon and its text; null is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """``leaves``: place, id, leaf, found, group_root, up, slot. ``runs``: run, level, children, digest, up, slot."""

    leaves: DataFrame
    runs: DataFrame
    root: str | None


def build(rows: DataFrame, ws: Workspace) -> Manifest:
    """Build the manifest of ``rows``: group, id, leaf, found.

    ``leaf`` is the row's digest, and ``found`` the one that ``verify`` holds
    against it, such as the digest of the row in a copy of the table.
    """
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc("found")]
    placed = global_positions(ws.write(rows.select("group", "id", "leaf", "found"), "rows"), order, ws, "leaves", "place")
    groups = ws.write(placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count")), "groups")
    ranked = global_positions(groups, [F.col("first")], ws, "groups", "rank").withColumn("rank", F.col("rank") - 1)
    total, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("count"), F.lit(0))).first()
    top, largest = 0, most  # the level of the runs that join groups
    while largest > 1:
        top, largest = top + 1, -(-largest // FAN)

    def link(level: int, inner: bool = True) -> dict[str, Column]:
        """The run that a node belongs to and its place there; the last node of a group belongs to a run of groups."""
        several, outer = F.col("count") > 1, F.lit(inner and total > 1)
        run = F.lit(level * LEVEL) + F.col("first") + F.floor(F.col("index") / FAN)
        of_groups = F.lit(top * LEVEL) + F.floor(F.col("rank") / FAN)
        return {"up": F.when(several, run).when(outer, of_groups),
                "slot": F.when(several, F.col("index") % FAN).when(outer, F.col("rank") % FAN).cast("int")}

    runs = ws.spark.createDataFrame([], "run long, level int, children string, digest string, up long, slot int")

    def reduce(nodes: DataFrame, level: int, largest: int, inner: bool) -> DataFrame:
        """Hash runs of nodes, level by level, until each group has one node left."""
        nonlocal runs
        nodes = nodes.select("first", "rank", "count", "index", "digest")
        last = nodes.where("count = 1")
        while largest > 1:
            listed = F.array_sort(F.collect_list(F.struct("index", "digest")))
            joined = (nodes.where("count > 1").groupBy("first", "rank", "count", F.floor(F.col("index") / FAN).alias("index"))
                      .agg(F.array_join(listed["digest"], "").alias("children")))
            made = joined.withColumns({"count": F.ceil(F.col("count") / FAN), "level": F.lit(level), "digest": F.sha2("children", 256),
                                       "run": F.lit(level * LEVEL) + F.col("first") + F.col("index")})
            made = ws.write(made.withColumns(link(level + 1, inner)), f"level-{level}")
            runs = runs.unionByName(made.select(runs.columns))
            nodes = made.select("first", "rank", "count", "index", "digest")
            last = last.unionByName(nodes.where("count = 1"))
            level, largest = level + 1, -(-largest // FAN)
        return last

    leaves = lookup(placed, ranked, "group").withColumn("index", F.col("place") - F.col("first"))
    leaves = ws.write(leaves.withColumns(link(0)), "linked")
    tops = ws.write(reduce(leaves.withColumn("digest", F.col("leaf")), 0, most, True), "group-roots")
    zero = F.lit(0).cast("long")
    root = reduce(tops.withColumns({"index": F.col("rank"), "first": zero, "rank": zero, "count": F.lit(total).cast("long")}), top, total, False).first()
    with_roots = lookup(leaves, tops.select("first", F.col("digest").alias("group_root")), "first")
    return Manifest(with_roots.select("place", "id", "leaf", "found", "group_root", "up", "slot"), runs, root and root["digest"])


@contextmanager
def unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Lift the limit on the rows of recursive queries, which is meant for loops that never end."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def verify(manifest: Manifest, ws: Workspace) -> DataFrame:
    """Climb from every leaf to the root, starting with the digest that was found for it.

    Returns the leaves with folded_root, the root that results, proof_sha256, a
    digest of the siblings met on the way, and verified, which tells whether
    folded_root is the manifest's root. It is false for changed rows.
    """
    spark = ws.spark
    sizes = {r["level"]: r["count"] for r in manifest.runs.groupBy("level").count().collect()}
    cut = max(sizes, default=0) + 1
    while cut > 1 and sum(n for level, n in sizes.items() if level >= cut - 1) <= BROADCAST_RUNS:
        cut -= 1
    links = manifest.runs.select("run", "level", "children", "up", "slot")
    lower, upper = links.where(F.col("level") < cut), F.broadcast(links.where(F.col("level") >= cut))
    nothing = F.lit("").cast("binary").alias("siblings")
    start = manifest.leaves.select("place", F.col("found").alias("digest"), "up", "slot", nothing)
    with unlimited_recursion(spark):
        # Low runs have few leaves each, so a join by run spreads evenly. All leaves meet in the few upper ones, which are broadcast.
        low = ws.write(spark.sql(CLIMB_SQL, start=start, runs=lower, end=cut * LEVEL), "climb-low")
        top = spark.sql(CLIMB_SQL, start=low.withColumn("siblings", F.lit(None).cast("binary")), runs=upper, end=NO_END)
        folded = ws.write(top.select("place", F.col("digest").alias("folded_root")), "folded")
        # Leaves that enter the upper levels at the same node meet the same siblings there, which are gathered once.
        door = F.col("up") * FAN + F.col("slot")
        doors = low.where("up is not null").groupBy("up", "slot").agg(F.lit("").alias("digest")).select(door.alias("place"), "digest", "up", "slot", nothing)
        above = ws.write(spark.sql(CLIMB_SQL, start=doors, runs=upper, end=NO_END).select(F.col("place").alias("door"), F.col("siblings").alias("above")), "siblings")
    met = F.concat("siblings", F.coalesce("above", F.lit("").cast("binary")))
    proofs = low.withColumn("door", door).join(above, "door", "left").select("place", F.sha2(F.lower(F.hex(met)), 256).alias("proof_sha256"))
    checked = manifest.leaves.join(folded, "place").join(proofs, "place").withColumn("verified", F.col("folded_root") == F.lit(manifest.root))
    return checked.drop("place", "up", "slot")
