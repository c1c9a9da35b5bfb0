"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.workspace import Workspace


def _rehang(links: DataFrame, near: DataFrame) -> DataFrame:
    """Link every ``b`` of ``near`` (a, b) to the smallest node that its ``a`` is linked to, or is."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")


def components(links: DataFrame, ws: Workspace) -> DataFrame:
    """For links (a, b), the rows (node, root): root is the smallest node that can be reached.

    Each step hangs the larger neighbours of every node on its smallest one,
    then does the same with the smaller neighbours. The graph stays connected
    and long chains shrink by a factor with each step, so the number of steps
    grows with the logarithm of the longest path. Each step is written as a
    table, which keeps the lineage short. No links give no rows.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = ws.write(links.where("a <> b").select(*down).distinct(), "edges-0")
    step = 0
    while True:
        # Done once every node hangs on one other, on which nothing else hangs that is itself hung up.
        ups = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("below"))
        ends = ups.unionAll(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("below").alias("below"))
        if ends.where("up > 1 or up = 1 and below = 1").isEmpty():
            break
        step += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = ws.write(_rehang(both, both.where("b > a")).distinct(), f"larger-{step}")
        own = larger.select("a", F.col("a").alias("b"))
        edges = ws.write(_rehang(larger, larger.unionAll(own)).distinct(), f"edges-{step}")
    roots = edges.select("b", "b").distinct()
    return edges.toDF("node", "root").unionAll(roots)
