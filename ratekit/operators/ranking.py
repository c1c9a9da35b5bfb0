"""Global positions without a single-task window.

``Window.orderBy`` with no partition puts every row on one task. Instead the
rows are range-partitioned and sorted, written with their partition number
and in-partition index, and each partition's offset is the running total of
the partition sizes (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.workspace import Workspace


def global_positions(df: DataFrame, order: list[Column], workspace: Workspace, name: str = "positions",
                     pos: str = "pos") -> DataFrame:
    """``df`` with a 1-based dense position ``pos`` in the given order.

    The order must be total (break ties with a unique key); the sorted rows
    are written so that positions are fixed once computed.
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_idx", F.monotonically_increasing_id()))
    table = workspace.write(sorted_rows, name + "_sorted")
    sizes = table.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    # one row per partition: a small, bounded table
    with_off = table.join(F.broadcast(offsets), "_part")
    local = F.col("_idx") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return with_off.withColumn(pos, F.col("_off") + local + 1).drop("_part", "_idx", "_off")
