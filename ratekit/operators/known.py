"""What was known at a moment: sums over ratings that had arrived before it.

A rating has two clocks: it is given at one time and arrives at another. What
the log knew when a rating was given are the ratings of its user, or film, that
arrived before. Each rating is therefore put on one time line twice, as an arrival
and as a question, and a running sum over arrivals answers the questions. It is
doubled only where the rows of its key have come together.

A running sum needs the rows of a key in order, and a film can hold a tenth of all
ratings. So the time line of a key with many rows is cut into slices, short enough that
none has more than ``SLICE_ROWS`` rows. Sums run within a slice, and start from
the total of the key's earlier slices. Only rows of one key and one microsecond stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.joins import lookup
from ratekit.workspace import Workspace

#: Rows of one key that one task sorts by time, at most.
SLICE_ROWS = 500_000
#: The first slices tried, in microseconds; they are halved several times over until they are short enough.
LONGEST_SLICE = 4096 * 86_400 * 1_000_000
SHORTER = 16


def slice_length(line: DataFrame, key: str, rows: int) -> int:
    """A length of slices in which no value of ``key`` has more than ``rows`` rows."""
    length = LONGEST_SLICE
    while length > 1:
        groups = line.groupBy(key, F.floor(F.col("_at") / length)).count()
        if (groups.agg(F.max("count")).first()[0] or 0) <= rows:
            break
        length = max(1, length // SHORTER)
    return length


def add_known(ratings: DataFrame, key: str, asked: Column, arrived: Column, value: str, prefix: str, workspace: Workspace,
              slice_rows: int = SLICE_ROWS, copies: str | None = None) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_mean`` of the rows of the same ``key`` that arrived strictly before each row was given.

    ``asked`` and ``arrived`` are microseconds. A row never counts for itself, even if its clocks are
    wrong and it arrived before it was given. Nothing known gives 0 and NULL. NULL keys are one key.
    Rows that are equal in the column ``copies`` are copies of one row, of which one is kept.
    """
    columns = ratings.columns
    rows = ratings.withColumns({"_asked": asked, "_arrived": arrived})
    # Each row is a question and an arrival. There are few keys with so many rows.
    many = workspace.write(ratings.groupBy(key).count().where(F.col("count") * 2 > slice_rows).select(key, F.lit(True).alias("_many")), f"{prefix}_many")
    together = [key]
    if many.isEmpty():
        rows = rows.withColumns({"_asks": F.lit(True), "_arrives": F.lit(True), "_n": F.lit(1).cast("long"), "_sum": F.col(value).cast("double")})
    else:
        together = [key, "_slice"]
        rows = lookup(rows, F.broadcast(many), key)
        large = rows.where("_many")
        large = large.dropDuplicates([key, copies]) if copies else large
        length = slice_length(large.select(key, F.explode(F.array("_asked", "_arrived")).alias("_at")), key, slice_rows)

        def cut(at: str) -> Column:
            return F.when(F.col("_many"), F.floor(F.col(at) / length)).otherwise(F.lit(0).cast("long"))
        # A question's slice may be one in which nothing arrived, so every slice with rows of either kind gets a total.
        ends = F.inline(F.array(F.struct(cut("_arrived").alias("_slice"), F.lit(1).cast("long").alias("_n"), F.col(value).cast("double").alias("_sum")),
                                F.struct(cut("_asked").alias("_slice"), F.lit(0).cast("long").alias("_n"), F.lit(0.0).alias("_sum"))))
        totals = large.select(key, ends).groupBy(key, "_slice").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
        earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        before = totals.select(F.col(key), F.col("_slice"), F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum")).where("_n > 0")
        # The total of the earlier slices opens a slice as one more arrival.
        opening = workspace.write(before.withColumns({"_asks": F.lit(False), "_arrives": F.lit(True)}), f"{prefix}_before")
        rows = rows.withColumn("_slice", F.explode(F.array_distinct(F.array(cut("_asked"), cut("_arrived")))))
        rows = rows.withColumns({"_asks": F.col("_slice") == cut("_asked"), "_arrives": F.col("_slice") == cut("_arrived"),
                                 "_n": F.lit(1).cast("long"), "_sum": F.col(value).cast("double")})
        rows = rows.drop("_many").unionByName(opening, allowMissingColumns=True)
    placed = rows.repartition(*together)
    placed = placed.dropDuplicates([*together, copies]) if copies else placed
    line = placed.withColumn("_arrival", F.explode(F.array(F.lit(0), F.lit(1)))).where(F.when(F.col("_arrival") == 1, F.col("_arrives")).otherwise(F.col("_asks")))
    line = line.withColumn("_at", F.when(F.col("_arrival") == 1, F.col("_arrived")).otherwise(F.col("_asked")))
    so_far = Window.partitionBy(*together).orderBy(F.asc_nulls_first("_at"), "_arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(F.col("_arrival") == 1, F.col("_n"))
    summed = F.when(F.col("_arrival") == 1, F.col("_sum"))
    found = line.withColumns({"_known": F.coalesce(F.sum(counted).over(so_far), F.lit(0)), "_total": F.coalesce(F.sum(summed).over(so_far), F.lit(0.0))})
    own = (F.col("_arrived") < F.col("_asked")).cast("long")
    n = F.col("_known") - own
    return found.where("_arrival = 0").select(*columns, n.alias(f"{prefix}_n"), F.when(n > 0, (F.col("_total") - own * F.col(value)) / n).alias(f"{prefix}_mean"))
