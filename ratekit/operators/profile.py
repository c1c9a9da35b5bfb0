"""Profiling: column summaries, distinct counts, per-key counts, top-k, histograms.

Each operator is a scan with a partial aggregate, one shuffle and a final
aggregate; only small results (statistics, top rows, bin counts) reach the
driver. Exact quartiles come from the refinement search in
``ratekit.operators.quantiles``; the approximate variants use Spark's sketch
aggregates (``percentile_approx``, ``approx_count_distinct``,
``approx_top_k``) and finish in a single pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.operators.quantiles import exact_quantiles
from ratekit.workspace import Workspace

SUMMARY_SCHEMA = ("split string, column string, min double, q1 double, median double, q3 double, "
                  "mean double, max double, n_null bigint")


def counts(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key`` (NULL is a value), repeats counted."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of ``key``: rank, key, count.

    Equal counts rank the smaller value first and NULL last. The limit runs
    as a distributed top-k (each task keeps its best k), not a full sort.
    """
    ranked = (df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.desc("count"), F.asc_nulls_last(key)).limit(k))
    order = Window.orderBy(F.desc("count"), F.asc_nulls_last(key))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), key, "count")


def approx_top_k(df: DataFrame, key: str, k: int = 5, tracked: int = 10000) -> DataFrame:
    """Approximate ``k`` most frequent values from one pass of a frequent-items sketch."""
    top = df.agg(F.expr(f"approx_top_k({key}, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "t"))
    return items.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("t.item").alias(key),
                        F.col("t.count").cast("bigint").alias("count"))


def distinct_counts(df: DataFrame, columns: dict[str, str], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row of distinct counts; NULL counts as one value when present.

    ``columns`` maps output names to input columns.
    """
    aggs = []
    for out, c in columns.items():
        base = F.approx_count_distinct(c, rsd) if approx else F.count_distinct(c)
        aggs.append((base + F.max(F.col(c).isNull().cast("int"))).cast("bigint").alias(out))
    return df.agg(*aggs)


def _stacked(df: DataFrame, columns: list[str], by: str | None) -> DataFrame:
    """Long form: (by, column, value double), one row per input row and column."""
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in columns)
    keep = [by] if by else []
    return df.selectExpr(*keep, f"stack({len(columns)}, {pairs}) AS (column, value)")


def column_summary(parts: dict[str, DataFrame], columns: list[str], approx: bool = False,
                   accuracy: int = 10000, workspace: Workspace | None = None) -> DataFrame:
    """min, quartiles, mean, max and NULL count per part and numeric column.

    Quartiles interpolate linearly (exact) or are sketch values (approx). A
    column with no non-NULL value gets NULL statistics. The exact summary reads
    the parts once, to count each column's values; all else comes from the counts.
    """
    spark: SparkSession = next(iter(parts.values())).sparkSession
    long = None
    for name, df in parts.items():
        part = _stacked(df.withColumn("split", F.lit(name)), columns, "split")
        long = part if long is None else long.unionByName(part)
    series = ["split", "column"]
    if approx:
        mean, nulls = F.avg("value"), F.count_if(F.col("value").isNull())
        more = [F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")]
    else:
        ws = workspace or Workspace.create(spark, "summary")
        long = ws.write(long.groupBy(*series, "value").agg(F.count(F.lit(1)).alias("n")), "value_counts")
        known = F.when(F.col("value").isNotNull(), F.col("n"))
        mean, nulls, more = F.sum(F.col("value") * F.col("n")) / F.sum(known), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)), []
    found = long.groupBy(*series).agg(F.min("value").alias("min"), mean.alias("mean"), F.max("value").alias("max"), nulls.alias("n_null"), *more)
    stats = {(r["split"], r["column"]): r for r in found.collect()}
    exact = {} if approx else exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=series, count="n")
    rows = []
    for name in parts:
        for c in columns:
            s = stats.get((name, c))
            if s is None or s["min"] is None:
                rows.append((name, c, None, None, None, None, None, None, 0 if s is None else s["n_null"]))
                continue
            q = s["q"] if approx else exact[(name, c)]["q"]
            rows.append((name, c, float(s["min"]), float(q[0]), float(q[1]), float(q[2]), float(s["mean"]),
                         float(s["max"]), int(s["n_null"])))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def histogram(df: DataFrame, column: str, bins: int = 30, log10: bool = False) -> DataFrame:
    """Equal-width bins of a column: bin, lo, hi, count for non-empty bins.

    Bins are centred on multiples of the width w = (max - min) / (bins - 1)
    (0.1 when max equals min) and closed on the right; bin 0 also holds its
    left edge. NULLs are left out. With ``log10`` the values are base-10
    logarithms first.
    """
    x = F.log10(F.col(column)) if log10 else F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    ext = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    if ext["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    lo, hi = float(ext["lo"]), float(ext["hi"])
    w = (hi - lo) / (bins - 1) if hi != lo else 0.1
    origin = w / 2 + math.floor((lo - w / 2) / w) * w
    b = F.greatest(F.lit(0), F.ceil((F.col("x") - F.lit(origin)) / F.lit(w) - F.lit(1e-8)) - 1).cast("int")
    return (values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
            .select("bin", (F.lit(origin) + F.col("bin") * F.lit(w)).alias("lo"),
                    (F.lit(origin) + F.col("bin") * F.lit(w) + F.lit(w)).alias("hi"), "count"))
