"""Join helpers: NULL-matching lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(df: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``table`` to ``df`` on ``key`` with NULL matching NULL.

    ``table`` holds ``key`` plus the columns to attach and one row per key
    value. Write it first: the planner then knows its size, broadcasts it only
    if it is small, and splits skewed keys of a shuffle join otherwise.
    """
    tmp = f"__{key}_lookup"
    right = table.withColumnRenamed(key, tmp)
    joined = df.join(right, df[key].eqNullSafe(right[tmp]), how)
    return joined.drop(tmp) if how not in ("left_semi", "left_anti") else joined
