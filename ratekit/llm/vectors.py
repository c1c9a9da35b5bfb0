"""Embeddings as whole numbers, so that sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(table: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, x) with x = floor(scale * component) for each component.

    Vectors that are null or hold null, infinite or undefined components are left out.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (table.where(F.col(vector_col).isNotNull()).where(finite)
            .select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def common_width(smallest: int | None, largest: int | None) -> int:
    """The length of all vectors, given the smallest and the largest; 0 if there are none."""
    if smallest != largest:
        raise ValueError(f"the vectors differ in length: from {smallest} to {largest}")
    return largest or 0


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of vectors as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
