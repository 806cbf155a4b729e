"""Usable vectors of a table, as numpy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns id, v (doubles) and width: one row per id whose vector has a direction.

    Left out are null, empty and zero vectors and those with null or non-finite
    parts. Of several vectors under one id the smallest counts.
    """
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).dropna()
    return one.where(finite & F.exists(v, lambda x: x != 0)).groupBy("id").agg(F.min("v").alias("v")).withColumn("width", F.size("v"))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length from a column of equally long lists."""
    flat = lists.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    rows = flat.flatten().to_numpy().reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
