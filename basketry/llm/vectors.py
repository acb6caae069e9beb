"""Shared handling of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, *others: str) -> tuple[DataFrame, int]:
    """vec_id, embedding and the columns `others` of the rows that can be compared, and their dimension.

    A row takes no part if its id or vector is null, or if a component is null,
    infinite or not a number. Where lengths differ, only the most common counts.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(~bad).select("vec_id", "embedding", *others)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension = sizes["size"] if sizes else 0
    return rows.where(F.size("embedding") == dimension), dimension


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Rows of equal length as doubles."""
    flat = pc.list_flatten(column)
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
