"""Top-k per group and score rounding.

Top-k is `row_number() over (partition by key order by score desc, id asc) <= k`;
Spark plans it with a partial WindowGroupLimit before the shuffle, so a hot
key is cut to k rows inside each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def rounded(c: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, decimals)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | Column | None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each `by` group in `order`, numbered 1..k in `rank_col`."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is None:
        return ranked
    limit = k if isinstance(k, Column) else F.lit(int(k))
    return ranked.filter(F.col(rank_col) <= limit)
