"""Exact top-k search by inner product with vector-approximation files.

Vectors are scaled to integers. Each component lies in one of a few cells with
known borders, so the cells alone bound a score from below and above. A search
scans the cells first, then reads exact vectors in the order of their upper
bounds until no unread vector can enter the k best. Queries and vectors meet in
blocks of bounded size, and each block sends back only its k best per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketry.llm.vectors import matrix, usable

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
CELLS = 32
READ = 64


def approximate(vectors: np.ndarray, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """The lower and upper borders of each component's cell; cells hold about equal numbers of vectors."""
    low, high = np.empty_like(vectors), np.empty_like(vectors)
    for d, column in enumerate(vectors.T):
        edges = np.unique(np.quantile(column, np.linspace(0, 1, cells + 1), method="lower"))
        cell = np.searchsorted(edges, column, "right") - 1
        low[:, d] = edges[cell]
        high[:, d] = np.append(edges[1:] - 1, edges[-1])[cell]
    return low, np.maximum(high, low)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query row, vector row, score) of each query's k best; ties go to smaller ids, and no query finds its own id.

    `vectors` and `queries` hold integers as doubles, `ids` is ascending.
    """
    low, high = approximate(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    most = up @ high.T + down @ low.T
    own = np.searchsorted(ids, query_ids)
    hit = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids))
    most[hit, own[hit]] = -np.inf
    order = np.argsort(-most, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    who = np.full((len(queries), k), len(ids))
    open_rows, at = np.arange(len(queries)), 0
    while len(open_rows) and at < len(ids):
        read = order[open_rows, at:at + READ]
        score = np.einsum("qd,qrd->qr", queries[open_rows], vectors[read])
        score[np.isneginf(np.take_along_axis(most[open_rows], read, 1))] = -np.inf
        score, read = np.hstack([best[open_rows], score]), np.hstack([who[open_rows], read])
        keep = np.lexsort((read, -score), axis=1)[:, :k]
        best[open_rows] = np.take_along_axis(score, keep, 1)
        who[open_rows] = np.take_along_axis(read, keep, 1)
        at += READ
        if at < len(ids):
            open_rows = open_rows[most[open_rows, order[open_rows, at]] >= best[open_rows, -1]]
    row, rank = np.nonzero(best > -np.inf)
    return row, who[row, rank], best[row, rank]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k rows with the highest scores for every row where `is_query` holds, itself left out.

    `vectors` has a long vec_id and embedding; a component x counts as
    floor(scale * x), and the score is the inner product of these integers.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id,
    and a query with fewer than k other rows gets them all. Rows whose vectors are
    null or hold null or non-finite components take no part. Rows that repeat an
    id count once, with the largest of their vectors. An empty table gives no rows.
    """
    rows, dimension = usable(vectors)
    rows = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    asked = rows.where(is_query)
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    chunks = max(1, -(-asked.count() // BLOCK_QUERIES))
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.select("vec_id", "embedding", spread(chunks, 1).alias("chunk"), every(blocks).alias("block"))
    right = rows.select("vec_id", "embedding", spread(blocks, 2).alias("block"), every(chunks).alias("chunk"))

    def meet(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(others):
            others = others.sort_by("vec_id")
            whole = lambda t: np.floor(matrix(t.column("embedding"), dimension) * scale)
            ids, query_ids = (t.column("vec_id").to_numpy() for t in (others, queries))
            row, who, score = search(whole(queries), query_ids, whole(others), ids, k)
            found = [query_ids[row], ids[who], score.astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    near = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(
        meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
