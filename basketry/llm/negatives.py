"""Mines hard negatives: for an anchor and each of its best positives, the best rows of other labels in a score window.

Anchors and candidates meet in tiles of bounded size. A tile's scores come from
Strassen's recursive multiplication of integer matrices, padded with zeros to even
sizes. Integer sums lose nothing, so scores are exact. Each tile keeps a short
list of its best rows per anchor; short lists of many tiles merge into the final
one. Positives come first, as their scores set the windows of the negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketry.llm.graph import written
from basketry.llm.vectors import matrix, usable

TILE_ANCHORS, TILE_ROWS = 1024, 16384
#: Candidates scored at once, and the size from which Strassen's recursion multiplies directly.
STEP, LEAF = 2048, 32


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices; doubles do the work wherever they hold every partial sum exactly."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 1 << 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices with seven half-sized products instead of eight.

    Sums wrap around beyond 64 bits, so the result is exact whenever it fits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _direct(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Best:
    """The `k` best (score, id) of each of `n` lists: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.list, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(n, np.iinfo(np.int64).min)

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merges new entries; those below `least` of their list may be left out before."""
        at, score, ids = (np.concatenate(x) for x in ((self.list, at), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, at))
        at, score, ids = at[order], score[order], ids[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        self.least[at[place == self.k - 1]] = score[place == self.k - 1]
        keep = place < self.k
        self.list, self.score, self.id = at[keep], score[keep], ids[keep]


def _tiles(anchors: DataFrame, rows: DataFrame, score_tile: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `score_tile` returns for every tile of anchors and rows."""
    chunks, blocks = (max(1, -(-df.count() // size)) for df, size in ((anchors, TILE_ANCHORS), (rows, TILE_ROWS)))
    part = lambda key, n, salt: F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("chunk", part("vec_id", chunks, 1)).withColumn("block", every(blocks))
    right = rows.withColumn("block", part("vec_id", blocks, 2)).withColumn("chunk", every(chunks))
    return left.groupBy("chunk", "block").cogroup(right.groupBy("chunk", "block")).applyInArrow(score_tile, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The hardest `negatives` for each anchor and each of its `positives`.

    `vectors` has a long vec_id, an embedding and a label. A component x counts as
    floor(scale * x), and a row's score is its inner product with the anchor. An
    anchor's positives are the other rows of its label with the highest scores; a
    negative has another label and scores from `low` to `high` percent of the
    positive. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; equal scores stand by ascending id.

    Rows with a null id, label or vector, or with null or non-finite components,
    take no part. Rows that repeat an id count once, with the largest of their
    labels and vectors. Anchors without positives, or whose windows are empty, give
    no rows; so does an empty table. Other columns are left out.
    """
    rows, dimension = usable(vectors.where(F.col("label").isNotNull()), "label")
    rows = rows.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = written(rows.withColumn("label", F.xxhash64("label")), "labelled_vectors")
    anchors = rows.where(is_anchor)
    whole = lambda t: np.floor(matrix(t.column("embedding"), dimension) * scale).astype(np.int64)
    column = lambda t, name: t.column(name).to_numpy()

    def best_positives(some: pa.Table, others: pa.Table) -> pa.Table:
        best = Best(len(some), positives)
        if len(some) and len(others):
            a, ids, own = whole(some), column(others, "vec_id"), column(some, "vec_id")
            b, labels, wanted = whole(others).T, column(others, "label"), column(some, "label")
            for at in range(0, len(ids), STEP):
                part = slice(at, at + STEP)
                score = strassen(a, b[:, part])
                hit = np.nonzero((score >= best.least[:, None]) & (labels[part] == wanted[:, None]) & (ids[part] != own[:, None]))
                best.add(hit[0], score[hit], ids[part][hit[1]])
        return pa.table({"anchor_id": column(some, "vec_id")[best.list], "positive_id": best.id, "positive_score": best.score})

    def first(found: DataFrame, by: list[str], name: str, k: int) -> DataFrame:
        rank = F.row_number().over(W.partitionBy(*by).orderBy(F.desc(f"{name}_score"), f"{name}_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    found = _tiles(anchors, rows, best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive"), F.collect_list("positive_score").alias("score"))  # at most `positives` each
    anchors = written(anchors.join(chosen, "vec_id"), "anchors")

    def best_negatives(some: pa.Table, others: pa.Table) -> pa.Table:
        owner = np.repeat(np.arange(len(some)), [len(p) for p in some.column("positive").to_pylist()])
        flat = lambda name: np.array([x for p in some.column(name).to_pylist() for x in p], np.int64)
        positive, target = flat("positive"), flat("score")
        best = Best(len(owner), negatives)
        if len(some) and len(others):
            a, ids = whole(some), column(others, "vec_id")
            b, labels, own = whole(others).T, column(others, "label"), column(some, "label")
            # 100 * score lies between low * target and high * target just when the score lies between these whole numbers.
            floor, ceiling = -(-low * target // 100), high * target // 100
            turn = np.arange(len(owner)) - np.searchsorted(owner, owner)
            for at in range(0, len(ids), STEP):
                part = slice(at, at + STEP)
                score = strassen(a, b[:, part])
                other = labels[part] != own[:, None]
                for lists in (np.flatnonzero(turn == t) for t in range(positives)):
                    mine = owner[lists]
                    row = score[mine]
                    hit = np.nonzero(other[mine] & (row >= np.maximum(floor, best.least)[lists, None]) & (row <= ceiling[lists, None]))
                    best.add(lists[hit[0]], row[hit], ids[part][hit[1]])
        return pa.table({"anchor_id": column(some, "vec_id")[owner[best.list]], "positive_id": positive[best.list],
                         "negative_id": best.id, "positive_score": target[best.list], "negative_score": best.score})

    found = _tiles(anchors, rows, best_negatives,
                   "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
