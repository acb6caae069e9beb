"""Near-duplicate vectors: a forest of random-projection trees, verified within leaves and united.

Every tree splits the vectors again and again along random directions, near the
median; vectors close to a border go to both sides. Vectors that share a leaf are
compared exactly. A pair counts only in the first leaf it shares, so links can be
summed without listing pairs, and each leaf returns one edge per linked vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.graph import components, written
from basketry.llm.vectors import matrix, usable

TREES, LEAF = 10, 512
#: Half-width of the overlap at a split, as a share of the projections' spread.
SPILL = 0.2
#: Vectors that set the borders of the splits, and the deepest split.
SAMPLE, DEEPEST = 20_000, 18
#: A leaf with more vectors is compared in blocks of this size.
BLOCK = 4096


class Forest:
    """Directions and borders of all trees, set by a sample; its size does not follow the data beyond DEEPEST."""

    def __init__(self, sample: np.ndarray, rows: int, trees: int = TREES, seed: int = 11):
        g = np.random.default_rng(seed)
        self.depth = min(DEEPEST, max(0, int(np.ceil(np.log2(max(1, rows) / LEAF)))))
        self.axes = g.normal(size=(trees, self.depth, sample.shape[1])) / sample.shape[1] ** 0.5
        self.borders, self.widths = [], []
        for axes in self.axes:
            node = np.zeros(len(sample), np.int64)
            borders, widths = [], []
            for level, axis in enumerate(axes):
                along = sample @ axis
                order = np.lexsort((along, node))
                first = np.searchsorted(node[order], np.arange(2 ** level + 1))
                middle = np.minimum((first[:-1] + first[1:]) // 2, len(sample) - 1)
                border = np.where(first[1:] > first[:-1], along[order][middle], np.median(along))
                borders.append(border)
                widths.append(SPILL * along.std())
                node = 2 * node + (along > border[node])
            self.borders.append(borders)
            self.widths.append(widths)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf of every tree that a vector reaches, by row and leaf."""
        out = []
        for tree, axes in enumerate(self.axes):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level, axis in enumerate(axes):
                beyond = (vectors @ axis)[row] - self.borders[tree][level][node]
                left, right = beyond <= self.widths[tree][level], beyond > -self.widths[tree][level]
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            out.append((row, node + (tree << self.depth)))
        row, leaf = (np.concatenate(x) for x in zip(*out))
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def compare(leaf: int, ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray],
            least: float, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """New links of each vector, weighted by copies, and the smallest id of its group in this leaf.

    With `side` (0 or 1 per row), only pairs of different sides are compared.
    """
    length = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T >= least * np.outer(length, length)
    np.fill_diagonal(linked, False)
    if side is not None:
        linked &= side[:, None] != side
    group = ids.copy()
    busy = np.flatnonzero(linked.any(1))
    if not len(busy):
        return np.zeros(len(ids), np.int64), group
    part = linked[np.ix_(busy, busy)]
    near = group[busy]
    while True:
        lower = np.minimum(near, np.where(part, near, np.iinfo(np.int64).max).min(1))
        if (lower == near).all():
            break
        near = lower
    group[busy] = near
    earlier = [own[own < leaf] for own in (leaves[i] for i in busy)]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(busy), len(names) or 1), np.float32)
    member[np.repeat(np.arange(len(busy)), [len(e) for e in earlier]), column] = 1
    new = np.zeros(len(ids), np.int64)
    new[busy] = (part & (member @ member.T == 0)) @ copies[busy]
    return new, group


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups of vectors linked by a cosine of `least` or more, in double precision.

    `vectors` has a long vec_id and embedding. Returns per row vec_id, n_links
    (other rows linked directly), component_id (the smallest id reachable, its own
    included) and kept (true for that id). Null and zero vectors and those with
    null or non-finite components link with nothing. Rows with a null id stay,
    with a null component. Equal vectors are compared once and counted as often
    as they occur. Other columns are left out; an empty table gives no rows.
    """
    rows, dimension = usable(vectors)
    rows = rows.where(F.exists("embedding", lambda x: x != 0))
    texts = rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    texts = written(texts, "distinct_vectors")
    total = texts.count()
    sample = texts.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    forest = Forest(unit(matrix(sample.column(0), dimension)) if total else np.ones((1, 1)), total)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, leaf = shared.value.leaves(unit(matrix(batch.column("embedding"), dimension)))
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaves"])

    schema = texts.select("*", F.array(F.lit(0).cast("long")).alias("leaves")).schema
    placed = texts.mapInArrow(route, schema).select("*", F.explode("leaves").alias("leaf"))
    sizes = placed.groupBy("leaf").count().where(F.col("count") > 2 * BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (placed.join(sizes, "leaf", "left").withColumn("blocks", blocks).withColumn("own", own).withColumn("other", meets)
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "count"))

    def within(key: tuple, table: pa.Table) -> pa.Table:
        leaf, low, high = (k.as_py() for k in key)
        ids, copies, block = (table.column(n).to_numpy() for n in ("vec_id", "copies", "own"))
        leaves = [np.array(x) for x in table.column("leaves").to_pylist()]
        new, group = compare(leaf, ids, matrix(table.column("embedding"), dimension), copies, leaves, least,
                             None if low == high else (block == high).astype(int))
        some = group != ids
        some |= new > 0
        return pa.table({"vec_id": ids[some], "links": new[some], "group_id": group[some]})

    found = written(placed.groupBy("leaf", "low", "high").applyInArrow(within, "vec_id long, links long, group_id long"), "leaf_links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("group_id").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    result = (texts.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("found")))
    whole = vectors.select("vec_id", "embedding").join(result, "embedding", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("found", "vec_id"))
    links = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
    return whole.select("vec_id", F.coalesce(links, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
