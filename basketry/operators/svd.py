"""Distributed randomized truncated SVD of the user x product score matrix.

X is kept as its long table of non-zero cells (user_id, product_id, x);
missing cells are 0 and X is not centred. The fit is randomized subspace
iteration with oversampling (Halko, Martinsson and Tropp, 2011) on the items:

    repeat: Z = orth(X^T (X Z));  then  Y = X Z,  Y^T Y = W S^2 W^T,
    item factors V = Z W,  user factors X V = Y W

The steps are the same at every size. Cells are packed once into pieces of whole
users, few large blocks of pieces are formed, and they stay where they are. A step
sends each block the item vectors that its users touched, computes X^T (X Z) for the
block's own rows, and sums the blocks' parts per item. So only item vectors move, as
often as there are blocks, and a product that holds a third of all cells costs one
vector per block. Factor tables stay
distributed; only l x l matrices (l = k + oversampling) reach the driver. Step
results are cached, and every few steps written to the session's checkpoint
folder, so a lost executor replays little.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import checkpoint_dir, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 50
OVERSAMPLE = 10
N_ITER = 10
SEED = 42
# Cells of a piece (about 16 MB), and the fewest that are worth a task.
PIECE_CELLS, LEAST_CELLS = 1_000_000, 20_000
# Every block gets nearly all item vectors in each step, so there are only as many as memory (16 bytes a cell) or this number asks for.
BLOCK_CELLS, BLOCKS = 32_000_000, 8
# Rows summed together (their totals stay in a core's cache), and the cells from which a row is summed on its own.
ROWS_AT_ONCE, LONG_ROW = 256, 64
PACKED = pa.schema([("users", pa.list_(pa.string())), ("items", pa.list_(pa.string())), ("user", pa.list_(pa.int32())),
                    ("item", pa.list_(pa.int32())), ("x", pa.list_(pa.float64()))])


@dataclass
class SVDModel:
    """Item factors V (product_id, factors), user factors X V (user_id, factors) and singular values."""
    user_factors: DataFrame
    item_factors: DataFrame
    singular_values: list[float]
    rank: int


@dataclass
class Blocks:
    """The cells of X by blocks of users, and the items that each block needs."""
    cells: DataFrame            # a piece: block, users, items, user, item, x: the last three hold one entry per cell
    needs: DataFrame            # at (a block), id


def _numbered(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Distinct names, and each row's place among them."""
    coded = column.combine_chunks().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def _pack(table: pa.Table) -> pa.Table:
    (users, user), (items, item) = (_numbered(table.column(n)) for n in ("user_id", "product_id"))
    rows = {"users": users, "items": items, "user": user, "item": item, "x": table.column("x").to_numpy()}
    return pa.table({"block": [table.column("block")[0].as_py()]} | {n: pa.array([v], PACKED.field(n).type) for n, v in rows.items()})


def _apart(spark: SparkSession, n: int) -> list[int]:
    """Numbers that a repartition into n parts deals to n different ones."""
    parts = spark.range(64 * n).groupBy(F.pmod(F.hash("id"), F.lit(n)).alias("part")).agg(F.min("id").alias("id")).collect()
    found = {r["part"]: r["id"] for r in parts}
    return [found.get(i, -1 - i) for i in range(n)]


def pack(x: DataFrame, n_cells: int) -> Blocks:
    """Pieces of whole users with about PIECE_CELLS cells each, or fewer where tasks would idle, dealt to few blocks."""
    cores = x.sparkSession.sparkContext.defaultParallelism
    n = max(1, -(-n_cells // PIECE_CELLS), min(cores, -(-n_cells // LEAST_CELLS)))
    blocks = max(-(-n_cells // BLOCK_CELLS), min(n, cores, BLOCKS))
    dealt = x.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(n)).cast("long"))
    schema = "block long, users array<string>, items array<string>, user array<int>, item array<int>, x array<double>"
    cells = written(dealt.groupBy("block").applyInArrow(_pack, schema), "svd_cells")
    # One task per block: two blocks in one task would double the time of every step.
    names = F.array(*[F.lit(i).cast("long") for i in _apart(x.sparkSession, blocks)])
    cells = cells.withColumn("block", names[F.pmod("block", F.lit(blocks)).cast("int")])
    return Blocks(cells.repartition(blocks, "block").persist(StorageLevel.MEMORY_AND_DISK),
                  cells.select(F.col("block").alias("at"), F.explode("items").alias("id")).distinct().persist(StorageLevel.MEMORY_AND_DISK))


def _piece(cells: pa.Table, row: int) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """users, items, user, item and x of one piece."""
    users, items, *entries = (cells.column(n)[row].values for n in PACKED.names)
    return users, items, *(e.to_numpy() for e in entries)


def _row_sums(row: np.ndarray, col: np.ndarray, x: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """The n rows of the sparse matrix with cells (row, col, x), each multiplied by `vectors`."""
    order = np.argsort(row, kind="stable")
    col, x = col[order].astype(np.intp), x[order]
    count = np.bincount(row, minlength=n)
    start = np.cumsum(count) - count
    longest = np.argsort(-count, kind="stable")[:np.count_nonzero(count)]
    n_long = np.count_nonzero(count > LONG_ROW)
    out = np.zeros((n, vectors.shape[1]))
    for r in longest[:n_long]:
        for at in range(start[r], start[r] + count[r], 4096):
            part = slice(at, min(at + 4096, start[r] + count[r]))
            out[r] += x[part] @ vectors[col[part]]
    held = np.empty((ROWS_AT_ONCE, vectors.shape[1]))
    for at in range(n_long, len(longest), ROWS_AT_ONCE):
        own = longest[at:at + ROWS_AT_ONCE]
        total = np.zeros((len(own), vectors.shape[1]))
        # Longer rows stand first, so those with a k-th cell are the first few.
        for k, few in enumerate(len(own) - np.cumsum(np.bincount(count[own]))[:-1]):
            cell = start[own[:few]] + k
            np.take(vectors, col[cell], axis=0, out=held[:few], mode="clip")
            held[:few] *= x[cell, None]
            total[:few] += held[:few]
        out[own] = total
    return out


def multiply(blocks: Blocks, z: DataFrame, turn: np.ndarray, back: bool) -> DataFrame:
    """X (Z T) by user, or with `back` X^T (X (Z T)) by item, for item vectors Z (id, vec) and a small matrix T (`turn`)."""
    width = turn.shape[1]

    def step(cells: pa.Table, vectors: pa.Table) -> pa.Table:
        names = vectors.column("id").combine_chunks()
        place = pd.Index(names.to_pylist())
        flat = vectors.column("vec").combine_chunks().flatten().to_numpy().reshape(len(vectors), -1) @ turn
        ids, out = ([names], [np.zeros((len(names), width))]) if back else ([], [])
        for row in range(len(cells)):
            users, items, user, item, x = _piece(cells, row)
            at = place.get_indexer(items.to_pylist())
            result = _row_sums(user, item, x, flat[at], len(users))
            if back:
                out[0][at] += _row_sums(item, user, x, result, len(items))
            else:
                ids.append(users)
                out.append(result)
        return pa.table({"id": pa.concat_arrays(ids) if ids else pa.array([], pa.string()),
                         "vec": pa.FixedSizeListArray.from_arrays(np.concatenate(out).ravel(), width).cast(pa.list_(pa.float64()))
                         if ids else pa.array([], pa.list_(pa.float64()))})

    sent = blocks.needs.join(z, "id").select("at", "id", "vec")
    parts = blocks.cells.groupBy("block").cogroup(sent.groupBy("at")).applyInArrow(step, "id string, vec array<double>")
    if not back:
        return parts  # a user's cells all lie in one block
    return parts.groupBy("id").agg(F.expr(f"array({', '.join(f'sum(vec[{j}])' for j in range(width))})").alias("vec"))


def multiply_sparse(blocks: Blocks, z: DataFrame, width: int) -> DataFrame:
    """X Z by user (id, vec) for item vectors that are mostly zeros: id and `filled`, an array of (at, value)."""
    def step(cells: pa.Table, vectors: pa.Table) -> pa.Table:
        code, names = pd.factorize(np.array(vectors.column("id").to_pylist(), dtype=object))
        filled = vectors.column("filled").combine_chunks()
        owner = np.repeat(code, filled.value_lengths().to_numpy())
        at, value = (filled.flatten().field(n).to_numpy() for n in ("at", "value"))
        order = np.argsort(at, kind="stable")
        owner, value, ends = owner[order], value[order], np.searchsorted(at[order], np.arange(width + 1))
        ids, out = [], []
        for row in range(len(cells)):
            users, items, user, item, x = _piece(cells, row)
            place = pd.Index(names).get_indexer(items.to_pylist())  # an item without a vector gets the last place, a zero
            result = np.empty((len(users), width))
            for j in range(width):
                part = slice(ends[j], ends[j + 1])
                column = np.bincount(owner[part], value[part], len(names) + 1)[place]
                result[:, j] = np.bincount(user, x * column[item], len(users))
            ids.append(users)
            out.append(pa.FixedSizeListArray.from_arrays(result.ravel(), width).cast(pa.list_(pa.float64())))
        return pa.table({"id": pa.chunked_array(ids, pa.string()), "vec": pa.chunked_array(out, pa.list_(pa.float64()))})

    sent = blocks.needs.join(z, "id").select("at", "id", "filled")
    return blocks.cells.groupBy("block").cogroup(sent.groupBy("at")).applyInArrow(step, "id string, vec array<double>")


def _gram_partials(width: int):
    def fn(batches):
        acc = np.zeros((width, width))
        for pdf in batches:
            if len(pdf):
                m = np.vstack(pdf["vec"].to_numpy())
                acc += m.T @ m
        yield pd.DataFrame({"g": [acc.ravel()]})
    return fn


def gram(df: DataFrame, width: int) -> np.ndarray:
    """M^T M of a tall (id, vec) table: one l x l partial per task, summed on the driver.

    The driver receives one l*l array per partition, independent of the row count.
    """
    parts = df.select("vec").mapInPandas(_gram_partials(width), "g array<double>").collect()
    g = np.zeros((width, width))
    for r in parts:
        g += np.asarray(r["g"]).reshape(width, width)
    return (g + g.T) / 2.0


def transform_rows(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply every row vector by a small dense matrix, in Arrow batches."""
    m = np.asarray(matrix, dtype=np.float64)

    @F.pandas_udf("array<double>")
    def apply(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(np.vstack(v.to_numpy()) @ m))

    return df.select("id", apply(F.col("vec")).alias("vec"))


def orthonormalizer(g: np.ndarray) -> np.ndarray:
    """T with (M T)^T (M T) = I for M^T M = g (eigen-decomposition; null directions dropped to 0)."""
    lam, w = np.linalg.eigh(g)
    order = np.argsort(lam)[::-1]
    lam, w = lam[order], w[:, order]
    tol = max(lam[0], 0.0) * 1e-12 if len(lam) else 0.0
    inv = np.where(lam > tol, 1.0 / np.sqrt(np.where(lam > tol, lam, 1.0)), 0.0)
    return w * inv


class _Steps:
    """Keeps step results cached and cuts the lineage every few steps.

    Every `every`-th result is written under the checkpoint folder and read
    back; the others are persisted (memory, then disk). A lost executor so
    replays at most `every` steps.
    """

    def __init__(self, spark: SparkSession, every: int = 4):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/basketry-svd-{uuid.uuid4().hex}"
        self.n = 0
        self.every = every
        self.cached: list[DataFrame] = []

    def cut(self, df: DataFrame, force: bool = False) -> DataFrame:
        self.n += 1
        if force or self.n % self.every == 0:
            path = f"{self.root}/step-{self.n:03d}"
            df.write.parquet(path)
            out = self.spark.read.parquet(path)
            self.release()
            return out
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.cached.append(out)
        return out

    def release(self) -> None:
        for c in self.cached:
            c.unpersist()
        self.cached = []


def random_test_matrix(ids: DataFrame, width: int, seed: int) -> DataFrame:
    """Hash-seeded uniform(-1, 1) entries: the same matrix on every run and partitioning."""
    j = F.sequence(F.lit(0), F.lit(width - 1))
    u = F.transform(j, lambda c: (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), c), F.lit(2 ** 31)).cast("double")
                                  / float(2 ** 31)) * 2.0 - 1.0)
    return ids.select("id", u.alias("vec"))


def fit_svd(cells: DataFrame, k: int = RANK, n_iter: int = N_ITER, oversample: int = OVERSAMPLE,
            seed: int = SEED) -> SVDModel:
    """Randomized rank-k SVD of the long score table (user_id, product_id, interaction_score)."""
    spark = cells.sparkSession
    steps = _Steps(spark)
    x = steps.cut(cells.select("user_id", "product_id", F.col("interaction_score").cast("double").alias("x")),
                  force=True)
    n_users, n_items, n_cells = x.agg(F.countDistinct("user_id"), F.countDistinct("product_id"), F.count(F.lit(1))).first()
    k = min(k, n_users, n_items)
    width = min(k + oversample, n_users, n_items)
    if k == 0:
        empty = spark.createDataFrame([], "id string, factors array<double>")
        return SVDModel(empty.withColumnRenamed("id", "user_id"), empty.withColumnRenamed("id", "product_id"), [], 0)

    blocks = pack(x, n_cells)
    z = steps.cut(random_test_matrix(x.select(F.col("product_id").alias("id")).distinct(), width, seed))
    for _ in range(n_iter):
        z = steps.cut(multiply(blocks, z, orthonormalizer(gram(z, width)), back=True))
    z = steps.cut(transform_rows(z, orthonormalizer(gram(z, width))), force=True)
    y = steps.cut(multiply(blocks, z, np.eye(width), back=False), force=True)
    for held in (blocks.cells, blocks.needs):
        held.unpersist()
    lam, w = np.linalg.eigh(gram(y, width))
    order = np.argsort(lam)[::-1][:k]
    sigma = np.sqrt(np.clip(lam[order], 0.0, None))
    signs = _signs(transform_rows(z, w[:, order]), k)
    factors = lambda tall, name: steps.cut(transform_rows(tall, w[:, order] * signs), force=True).select(
        F.col("id").alias(name), F.col("vec").alias("factors"))
    return SVDModel(factors(y, "user_id"), factors(z, "product_id"), [float(v) for v in sigma], k)


def _signs(v: DataFrame, k: int) -> np.ndarray:
    """Signs that make each component's loading of largest magnitude positive (ties: the larger loading)."""
    own = ", ".join(f"max(struct(round(abs(vec[{j}]), 9) as size, vec[{j}] as own))" for j in range(k))
    top = v.agg(F.expr(f"array({own})")).first()[0]
    return np.array([-1.0 if m["own"] < 0 else 1.0 for m in top])
