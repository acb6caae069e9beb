"""Exact blocked top-k scoring of query vectors against item vectors.

Every recommender here ranks items for many queries at once (users against
products, products against products, users against users). Scoring every
pair row by row would shuffle |queries| x |items| rows; instead both sides
are hashed into blocks sized for a task's memory, each query block meets each
item block in one cogrouped task, NumPy multiplies the two matrices in small
steps, and the task keeps only the k best items per query (and group) before
anything leaves it. Rough scores sort out most pairs, exact ones rank the rest. A final window top-k merges the per-block winners. No task
holds more than one query block and one item block, whatever the table sizes,
and no candidate cap is applied: every item of every block is scored.

Ranking uses scores rounded half-up to 6 decimals (as Spark's `round`
does), ties broken by item id ascending.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.ranking import SCORE_DECIMALS, top_k
from basketry.session import written

# The block function runs in Python workers; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a block (about 50 MB of vectors with 128 positions), and the least that is worth a task.
BLOCK_ROWS = 50_000
LEAST_QUERIES = 512
# Scores held at once in a task, those computed exactly at once, and the columns that short rows count as.
STEP_SCORES = 4_000_000
EXACT_SCORES = 1 << 16
LEAST_COLUMNS = 1000


def round_half_up(x: np.ndarray, decimals: int = SCORE_DECIMALS) -> np.ndarray:
    """Round like Spark's `round` on doubles (half-up on the shortest decimal form)."""
    r = np.round(x, decimals)
    scaled = np.abs(x) * (10.0 ** decimals)
    near = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6
    if near.any():
        q = Decimal(1).scaleb(-decimals)
        r[near] = [float(Decimal(repr(float(v))).quantize(q, rounding=ROUND_HALF_UP)) for v in x[near]]
    return r


def _stack(vectors: pd.Series, dim: int, unit: bool) -> np.ndarray:
    m = np.vstack([np.zeros(dim) if v is None else v for v in vectors]).astype(np.float64)
    if unit:
        n = np.linalg.norm(m, axis=1, keepdims=True)
        m = m / np.where(n > 0, n, 1.0)
    return m


def _first(row: np.ndarray, col: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's k best scores after rounding; columns stand in id order, so ties go to the first."""
    order = np.lexsort((col, -round_half_up(score), row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


def _lengths(m: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", m, m))


def _best(queries: np.ndarray, items: np.ndarray, light: np.ndarray, longest: float, barred: tuple[np.ndarray, np.ndarray],
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the k best items of each query but for the `barred` pairs (row, column).

    `light` holds the items as single-precision columns, `longest` is the greatest length among them.

    Single precision finds the scores that can still be among the k best, with room for
    its largest error; only these are computed in double precision, rounded and sorted.
    """
    n, dim = items.shape
    error = (dim + 2) * np.finfo(np.float32).eps * _lengths(queries) * longest
    if not error.max() < 0.01:  # huge or non-finite entries
        scores = queries @ items.T
        open_ = np.ones(scores.shape, dtype=bool)
        open_[barred] = False
        row, col = np.nonzero(open_)
        score = scores[row, col]
        own = _first(row, col, score, k)
        return row[own], col[own], score[own]
    rough = queries.astype(np.float32) @ light
    rough[error == 0] = -np.arange(n)  # all scores are 0, so the first items win
    rough[barred] = -np.inf
    # The k-th largest of the maxima of many column groups is reached by k scores at least.
    size = max(1, min(64, n // (8 * k)))
    groups = n // size
    parts = rough[:, :groups * size].reshape(len(rough), size, groups)
    most = parts.max(axis=1)
    least = np.partition(most, groups - k, axis=1)[:, groups - k].astype(float) if groups > k else np.full(len(rough), -np.inf)
    least = np.maximum(least - 2 * error - 2 * 10.0 ** -SCORE_DECIMALS, np.finfo(np.float32).min).astype(np.float32)
    row, group = np.nonzero(most >= least[:, None])
    hit, place = np.nonzero(parts[row, :, group] >= least[row, None])
    last_row, last = np.nonzero(rough[:, groups * size:] >= least[:, None])
    row, col = np.append(row[hit], last_row), np.append(place * groups + group[hit], last + groups * size)
    score = np.empty(len(row))
    for at in range(0, len(row), EXACT_SCORES):
        own = slice(at, at + EXACT_SCORES)
        score[own] = np.einsum("ij,ij->i", queries[row[own]], items[col[own]])
    own = _first(row, col, score, k)
    return row[own], col[own], score[own]


def _block_fn(k: int, dim: int, metric: str, exclude_self: bool, per_group: bool):
    def fn(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        barred, qdf = qdf[qdf["iid"].notna()], qdf[qdf["iid"].isna()]
        if not len(qdf) or not len(idf):
            return pd.DataFrame({"qid": [], "grp": [], "iid": [], "score": []}).astype(
                {"qid": object, "grp": object, "iid": object, "score": float})
        idf = idf.sort_values("iid", kind="stable").reset_index(drop=True)
        queries, items = (_stack(df["vec"], dim, metric == "cosine") for df in (qdf, idf))
        ids, names = pd.Index(idf["iid"]), pd.Index(qdf["qid"])
        row, col = names.get_indexer(barred["qid"]), ids.get_indexer(barred["iid"])
        if exclude_self:
            row, col = np.append(row, np.arange(len(qdf))), np.append(col, ids.get_indexer(names))
        known = (row >= 0) & (col >= 0)
        row, col = row[known], col[known]
        restricted = bool(qdf["restricted"].iloc[0])
        codes, groups = pd.factorize(idf["grp"])
        if restricted:
            lists = [() if v is None else v for v in qdf["allowed"]]
            asker, asked = np.repeat(np.arange(len(lists)), [len(v) for v in lists]), pd.Index(groups).get_indexer([g for v in lists for g in v])
        found = []
        # A query meets only the item groups it may have; without groups all items are one.
        for g in range(len(groups)) if restricted or per_group else [None]:
            columns = np.arange(len(idf)) if g is None else np.flatnonzero(codes == g)
            rows = np.unique(asker[asked == g]) if restricted else np.arange(len(qdf))
            place_row, place_col = np.full(len(qdf), -1), np.full(len(idf), -1)
            place_row[rows], place_col[columns] = np.arange(len(rows)), np.arange(len(columns))
            own_row, own_col = place_row[row], place_col[col]
            inside = np.flatnonzero((own_row >= 0) & (own_col >= 0))
            inside = inside[np.argsort(own_row[inside], kind="stable")]
            own_row, own_col = own_row[inside], own_col[inside]
            own_items = items[columns]
            light, longest, step = own_items.T.astype(np.float32, order="C"), _lengths(own_items).max(), max(1, STEP_SCORES // max(len(columns), LEAST_COLUMNS))
            for at in range(0, len(rows), step):
                part = slice(*np.searchsorted(own_row, (at, at + step)))
                r, c, score = _best(queries[rows[at:at + step]], own_items, light, longest, (own_row[part] - at, own_col[part]), k)
                found.append((rows[r + at], columns[c], score))
        row, col, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        if restricted and not per_group:
            best = _first(row, col, score, k)
            row, col, score = row[best], col[best], score[best]
        return pd.DataFrame({"qid": qdf["qid"].to_numpy()[row], "grp": idf["grp"].to_numpy()[col], "iid": idf["iid"].to_numpy()[col], "score": score})
    return fn


def top_k_scores(queries: DataFrame, items: DataFrame, k: int, *, dim: int, metric: str = "dot",
                 excluded: DataFrame | None = None, exclude_self: bool = False, per_group: bool = False,
                 same_group: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top-k items per query (and per item group when `per_group`).

    queries: qid string (unique), vec array<double> [, allowed array<string>]
        `allowed` restricts a query to a few item groups.
    items: iid string, vec array<double> [, grp string]
    excluded: qid string, iid string; items the query must not get. Each pair goes only
        to the task where both meet, so a long history is never held in one place.
    same_group: queries have a grp too and meet only the items of theirs; a qid may stand in several groups.
    Returns qid, grp, rank, iid, score (score rounded to 6 decimals).
    """
    if k <= 0:
        raise ValueError("k must be positive")
    if same_group and excluded is not None:
        raise ValueError("excluded items are not supported with same_group")
    none = F.lit(None).cast("array<string>")
    q = queries.select("qid", "vec", (F.col("grp") if same_group else none.cast("string")).alias("of"), F.col("allowed") if "allowed" in queries.columns else none.alias("allowed"),
                       F.lit("allowed" in queries.columns).alias("restricted"))
    it = items.select("iid", "vec", (F.col("grp") if "grp" in items.columns else F.lit(None)).cast("string").alias("grp"))
    # Both sides are computed once: counted for the number of blocks, then read by the scoring pass.
    q, it = q.persist(StorageLevel.MEMORY_AND_DISK), it.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_q, n_i = q.count(), it.count()
        tasks = min(q.sparkSession.sparkContext.defaultParallelism, -(-n_q // LEAST_QUERIES))
        nqb, nib = max(1, tasks, -(-n_q // block_rows)), max(1, -(-n_i // block_rows))
        block = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        if same_group:
            it = it.withColumn("of", F.col("grp"))
            most = q.groupBy("of").count().agg(F.max("count")).first()[0] or 1
            nqb = max(1, -(-most // block_rows))
        left = q.withColumn("iid", F.lit(None).cast("string")).withColumn("qb", block("qid", nqb)).withColumn("ib", each(nib))
        if excluded is not None:
            pairs = excluded.select("qid", "iid").where("iid is not null").join(q.select("qid"), "qid", "left_semi")
            left = left.unionByName(pairs.withColumn("qb", block("qid", nqb)).withColumn("ib", block("iid", nib)), allowMissingColumns=True)
        right = it.withColumn("ib", block("iid", nib)).withColumn("qb", each(nqb))
        keys = ["of", "qb", "ib"] if same_group else ["qb", "ib"]
        winners = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            _block_fn(k, dim, metric, exclude_self, per_group), "qid string, grp string, iid string, score double")
        scored = written(winners, "scores").withColumn("score", F.round("score", SCORE_DECIMALS))
    finally:
        q.unpersist()
        it.unpersist()
    return top_k(scored, ["qid", "grp"] if per_group or same_group else ["qid"], [F.desc("score"), F.asc("iid")], k).select(
        "qid", "grp", "rank", "iid", "score")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays, as a JVM expression."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
