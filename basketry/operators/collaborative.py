"""Collaborative filtering on the SVD factors: rankings, neighbours, splits and fit metrics.

All rankings go through the blocked scorer; all metrics are single grouped
aggregates over the long score table, so none of them needs the matrix in
one place.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.hashing import keyed_md5, md5_prefix_int
from basketry.functions.ranking import top_k
from basketry.operators.content import barred, highest_rated, highest_rated_lists, seen_products, with_fallback_list
from basketry.operators.scoring import dot, top_k_scores
from basketry.operators.svd import SVDModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_RANGE = 1_000_000


def scored_pairs(interactions: DataFrame) -> DataFrame:
    """Pairs with both ids present: the cells of the score matrix."""
    return interactions.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def _local_index(batches):
    pid = TaskContext.get().partitionId()
    n = 0
    for pdf in batches:
        m = len(pdf)
        yield pd.DataFrame({"id": pdf["id"], "part": pid, "local": range(n, n + m)})
        n += m


def dense_index(ids: DataFrame, materialize, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """0-based position of every distinct id in ascending order, without a single-partition sort.

    Ids are range-partitioned and sorted within ranges, numbered locally, and
    shifted by the sizes of the preceding ranges (one small count per range).
    `materialize` writes the numbered ranges once so both passes see the same split.
    """
    distinct = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    n = distinct.count()
    parts = max(1, math.ceil(n / rows_per_range))
    ranged = distinct.repartitionByRange(parts, "id").sortWithinPartitions("id")
    local = materialize(ranged.mapInPandas(_local_index, "id string, part int, local long"))
    sizes = sorted((r["part"], r["count"]) for r in local.groupBy("part").count().collect())
    offsets, acc = {}, 0
    for p, c in sizes:
        offsets[p] = acc
        acc += c
    off = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    return local.select("id", (F.col("local") + off[F.col("part")]).cast("bigint").alias("idx"))


def index_ids(cells: DataFrame, materialize) -> DataFrame:
    """Dense indices of users and products with scored pairs."""
    users = dense_index(cells.select(F.col("user_id").alias("id")), materialize)
    items = dense_index(cells.select(F.col("product_id").alias("id")), materialize)
    return (users.select(F.lit("user").alias("entity"), "id", "idx")
            .unionByName(items.select(F.lit("product").alias("entity"), "id", "idx")))


def matrix_stats(interactions: DataFrame) -> DataFrame:
    """Shape, non-zeros, density and sparsity of the pair matrix."""
    pairs = scored_pairs(interactions).select("user_id", "product_id").distinct()
    s = pairs.agg(F.countDistinct("user_id").alias("n_users"), F.countDistinct("product_id").alias("n_items"),
                  F.count(F.lit(1)).alias("nnz"))
    density = F.try_divide(F.col("nnz").cast("double"), (F.col("n_users") * F.col("n_items")).cast("double"))
    return s.select("n_users", "n_items", "nnz", density.alias("density"), (F.lit(1.0) - density).alias("sparsity"))


def explained_variance(cells: DataFrame, user_factors: DataFrame, k: int) -> DataFrame:
    """Sum of population variances of the user-factor columns / that of X's columns (zeros included)."""
    n = cells.select("user_id").distinct().agg(F.count(F.lit(1)).cast("double").alias("_n"))
    cols = (cells.groupBy("product_id").agg(F.sum("interaction_score").alias("_s"),
                                            F.sum(F.col("interaction_score") ** 2).alias("_ss"))
            .crossJoin(F.broadcast(n))
            .agg(F.sum(F.col("_ss") / F.col("_n") - (F.col("_s") / F.col("_n")) ** 2).alias("_xvar")))
    sums = lambda value: F.expr(f"array({', '.join('sum(' + value.format(j) + ')' for j in range(k))})")
    fac = (user_factors.join(cells.select("user_id").distinct(), "user_id", "left_semi")
           .agg(sums("factors[{0}]").alias("_a"), sums("factors[{0}] * factors[{0}]").alias("_b")))
    nn = F.col("_n")
    variances = F.zip_with("_a", "_b", lambda a, b: b / nn - (a / nn) ** 2)
    fvar = F.aggregate(variances, F.lit(0.0), lambda total, v: total + v)
    return (cols.crossJoin(fac).crossJoin(n)
            .select(F.try_divide(fvar, F.col("_xvar")).alias("explained_variance")))


def predictions(pairs: DataFrame, model: SVDModel) -> DataFrame:
    """user . item for pairs whose user and product both have factors."""
    u = model.user_factors.select("user_id", F.col("factors").alias("_u"))
    v = model.item_factors.select("product_id", F.col("factors").alias("_v"))
    return pairs.join(u, "user_id").join(v, "product_id").withColumn("prediction", dot(F.col("_u"), F.col("_v")))


def error_metrics(pairs: DataFrame, model: SVDModel) -> DataFrame:
    """evaluated_pairs, rmse and mae of user . item against interaction_score (0 when none)."""
    e = F.col("prediction") - F.col("interaction_score")
    return (predictions(pairs, model)
            .agg(F.count(F.lit(1)).alias("evaluated_pairs"), F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("_mae"))
            .select("evaluated_pairs", F.coalesce(F.sqrt("_mse"), F.lit(0.0)).alias("rmse"),
                    F.coalesce(F.col("_mae"), F.lit(0.0)).alias("mae")))


def holdout_split(cells: DataFrame, seed: int = 42, test_percent: int = 20, sample: int = 1000) -> DataFrame:
    """Repeatable hash split of pairs, with the first `sample` test pairs flagged for evaluation."""
    h = keyed_md5(F.lit(str(int(seed))), F.col("user_id"), F.col("product_id"))
    split = cells.select("user_id", "product_id", h.alias("_h")).withColumn(
        "split", F.when(F.pmod(md5_prefix_int(F.col("_h")), F.lit(100)) < test_percent, "test").otherwise("train"))
    first = (split.filter(F.col("split") == "test").orderBy("_h", "user_id", "product_id").limit(sample)
             .select("user_id", "product_id", F.lit(True).alias("eval_sample")))
    return (split.join(first, ["user_id", "product_id"], "left")
            .select("user_id", "product_id", "split", F.coalesce(F.col("eval_sample"), F.lit(False)).alias("eval_sample")))


def model_coverage(users: DataFrame, products: DataFrame, cells: DataFrame) -> DataFrame:
    """Share of distinct users and of catalogue products that have factors."""
    fu = cells.select("user_id").distinct().withColumn("_f", F.lit(1))
    fp = cells.select("product_id").distinct().withColumn("_f", F.lit(1))
    uc = (users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().join(fu, "user_id", "left")
          .agg(F.try_divide(F.count("_f").cast("double"), F.count(F.lit(1)).cast("double")).alias("user_coverage")))
    ic = (products.select("product_id").join(fp, "product_id", "left")
          .agg(F.try_divide(F.count("_f").cast("double"), F.count(F.lit(1)).cast("double")).alias("item_coverage")))
    return uc.crossJoin(ic)


def factor_users(users: DataFrame, model: SVDModel) -> DataFrame:
    return model.user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi")


def cf_cold_start(users: DataFrame, interactions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top n by catalogue rating for users without any scored pair."""
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    cold = ids.join(scored_pairs(interactions).select("user_id").distinct(), "user_id", "left_anti")
    lst = highest_rated(products, n).select("rank", "product_id", F.col("rating").alias("score"))
    return (with_fallback_list(cold, lst)
            .select("user_id", "rank", "product_id", "score", F.lit("popular_item_cold_start").alias("reason")))


def cf_scores(users: DataFrame, interactions: DataFrame, products: DataFrame, model: SVDModel, n: int,
              exclude: str | None = None) -> DataFrame:
    """Top n catalogue items by user . item for users with factors (user_id, rank, product_id, score)."""
    q = factor_users(users, model).select(F.col("user_id").alias("qid"), F.col("factors").alias("vec"))
    items = (model.item_factors.join(products.select("product_id"), "product_id", "left_semi")
             .select(F.col("product_id").alias("iid"), F.col("factors").alias("vec")))
    r = top_k_scores(q, items, n, dim=model.rank, metric="dot", excluded=barred(seen_products(interactions, exclude)))
    return r.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("product_id"), "score")


def cf_recommend(users: DataFrame, interactions: DataFrame, products: DataFrame, model: SVDModel,
                 n: int = 10, exclude: str | None = None) -> DataFrame:
    """Collaborative top n with catalogue details; users without factors get the rating fallback."""
    warm = cf_scores(users, interactions, products, model, n, exclude).withColumn(
        "reason", F.lit("collaborative_filtering"))
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    cold = highest_rated_lists(ids.join(model.user_factors.select("user_id"), "user_id", "left_anti"), products, n,
                               seen_products(interactions, exclude))
    cold = cold.select("user_id", "rank", "product_id", F.col("rating").alias("score"), F.lit("popular_item_cold_start").alias("reason"))
    details = products.select("product_id", "name", "category", "brand", "price", "rating")
    return warm.unionByName(cold).join(details, "product_id", "left").select(
        "user_id", "rank", "product_id", "score", "reason", "name", "category", "brand", "price", "rating")


def similar_users(model: SVDModel, n: int = 10) -> DataFrame:
    """Top n other users by cosine of user factors."""
    q = model.user_factors.select(F.col("user_id").alias("qid"), F.col("factors").alias("vec"))
    i = model.user_factors.select(F.col("user_id").alias("iid"), F.col("factors").alias("vec"))
    r = top_k_scores(q, i, n, dim=model.rank, metric="cosine", exclude_self=True)
    return r.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("similar_user_id"),
                    F.col("score").alias("similarity"))


def cf_similar_items(model: SVDModel, products: DataFrame, n: int = 10) -> DataFrame:
    """Top n other items by cosine of item factors, cut before keeping catalogue neighbours."""
    q = model.item_factors.select(F.col("product_id").alias("qid"), F.col("factors").alias("vec"))
    i = model.item_factors.select(F.col("product_id").alias("iid"), F.col("factors").alias("vec"))
    r = top_k_scores(q, i, n, dim=model.rank, metric="cosine", exclude_self=True)
    details = products.select(F.col("product_id").alias("similar_product_id"), "name", "category")
    return (r.select(F.col("qid").alias("product_id"), "rank", F.col("iid").alias("similar_product_id"),
                     F.col("score").alias("similarity"))
            .join(details, "similar_product_id")
            .select("product_id", "rank", "similar_product_id", "similarity", "name", "category"))
