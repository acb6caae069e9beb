"""Hybrid ranking and batch serving.

Two blends exist. The offline hybrid takes each side's top 2n and blends
clipped scores with activity-segment weights. The serving hybrid takes the
top n + 2 unseen collaborative and preferred-category content lists, scales
them with history-based weights and keeps the larger score per product.
Both merge bounded candidate lists per user (2n or n + 2 rows a side), so the
final window top-k never sees more than a few dozen rows per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.ranking import SCORE_DECIMALS, top_k
from basketry.operators import collaborative as cf
from basketry.operators import content as cb
from basketry.operators.scoring import top_k_scores
from basketry.operators.svd import SVDModel

# Offline segments: (events below, name, cf weight, cb weight); the last tier covers the rest.
SEGMENTS = ((5, "cold_start", 0.2, 0.8), (15, "sparse", 0.4, 0.6), (30, "moderate", 0.6, 0.4))
ACTIVE_SEGMENT = ("active", 0.7, 0.3)
# Serving weights: (events below, cf weight, cb weight); else the last pair.
SERVING_TIERS = ((5, 0.4, 0.6), (10, 0.6, 0.4))
SERVING_DEFAULT = (0.7, 0.3)
# Analytics strategy by event count: 0, < 5, < 10, else.
STRATEGIES = ("cold_start", "content_based_heavy", "balanced_hybrid", "collaborative_heavy")
SERVE_MODELS = ("cf", "cb", "hybrid")
DEFAULT_N = 5
MAX_N = 20


def event_counts(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every distinct user of `users` with its interaction row count (0 when none)."""
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    counts = interactions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interaction_count"))
    return ids.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("interaction_count"), F.lit(0)).cast("bigint").alias("interaction_count"))


def _tiered(n: Column, tiers, last):
    expr = None
    for t in tiers:
        edge, vals = t[0], t[1:]
        expr = (F.when(n < edge, F.array(*[F.lit(v) for v in vals])) if expr is None
                else expr.when(n < edge, F.array(*[F.lit(v) for v in vals])))
    return expr.otherwise(F.array(*[F.lit(v) for v in last]))


def user_segments(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Offline activity segment and (cf, cb) blend weights per user."""
    c = event_counts(users, interactions)
    n = F.col("interaction_count")
    seg = _tiered(n, [(e, s) for e, s, _, _ in SEGMENTS], [ACTIVE_SEGMENT[0]])
    w = _tiered(n, [(e, a, b) for e, _, a, b in SEGMENTS], list(ACTIVE_SEGMENT[1:]))
    return c.select("user_id", "interaction_count", seg[0].alias("segment"),
                    w[0].cast("double").alias("cf_weight"), w[1].cast("double").alias("cb_weight"))


def serving_weights(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Serving-time (cf, cb) weights per user by history size."""
    c = event_counts(users, interactions)
    w = _tiered(F.col("interaction_count"), SERVING_TIERS, list(SERVING_DEFAULT))
    return c.select("user_id", "interaction_count", w[0].cast("double").alias("cf_weight"),
                    w[1].cast("double").alias("cb_weight"))


def _clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def blend(cf_side: DataFrame, cb_side: DataFrame, segments: DataFrame, keys: list[str], limit: Column) -> DataFrame:
    """Per `keys` group, the top `limit` of both sides' first 2 * `limit` rows by clipped scores and segment weights.

    cf_side / cb_side: keys + rank, product_id, score; segments: user_id, cf_weight, cb_weight.
    """
    side = lambda df, name: df.filter(F.col("rank") <= 2 * limit).select(*keys, "product_id", F.col("score").alias(name))
    both = (side(cf_side, "cf_score").join(side(cb_side, "cb_score"), [*keys, "product_id"], "full")
            .join(segments.select("user_id", "cf_weight", "cb_weight"), "user_id"))
    score = (F.col("cf_weight") * _clip01(F.coalesce(F.col("cf_score") / 10.0, F.lit(0.0)))
             + F.col("cb_weight") * _clip01(F.coalesce(F.col("cb_score"), F.lit(0.0))))
    source = (F.when(F.col("cf_score").isNotNull() & F.col("cb_score").isNotNull(), "CF+CB")
              .when(F.col("cf_score").isNotNull(), "CF").otherwise("CB"))
    scored = both.select(*keys, "product_id", F.round(score, SCORE_DECIMALS).alias("hybrid_score"),
                         "cf_score", "cb_score", source.alias("source"))
    ranked = top_k(scored, keys, [F.desc("hybrid_score"), F.asc("product_id")], None)
    return ranked.filter(F.col("rank") <= limit).select(*keys, "rank", "product_id", "hybrid_score", "cf_score", "cb_score", "source")


def hybrid_recommend(users: DataFrame, interactions: DataFrame, products: DataFrame, model: SVDModel,
                     lite: cb.ContentModel, lite_profiles: DataFrame, n: int = 10, exclude: str | None = None) -> DataFrame:
    """Offline blend of the top 2n collaborative and lite content candidates with segment weights."""
    cf_side = cf.cf_scores(users, interactions, products, model, 2 * n, exclude)
    cb_side = cb.content_side(users, interactions, products, lite, lite_profiles, 2 * n, exclude)
    return blend(cf_side, cb_side, user_segments(users, interactions), ["user_id"], F.lit(n))


def compare_approaches(users: DataFrame, interactions: DataFrame, products: DataFrame, model: SVDModel,
                       lite: cb.ContentModel, lite_profiles: DataFrame, n: int = 5) -> DataFrame:
    """Collaborative, lite content and hybrid top n side by side, with name and price."""
    colla = cf.cf_recommend(users, interactions, products, model, n).select(
        "user_id", "rank", "product_id", "score").withColumn("approach", F.lit("collaborative"))
    content = cb.content_side(users, interactions, products, lite, lite_profiles, n).drop("warm").withColumn(
        "approach", F.lit("content_based"))
    hyb = hybrid_recommend(users, interactions, products, model, lite, lite_profiles, n).select(
        "user_id", "rank", "product_id", F.col("hybrid_score").alias("score")).withColumn("approach", F.lit("hybrid"))
    details = products.select("product_id", "name", "price")
    return (colla.unionByName(content).unionByName(hyb).join(details, "product_id", "left")
            .select("user_id", "approach", "rank", "product_id", "score", "name", "price"))


def unseen_recommend(users: DataFrame, interactions: DataFrame, products: DataFrame, model: SVDModel,
                     n: int = DEFAULT_N) -> DataFrame:
    """Top n never-interacted catalogue products: by user . item, or by rating without factors."""
    warm = cf.cf_scores(users, interactions, products, model, n, exclude="interacted").withColumn(
        "reason", F.lit("collaborative_filtering"))
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    cold = ids.join(model.user_factors.select("user_id"), "user_id", "left_anti")
    lst = cb.highest_rated(products, n).select("rank", "product_id", F.col("rating").alias("score"))
    cold_rows = cb.with_fallback_list(cold, lst).withColumn("reason", F.lit("popular_item_cold_start"))
    # A user without factors has no (user, product) pair, so nothing is seen.
    return warm.unionByName(cold_rows.select("user_id", "rank", "product_id", "score", "reason"))


def preferred_categories(interactions: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """Each user's `top` catalogue categories by joined event count (ties by name): user_id, allowed."""
    pairs = (interactions.filter(F.col("user_id").isNotNull()).groupBy("user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    per = (pairs.join(products.select("product_id", "category").filter(F.col("category").isNotNull()), "product_id")
           .groupBy("user_id", "category").agg(F.sum("_n").alias("_n")))
    ranked = top_k(per, ["user_id"], [F.desc("_n"), F.asc("category")], top)
    return ranked.groupBy("user_id").agg(F.collect_list("category").alias("allowed"))


def preferred_category_recommend(users: DataFrame, interactions: DataFrame, products: DataFrame,
                                 full: cb.ContentModel, profiles: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Unseen products of each user's three favourite categories, by profile cosine; fallback by rating."""
    allowed = preferred_categories(interactions, products)
    q = cb.profile_queries(profiles, users).join(allowed.withColumnRenamed("user_id", "qid"), "qid")
    items = cb._items(full.vectors, products, "category").filter(F.col("grp").isNotNull())
    r = top_k_scores(q, items, n, dim=full.dim, metric="cosine", excluded=cb.barred(cb.seen_products(interactions, "interacted")))
    warm = r.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("product_id"), "score",
                    F.col("grp").alias("category"))
    # Only users without any event on a catalogue product fall back; theirs cannot be among the rated products.
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    joined = (interactions.select("user_id", "product_id").distinct()
              .join(products.select("product_id"), "product_id", "left_semi").select("user_id"))
    cold = ids.join(joined, "user_id", "left_anti")
    lst = (cb.highest_rated(products, n).join(products.select("product_id", "category"), "product_id")
           .select("rank", "product_id", (F.col("rating") / 5.0).alias("score"), "category"))
    return warm.unionByName(cb.with_fallback_list(cold, lst).select("user_id", "rank", "product_id", "score", "category"))


def _fmt1(c: Column) -> Column:
    return F.format_string("%.1f", c)


def merge_serving(cf_list: DataFrame, cb_list: DataFrame, weights: DataFrame, keys: list[str],
                  limit: Column) -> DataFrame:
    """Serving merge per `keys` group: candidates with rank <= limit + 2 a side; the larger score wins.

    cf_list / cb_list: keys + rank, product_id, score; weights: user_id, cf_weight, cb_weight.
    """
    w = weights.select("user_id", "cf_weight", "cb_weight")
    c1 = (cf_list.join(w, "user_id").filter(F.col("rank") <= limit + 2)
          .select(*keys, "product_id", F.round(F.lit(5.0) * _clip01(F.col("score") / 10.0) * F.col("cf_weight"),
                                               SCORE_DECIMALS).alias("hybrid_score"),
                  F.lit(0).alias("_pref"), F.lit("collaborative").alias("source"), "cf_weight", "cb_weight"))
    c2 = (cb_list.join(w, "user_id").filter(F.col("rank") <= limit + 2)
          .select(*keys, "product_id", F.round(F.col("score") * F.lit(5.0) * F.col("cb_weight"),
                                               SCORE_DECIMALS).alias("hybrid_score"),
                  F.lit(1).alias("_pref"), F.lit("content_based").alias("source"), "cf_weight", "cb_weight"))
    best = top_k(c1.unionByName(c2), keys + ["product_id"], [F.desc("hybrid_score"), F.asc("_pref")], 1, "_pick")
    ranked = top_k(best, keys, [F.desc("hybrid_score"), F.asc("product_id")], None)
    reason = F.concat(F.lit("Hybrid: "), _fmt1(F.col("cf_weight")), F.lit(" collaborative + "),
                      _fmt1(F.col("cb_weight")), F.lit(" content-based"))
    return ranked.filter(F.col("rank") <= limit).select(*keys, "rank", "product_id", "hybrid_score", "source",
                                                        reason.alias("reason"))


def serving_hybrid(users: DataFrame, interactions: DataFrame, products: DataFrame, model: SVDModel,
                   full: cb.ContentModel, profiles: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Serving hybrid top n for every user."""
    c1 = unseen_recommend(users, interactions, products, model, n + 2)
    c2 = preferred_category_recommend(users, interactions, products, full, profiles, n + 2)
    w = serving_weights(users, interactions)
    return merge_serving(c1, c2, w, ["user_id"], F.lit(n))


def same_category_products(products: DataFrame, n: int = 5) -> DataFrame:
    """First n other products of the same category in id order."""
    cat = products.filter(F.col("category").isNotNull())
    heads = top_k(cat, ["category"], [F.asc("product_id")], n + 1).select(
        "category", F.col("product_id").alias("similar_product_id"), "name", "price")
    pairs = (cat.select("product_id", "category").join(heads, "category")
             .filter(F.col("product_id") != F.col("similar_product_id")))
    ranked = top_k(pairs, ["product_id"], [F.asc("similar_product_id")], n)
    return ranked.select("product_id", "rank", "similar_product_id", "name", "price")


def user_analytics(users: DataFrame, interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Event count, category and brand histograms, last activity and strategy per user."""
    counts = event_counts(users, interactions)
    rows = interactions.filter(F.col("user_id").isNotNull())
    last = rows.groupBy("user_id").agg(F.max("timestamp").alias("last_interaction"))
    pairs = rows.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = pairs.join(products.select("product_id", "category", "brand"), "product_id")

    def histogram(col: str, name: str) -> DataFrame:
        per = joined.filter(F.col(col).isNotNull()).groupBy("user_id", col).agg(F.sum("_n").alias("_c"))
        return per.groupBy("user_id").agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct(col, "_c")))).alias(name))

    n = F.col("interaction_count")
    strategy = (F.when(n == 0, STRATEGIES[0]).when(n < 5, STRATEGIES[1]).when(n < 10, STRATEGIES[2])
                .otherwise(STRATEGIES[3]))
    empty = F.create_map().cast("map<string,bigint>")
    return (counts.join(histogram("category", "category_counts"), "user_id", "left")
            .join(histogram("brand", "brand_counts"), "user_id", "left")
            .join(last, "user_id", "left")
            .select("user_id", "interaction_count",
                    F.coalesce(F.col("category_counts"), empty).alias("category_counts"),
                    F.coalesce(F.col("brand_counts"), empty).alias("brand_counts"),
                    "last_interaction", strategy.alias("strategy")))


def validate_requests(requests: DataFrame, users: DataFrame, check_model: bool = True) -> DataFrame:
    """One row per request id with effective n and model and the first failing reason (null when valid)."""
    req = requests.dropDuplicates(["request_id"])
    known = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    n = F.coalesce(F.col("num_recommendations"), F.lit(DEFAULT_N))
    model = F.coalesce(F.col("model_type"), F.lit("hybrid"))
    reason = F.when((n < 1) | (n > MAX_N), "invalid_num_recommendations") \
        .when(F.col("_known").isNull(), "unknown_user")
    if check_model:
        reason = reason.when(~model.isin(*SERVE_MODELS), "invalid_model_type")
    return (req.join(known, "user_id", "left")
            .select("request_id", "timestamp", "user_id", n.alias("n"), model.alias("model"),
                    reason.alias("reject_reason")))


def serve_lists(valid: DataFrame, users: DataFrame, interactions: DataFrame, products: DataFrame,
                model: SVDModel, full: cb.ContentModel, profiles: DataFrame) -> DataFrame:
    """Served rows for valid requests (request_id, n, model, user_id): rank, product_id, score, source.

    Lists are computed only for the requested users, once per user at the
    largest n; the hybrid merge runs per (user, n).
    """
    wanted = valid.select("user_id").distinct()
    top_n = MAX_N + 2
    req_users = users.join(wanted, "user_id", "left_semi")
    cf_l = unseen_recommend(req_users, interactions, products, model, top_n)
    cb_l = preferred_category_recommend(req_users, interactions, products, full, profiles, top_n)
    w = serving_weights(req_users, interactions)
    cf_rows = (valid.filter(F.col("model") == "cf").join(cf_l, "user_id").filter(F.col("rank") <= F.col("n"))
               .select("request_id", "rank", "user_id", "model", "product_id", "score",
                       F.lit("collaborative").alias("source")))
    cb_rows = (valid.filter(F.col("model") == "cb").join(cb_l, "user_id").filter(F.col("rank") <= F.col("n"))
               .select("request_id", "rank", "user_id", "model", "product_id", "score",
                       F.lit("content_based").alias("source")))
    hy = valid.filter(F.col("model") == "hybrid")
    un = hy.select("user_id", "n").distinct()
    merged = merge_serving(un.join(cf_l, "user_id"), un.join(cb_l, "user_id"), w, ["user_id", "n"], F.col("n"))
    hy_rows = hy.join(merged, ["user_id", "n"]).select(
        "request_id", "rank", "user_id", "model", "product_id", F.col("hybrid_score").alias("score"), "source")
    return cf_rows.unionByName(cb_rows).unionByName(hy_rows)


def serve_recommendation_requests(requests: DataFrame, users: DataFrame, interactions: DataFrame,
                                  products: DataFrame, model: SVDModel, full: cb.ContentModel,
                                  profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(served rows, rejected requests) for a table of batch recommendation requests."""
    checked = validate_requests(requests, users)
    valid = checked.filter(F.col("reject_reason").isNull())
    served = serve_lists(valid, users, interactions, products, model, full, profiles).select(
        "request_id", "rank", "user_id", F.col("model").alias("model_type"), "product_id", "score", "source")
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select(
        "request_id", "timestamp", "user_id", "n", "model", "reject_reason")
    return served, rejected


def recommend_for_requests(requests: DataFrame, users: DataFrame, interactions: DataFrame, products: DataFrame,
                           model: SVDModel, full: cb.ContentModel, profiles: DataFrame,
                           exclude: str | None = "purchased") -> tuple[DataFrame, DataFrame]:
    """(served rows, rejected requests) from fitted models, by the offline lists that leave out purchased products.

    A 'cf' request gets its user's top of `collaborative.cf_recommend`, 'cb' that of
    `content.cb_recommend` and 'hybrid' that of `hybrid_recommend`. Excluded products
    go before any list is cut. Each list is ranked once per requested user, at the
    largest length asked for.
    """
    checked = validate_requests(requests, users)
    valid = checked.filter(F.col("reject_reason").isNull())
    wanted = lambda name: users.join(valid.filter(F.col("model") == name).select("user_id"), "user_id", "left_semi")
    lite, lite_profiles = cb.lite_view(full, profiles)
    score = "score"
    cf_list = cf.cf_recommend(wanted("cf"), interactions, products, model, MAX_N, exclude).select("user_id", "rank", "product_id", score)
    cb_list = cb.cb_recommend(wanted("cb"), interactions, products, full, profiles, MAX_N, exclude).select("user_id", "rank", "product_id", score)
    hybrid = valid.filter(F.col("model") == "hybrid")
    asked = hybrid.select("user_id", "n").distinct()
    cf_side = cf.cf_scores(wanted("hybrid"), interactions, products, model, 2 * MAX_N, exclude)
    cb_side = cb.content_side(wanted("hybrid"), interactions, products, lite, lite_profiles, 2 * MAX_N, exclude)
    blended = blend(asked.join(cf_side, "user_id"), asked.join(cb_side, "user_id"), user_segments(wanted("hybrid"), interactions),
                    ["user_id", "n"], F.col("n")).withColumnRenamed("hybrid_score", score)
    columns = ("request_id", "rank", "user_id", F.col("model").alias("model_type"), "product_id", score)
    served = (valid.filter(F.col("model") == "cf").join(cf_list, "user_id").filter(F.col("rank") <= F.col("n")).select(*columns)
              .unionByName(valid.filter(F.col("model") == "cb").join(cb_list, "user_id").filter(F.col("rank") <= F.col("n")).select(*columns))
              .unionByName(hybrid.join(blended, ["user_id", "n"]).select(*columns)))
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select("request_id", "timestamp", "user_id", "n", "model", "reject_reason")
    return served, rejected
