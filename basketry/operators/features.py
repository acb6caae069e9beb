"""Behavioural and content features of the feature job.

All aggregates are plain grouped aggregations, so Spark combines them
map-side before the shuffle; a hot product or user is collapsed inside each
task. Where a join would carry event rows, events are first pre-aggregated
to one row per (user, product) pair, which bounds a hot key by the number of
distinct partners instead of its event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.ranking import top_k
from basketry.functions.weights import interaction_weight

ACTIVITY_TIERS = ((50, "high"), (20, "medium"))  # at least N events -> level; else "low"
POPULARITY_WEIGHTS = (0.3, 0.4, 0.3)  # interactions, distinct users, purchases
PRICE_BANDS = ((100.0, "budget"), (500.0, "mid_range"), (1000.0, "premium"))  # price < edge
TOP_BRANDS = 10


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def weight_interactions(interactions: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Every event with its implicit-feedback `interaction_weight`."""
    return interactions.withColumn("interaction_weight", interaction_weight("interaction_type", weights))


def user_item_matrix(interactions: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """One implicit score per (user, product) pair with both ids present."""
    return (
        interactions
        .filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.sum(interaction_weight("interaction_type", weights)).alias("interaction_score"),
            F.count(F.lit(1)).alias("interaction_count"),
            F.max("timestamp").alias("last_interaction"),
            F.array_sort(F.collect_set("interaction_type")).alias("interaction_types"),
        )
    )


def user_features(interactions: DataFrame) -> DataFrame:
    """Per-user behaviour features, activity level and purchase conversion rate."""
    t = F.col("interaction_type")
    agg = (
        interactions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_interactions"),
            F.countDistinct("product_id").alias("unique_products_interacted"),
            F.countDistinct("product_category").alias("unique_categories_interacted"),
            F.avg("product_price").alias("avg_price_interacted"),
            _count_if(t == "purchase").alias("total_purchases"),
            _count_if(t == "view").alias("total_views"),
            _count_if(t == "like").alias("total_likes"),
            F.max("timestamp").alias("last_activity"),
            F.min("timestamp").alias("first_activity"),
        )
    )
    return user_activity(agg)


def user_activity(user_feats: DataFrame) -> DataFrame:
    """Adds `activity_level` and `purchase_conversion_rate` to per-user counts."""
    n = F.col("total_interactions")
    level = None
    for edge, name in ACTIVITY_TIERS:
        level = F.when(n >= edge, name) if level is None else level.when(n >= edge, name)
    return user_feats.withColumns({
        "activity_level": level.otherwise("low"),
        "purchase_conversion_rate": F.try_divide(F.col("total_purchases").cast("double"), n.cast("double")),
    })


def item_features(interactions: DataFrame) -> DataFrame:
    """Per-product behaviour features, popularity score and conversion rate."""
    t = F.col("interaction_type")
    agg = (
        interactions.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_interactions"),
            F.countDistinct("user_id").alias("unique_users_interacted"),
            F.avg("rating").alias("avg_user_rating"),
            F.count("rating").alias("rating_count"),
            _count_if(t == "purchase").alias("total_purchases"),
            _count_if(t == "view").alias("total_views"),
            F.max("timestamp").alias("last_interaction"),
        )
    )
    return item_popularity(agg)


def item_popularity(item_feats: DataFrame, weights: tuple[float, float, float] = POPULARITY_WEIGHTS) -> DataFrame:
    """Adds `popularity_score` and `item_conversion_rate` to per-product counts."""
    a, b, c = (F.lit(float(w)) for w in weights)
    return item_feats.withColumns({
        "popularity_score": a * F.col("total_interactions") + b * F.col("unique_users_interacted")
        + c * F.col("total_purchases"),
        "item_conversion_rate": F.try_divide(F.col("total_purchases").cast("double"),
                                             F.col("total_interactions").cast("double")),
    })


def top_products_per_category(interactions: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n most popular catalogue products of each category."""
    pop = item_features(interactions).select("product_id", "popularity_score")
    cat = products.filter(F.col("category").isNotNull()).select("product_id", "category", "name")
    joined = cat.join(pop, "product_id")
    ranked = top_k(joined, ["category"], [F.desc("popularity_score"), F.asc("product_id")], n)
    return ranked.select("category", "rank", "product_id", "name", "popularity_score")


def cf_training_set(matrix: DataFrame, user_feats: DataFrame, item_feats: DataFrame) -> DataFrame:
    """Scored pairs with the user's activity and the product's popularity features."""
    return (
        matrix.select("user_id", "product_id", "interaction_score", "interaction_count")
        .join(user_feats.select("user_id", "activity_level", "purchase_conversion_rate"), "user_id", "left")
        .join(item_feats.select("product_id", "popularity_score", "item_conversion_rate"), "product_id", "left")
        .select("user_id", "product_id", "interaction_score", "interaction_count", "activity_level",
                "purchase_conversion_rate", "popularity_score", "item_conversion_rate")
    )


# ----------------------------------------------------------------------------- content features

def feature_name(prefix: str, c: Column) -> Column:
    """`prefix` + lower-cased value with spaces turned into underscores."""
    return F.concat(F.lit(prefix), F.regexp_replace(F.lower(c), " ", "_"))


def category_vocabulary(products: DataFrame) -> list[tuple[str, str]]:
    """Sorted distinct non-null categories with their feature names; each becomes a flag of every product."""
    df = (products.select("category").filter(F.col("category").isNotNull()).distinct()
          .select("category", feature_name("category_", F.col("category")).alias("feature_name"))
          .orderBy("category"))
    return [(r[0], r[1]) for r in df.collect()]


def top_brands(products: DataFrame, n: int = TOP_BRANDS) -> list[tuple[str, str]]:
    """The n brands with most products (ties by name), with their feature names, in rank order."""
    df = (products.filter(F.col("brand").isNotNull()).groupBy("brand").count()
          .orderBy(F.desc("count"), F.asc("brand")).limit(n)
          .select("brand", feature_name("brand_", F.col("brand")).alias("feature_name"), "count")
          .orderBy(F.desc("count"), F.asc("brand")))
    return [(r[0], r[1]) for r in df.collect()]


def _one_hot_long(products: DataFrame, col: str, vocab: list[tuple[str, str]]) -> DataFrame:
    return products.select("product_id", F.explode(_flag_map(col, vocab)).alias("feature_name", "value"))


def category_one_hot(products: DataFrame) -> DataFrame:
    """Long-form 0/1 flag per (product, category feature)."""
    return _one_hot_long(products, "category", category_vocabulary(products))


def brand_one_hot(products: DataFrame, n: int = TOP_BRANDS) -> DataFrame:
    """Long-form 0/1 flag per (product, top-brand feature); other brands are all zero."""
    return _one_hot_long(products, "brand", top_brands(products, n))


def price_band(price: Column, bands=PRICE_BANDS, last: str = "luxury") -> Column:
    """Left-closed fixed-edge price band; a null price falls to the last band."""
    expr = None
    for edge, name in bands:
        expr = F.when(price < edge, name) if expr is None else expr.when(price < edge, name)
    return expr.otherwise(last)


def price_range(products: DataFrame) -> DataFrame:
    return products.select("product_id", "price", price_band(F.col("price")).alias("price_range"))


def _price_stats(products: DataFrame) -> DataFrame:
    return products.agg(F.min("price").alias("_pmin"), F.max("price").alias("_pmax"))


def normalize_products(products: DataFrame) -> DataFrame:
    """Min-max normalised price (null when constant) and rating / 5."""
    stats = F.broadcast(_price_stats(products))  # one row
    p = F.col("price")
    return (products.crossJoin(stats)
            .select("product_id",
                    F.try_divide(p - F.col("_pmin"),
                                 F.when(F.col("_pmax") > F.col("_pmin"), F.col("_pmax") - F.col("_pmin")))
                    .alias("price_normalized"),
                    (F.col("rating") / F.lit(5.0)).alias("rating_normalized")))


def _flag_map(col: str, vocab: list[tuple[str, str]]) -> Column:
    """Map from feature name to flag; values whose names agree (such as case variants) share one entry."""
    if not vocab:
        return F.create_map().cast("map<string,double>")
    names: dict[str, list[str]] = {}
    for value, name in vocab:
        names.setdefault(name, []).append(value)
    flags = [F.when(F.col(col).isin(values), 1.0).otherwise(0.0) for values in names.values()]
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*flags))


def product_content_features(products: DataFrame, n_brands: int = TOP_BRANDS) -> DataFrame:
    """Catalogue rows with category/brand flag maps, price band and normalised price and rating."""
    cats, brands = category_vocabulary(products), top_brands(products, n_brands)
    norm = normalize_products(products)
    return (products.join(norm, "product_id", "left")
            .select(*products.columns,
                    _flag_map("category", cats).alias("category_flags"),
                    _flag_map("brand", brands).alias("brand_flags"),
                    price_band(F.col("price")).alias("price_range"),
                    "price_normalized", "rating_normalized"))


def category_preference(interactions: DataFrame) -> DataFrame:
    """Each user's share of events per product category (null-category events in the denominator)."""
    per = (interactions.filter(F.col("user_id").isNotNull())
           .groupBy("user_id", "product_category").agg(F.count(F.lit(1)).alias("category_interactions")))
    totals = per.groupBy("user_id").agg(F.sum("category_interactions").alias("_total"))
    return (per.filter(F.col("product_category").isNotNull()).join(totals, "user_id")
            .select("user_id", "product_category", "category_interactions",
                    (F.col("category_interactions") / F.col("_total")).alias("category_preference_score")))


def category_preference_pivot(interactions: DataFrame, prefs: DataFrame | None = None) -> DataFrame:
    """User x category preference map with every category present (0.0 where none)."""
    prefs = category_preference(interactions) if prefs is None else prefs
    cats = [r[0] for r in interactions.filter(F.col("user_id").isNotNull() & F.col("product_category").isNotNull())
            .select("product_category").distinct().orderBy("product_category").collect()]
    users = interactions.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    own = (prefs.groupBy("user_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("product_category", "category_preference_score")))
                .alias("_m")))
    keys = F.array(*[F.lit(c) for c in cats]) if cats else F.array().cast("array<string>")
    full = F.map_from_arrays(keys, F.transform(keys, lambda k: F.coalesce(F.col("_m")[k], F.lit(0.0))))
    return users.join(own, "user_id", "left").select("user_id", full.alias("category_preferences"))


def price_preference(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per-user catalogue price statistics over their events (each event counted)."""
    p, n = F.col("price"), F.col("_n")
    pairs = (interactions.filter(F.col("user_id").isNotNull()).groupBy("user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("_n")).join(products.select("product_id", "price"), "product_id"))
    sums = pairs.groupBy("user_id").agg(F.sum(F.when(p.isNotNull(), n)).alias("_rows"), F.sum(n * p).alias("_sum"),
                                        F.min(p).alias("min_preferred_price"), F.max(p).alias("max_preferred_price"))
    mean = F.col("_sum") / F.col("_rows")
    spread = (pairs.join(sums.select("user_id", mean.alias("_mean")), "user_id").groupBy("user_id")
              .agg(F.sum(n * (p - F.col("_mean")) * (p - F.col("_mean"))).alias("_squares")))
    return sums.join(spread, "user_id").select(
        "user_id", mean.alias("avg_preferred_price"), "min_preferred_price", "max_preferred_price",
        F.when(F.col("_rows") > 1, F.sqrt(F.col("_squares") / (F.col("_rows") - 1))).alias("price_preference_std"))


def user_content_preferences(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Category preference map left-joined with catalogue price preferences."""
    return (category_preference_pivot(interactions)
            .join(price_preference(interactions, products), "user_id", "left")
            .select("user_id", "category_preferences", "avg_preferred_price", "min_preferred_price",
                    "max_preferred_price", "price_preference_std"))


def cb_training_set(matrix: DataFrame, product_feats: DataFrame, prefs: DataFrame) -> DataFrame:
    """Distinct interacted pairs with product content attributes, user preferences and score."""
    pf = product_feats.select("product_id", "category", "brand", "price_normalized", "rating_normalized",
                              "price_range")
    return (matrix.select("user_id", "product_id", "interaction_score")
            .join(pf, "product_id", "left")
            .join(prefs, "user_id", "left")
            .select("user_id", "product_id", "category", "brand", "price_normalized", "rating_normalized",
                    "price_range", "category_preferences", "avg_preferred_price", "min_preferred_price",
                    "max_preferred_price", "price_preference_std",
                    F.coalesce(F.col("interaction_score"), F.lit(0.0)).alias("interaction_score")))
