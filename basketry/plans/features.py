"""Feature queries over a folder holding the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import features as fe
from basketry.sources.tables import read_table

# Equivalent SQL: the five most popular products of each category.
TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH pop AS (
  SELECT product_id,
         0.3 * count(*) + 0.4 * count(DISTINCT user_id)
           + 0.3 * count(*) FILTER (WHERE interaction_type = 'purchase') AS popularity_score
  FROM interactions WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
  SELECT p.category, p.product_id, p.name, pop.popularity_score,
         row_number() OVER (PARTITION BY p.category
                            ORDER BY pop.popularity_score DESC, p.product_id) AS rank
  FROM products p JOIN pop ON p.product_id = pop.product_id
  WHERE p.category IS NOT NULL
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, name, popularity_score
FROM ranked WHERE rank <= 5
"""

# Equivalent SQL: implicit score per (user, product) pair.
USER_ITEM_MATRIX_SQL = """
SELECT user_id, product_id,
       sum(CASE interaction_type WHEN 'view' THEN 1.0 WHEN 'like' THEN 2.0 WHEN 'add_to_cart' THEN 3.0
                WHEN 'review' THEN 4.0 WHEN 'purchase' THEN 5.0 ELSE 1.0 END) AS interaction_score,
       count(*) AS interaction_count,
       max("timestamp") AS last_interaction,
       list_sort(list_distinct(list(interaction_type) FILTER (WHERE interaction_type IS NOT NULL)))
         AS interaction_types
FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""

# Equivalent SQL: per-product behaviour features.
ITEM_FEATURES_SQL = """
SELECT product_id,
       count(*) AS total_interactions,
       count(DISTINCT user_id) AS unique_users_interacted,
       avg(rating) AS avg_user_rating,
       count(rating) AS rating_count,
       count(*) FILTER (WHERE interaction_type = 'purchase') AS total_purchases,
       count(*) FILTER (WHERE interaction_type = 'view') AS total_views,
       max("timestamp") AS last_interaction,
       0.3 * count(*) + 0.4 * count(DISTINCT user_id)
         + 0.3 * count(*) FILTER (WHERE interaction_type = 'purchase') AS popularity_score,
       count(*) FILTER (WHERE interaction_type = 'purchase') / count(*) AS item_conversion_rate
FROM interactions WHERE product_id IS NOT NULL GROUP BY product_id
"""

# Equivalent SQL: per-user behaviour features.
USER_FEATURES_SQL = """
SELECT user_id,
       count(*) AS total_interactions,
       count(DISTINCT product_id) AS unique_products_interacted,
       count(DISTINCT product_category) AS unique_categories_interacted,
       avg(product_price) AS avg_price_interacted,
       count(*) FILTER (WHERE interaction_type = 'purchase') AS total_purchases,
       count(*) FILTER (WHERE interaction_type = 'view') AS total_views,
       count(*) FILTER (WHERE interaction_type = 'like') AS total_likes,
       max("timestamp") AS last_activity,
       min("timestamp") AS first_activity,
       CASE WHEN count(*) >= 50 THEN 'high' WHEN count(*) >= 20 THEN 'medium' ELSE 'low' END
         AS activity_level,
       count(*) FILTER (WHERE interaction_type = 'purchase') / count(*) AS purchase_conversion_rate
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Equivalent SQL: fixed-edge price band.
PRICE_RANGE_SQL = """
SELECT product_id, price,
       CASE WHEN price < 100 THEN 'budget' WHEN price < 500 THEN 'mid_range'
            WHEN price < 1000 THEN 'premium' ELSE 'luxury' END AS price_range
FROM products
"""

# Equivalent SQL: min-max price and rating / 5.
NORMALIZE_PRODUCTS_SQL = """
WITH s AS (SELECT min(price) AS lo, max(price) AS hi FROM products)
SELECT product_id,
       CASE WHEN s.hi > s.lo THEN (price - s.lo) / (s.hi - s.lo) END AS price_normalized,
       rating / 5.0 AS rating_normalized
FROM products, s
"""

# Equivalent SQL: per-user share of events by category.
CATEGORY_PREFERENCE_SQL = """
WITH per AS (
  SELECT user_id, product_category, count(*) AS category_interactions
  FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id, product_category
), tot AS (SELECT user_id, sum(category_interactions) AS total FROM per GROUP BY user_id)
SELECT per.user_id, product_category, category_interactions,
       category_interactions / total AS category_preference_score
FROM per JOIN tot USING (user_id) WHERE product_category IS NOT NULL
"""

# Equivalent SQL: per-user catalogue price statistics.
PRICE_PREFERENCE_SQL = """
SELECT i.user_id,
       avg(p.price) AS avg_preferred_price, min(p.price) AS min_preferred_price,
       max(p.price) AS max_preferred_price, stddev_samp(p.price) AS price_preference_std
FROM interactions i JOIN products p ON i.product_id = p.product_id
WHERE i.user_id IS NOT NULL
GROUP BY i.user_id
"""

# Equivalent SQL: scored pairs with user activity and product popularity.
CF_TRAINING_SET_SQL = f"""
WITH m AS ({USER_ITEM_MATRIX_SQL}), u AS ({USER_FEATURES_SQL}), it AS ({ITEM_FEATURES_SQL})
SELECT m.user_id, m.product_id, m.interaction_score, m.interaction_count,
       u.activity_level, u.purchase_conversion_rate, it.popularity_score, it.item_conversion_rate
FROM m JOIN u ON m.user_id = u.user_id JOIN it ON m.product_id = it.product_id
"""


def _inter(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def _prod(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most popular products of each category by the feature job's popularity score."""
    return fe.top_products_per_category(_inter(spark, data_dir), _prod(spark, data_dir), n)


def weight_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interaction event with its implicit-feedback weight."""
    return fe.weight_interactions(_inter(spark, data_dir))


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit score, count, last time and types per (user, product) pair."""
    return fe.user_item_matrix(_inter(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour features with activity level and conversion rate."""
    return fe.user_features(_inter(spark, data_dir))


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product behaviour features with popularity score and conversion rate."""
    return fe.item_features(_inter(spark, data_dir))


def cf_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs joined with user activity and product popularity features."""
    inter = _inter(spark, data_dir)
    return fe.cf_training_set(fe.user_item_matrix(inter), fe.user_features(inter), fe.item_features(inter))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form category flags of every product."""
    return fe.category_one_hot(_prod(spark, data_dir))


def brand_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form flags of the ten most frequent brands."""
    return fe.brand_one_hot(_prod(spark, data_dir))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-edge price band of every product."""
    return fe.price_range(_prod(spark, data_dir))


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalised price and rating / 5 of every product."""
    return fe.normalize_products(_prod(spark, data_dir))


def product_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with flag maps, price band and normalised price and rating."""
    return fe.product_content_features(_prod(spark, data_dir))


def category_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of events per category."""
    return fe.category_preference(_inter(spark, data_dir))


def category_preference_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """User by category preference map, zero where the user has none."""
    return fe.category_preference_pivot(_inter(spark, data_dir))


def price_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user catalogue price statistics."""
    return fe.price_preference(_inter(spark, data_dir), _prod(spark, data_dir))


def user_content_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category preference map joined with catalogue price preferences."""
    return fe.user_content_preferences(_inter(spark, data_dir), _prod(spark, data_dir))


def cb_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interacted pairs with product content attributes, user preferences and score."""
    inter, prod = _inter(spark, data_dir), _prod(spark, data_dir)
    return fe.cb_training_set(fe.user_item_matrix(inter), fe.product_content_features(prod),
                              fe.user_content_preferences(inter, prod))
