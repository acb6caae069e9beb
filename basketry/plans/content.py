"""Content-based queries and the content model training job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import content as cb
from basketry.sources import sinks
from basketry.sources.tables import read_table

# Equivalent SQL: standardised price with the population std.
PRICE_ZSCORE_SQL = """
WITH s AS (SELECT avg(price) AS mu, stddev_pop(price) AS sd FROM products)
SELECT product_id,
       CASE WHEN price IS NULL THEN NULL WHEN s.sd > 0 THEN (price - s.mu) / s.sd ELSE 0.0 END AS price_zscore
FROM products, s
"""

# Equivalent SQL: right-closed quartile price bins.
PRICE_QUARTILE_BINS_SQL = """
WITH q AS (SELECT quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
                  quantile_cont(price, 0.75) AS q75 FROM products)
SELECT product_id, price, q25, q50, q75,
       CASE WHEN price IS NULL OR price <= 0 THEN NULL WHEN price <= q25 THEN 'budget'
            WHEN price <= q50 THEN 'mid_range' WHEN price <= q75 THEN 'premium' ELSE 'luxury' END AS price_bin
FROM products, q
"""

# Equivalent SQL: right-closed rating bands.
RATING_BINS_SQL = """
SELECT product_id, rating,
       CASE WHEN rating IS NULL OR rating <= 0 THEN NULL WHEN rating <= 3.5 THEN 'low_rating'
            WHEN rating <= 4.0 THEN 'good_rating' WHEN rating <= 4.5 THEN 'high_rating'
            WHEN rating <= 5.0 THEN 'excellent_rating' END AS rating_bin
FROM products
"""

# Equivalent SQL: top ten by rating per category.
CATEGORY_TOP_RATED_SQL = """
SELECT category, rank, product_id, score FROM (
  SELECT category, product_id, rating / 5.0 AS score,
         CAST(row_number() OVER (PARTITION BY category ORDER BY rating DESC, product_id) AS INTEGER) AS rank
  FROM products WHERE rating IS NOT NULL AND category IS NOT NULL) WHERE rank <= 10
"""

# Equivalent SQL: the highest-rated list for users without history.
CB_COLD_START_SQL = """
WITH cold AS (SELECT DISTINCT user_id FROM users u WHERE user_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = u.user_id)),
top AS (SELECT product_id, rating / 5.0 AS score,
               CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS INTEGER) AS rank
        FROM products WHERE rating IS NOT NULL QUALIFY rank <= 10)
SELECT cold.user_id, top.rank, top.product_id, top.score, 'cold_start_highest_rated' AS reason
FROM cold, top
"""


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "users"), read_table(spark, data_dir, "interactions"),
            read_table(spark, data_dir, "products"))


def price_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised price per product (population std)."""
    return cb.price_zscore(read_table(spark, data_dir, "products"))


def price_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band per product by the catalogue's quartiles."""
    return cb.price_quartile_bins(read_table(spark, data_dir, "products"))


def rating_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed right-closed rating band per product."""
    return cb.rating_bins(read_table(spark, data_dir, "products"))


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts of each product's name and description."""
    return cb.text_terms(read_table(spark, data_dir, "products"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent terms found in at least two products."""
    return cb.fit_vocabulary(cb.text_terms(read_table(spark, data_dir, "products")))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF of vocabulary terms."""
    products = read_table(spark, data_dir, "products")
    terms = cb.text_terms(products)
    n_docs = products.agg(F.count(F.lit(1)).cast("double").alias("n"))
    return cb.tfidf(terms, cb.fit_vocabulary(terms), n_docs)


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full content vector per product."""
    return cb.product_vectors(read_table(spark, data_dir, "products"))


def product_vectors_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lite content vector per product (categories, brands, z-price, rating / 5)."""
    return cb.product_vectors_lite(read_table(spark, data_dir, "products"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean full content vector per user."""
    _, inter, prod = _tables(spark, data_dir)
    model = cb.build_content_model(prod)
    return cb.user_profiles(inter, model.vectors, model.dim)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most content-similar other products of every product."""
    model = cb.build_content_model(read_table(spark, data_dir, "products"))
    return cb.similar_products(model.vectors, model.dim)


def _warm(spark: SparkSession, data_dir: str, lite: bool = False):
    users, inter, prod = _tables(spark, data_dir)
    model = cb.build_content_model(prod, lite=lite)
    profiles = cb.user_profiles(inter, model.vectors, model.dim)
    return users, inter, prod, model, profiles


def cb_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten content recommendations for every user."""
    return cb.cb_recommend(*_warm(spark, data_dir))


def category_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten content recommendations per (user, category)."""
    return cb.category_recommend(*_warm(spark, data_dir))


def category_page_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products for every category page that a shopper's events show."""
    _, inter, prod, model, profiles = _warm(spark, data_dir)
    return cb.category_page_recommend(inter.select("user_id", F.col("product_category").alias("category")), prod, model, profiles)


def category_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by rating in each category."""
    return cb.category_top_rated(read_table(spark, data_dir, "products"))


def cb_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-rated list for every user without history."""
    return cb.cb_cold_start(*_tables(spark, data_dir))


def evaluate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline quality figures of the content recommender."""
    return cb.evaluate_content(*_warm(spark, data_dir)[1:])


def train_content_model(spark: SparkSession, products: DataFrame, interactions: DataFrame, output_dir: str,
                        token: str | None = None) -> DataFrame:
    """Build and save the full content model; returns its one-row model card.

    Saved datasets: product_vectors, feature_names (position -> name),
    vocabulary (with document frequencies), user_profiles and the JSON card
    committed last.
    """
    model = cb.build_content_model(products)
    profiles = cb.user_profiles(interactions, model.vectors, model.dim)
    token = token or sinks.new_run_token()
    sinks.write_dataset(model.vectors, output_dir, "product_vectors", token)
    names = spark.createDataFrame(list(enumerate(model.feature_names)), "position int, feature_name string")
    sinks.write_dataset(names, output_dir, "feature_names", token)
    sinks.write_dataset(model.vocabulary, output_dir, "vocabulary", token)
    sinks.write_dataset(profiles, output_dir, "user_profiles", token)
    fam = model.families
    card = (products.agg(F.count(F.lit(1)).alias("n_products"))
            .crossJoin(interactions.agg(F.countDistinct("user_id").alias("n_profiles")))
            .select("n_products", "n_profiles",
                    F.lit(model.dim).alias("n_features"), F.lit(fam["category"]).alias("category_features"),
                    F.lit(fam["brand"]).alias("brand_features"), F.lit(fam["price"]).alias("price_features"),
                    F.lit(fam["rating"]).alias("rating_features"), F.lit(fam["text"]).alias("text_features")))
    card = spark.createDataFrame(card.collect(), card.schema)
    sinks.commit_run(card, output_dir, token)
    return card


def load_content_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Reload saved product vectors, user profiles and feature names of the latest committed model."""
    token = sinks.committed_run(spark, model_dir)
    vectors = sinks.read_dataset(spark, model_dir, "product_vectors", token)
    profiles = sinks.read_dataset(spark, model_dir, "user_profiles", token)
    names = [r.feature_name for r in sinks.read_dataset(spark, model_dir, "feature_names", token).orderBy("position").collect()]
    return vectors, profiles, names


def cb_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the full content model into a fresh work folder; returns the model card."""
    from basketry.session import work_dir
    return train_content_model(spark, read_table(spark, data_dir, "products"),
                               read_table(spark, data_dir, "interactions"), work_dir(spark, "cb_model"))
