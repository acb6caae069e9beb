"""Collaborative filtering jobs and queries over a folder of raw tables.

Queries that rank with factors fit the rank-50 SVD on the interaction score
matrix of the same tables first; the fitted factors are the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import collaborative as cf
from basketry.operators import copurchase
from basketry.operators.features import user_item_matrix
from basketry.operators.svd import SVDModel, fit_svd
from basketry.session import work_dir
from basketry.sources import sinks
from basketry.sources.tables import read_table

# Equivalent SQL: shape and sparsity of the pair matrix.
MATRIX_STATS_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM interactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_items, count(*) AS nnz,
       count(*) / (count(DISTINCT user_id) * count(DISTINCT product_id))::DOUBLE AS density,
       1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT product_id))::DOUBLE AS sparsity
FROM p
"""

# Equivalent SQL: dense sorted indices of users and products with pairs.
INDEX_IDS_SQL = """
WITH p AS (SELECT user_id, product_id FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT 'user' AS entity, id, row_number() OVER (ORDER BY id) - 1 AS idx FROM (SELECT DISTINCT user_id AS id FROM p)
UNION ALL
SELECT 'product', id, row_number() OVER (ORDER BY id) - 1 FROM (SELECT DISTINCT product_id AS id FROM p)
"""

# Equivalent SQL: hash split with an evaluation sample.
HOLDOUT_SPLIT_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM interactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT *, md5('42:' || user_id || ':' || product_id) AS h FROM p),
s AS (SELECT *, CASE WHEN ('0x' || substr(h, 1, 8))::BIGINT % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM h),
e AS (SELECT user_id, product_id FROM s WHERE split = 'test' ORDER BY h, user_id, product_id LIMIT 1000)
SELECT s.user_id, s.product_id, s.split, e.user_id IS NOT NULL AS eval_sample
FROM s LEFT JOIN e ON s.user_id = e.user_id AND s.product_id = e.product_id
"""

# Equivalent SQL: factor coverage of users and products.
MODEL_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM interactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
SELECT (SELECT count(*) FILTER (WHERE user_id IN (SELECT user_id FROM p)) / count(*)::DOUBLE FROM u)
         AS user_coverage,
       (SELECT count(*) FILTER (WHERE product_id IN (SELECT product_id FROM p)) / count(*)::DOUBLE FROM products)
         AS item_coverage
"""

# Equivalent SQL: rating fallback for users without pairs.
CF_COLD_START_SQL = """
WITH cold AS (SELECT DISTINCT user_id FROM users u WHERE user_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM interactions i WHERE i.user_id = u.user_id AND i.product_id IS NOT NULL)),
top AS (SELECT product_id, rating AS score, CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS INTEGER)
               AS rank FROM products WHERE rating IS NOT NULL QUALIFY rank <= 10)
SELECT cold.user_id, top.rank, top.product_id, top.score, 'popular_item_cold_start' AS reason FROM cold, top
"""


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "users"), read_table(spark, data_dir, "interactions"),
            read_table(spark, data_dir, "products"))


def _writer(spark: SparkSession):
    steps_root = work_dir(spark, "steps")
    counter = {"n": 0}

    def write(df: DataFrame) -> DataFrame:
        counter["n"] += 1
        path = f"{steps_root}/{counter['n']:03d}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return write


def fit_cf(interactions: DataFrame, k: int = 50) -> tuple[DataFrame, SVDModel]:
    """Score cells of the pair matrix and the rank-k SVD fitted on them."""
    cells = user_item_matrix(interactions).select("user_id", "product_id", "interaction_score")
    return cells, fit_svd(cells, k)


def model_card(users: DataFrame, products: DataFrame, cells: DataFrame, model: SVDModel) -> DataFrame:
    """Fit figures: sizes, sparsity, explained variance, in-sample error over all pairs, coverage."""
    shape = cells.agg(F.countDistinct("user_id").alias("n_users"), F.countDistinct("product_id").alias("n_items"),
                      F.count(F.lit(1)).alias("n_pairs"))
    shape = shape.withColumn("sparsity", F.lit(1.0) - F.try_divide(
        F.col("n_pairs").cast("double"), (F.col("n_users") * F.col("n_items")).cast("double")))
    err = cf.error_metrics(cells, model).select("rmse", "mae")
    return (shape.crossJoin(cf.explained_variance(cells, model.user_factors, model.rank)).crossJoin(err)
            .crossJoin(cf.model_coverage(users, products, cells))
            .select("n_users", "n_items", "n_pairs", "sparsity", "explained_variance", "rmse", "mae",
                    "user_coverage", "item_coverage"))


def save_cf_model(spark: SparkSession, model: SVDModel, card: DataFrame, output_dir: str) -> DataFrame:
    """Write user and item factors, singular values and the JSON model card (committed last)."""
    token = sinks.new_run_token()
    sinks.write_dataset(model.user_factors, output_dir, "user_factors", token)
    sinks.write_dataset(model.item_factors, output_dir, "item_factors", token)
    sv = spark.createDataFrame(list(enumerate(model.singular_values)), "component int, singular_value double")
    sinks.write_dataset(sv, output_dir, "singular_values", token)
    card = spark.createDataFrame(card.collect(), card.schema)
    sinks.commit_run(card, output_dir, token)
    return card


def load_cf_model(spark: SparkSession, model_dir: str) -> SVDModel:
    """Reload the factors of the latest committed collaborative model."""
    token = sinks.committed_run(spark, model_dir)
    u = sinks.read_dataset(spark, model_dir, "user_factors", token)
    v = sinks.read_dataset(spark, model_dir, "item_factors", token)
    sv = [r[0] for r in sinks.read_dataset(spark, model_dir, "singular_values", token).orderBy("component").collect()]
    return SVDModel(u, v, sv, len(sv))


def cf_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rank-50 SVD, save factors and model card into a fresh work folder; returns the card."""
    users, inter, prod = _tables(spark, data_dir)
    cells, model = fit_cf(inter)
    return save_cf_model(spark, model, model_card(users, prod, cells, model), work_dir(spark, "cf_model"))


def svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factor tables of the rank-50 SVD, as (entity, id, factors)."""
    _, model = fit_cf(read_table(spark, data_dir, "interactions"))
    return (model.user_factors.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "factors")
            .unionByName(model.item_factors.select(F.lit("product").alias("entity"),
                                                   F.col("product_id").alias("id"), "factors")))


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the score matrix's column variance kept by the user factors."""
    cells, model = fit_cf(read_table(spark, data_dir, "interactions"))
    return cf.explained_variance(cells, model.user_factors, model.rank)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based indices of users and products with scored pairs."""
    return cf.index_ids(cf.scored_pairs(read_table(spark, data_dir, "interactions")), _writer(spark))


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, non-zeros, density and sparsity of the pair matrix."""
    return cf.matrix_stats(read_table(spark, data_dir, "interactions"))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users and products with factors."""
    users, inter, prod = _tables(spark, data_dir)
    return cf.model_coverage(users, prod, cf.scored_pairs(inter))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of pairs with a 1,000-pair evaluation sample."""
    return cf.holdout_split(user_item_matrix(read_table(spark, data_dir, "interactions")))


def rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE and MAE on the evaluation sample."""
    cells, model = fit_cf(read_table(spark, data_dir, "interactions"))
    sample = cf.holdout_split(cells).filter("eval_sample").select("user_id", "product_id")
    return cf.error_metrics(cells.join(sample, ["user_id", "product_id"], "left_semi"), model)


def cf_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on train pairs only and score held-out pairs whose user and product occur in train."""
    cells = user_item_matrix(read_table(spark, data_dir, "interactions")).select(
        "user_id", "product_id", "interaction_score")
    split = cf.holdout_split(cells).select("user_id", "product_id", "split")
    labelled = cells.join(split, ["user_id", "product_id"])
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    model = fit_svd(train)
    counts = (labelled.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_pairs"),
                           F.count(F.when(F.col("split") == "test", 1)).alias("test_pairs")))
    return counts.crossJoin(cf.error_metrics(test, model)).select(
        "train_pairs", "test_pairs", "evaluated_pairs", "rmse", "mae")


def _fitted(spark: SparkSession, data_dir: str):
    users, inter, prod = _tables(spark, data_dir)
    _, model = fit_cf(inter)
    return users, inter, prod, model


def cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten collaborative recommendations with catalogue details for every user."""
    return cf.cf_recommend(*_fitted(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest other users by cosine of user factors."""
    _, model = fit_cf(read_table(spark, data_dir, "interactions"))
    return cf.similar_users(model)


def cf_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other catalogue products by cosine of item factors."""
    users, inter, prod, model = _fitted(spark, data_dir)
    return cf.cf_similar_items(model, prod)


def cf_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating fallback list for users without scored pairs."""
    return cf.cf_cold_start(*_tables(spark, data_dir))


# Equivalent SQL: the ten products that share most of a product's buyers.
ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM interactions
           WHERE interaction_type = 'purchase' AND user_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
c AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT c.*, round(common_buyers / sqrt(n.buyers::DOUBLE * m.buyers), 6) AS similarity
      FROM c JOIN n ON n.product_id = c.product_id JOIN n m ON m.product_id = c.other_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, common_buyers, similarity
FROM s QUALIFY rank <= 10
"""


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the others that its buyers also bought."""
    return copurchase.also_bought_products(read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "products"))
