"""Data quality and profiling queries over a folder holding the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import quality as q
from basketry.session import work_dir
from basketry.sources import sinks
from basketry.sources.tables import read_raw, read_table

# Equivalent SQL: rows with a missing key field per table.
NULL_KEY_COUNTS_SQL = """
SELECT 'products' AS table_name, count(*) FILTER (WHERE product_id IS NULL OR name IS NULL OR category IS NULL)
  AS null_key_rows FROM products
UNION ALL SELECT 'users', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'interactions', count(*) FILTER (WHERE user_id IS NULL OR product_id IS NULL) FROM interactions
"""

# Equivalent SQL: interaction rows with unknown users and products.
ORPHAN_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id))
         AS unknown_user_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
         AS unknown_product_rows
FROM interactions i
"""

# Equivalent SQL: the five checks with pass flags.
QUALITY_REPORT_SQL = f"""
WITH n AS ({NULL_KEY_COUNTS_SQL}), o AS ({ORPHAN_COUNTS_SQL}),
c AS (
  SELECT table_name || '_null_keys' AS check_name, null_key_rows AS failing_rows FROM n
  UNION ALL SELECT 'interactions_unknown_users', unknown_user_rows FROM o
  UNION ALL SELECT 'interactions_unknown_products', unknown_product_rows FROM o
)
SELECT check_name, failing_rows, failing_rows = 0 AS passed FROM c
"""

# Equivalent SQL: one-row profile of the raw tables.
DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM products) AS product_rows,
       (SELECT count(*) FROM users) AS user_rows,
       (SELECT count(*) FROM interactions) AS interaction_rows,
       (SELECT count(DISTINCT user_id) FROM interactions) AS distinct_users,
       (SELECT count(DISTINCT product_id) FROM interactions) AS distinct_products,
       (SELECT count(DISTINCT category) FROM products) AS categories,
       (SELECT count(DISTINCT brand) FROM products) AS brands,
       (SELECT count(DISTINCT interaction_type) FROM interactions) AS interaction_types,
       (SELECT min("timestamp") FROM interactions) AS first_interaction,
       (SELECT max("timestamp") FROM interactions) AS last_interaction,
       (SELECT min(price) FROM products) AS min_price,
       (SELECT max(price) FROM products) AS max_price,
       (SELECT min(rating) FROM products) AS min_rating,
       (SELECT max(rating) FROM products) AS max_rating
"""

# Equivalent SQL: sparsity of the explicit rating matrix.
RATING_SPARSITY_SQL = """
WITH r AS (SELECT DISTINCT user_id, product_id FROM interactions
           WHERE rating IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT count(*) AS rated_pairs, count(DISTINCT user_id) AS rated_users,
       count(DISTINCT product_id) AS rated_products,
       CASE WHEN count(*) > 0
            THEN 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT product_id))::DOUBLE END AS sparsity
FROM r
"""

# Equivalent SQL: first two products of each category.
HEAD_PER_GROUP_SQL = """
SELECT category, rank, product_id, name, brand, price, rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY product_id) AS INTEGER) AS rank
  FROM products WHERE category IS NOT NULL) WHERE rank <= 2
"""

# Equivalent SQL: seeded sample of 100 users.
SAMPLE_KEYS_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS INTEGER) AS sample_rank
FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
QUALIFY sample_rank <= 100
"""

# Equivalent SQL: frequency of each categorical value.
VALUE_DISTRIBUTION_SQL = """
WITH v AS (
  SELECT 'products' AS table_name, 'category' AS column_name, category AS value FROM products
  UNION ALL SELECT 'products', 'brand', brand FROM products
  UNION ALL SELECT 'users', 'gender', gender FROM users
  UNION ALL SELECT 'users', 'location', location FROM users
  UNION ALL SELECT 'users', 'spending_power', spending_power FROM users
  UNION ALL SELECT 'interactions', 'interaction_type', interaction_type FROM interactions
  UNION ALL SELECT 'interactions', 'product_category', product_category FROM interactions
), c AS (
  SELECT table_name, column_name, value, count(*) AS value_count FROM v WHERE value IS NOT NULL
  GROUP BY ALL
)
SELECT table_name, column_name, value, value_count,
       100.0 * value_count / sum(value_count) OVER (PARTITION BY table_name, column_name) AS percentage,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY value_count DESC, value)
            AS INTEGER) AS rank
FROM c
"""


def _numeric_sql() -> str:
    parts = []
    for t, cols in q.NUMERIC_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS value_count, "
                f"avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
                f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
                f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max, sum({c})::DOUBLE AS total FROM {t}")
    return "\nUNION ALL ".join(parts)


# Equivalent SQL: descriptive statistics of the numeric columns.
NUMERIC_PROFILE_SQL = _numeric_sql()


def _missing_sql() -> str:
    from basketry.sources.schemas import TABLES
    parts = []
    for t in ("products", "users", "interactions"):
        for f in TABLES[t].fields:
            cond = f"{f.name} IS NULL"
            if f.dataType.typeName() == "double":
                cond += f" OR isnan({f.name})"
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {cond}) AS null_cells FROM {t}")
    return ("SELECT *, null_cells = 0 AS complete FROM (\n" + "\nUNION ALL ".join(parts) + ")")


# Equivalent SQL: missing cells per column.
MISSING_VALUES_SQL = _missing_sql()


def _raw(spark: SparkSession, data_dir: str):
    return read_raw(spark, data_dir)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    p, u, i = _raw(spark, data_dir)
    return {"products": p, "users": u, "interactions": i}


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing key field in products, users and interactions."""
    return q.null_key_counts(*_raw(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows with unknown users and unknown products."""
    p, u, i = _raw(spark, data_dir)
    return q.orphan_counts(i, u, p)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job's five key and orphan checks."""
    return q.quality_report(*_raw(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw tables."""
    return q.dataset_summary(*_raw(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of every column of the three raw tables."""
    return q.missing_values(_tables(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric columns."""
    return q.numeric_profile(_tables(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and percentage of every categorical value."""
    return q.value_distribution(_tables(spark, data_dir))


def rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsity of the explicit rating matrix."""
    return q.rating_sparsity(read_table(spark, data_dir, "interactions"))


def head_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two catalogue products of each category."""
    return q.head_per_group(read_table(spark, data_dir, "products"))


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of at most 100 user ids."""
    return q.sample_keys(read_table(spark, data_dir, "users"))


# Equivalent SQL: distinct events with the first test they fail.
CLEAN_INTERACTIONS_SQL = r"""
WITH e AS (SELECT DISTINCT user_id, product_id, lower(regexp_replace(interaction_type, '^\s+|\s+$', '', 'g')) AS interaction_type,
                  rating, "timestamp", product_price, product_category FROM interactions)
SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user' WHEN product_id IS NULL THEN 'missing_product'
               WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'unknown_user'
               WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
               WHEN interaction_type IS NULL OR interaction_type NOT IN ('view', 'add_to_cart', 'purchase', 'like', 'review')
                    THEN 'unknown_type'
               WHEN rating IS NOT NULL AND NOT (rating BETWEEN 1 AND 5) THEN 'invalid_rating' END AS reject_reason
FROM e
"""


def run_cleaning(spark: SparkSession, interactions: DataFrame, users: DataFrame, products: DataFrame, output_dir: str) -> DataFrame:
    """Write usable events as `interactions` and the others, with their reason, as `quarantine`; returns all of them.

    Both tables come from one pass, and the run is committed with their row counts.
    """
    token = sinks.new_run_token()
    events = q.clean_interactions(interactions, users, products)
    # One write; each table is a folder of its own within it, so later jobs read only the one they need.
    path = sinks.dataset_path(output_dir, "events", token)
    usable = F.col("reject_reason").isNull()
    events.withColumn("table", F.when(usable, "interactions").otherwise("quarantine")).write.partitionBy("table").parquet(path)
    out = spark.read.schema(events.withColumn("table", F.lit("")).schema).parquet(path)
    counts = out.agg(F.count_if(usable).alias("interactions"), F.count_if(~usable).alias("quarantine"))
    sinks.commit_run(spark.createDataFrame(counts.collect(), counts.schema), output_dir, token)
    return out.drop("table")


def read_clean_events(spark: SparkSession, output_dir: str, table: str = "interactions") -> DataFrame:
    """The `interactions` or the `quarantine` of the latest committed cleaning run."""
    events = sinks.read_dataset(spark, output_dir, "events").filter(F.col("table") == table).drop("table")
    return events.drop("reject_reason") if table == "interactions" else events


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the event log of `data_dir` into a fresh work folder; returns usable and rejected events."""
    products, users, interactions = read_raw(spark, data_dir)
    return run_cleaning(spark, interactions, users, products, work_dir(spark, "clean_events"))
