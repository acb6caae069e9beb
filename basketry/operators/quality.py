"""Data quality checks and profiles of the raw shop tables.

Each check is one aggregation pass per table; orphan checks are left joins
against the distinct dimension keys (Spark broadcasts them when they are
small, and splits a skewed fact key otherwise). Checks record; they never
stop a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.hashing import keyed_md5
from basketry.functions.ranking import top_k
from basketry.operators.quantiles import exact_percentiles

# Key fields whose absence makes a row unusable, per table.
NULL_KEY_FIELDS = {
    "products": ("product_id", "name", "category"),
    "users": ("user_id",),
    "interactions": ("user_id", "product_id"),
}

# Numeric and categorical columns profiled per table.
NUMERIC_COLUMNS = {
    "products": ("price", "rating", "num_reviews"),
    "users": ("age", "avg_purchase_value", "total_purchases"),
    "interactions": ("rating", "product_price"),
}
CATEGORICAL_COLUMNS = {
    "products": ("category", "brand"),
    "users": ("gender", "location", "spending_power"),
    "interactions": ("interaction_type", "product_category"),
}


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_key_counts(products: DataFrame, users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rows with any missing key field, per table."""
    tables = {"products": products, "users": users, "interactions": interactions}
    parts = [df.agg(F.count(F.when(_any_null(NULL_KEY_FIELDS[name]), 1)).alias("null_key_rows"))
             .select(F.lit(name).alias("table_name"), "null_key_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_counts(interactions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Interaction rows whose user (or product) is null or unknown to the dimension table."""
    known_u = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_ku", F.lit(1))
    known_p = (products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
               .withColumn("_kp", F.lit(1)))
    # One row per distinct id meets the dimension table, so neither a hot nor a missing id gathers events.
    unknown = lambda key, known, flag: (
        interactions.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(known, key, "left")
        .agg(F.coalesce(F.sum(F.when(F.col(flag).isNull(), F.col("_n"))), F.lit(0))))
    users_unknown = unknown("user_id", known_u, "_ku").toDF("unknown_user_rows")
    return users_unknown.crossJoin(unknown("product_id", known_p, "_kp").toDF("unknown_product_rows"))  # two one-row results


def quality_report(products: DataFrame, users: DataFrame, interactions: DataFrame) -> DataFrame:
    """The five key and orphan checks with failing-row counts and pass flags."""
    nk = null_key_counts(products, users, interactions).select(
        F.concat(F.col("table_name"), F.lit("_null_keys")).alias("check_name"),
        F.col("null_key_rows").alias("failing_rows"))
    oc = orphan_counts(interactions, users, products)
    orphans = oc.select(F.explode(F.array(
        F.struct(F.lit("interactions_unknown_users").alias("check_name"),
                 F.col("unknown_user_rows").alias("failing_rows")),
        F.struct(F.lit("interactions_unknown_products").alias("check_name"),
                 F.col("unknown_product_rows").alias("failing_rows")))).alias("c")).select("c.*")
    return nk.unionByName(orphans).withColumn("passed", F.col("failing_rows") == 0)


def dataset_summary(products: DataFrame, users: DataFrame, interactions: DataFrame) -> DataFrame:
    """One-row profile: sizes, distinct keys, vocabulary sizes and value ranges."""
    p = products.agg(F.count(F.lit(1)).alias("product_rows"),
                     F.countDistinct("category").alias("categories"),
                     F.countDistinct("brand").alias("brands"),
                     F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                     F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    u = users.agg(F.count(F.lit(1)).alias("user_rows"))
    i = interactions.agg(F.count(F.lit(1)).alias("interaction_rows"),
                         F.countDistinct("user_id").alias("distinct_users"),
                         F.countDistinct("product_id").alias("distinct_products"),
                         F.countDistinct("interaction_type").alias("interaction_types"),
                         F.min("timestamp").alias("first_interaction"),
                         F.max("timestamp").alias("last_interaction"))
    # Three one-row aggregates side by side.
    return p.crossJoin(u).crossJoin(i).select(
        "product_rows", "user_rows", "interaction_rows", "distinct_users", "distinct_products",
        "categories", "brands", "interaction_types", "first_interaction", "last_interaction",
        "min_price", "max_price", "min_rating", "max_rating")


def _missing_cell(df: DataFrame, c: str) -> Column:
    cond = F.col(c).isNull()
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(F.col(c))
    return F.count(F.when(cond, 1))


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Null (or NaN) cell count of every column of every table, with a completeness flag."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[_missing_cell(df, c).alias(c) for c in df.columns])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("null_cells"))
                   for c in df.columns]
        parts.append(counts.select(F.explode(F.array(*entries)).alias("m"))
                     .select(F.lit(name).alias("table_name"), "m.*"))
    return reduce(DataFrame.unionByName, parts).withColumn("complete", F.col("null_cells") == 0)


def numeric_profile(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max and sum per numeric column."""
    columns = NUMERIC_COLUMNS if columns is None else columns
    parts = []
    for name, cols in columns.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_x")) for c in cols])
        long = tables[name].select(F.inline(cells))
        v = F.col("_x")
        moments = long.groupBy("column_name").agg(
            F.count(v).alias("value_count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"), F.sum(v).alias("total"))
        names = tables[name].sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        qs = exact_percentiles(long, ["column_name"], "_x", [0.25, 0.5, 0.75])
        parts.append(names.join(moments, "column_name", "left").join(qs, "column_name", "left")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.coalesce("value_count", F.lit(0)).alias("value_count"), "mean", "std", "min",
                             F.col("p0").alias("q25"), F.col("p1").alias("q50"), F.col("p2").alias("q75"), "max", "total"))
    return reduce(DataFrame.unionByName, parts)


def value_distribution(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]] | None = None,
                       top: int | None = None) -> DataFrame:
    """Count, percentage and frequency rank of every non-null value of the categorical columns."""
    columns = CATEGORICAL_COLUMNS if columns is None else columns
    parts = []
    for name, cols in columns.items():
        df = tables[name]
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
            .alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
                     .withColumn("table_name", F.lit(name)))
    counts = reduce(DataFrame.unionByName, parts)
    totals = counts.groupBy("table_name", "column_name").agg(F.sum("value_count").alias("_total"))
    ranked = top_k(counts.join(totals, ["table_name", "column_name"]), ["table_name", "column_name"],
                   [F.desc("value_count"), F.asc("value")], top)
    return ranked.select("table_name", "column_name", "value", "value_count",
                         (F.lit(100.0) * F.col("value_count") / F.col("_total")).alias("percentage"), "rank")


def rating_sparsity(interactions: DataFrame) -> DataFrame:
    """1 - rated pairs / (rated users x rated products) over explicitly rated events."""
    rated = interactions.filter(F.col("rating").isNotNull() & F.col("user_id").isNotNull()
                                & F.col("product_id").isNotNull()).select("user_id", "product_id")
    pairs = rated.distinct()
    stats = pairs.agg(F.count(F.lit(1)).alias("rated_pairs"), F.countDistinct("user_id").alias("rated_users"),
                      F.countDistinct("product_id").alias("rated_products"))
    denom = (F.col("rated_users") * F.col("rated_products")).cast("double")
    return stats.withColumn("sparsity", F.when(denom > 0, F.lit(1.0) - F.col("rated_pairs") / denom))


def head_per_group(products: DataFrame, n: int = 2) -> DataFrame:
    """First n products of each category in product id order."""
    ranked = top_k(products.filter(F.col("category").isNotNull()), ["category"], [F.asc("product_id")], n)
    return ranked.select("category", "rank", "product_id", "name", "brand", "price", "rating")


def sample_order(key: Column, seed: int = 42) -> Column:
    """Engine-independent sampling order: MD5 of '<seed>:<key>'."""
    return keyed_md5(F.lit(str(int(seed))), key)


def sample_keys(keys: DataFrame, key: str = "user_id", n: int = 100, seed: int = 42) -> DataFrame:
    """Seeded, repeatable sample of at most n distinct keys, numbered by sample order."""
    cand = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_h", sample_order(F.col(key), seed))
    first = cand.orderBy("_h", key).limit(n)  # top-n per task, then merged: bounded by n
    return top_k(first, [], [F.asc("_h"), F.asc(key)], None, "sample_rank").select(key, "sample_rank")


KNOWN_TYPES = ("view", "add_to_cart", "purchase", "like", "review")


def clean_interactions(interactions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct event once, with `reject_reason`: null for a usable one, else the first test it fails.

    The event type loses outer white space and capitals before events are compared,
    null equal to null; nothing else changes. So cleaning usable events again returns
    the same events.
    """
    kind = F.lower(F.regexp_replace("interaction_type", r"(?U)^\s+|\s+$", ""))
    events = interactions.withColumn("interaction_type", kind).distinct()
    ids = lambda df, key, flag: df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    checked = events.join(ids(users, "user_id", "_user"), "user_id", "left").join(ids(products, "product_id", "_product"), "product_id", "left")
    rating = F.col("rating")
    reason = (F.when(F.col("user_id").isNull(), "missing_user").when(F.col("product_id").isNull(), "missing_product")
              .when(F.col("_user").isNull(), "unknown_user").when(F.col("_product").isNull(), "unknown_product")
              .when(~F.coalesce(F.col("interaction_type").isin(*KNOWN_TYPES), F.lit(False)), "unknown_type")
              .when(rating.isNotNull() & ~rating.between(1, 5), "invalid_rating"))
    return checked.select(*interactions.columns, reason.alias("reject_reason"))
