"""Products that share their buyers.

Every user's distinct purchases form a basket, and two products are linked by the baskets that hold both. Pairs are
counted in each task before anything is shuffled. A large basket is cut into slices by the first product of a pair, so
that one heavy shopper's pairs are counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.ranking import rounded, top_k

SLICE = 500  # products of a basket that one slice pairs with the whole basket


def also_bought_products(interactions: DataFrame, products: DataFrame, n: int = 10, min_common: int = 2) -> DataFrame:
    """Per product, the n others with the highest share of common buyers (cosine of the buyer sets).

    Rows without a user or with a product outside the catalogue do not count;
    pairs with fewer than `min_common` common buyers are left out.
    """
    bought = (interactions.filter((F.col("interaction_type") == "purchase") & F.col("user_id").isNotNull())
              .join(products.select("product_id"), "product_id", "left_semi").select("user_id", "product_id").distinct())
    slices = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(SLICE)).cast("int").alias("_slices"))
    baskets = bought.join(slices.filter("_slices > 1"), "user_id", "left").withColumn("_slices", F.coalesce("_slices", F.lit(1)))
    one = baskets.select("user_id", F.pmod(F.xxhash64("product_id"), F.col("_slices")).cast("int").alias("_slice"),
                         F.col("product_id").alias("a"))
    other = baskets.select("user_id", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
                           F.col("product_id").alias("b"))
    common = (one.join(other, ["user_id", "_slice"]).filter("a < b").groupBy("a", "b")
              .agg(F.count(F.lit(1)).alias("common_buyers")).filter(F.col("common_buyers") >= min_common))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    size = lambda c: buyers.select(F.col("product_id").alias(c), F.col("_buyers").alias(f"_{c}"))
    similarity = F.col("common_buyers") / F.sqrt(F.col("_a").cast("double") * F.col("_b"))
    pairs = common.join(size("a"), "a").join(size("b"), "b").withColumn("similarity", rounded(similarity))
    sides = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                           F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("_p"),
                         "common_buyers", "similarity").select("_p.*", "common_buyers", "similarity")
    return top_k(sides, ["product_id"], [F.desc("similarity"), F.asc("other_product_id")], n).select(
        "product_id", "rank", "other_product_id", "common_buyers", "similarity")
