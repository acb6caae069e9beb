"""The batch feature job: raw tables in, seven feature datasets and a run manifest out.

Steps: read the three raw tables with explicit schemas; record the null-key
and orphan checks (a failing check never stops the run); build and write the
four collaborative datasets and the three content datasets; commit the run
by writing its one-record JSON manifest last. Each dataset of a run lands in
a fresh `run=<token>` folder and readers resolve the latest committed
manifest, so every dataset is replaced whole and atomically, and a run that
stops part-way leaves the previous run in place.

The pair matrix is reused by four outputs, so it is persisted once rather
than recomputed from the event log each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import features as fe
from basketry.operators import quality as q
from basketry.sources import sinks
from basketry.sources.tables import read_raw

COLLABORATIVE = ("user_item_matrix", "user_features", "item_features", "cf_training_set")
CONTENT = ("product_content_features", "user_content_preferences", "cb_training_set")


def build_features(products: DataFrame, users: DataFrame, interactions: DataFrame) -> dict[str, DataFrame]:
    """The seven feature datasets as lazy DataFrames."""
    matrix = fe.user_item_matrix(interactions)
    ufeat = fe.user_features(interactions)
    ifeat = fe.item_features(interactions)
    pfeat = fe.product_content_features(products)
    prefs = fe.user_content_preferences(interactions, products)
    return {
        "user_item_matrix": matrix,
        "user_features": ufeat,
        "item_features": ifeat,
        "cf_training_set": fe.cf_training_set(matrix, ufeat, ifeat),
        "product_content_features": pfeat,
        "user_content_preferences": prefs,
        "cb_training_set": fe.cb_training_set(matrix, pfeat, prefs),
    }


def run_feature_job(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.datetime,
                    input_format: str = "parquet") -> DataFrame:
    """Run the feature job and return its one-row manifest."""
    products, users, interactions = read_raw(spark, input_dir, input_format)
    report = q.quality_report(products, users, interactions)
    passed = report.agg(F.bool_and("passed").alias("data_quality_passed"))

    outputs = build_features(products, users, interactions)
    # Cached once: the pair matrix feeds four of the seven outputs.
    matrix = outputs["user_item_matrix"].persist(StorageLevel.MEMORY_AND_DISK)
    token = sinks.new_run_token()
    written: dict[str, DataFrame] = {}
    try:
        for name in COLLABORATIVE + CONTENT:
            sinks.write_dataset(outputs[name], output_dir, name, token)
            written[name] = sinks.read_dataset(spark, output_dir, name, token)
        sinks.write_dataset(report, output_dir, "quality_report", token)
    finally:
        matrix.unpersist()

    def n(df: DataFrame, alias: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(alias))

    manifest = (n(products, "products").crossJoin(n(users, "users")).crossJoin(n(interactions, "interactions"))
                .crossJoin(n(written["user_item_matrix"], "user_item_pairs"))
                .crossJoin(n(written["cf_training_set"], "cf_training_records"))
                .crossJoin(n(written["cb_training_set"], "cb_training_records"))
                .crossJoin(passed)
                .withColumn("processing_timestamp", F.lit(as_of).cast("timestamp")))
    manifest = spark.createDataFrame(manifest.collect(), manifest.schema)  # one row, fixed once
    sinks.commit_run(manifest, output_dir, token)
    return sinks.read_manifest(spark, output_dir, token).select(
        F.col("products").cast("bigint"), F.col("users").cast("bigint"), F.col("interactions").cast("bigint"),
        F.col("user_item_pairs").cast("bigint"), F.col("cf_training_records").cast("bigint"),
        F.col("cb_training_records").cast("bigint"), F.col("data_quality_passed").cast("boolean"),
        F.col("processing_timestamp").cast("timestamp"))


def feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job over `data_dir` into a fresh work folder; returns the manifest.

    The run is stamped with the latest interaction time, so reruns on the same
    input give the same manifest.
    """
    from basketry.session import work_dir
    from basketry.sources.tables import read_table
    as_of = read_table(spark, data_dir, "interactions").agg(F.max("timestamp")).first()[0]
    return run_feature_job(spark, data_dir, work_dir(spark, "feature_etl"), as_of)
