"""The feature job writes seven datasets and commits a manifest; reruns stay consistent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.operators import features as fe
from basketry.plans.feature_etl import run_feature_job
from basketry.sources import sinks
from basketry.sources.tables import read_raw


def test_feature_job_round_trip(spark, sf0001, scratch):
    as_of = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    m1 = run_feature_job(spark, sf0001, scratch, as_of).first()
    products, users, interactions = read_raw(spark, sf0001)
    assert m1.products == products.count()
    assert m1.interactions == interactions.count()
    pairs = fe.user_item_matrix(interactions).count()
    assert m1.user_item_pairs == pairs == m1.cf_training_records == m1.cb_training_records
    back = sinks.read_dataset(spark, scratch, "user_item_matrix")
    assert back.count() == pairs
    assert back.agg(F.sum("interaction_count")).first()[0] == interactions.filter(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).count()
    first = sinks.latest_run(spark, scratch)
    m2 = run_feature_job(spark, sf0001, scratch, as_of).first()
    assert m2 == m1
    assert sinks.latest_run(spark, scratch) > first


def test_stopped_run_is_invisible(spark, sf0001, scratch):
    as_of = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    run_feature_job(spark, sf0001, scratch, as_of)
    committed = sinks.latest_run(spark, scratch)
    # A run that wrote one dataset and stopped before its manifest.
    token = sinks.new_run_token()
    sinks.write_dataset(spark.range(3).toDF("user_id"), scratch, "user_item_matrix", token)
    assert sinks.latest_run(spark, scratch) == committed
    assert sinks.read_dataset(spark, scratch, "user_item_matrix").count() > 3


def test_written_datasets_equal_their_queries(spark, sf0001, scratch):
    from basketry.plans import features as pf
    from tests.oracle import spark_rows
    run_feature_job(spark, sf0001, scratch, dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc))
    for name in ("user_item_matrix", "user_features", "item_features", "cf_training_set",
                 "product_content_features", "user_content_preferences", "cb_training_set"):
        written = sinks.read_dataset(spark, scratch, name)
        query = getattr(pf, name)(spark, sf0001)
        assert written.columns == query.columns, name
        assert spark_rows(written) == spark_rows(query), name
