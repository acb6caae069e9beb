"""Small hand-made cases at the edges of operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators import content as cb
from basketry.operators import features as fe
from basketry.operators import hybrid as hy
from basketry.operators import monitoring as mo
from basketry.sources import sinks

PRODUCT = ("product_id string, name string, category string, brand string, price double, rating double, num_reviews int, "
           "description string, in_stock boolean")


def test_category_spellings_share_one_flag(spark):
    products = spark.createDataFrame([("P1", "a", "Audio", "x", 1.0, 5.0, 1, "d", True), ("P2", "b", "audio", "x", 2.0, 4.0, 1, "d", True),
                                      ("P3", "c", None, "y", 3.0, 3.0, 1, "d", True)], PRODUCT)
    flags = {r.product_id: r.category_flags for r in fe.product_content_features(products).collect()}
    assert flags == {"P1": {"category_audio": 1.0}, "P2": {"category_audio": 1.0}, "P3": {"category_audio": 0.0}}
    assert fe.category_one_hot(products).count() == 3


def test_only_users_without_catalogue_events_fall_back(spark):
    """A user whose products have no category gets no list; one with unknown products only gets the best rated."""
    products = spark.createDataFrame([("P1", "a", None, "x", 10.0, 5.0, 1, "with sound", True), ("P2", "b", "Audio", "x", 20.0, 4.0, 1, "with sound", True)], PRODUCT)
    users = spark.createDataFrame([("none",), ("uncategorised",), ("unknown",)], "user_id string")
    at = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame([("uncategorised", "P1", "view", None, at), ("unknown", "P9", "view", None, at)],
                                   "user_id string, product_id string, interaction_type string, rating double, timestamp timestamp")
    model = cb.build_content_model(products)
    profiles = cb.user_profiles(events, model.vectors, model.dim)
    got = {(r.user_id, r.product_id) for r in hy.preferred_category_recommend(users, events, products, model, profiles).collect()}
    assert got == {("none", "P1"), ("none", "P2"), ("unknown", "P1"), ("unknown", "P2")}


def test_alert_message_writes_small_thresholds_in_full(spark):
    row = spark.range(1).select(mo.alert_message(F.lit("error_rate"), F.lit("warning"), F.lit(0.25), F.lit(0.0005)).alias("a"),
                                mo.alert_message(F.lit("response_time"), F.lit("critical"), F.lit(231.4061), F.lit(200.0)).alias("b")).first()
    assert tuple(row) == ("error_rate warning: 0.250 exceeds 0.0005", "response_time critical: 231.406 exceeds 200.0")


def test_unreadable_history_is_not_an_empty_one(spark, scratch):
    assert sinks.latest_run(spark, f"{scratch}/nothing") is None
    with pytest.raises(Exception, match="nosuchstore"):
        sinks.latest_run(spark, "nosuchstore://host/table")


def test_trailing_sums_include_both_ends(spark):
    start = dt.datetime(2026, 1, 1, 0, 4)
    seconds = [0, 1, 59, 60, 61, 119, 120, 121, 600]
    agg = spark.createDataFrame([(start + dt.timedelta(seconds=s), 1, float(s), 0, 0) for s in seconds],
                                "timestamp timestamp, _n long, _lat double, _err long, _conv long")
    got = {(r.timestamp - start).seconds: (r._n, r._lat) for r in mo.trailing_sums(agg, 1).collect()}
    assert got == {t: (sum(t - 60 <= s <= t for s in seconds), float(sum(s for s in seconds if t - 60 <= s <= t))) for t in seconds}
