"""Hybrid blends: equivalent SQL for tiers, hand cases for the merges, laws for the serving lists."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import content as cb
from basketry.operators import hybrid as hy
from basketry.operators.features import user_item_matrix
from basketry.operators.svd import fit_svd
from basketry.sources.tables import read_table
from tests.conftest import data_root


def test_serving_merge_keeps_larger_score(spark):
    # Made-up candidate lists and weights.
    cf_list = spark.createDataFrame([("U1", 1, "P1", 8.0), ("U1", 2, "P2", 2.0)],
                                    "user_id string, rank int, product_id string, score double")
    cb_list = spark.createDataFrame([("U1", 1, "P1", 0.8), ("U1", 2, "P3", 0.5)],
                                    "user_id string, rank int, product_id string, score double")
    w = spark.createDataFrame([("U1", 0.7, 0.3)], "user_id string, cf_weight double, cb_weight double")
    rows = hy.merge_serving(cf_list, cb_list, w, ["user_id"], F.lit(5)).orderBy("rank").collect()
    # P1: cf 5 * 0.8 * 0.7 = 2.8 beats cb 0.8 * 5 * 0.3 = 1.2
    assert [(r.product_id, r.hybrid_score, r.source) for r in rows] == [
        ("P1", 2.8, "collaborative"), ("P3", 0.75, "content_based"), ("P2", 0.7, "collaborative")]
    assert rows[0].reason == "Hybrid: 0.7 collaborative + 0.3 content-based"


def test_serving_merge_tie_goes_to_collaborative(spark):
    cf_list = spark.createDataFrame([("U1", 1, "P1", 5.0)], "user_id string, rank int, product_id string, score double")
    cb_list = spark.createDataFrame([("U1", 1, "P1", 0.5)], "user_id string, rank int, product_id string, score double")
    w = spark.createDataFrame([("U1", 0.5, 0.5)], "user_id string, cf_weight double, cb_weight double")
    r = hy.merge_serving(cf_list, cb_list, w, ["user_id"], F.lit(5)).first()
    assert (r.hybrid_score, r.source) == (1.25, "collaborative")


@pytest.fixture(scope="module")
def served(spark):
    d = os.path.join(data_root(), "odd")
    users, inter, prod = (read_table(spark, d, t) for t in ("users", "interactions", "products"))
    model = fit_svd(user_item_matrix(inter).select("user_id", "product_id", "interaction_score"))
    full = cb.build_content_model(prod)
    profiles = cb.user_profiles(inter, full.vectors, full.dim)
    return d, users, inter, prod, model, full, profiles


def test_unseen_lists_never_repeat_history(spark, served):
    d, users, inter, prod, model, full, profiles = served
    pairs = inter.select("user_id", "product_id").filter("user_id IS NOT NULL AND product_id IS NOT NULL")
    for lst in (hy.unseen_recommend(users, inter, prod, model),
                hy.preferred_category_recommend(users, inter, prod, full, profiles)):
        assert lst.join(pairs, ["user_id", "product_id"], "left_semi").count() == 0
        per_user = lst.groupBy("user_id").count().agg(F.max("count")).first()[0]
        assert per_user <= 5


def test_preferred_lists_stay_in_top_categories(spark, served):
    d, users, inter, prod, model, full, profiles = served
    allowed = hy.preferred_categories(inter, prod)
    lst = hy.preferred_category_recommend(users, inter, prod, full, profiles).join(allowed, "user_id")
    assert lst.filter(~F.array_contains("allowed", F.col("category"))).count() == 0


def test_requests_are_validated_and_served_once(spark, served):
    d, users, inter, prod, model, full, profiles = served
    requests = read_table(spark, d, "rec_requests")
    out, rejected = hy.serve_recommendation_requests(requests, users, inter, prod, model, full, profiles)
    ids = requests.select("request_id").distinct().count()
    served_ids = out.select("request_id").distinct().count()
    assert served_ids + rejected.count() <= ids
    assert out.groupBy("request_id", "rank").count().filter("count > 1").count() == 0
    reasons = {r.reject_reason for r in rejected.collect()}
    assert reasons <= {"invalid_num_recommendations", "unknown_user", "invalid_model_type"}
    checked = hy.validate_requests(requests, users)
    big = checked.filter("reject_reason IS NULL").select("request_id", "n")
    over = out.groupBy("request_id").count().join(big, "request_id").filter("count > n").count()
    assert over == 0


def test_served_lists_equal_the_per_user_lists(spark, served):
    d, users, inter, prod, model, full, profiles = served
    requests = read_table(spark, d, "rec_requests")
    out, _ = hy.serve_recommendation_requests(requests, users, inter, prod, model, full, profiles)
    rows = out.collect()
    cf_lists = {(r.user_id, r["rank"]): (r.product_id, r.score) for r in hy.unseen_recommend(users, inter, prod, model,
                                                                                             20).collect()}
    checked = 0
    for r in rows:
        if r.model_type == "cf":
            assert cf_lists[(r.user_id, r["rank"])] == (r.product_id, r.score)
            checked += 1
    assert checked > 0
    hybrid = [r for r in rows if r.model_type == "hybrid"]
    by_n = {}
    for r in hybrid:
        by_n.setdefault(r.request_id, []).append(r)
    rid, lst = next(iter(by_n.items()))
    n = len(lst)
    user = lst[0].user_id
    one = users.filter(F.col("user_id") == user)
    want = [(x.product_id, x.hybrid_score) for x in sorted(
        hy.serving_hybrid(one, inter, prod, model, full, profiles, n).collect(), key=lambda x: x["rank"])]
    got = [(x.product_id, x.score) for x in sorted(lst, key=lambda x: x["rank"])]
    assert got == want
