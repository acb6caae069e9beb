"""Products bought together: equivalent SQL, and baskets larger than one slice."""

from __future__ import annotations

import os

import pytest

from basketry.operators import copurchase
from basketry.plans import collaborative as pc
from tests.conftest import data_root
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(pc.also_bought_products(spark, d), d, pc.ALSO_BOUGHT_PRODUCTS_SQL)


def test_sliced_baskets_give_the_same_lists(spark, sf001, monkeypatch):
    whole = spark_rows(pc.also_bought_products(spark, sf001))
    monkeypatch.setattr(copurchase, "SLICE", 2)
    assert spark_rows(pc.also_bought_products(spark, sf001)) == whole


def test_hand_case(spark):
    # Made-up purchases: a and b share two of their buyers, c shares one with each.
    rows = [(u, p, "purchase") for u, ps in {"1": "ab", "2": "abb", "3": "ac", "4": "bc"}.items() for p in ps]
    rows += [("5", "a", "view"), (None, "a", "purchase"), ("1", "gone", "purchase")]
    events = spark.createDataFrame(rows, "user_id string, product_id string, interaction_type string")
    products = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    got = [tuple(r) for r in copurchase.also_bought_products(events, products).orderBy("product_id").collect()]
    assert got == [("a", 1, "b", 2, 0.666667), ("b", 1, "a", 2, 0.666667)]
