"""Feature queries against their equivalent SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from basketry.plans import features as pf
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("top_products_per_category", pf.top_products_per_category, pf.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("user_item_matrix", pf.user_item_matrix, pf.USER_ITEM_MATRIX_SQL),
    ("item_features", pf.item_features, pf.ITEM_FEATURES_SQL),
    ("user_features", pf.user_features, pf.USER_FEATURES_SQL),
    ("price_range", pf.price_range, pf.PRICE_RANGE_SQL),
    ("normalize_products", pf.normalize_products, pf.NORMALIZE_PRODUCTS_SQL),
    ("category_preference", pf.category_preference, pf.CATEGORY_PREFERENCE_SQL),
    ("price_preference", pf.price_preference, pf.PRICE_PREFERENCE_SQL),
    ("cf_training_set", pf.cf_training_set, pf.CF_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, folder, name, query, sql):
    d = os.path.join(data_root(), folder)
    assert_same(query(spark, d), d, sql)
