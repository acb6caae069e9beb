"""Quality and profiling queries against their equivalent SQL, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from basketry.plans import quality as pq
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("null_key_counts", pq.null_key_counts, pq.NULL_KEY_COUNTS_SQL),
    ("orphan_counts", pq.orphan_counts, pq.ORPHAN_COUNTS_SQL),
    ("quality_report", pq.quality_report, pq.QUALITY_REPORT_SQL),
    ("dataset_summary", pq.dataset_summary, pq.DATASET_SUMMARY_SQL),
    ("missing_values", pq.missing_values, pq.MISSING_VALUES_SQL),
    ("numeric_profile", pq.numeric_profile, pq.NUMERIC_PROFILE_SQL),
    ("value_distribution", pq.value_distribution, pq.VALUE_DISTRIBUTION_SQL),
    ("rating_sparsity", pq.rating_sparsity, pq.RATING_SPARSITY_SQL),
    ("head_per_group", pq.head_per_group, pq.HEAD_PER_GROUP_SQL),
    ("sample_keys", pq.sample_keys, pq.SAMPLE_KEYS_SQL),
    ("clean_interactions", pq.clean_interactions, pq.CLEAN_INTERACTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, folder, name, query, sql):
    d = os.path.join(data_root(), folder)
    assert_same(query(spark, d), d, sql)


def test_sample_is_prefix_closed(spark, sf001):
    from basketry.operators.quality import sample_keys
    from basketry.sources.tables import read_table
    users = read_table(spark, sf001, "users")
    small = {r.user_id for r in sample_keys(users, n=10).collect()}
    large = {r.user_id for r in sample_keys(users, n=50).collect()}
    assert len(small) == 10 and small <= large


def test_clean_events_stay_clean(spark, scratch):
    """Cleaning usable events again changes and rejects nothing; quarantined ones carry their reason."""
    from pyspark.sql import functions as F
    from basketry.sources.tables import read_raw
    products, users, events = read_raw(spark, os.path.join(data_root(), "odd"))
    odd = events.limit(3).withColumn("interaction_type", F.lit("\u00a0 VIEW\t")).withColumn("rating", F.lit(7.0))  # made up
    out = pq.run_cleaning(spark, events.unionByName(odd), users, products, f"{scratch}/first")
    clean = pq.read_clean_events(spark, f"{scratch}/first")
    rejected = pq.read_clean_events(spark, f"{scratch}/first", "quarantine")
    assert out.count() == clean.count() + rejected.count() and rejected.where("reject_reason is null").count() == 0
    assert rejected.where("interaction_type = 'view' and rating = 7.0 and reject_reason = 'invalid_rating'").count() > 0
    again = pq.run_cleaning(spark, clean.unionByName(clean), users, products, f"{scratch}/second")
    assert again.where("reject_reason is not null").count() == 0
    assert clean.exceptAll(again.drop("reject_reason")).count() == again.drop("reject_reason").exceptAll(clean).count() == 0
