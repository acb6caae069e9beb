"""Property tests on small generated inputs: shares, partition independence."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import features as fe
from basketry.sources import schemas

# Made-up event rows: a few users and categories, nulls allowed.
EVENTS = st.lists(st.tuples(st.sampled_from(["U1", "U2", "U3", None]), st.sampled_from(["P1", "P2", None]),
                            st.sampled_from(["view", "like", "purchase", "View", None]),
                            st.sampled_from(["Audio", "Phones", None])), min_size=1, max_size=40)


def _frame(spark, rows):
    import datetime as dt
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    data = [(u, p, k, None, t, 10.0, c) for u, p, k, c in rows]
    return spark.createDataFrame(data, schemas.INTERACTIONS)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS)
def test_category_shares_sum_to_at_most_one(spark, rows):
    prefs = fe.category_preference(_frame(spark, rows)).collect()
    totals = defaultdict(float)
    for r in prefs:
        totals[r.user_id] += r.category_preference_score
    has_null = {u for u, _, _, c in rows if u is not None and c is None}
    for u, s in totals.items():
        if u in has_null:
            assert s < 1.0 + 1e-12
        else:
            assert abs(s - 1.0) < 1e-12


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS)
def test_pair_matrix_does_not_depend_on_partitioning(spark, rows):
    df = _frame(spark, rows)
    a = sorted(map(tuple, fe.user_item_matrix(df).collect()), key=str)
    b = sorted(map(tuple, fe.user_item_matrix(df.repartition(7)).collect()), key=str)
    assert a == b
