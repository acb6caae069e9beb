"""Two-pass exact percentiles against NumPy, including heavy ties and tiny groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketry.operators.quantiles import exact_percentiles


def test_matches_numpy_per_group(spark):
    rnd = random.Random(5)
    rows = []
    # Made-up groups: a large one with heavy ties, a continuous one, a one-value and a two-value group.
    rows += [("big", float(rnd.choice([10, 20, 20, 20, 30]) + rnd.choice([0.0, 0.5]))) for _ in range(30000)]
    rows += [("cont", rnd.gauss(100, 15)) for _ in range(20000)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    by = {}
    for g, v in rows:
        by.setdefault(g, [])
        if v is not None:
            by[g].append(v)
    assert set(got) == set(by)
    for g, vals in by.items():
        for i, p in enumerate(probs):
            if not vals:
                assert got[g][f"p{i}"] is None
            else:
                assert got[g][f"p{i}"] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_whole_table(spark):
    df = spark.range(1, 1001).selectExpr("CAST(id AS DOUBLE) AS v")
    r = exact_percentiles(df, [], "v", [0.25, 0.75]).first()
    assert (r.p0, r.p1) == (pytest.approx(250.75), pytest.approx(750.25))
