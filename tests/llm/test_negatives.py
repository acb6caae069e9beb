"""Hard negatives against brute force, and Strassen's products against plain ones."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import negatives
from basketry.llm.negatives import mine_hard_negatives, strassen

VECTORS = "vec_id long, embedding array<double>, label int, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 64, 70), (0, 4, 9), (40, 41, 39)])
def test_strassen(shape):
    m, k, n = shape
    rng = np.random.default_rng(5)
    for most in (100, 1 << 29):
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
        assert (strassen(a, b, leaf=4) == a @ b).all()


def brute(rows, every, k, n):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in rows if i % every == 0):
        score = {i: sum(x * y for x, y in zip(rows[a][1], v)) for i, (_, v) in rows.items()}
        first = lambda ids, most: sorted(ids, key=lambda i: (-score[i], i))[:most]
        for p in first([i for i in rows if i != a and rows[i][0] == rows[a][0]], k):
            inside = [i for i in rows if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(first(inside, n), 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [7, 1000])
def test_equals_brute_force(spark, monkeypatch, tile):
    """Made-up vectors with ties, a hot label and odd rows, in one tile and in many."""
    for name in ("TILE_ANCHORS", "TILE_ROWS", "STEP"):
        monkeypatch.setattr(negatives, name, tile)
    rng = np.random.default_rng(3)
    rows = [(i, [round(float(x), 1) for x in rng.normal(0.2, 0.4, 3)], int(rng.choice([0, 0, 0, 1, 2])), "x") for i in range(120)]
    rows += [(200, [1.0, None, 0.0], 0, "x"), (205, None, 0, "x"), (210, [float("nan"), 1.0, 1.0], 1, "x"), (None, [1.0, 1.0, 1.0], 1, "x"),
             (215, [1.0, 1.0, 1.0], None, "x"), (220, [0.0, 0.0, 0.0], 1, "x"), (225, [0.5, 0.5, 0.5], 9, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows + rows[:9], VECTORS), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, 5, 5, 10)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).count() == 0
