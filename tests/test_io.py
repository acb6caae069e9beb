"""Connectors: the raw tables survive a CSV round trip exactly, odd rows included."""

from __future__ import annotations

import os

import pytest

from basketry.plans.io import raw_csv_round_trip
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip_is_exact(spark, folder):
    rows = {r.table_name: r for r in raw_csv_round_trip(spark, os.path.join(data_root(), folder)).collect()}
    assert set(rows) == {"products", "users", "interactions"}
    for r in rows.values():
        assert r.exact and r.rows == r.rows_back > 0, r
