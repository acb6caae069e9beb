"""The retraining job on made-up flags: new versions, the extended log, and no second round on one day."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from basketry.operators import monitoring as mo
from basketry.plans import retraining as rt
from basketry.plans.collaborative import load_cf_model
from basketry.plans.content import load_content_model
from basketry.sources import sinks
from basketry.sources.tables import read_tables
from tests.conftest import data_root

AS_OF = dt.datetime(2026, 6, 29, 12, 0, 0, 700_000)


def test_flagged_models_are_refitted_once(spark, scratch):
    users, inter, prod, log = read_tables(spark, os.path.join(data_root(), "odd"), "users", "interactions", "products", "retrain_log")
    metrics = spark.createDataFrame([("hybrid", 10.0, 0.5), ("cb", 500.0, 0.9), ("hybrid_v2", 10.0, 0.1), ("cf", 10.0, 0.9)],
                                    "model string, avg_response_time_ms double, avg_accuracy_score double")
    log = log.where("model_name not in ('hybrid', 'cb', 'hybrid_v2')")
    flags = mo.retraining_flags(metrics, log, AS_OF)
    got = {r.model: r for r in rt.run_retraining(spark, flags, log, users, inter, prod, AS_OF, scratch).collect()}
    assert {m: (r.status, r.retrained_parts) for m, r in got.items()} == {
        "hybrid": ("completed", ["collaborative", "content_based"]), "cb": ("completed", ["content_based"]), "hybrid_v2": ("skipped", [])}
    assert got["cb"].job_id == "retrain_cb_1782734400"
    assert got["cb"].rmse is None and got["cb"].trained_profiles == got["hybrid"].trained_profiles > 0
    assert got["hybrid"].trained_pairs > 0 and got["hybrid"].rmse > 0 and got["hybrid_v2"].trained_profiles is None
    assert load_cf_model(spark, f"{scratch}/collaborative").rank == 50
    assert load_content_model(spark, f"{scratch}/content_based")[0].count() == prod.count()

    written = sinks.read_dataset(spark, scratch, "retrain_log")
    assert written.exceptAll(log).count() == 2 and log.exceptAll(written).count() == 0
    again = mo.retraining_flags(metrics, written, AS_OF)
    assert [r.model for r in again.collect()] == ["hybrid_v2"]


def test_unsound_fits_never_become_current(spark, scratch, monkeypatch):
    users, inter, prod = read_tables(spark, os.path.join(data_root(), "odd"), "users", "interactions", "products")
    card = spark.createDataFrame([(5, float("nan"))], "n_pairs long, rmse double")
    monkeypatch.setattr(rt, "fit_cf", lambda _: (None, None))
    monkeypatch.setattr(rt, "model_card", lambda *_: card)
    with pytest.raises(ValueError, match="current version stays"):
        rt.refit_collaborative(spark, users, inter, prod, scratch)
    assert sinks.latest_run(spark, scratch) is None
