"""Monitoring: equivalent SQL on the request log, brute force for windows, hand cases for costs and health."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import monitoring as mo
from basketry.plans import monitoring as pm
from basketry.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same

SQL_CASES = [
    ("request_facts", pm.request_facts, pm.REQUEST_FACTS_SQL),
    ("trailing_metrics", pm.trailing_metrics, pm.TRAILING_METRICS_SQL),
    ("alert_incidents", pm.alert_incidents, pm.ALERT_INCIDENTS_SQL),
    ("cost_analysis", pm.cost_analysis, pm.COST_ANALYSIS_SQL),
    ("cost_advice", pm.cost_advice, pm.COST_ADVICE_SQL),
    ("model_metrics", pm.model_metrics, pm.MODEL_METRICS_SQL),
    ("model_grades", pm.model_grades, pm.MODEL_GRADES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_equivalent_sql(spark, folder, name, query, sql):
    d = os.path.join(data_root(), folder)
    assert_same(query(spark, d), d, sql)


T0 = dt.datetime(2026, 6, 20, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = ("request_id string, timestamp timestamp, model string, response_time_ms double, success boolean, "
          "user_action string, conversion_value double, accuracy_score double")


def _log(spark, rows):
    # Request rows made up by each test.
    return spark.createDataFrame(rows, SCHEMA)


def test_cost_hand_case(spark):
    rows = [(f"r{i}", T0 + dt.timedelta(seconds=i), "cf", 10.0, True, "purchase" if i < 5 else None,
             10.0 if i < 5 else 0.0, 0.9) for i in range(100)]
    c = mo.cost_analysis(mo.request_facts(_log(spark, rows))).first()
    assert c.cost_per_hour == pytest.approx(1.4)
    assert c.estimated_daily_cost == pytest.approx(33.6)
    assert c.estimated_monthly_cost == pytest.approx(1008.0)
    assert c.roi_ratio == pytest.approx(428.571429, rel=1e-6)


def test_health_hand_case(spark):
    dash = spark.createDataFrame([(100, 120.0, 0.0, 0.0, 10.0 / 60 * 0 + 0.0, 0.0, 0.0, 100)],
                                 "window_rows long, avg_response_time_ms double, p95_response_time_ms double, "
                                 "error_rate double, requests_per_minute double, conversion_rate double, "
                                 "total_revenue double, total_requests long")
    # ROI 1: revenue per hour equal to the hourly cost of 0.2 at zero traffic.
    dash = dash.withColumn("total_revenue", F.lit(0.2 / 12))
    flags = spark.createDataFrame([("cf",)], "model string")
    h = mo.health_summary(dash, flags).first()
    assert h.roi_ratio == pytest.approx(1.0)
    assert (h.health_score, h.status) == (55, "poor")
    assert h.issues == ["high_response_time", "models_need_retraining", "low_roi"]


def test_trailing_window_is_inclusive_and_shared_by_equal_times(spark):
    rules = spark.createDataFrame([("response_time", 100.0, 200.0, 1, 2, "above")],
                                  "metric_type string, warning_threshold double, critical_threshold double, "
                                  "window_minutes int, min_samples int, direction string")
    rows = [("a", T0, "cf", 100.0, True, None, 0.0, None),
            ("b", T0 + dt.timedelta(minutes=1), "cf", 300.0, True, None, 0.0, None),
            ("c", T0 + dt.timedelta(minutes=1), "cf", 200.0, True, None, 0.0, None),
            ("d", T0 + dt.timedelta(minutes=2, seconds=1), "cf", 50.0, True, None, 0.0, None)]
    m = {r.request_id: r for r in mo.trailing_metrics(mo.request_facts(_log(spark, rows)), rules).collect()}
    assert (m["a"].samples, m["a"].value) == (1, None)
    assert (m["b"].samples, m["b"].value) == (3, pytest.approx(200.0))
    assert m["c"].value == pytest.approx(200.0)
    assert (m["d"].samples, m["d"].value) == (1, None)
    alerts = {r.request_id: r for r in mo.threshold_alerts(
        mo.trailing_metrics(mo.request_facts(_log(spark, rows)), rules), rules).collect()}
    assert alerts["b"].severity == "critical"
    assert alerts["b"].message == "response_time critical: 200.000 exceeds 200.0"


def test_retain_recent_counts_copies(spark, sf001):
    log = read_table(spark, sf001, "request_log")
    out = mo.retain_recent(mo.request_facts(log), n=50)
    assert out.count() == log.count()
    assert out.filter("in_global").count() == 50
    per = out.filter("in_model").groupBy("model").count().collect()
    assert all(r["count"] == 50 for r in per)


def test_dashboard_falls_back_to_latest_rows(spark):
    rows = [(f"r{i}", T0 + dt.timedelta(minutes=i), "cf", float(i), True, None, 0.0, 0.9) for i in range(20)]
    facts = mo.request_facts(_log(spark, rows))
    d = mo.dashboard_metrics(facts, T0 + dt.timedelta(hours=2)).first()
    assert (d.window_rows, d.total_requests) == (10, 20)
    assert d.avg_response_time_ms == pytest.approx(14.5)
    empty = mo.dashboard_metrics(facts, T0 - dt.timedelta(hours=1)).first()
    assert (empty.window_rows, empty.total_requests, empty.avg_response_time_ms) == (0, 0, 0.0)


def test_retraining_respects_one_day_gap(spark):
    metrics = spark.createDataFrame([("cf", 150.0, 0.5, 20), ("cb", 150.0, 0.5, 20), ("hybrid", 10.0, 0.95, 20)],
                                    "model string, avg_response_time_ms double, avg_accuracy_score double, "
                                    "total_requests long")
    log = spark.createDataFrame([("cb", T0 - dt.timedelta(hours=3), None)],
                                "model_name string, retrained_at timestamp, trigger string")
    flags = {r.model: r for r in mo.retraining_flags(metrics, log, T0).collect()}
    assert set(flags) == {"cf"}
    assert flags["cf"].reasons == ["accuracy dropped to 50.00%", "response time increased to 150.0ms"]


def test_alert_feed_order_and_counts(spark):
    # Made-up alerts: two requests share the latest time, so rule order decides within one request.
    rows = [("r1", T0, "throughput", "critical", 2.0, 20.0, "m"),
            ("r2", T0 + dt.timedelta(minutes=1), "error_rate", "warning", 0.06, 0.05, "m"),
            ("r2", T0 + dt.timedelta(minutes=1), "response_time", "critical", 250.0, 200.0, "m"),
            ("r3", T0 + dt.timedelta(minutes=1), "conversion_rate", "warning", 0.08, 0.1, "m")]
    alerts = spark.createDataFrame(rows, "request_id string, timestamp timestamp, metric_type string, "
                                         "severity string, current_value double, threshold_value double, message string")
    feed = mo.alert_feed(alerts, n=3).first()
    assert [a.metric_type for a in feed.recent_alerts] == ["conversion_rate", "response_time", "error_rate"]
    assert (feed.critical_count, feed.warning_count, feed.total_alerts) == (1, 2, 4)


def test_incidents_end_after_a_quiet_spell(spark):
    # Made-up alerts around midnight: exactly the gap apart still joins, a moment more does not.
    night = dt.datetime(2026, 6, 20, 23, 57, tzinfo=dt.timezone.utc)
    rows = [("error_rate", 0, "warning", 0.06), ("error_rate", 300, "critical", 0.2), ("error_rate", 300, "warning", 0.07),
            ("error_rate", 601, "warning", 0.08), ("throughput", 601, "warning", 2.0), ("throughput", 700, "warning", 1.5)]
    alerts = spark.createDataFrame([(m, night + dt.timedelta(seconds=s), sev, v) for m, s, sev, v in rows],
                                   "metric_type string, timestamp timestamp, severity string, current_value double")
    rules = spark.createDataFrame([("error_rate", "above"), ("throughput", "below")], "metric_type string, direction string")
    got = mo.alert_incidents(alerts, rules).orderBy("metric_type", "started_at").collect()
    assert [(r.metric_type, r.alerts, r.severity, r.worst_value, (r.ended_at - r.started_at).total_seconds()) for r in got] == [
        ("error_rate", 3, "critical", 0.2, 300.0), ("error_rate", 1, "warning", 0.08, 0.0), ("throughput", 2, "warning", 1.5, 99.0)]
