"""Monitoring queries over the serving request log, and the health report job.

Queries that take an `as_of` use the latest request time of the log when
none is given, so a rerun over the same log gives the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import monitoring as mo
from basketry.session import work_dir
from basketry.sources import sinks
from basketry.sources.tables import read_table

# Equivalent SQL: monitoring facts of every request row.
REQUEST_FACTS_SQL = """
SELECT request_id, "timestamp", model, response_time_ms, success, user_action, conversion_value, accuracy_score,
       NOT success AS error, conversion_value > 0 AS has_conversion, coalesce(user_action, 'no_action') AS action,
       CASE WHEN NOT success THEN 0.0 ELSE accuracy_score END AS accuracy
FROM request_log
"""

# Equivalent SQL: trailing metric of every rule at every request row.
TRAILING_METRICS_SQL = """
WITH f AS (SELECT request_id, "timestamp", response_time_ms, NOT success AS error,
                  conversion_value > 0 AS has_conversion FROM request_log),
t AS (SELECT DISTINCT "timestamp" FROM f),
w AS (SELECT t."timestamp", r.metric_type, r.window_minutes, r.min_samples, count(*) AS samples,
             avg(f.response_time_ms) AS lat, avg(f.error::DOUBLE) AS err, avg(f.has_conversion::DOUBLE) AS conv
      FROM t CROSS JOIN alert_rules r
      JOIN f ON f."timestamp" BETWEEN t."timestamp" - to_minutes(r.window_minutes) AND t."timestamp"
      GROUP BY ALL)
SELECT f.request_id, f."timestamp", w.metric_type, w.samples,
       CASE WHEN w.samples < w.min_samples THEN NULL
            WHEN w.metric_type = 'response_time' THEN w.lat WHEN w.metric_type = 'error_rate' THEN w.err
            WHEN w.metric_type = 'throughput' THEN w.samples / w.window_minutes::DOUBLE
            WHEN w.metric_type = 'conversion_rate' THEN w.conv END AS value
FROM f JOIN w ON f."timestamp" = w."timestamp"
"""

# Equivalent SQL: tumbling five-minute cost windows.
COST_ANALYSIS_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, count(*) AS n,
                  sum(conversion_value) AS rev FROM request_log GROUP BY 1),
c AS (SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, n / 5.0 * 60 AS rph, rev * 12 AS revh FROM w)
SELECT window_start, window_end, rph AS requests_per_hour, 0.2 AS hourly_container_cost,
       0.001 * rph AS hourly_request_cost, 0.2 + 0.001 * rph AS cost_per_hour,
       24 * (0.2 + 0.001 * rph) AS estimated_daily_cost, 30 * 24 * (0.2 + 0.001 * rph) AS estimated_monthly_cost,
       revh AS revenue_per_hour, revh / (0.2 + 0.001 * rph) AS roi_ratio,
       (0.2 + 0.001 * rph) / greatest(rph, 1) AS cost_per_request
FROM c
"""

# Equivalent SQL: advice codes per cost window.
COST_ADVICE_SQL = f"""
WITH c AS ({COST_ANALYSIS_SQL})
SELECT window_start, list_filter([CASE WHEN cost_per_request > 0.01 THEN 'high_cost_per_request' END,
                                  CASE WHEN requests_per_hour < 20 THEN 'low_traffic' END,
                                  CASE WHEN roi_ratio < 2 THEN 'low_roi' END], lambda x: x IS NOT NULL) AS advice
FROM c
"""

# Equivalent SQL: per model, its 20 latest requests at the log's end.
MODEL_METRICS_SQL = """
WITH f AS (SELECT *, CASE WHEN NOT success THEN 0.0 ELSE accuracy_score END AS accuracy FROM request_log),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY "timestamp" DESC, request_id DESC) AS rn FROM f)
SELECT model, avg(response_time_ms) FILTER (WHERE rn <= 20) AS avg_response_time_ms,
       avg(accuracy) FILTER (WHERE rn <= 20) AS avg_accuracy_score, count(*) AS total_requests
FROM r GROUP BY model
"""

# Equivalent SQL: latency grades of the served models.
MODEL_GRADES_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL})
SELECT model, avg_response_time_ms,
       CASE WHEN avg_response_time_ms > 100 THEN 'C' WHEN avg_response_time_ms > 50 THEN 'B' ELSE 'A' END AS grade
FROM m WHERE model IN ('cf', 'cb', 'hybrid')
"""


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.request_facts(read_table(spark, data_dir, "request_log"))


def _latest(facts: DataFrame):
    return facts.agg(F.max("timestamp")).first()[0]


def request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring facts of every request row."""
    return _facts(spark, data_dir)


def retain_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest thousand requests overall and per model."""
    return mo.retain_recent(_facts(spark, data_dir))


def trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert rule's trailing metric at every request."""
    return mo.trailing_metrics(_facts(spark, data_dir), read_table(spark, data_dir, "alert_rules"))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, rules = _facts(spark, data_dir), read_table(spark, data_dir, "alert_rules")
    return mo.threshold_alerts(mo.trailing_metrics(facts, rules), rules)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the alerts that the trailing metrics raise at each request to a new alert log, and returns the log."""
    return write_alerts(spark, read_table(spark, data_dir, "request_log"), read_table(spark, data_dir, "alert_rules"),
                        f"{work_dir(spark, 'alert_log')}/alerts")


# Equivalent SQL: alerts merged into incidents that a quiet spell of more than five minutes ends.
ALERT_INCIDENTS_SQL = f"""
WITH m AS ({TRAILING_METRICS_SQL}),
v AS (SELECT m.metric_type, m."timestamp" AS t, m.value, r.direction,
             CASE WHEN direction = 'above' THEN value >= critical_threshold ELSE value <= critical_threshold END AS critical,
             CASE WHEN direction = 'above' THEN value >= warning_threshold ELSE value <= warning_threshold END AS warning
      FROM m JOIN alert_rules r USING (metric_type) WHERE value IS NOT NULL),
a AS (SELECT * FROM v WHERE critical OR warning),
o AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 5 MINUTE, true)::INT AS opens FROM a WINDOW w AS (PARTITION BY metric_type ORDER BY t)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY metric_type ORDER BY t) AS incident FROM o)
SELECT metric_type, min(t) AS started_at, max(t) AS ended_at, count(*) AS alerts,
       CASE WHEN bool_or(critical) THEN 'critical' ELSE 'warning' END AS severity,
       CASE WHEN any_value(direction) = 'above' THEN max(value) ELSE min(value) END AS worst_value
FROM i GROUP BY metric_type, incident
"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log's alerts merged into incidents."""
    return mo.alert_incidents(_alerts(spark, data_dir), read_table(spark, data_dir, "alert_rules"))


def write_alerts(spark: SparkSession, requests: DataFrame, rules: DataFrame, alert_log: str) -> DataFrame:
    """Append the alerts of a request batch to the append-only alert log."""
    alerts = mo.threshold_alerts(mo.trailing_metrics(mo.request_facts(requests), rules), rules)
    sinks.append_log(alerts, alert_log)
    return spark.read.parquet(alert_log)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current serving figures at the log's latest request."""
    facts = _facts(spark, data_dir)
    return mo.dashboard_metrics(facts, _latest(facts))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the mean latency and accuracy of its twenty latest requests."""
    facts = _facts(spark, data_dir)
    return mo.model_metrics(facts, _latest(facts))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty latest alerts with severity counts and the total."""
    return mo.alert_feed(_alerts(spark, data_dir))


def model_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency grade of each served model."""
    facts = _facts(spark, data_dir)
    return mo.model_grades(mo.model_metrics(facts, _latest(facts)))


def retraining_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models that need retraining at the log's latest request."""
    facts = _facts(spark, data_dir)
    as_of = _latest(facts)
    return mo.retraining_flags(mo.model_metrics(facts, as_of), read_table(spark, data_dir, "retrain_log"), as_of)


def cost_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, revenue rate and return per five-minute window."""
    return mo.cost_analysis(_facts(spark, data_dir))


def cost_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost advice per five-minute window."""
    return mo.cost_advice(mo.cost_analysis(_facts(spark, data_dir)))


def health_report(facts: DataFrame, retrain_log: DataFrame, as_of) -> DataFrame:
    dash = mo.dashboard_metrics(facts, as_of)
    flags = mo.retraining_flags(mo.model_metrics(facts, as_of), retrain_log, as_of)
    return mo.health_summary(dash, flags)


def run_health_report(spark: SparkSession, requests: DataFrame, retrain_log: DataFrame, as_of,
                      output_dir: str) -> DataFrame:
    """Compute the health summary at as_of and write it as one JSON record."""
    report = health_report(mo.request_facts(requests), retrain_log, as_of)
    report = spark.createDataFrame(report.collect(), report.schema)
    token = sinks.new_run_token()
    sinks.commit_run(report, output_dir, token)
    return report


def monitoring_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health report at the log's latest request, written to a fresh work folder."""
    requests = read_table(spark, data_dir, "request_log")
    as_of = requests.agg(F.max("timestamp")).first()[0]
    return run_health_report(spark, requests, read_table(spark, data_dir, "retrain_log"), as_of,
                             work_dir(spark, "health"))
