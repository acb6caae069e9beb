"""Serving monitors over a request log, in event time and at an explicit `as_of`.

Trailing windows are evaluated without a global sort: the metric of a
request depends only on its timestamp, so the log is first reduced to one
row per distinct timestamp (combined map-side, so a hot second is one row).
Time is then cut into buckets as wide as the window, and a window's sum is
the running total of its own bucket plus what remains of the bucket before,
so the work grows linearly with the timestamps. "Most recent n" sets use
row_number top-k, which Spark cuts per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.ranking import top_k
from basketry.operators.quantiles import exact_percentile_column

RETAIN = 1000
RECENT = 20
DASHBOARD_MINUTES = 5
DASHBOARD_FALLBACK_ROWS = 10
FEED = 20
INCIDENT_GAP = dt.timedelta(minutes=5)
RULE_ORDER = ("response_time", "error_rate", "throughput", "conversion_rate")
GRADED_MODELS = ("cf", "cb", "hybrid")
GRADES = ((100.0, "C"), (50.0, "B"))  # mean latency above -> grade; else "A"
ACCURACY_FLOOR = 0.8
LATENCY_CEILING_MS = 100.0
MIN_DAYS_BETWEEN_RETRAINS = 1
DEFAULT_LAST_RETRAIN_DAYS = 30
# Cost model: two serving containers at 0.10 an hour plus 0.001 per request.
CONTAINER_COST_PER_HOUR = 2 * 0.10
REQUEST_COST = 0.001
COST_WINDOW = "5 minutes"
COST_WINDOW_MINUTES = 5
# Health score deductions, in issue order.
HEALTH_DEDUCTIONS = (("high_response_time", 20), ("elevated_error_rate", 30), ("models_need_retraining", 15),
                     ("low_roi", 10))
HEALTH_STATUS = ((90, "excellent"), (75, "good"), (60, "fair"))


def _ts(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def request_facts(requests: DataFrame) -> DataFrame:
    """Every request row with error and conversion flags, default action and effective accuracy."""
    return requests.select(
        "request_id", "timestamp", "model", "response_time_ms", "success", "user_action", "conversion_value",
        "accuracy_score", (~F.col("success")).alias("error"), (F.col("conversion_value") > 0).alias("has_conversion"),
        F.coalesce(F.col("user_action"), F.lit("no_action")).alias("action"),
        F.when(~F.col("success"), F.lit(0.0)).otherwise(F.col("accuracy_score")).alias("accuracy"))


def up_to(df: DataFrame, as_of) -> DataFrame:
    return df if as_of is None else df.filter(F.col("timestamp") <= _ts(as_of))


def latest_first() -> list[Column]:
    return [F.desc("timestamp"), F.desc("request_id")]


def retain_recent(facts: DataFrame, n: int = RETAIN, as_of=None) -> DataFrame:
    """Flag the latest n rows overall and per model (each copy counted).

    The oldest row of each latest set is its edge; every row is compared with
    the edges, and only the copies of edge rows need to be numbered.
    """
    rows = up_to(facts, as_of).select("request_id", "timestamp", "model")
    key = F.struct("timestamp", "request_id")

    def edge(by: list[str], name: str) -> DataFrame:
        latest = top_k(rows, by, latest_first(), n).groupBy(*by, key.alias("key")).agg(F.count(F.lit(1)).alias("copies"))
        return latest.groupBy(*by).agg(F.min(F.struct("key", "copies")).alias(name))

    edges = (rows.crossJoin(F.broadcast(edge([], "_global")))  # one row
             .join(edge(["model"], "_model").withColumnRenamed("model", "_m"), F.col("model").eqNullSafe(F.col("_m")), "left"))
    on_edge = (key == F.col("_global.key")) | (key == F.col("_model.key"))
    copy = F.row_number().over(Window.partitionBy("timestamp", "request_id").orderBy(F.lit(0)))
    numbered = edges.filter(~on_edge).withColumn("_copy", F.lit(0)).unionByName(edges.filter(on_edge).withColumn("_copy", copy))
    inside = lambda e: (key > F.col(f"{e}.key")) | ((key == F.col(f"{e}.key")) & (F.col("_copy") <= F.col(f"{e}.copies")))
    return numbered.select("request_id", "timestamp", "model", inside("_global").alias("in_global"), inside("_model").alias("in_model"))


def metric_value(metric: Column, n: Column, lat: Column, err: Column, conv: Column, minutes: Column) -> Column:
    """A rule's metric from window counts and sums; null for unknown metric types."""
    nd = n.cast("double")
    return (F.when(metric == "response_time", lat / nd).when(metric == "error_rate", err / nd)
            .when(metric == "throughput", nd / minutes.cast("double"))
            .when(metric == "conversion_rate", conv / nd))


def per_timestamp(facts: DataFrame) -> DataFrame:
    """Counts and sums per distinct timestamp."""
    return facts.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("response_time_ms").alias("_lat"),
        F.sum(F.col("error").cast("long")).alias("_err"), F.sum(F.col("has_conversion").cast("long")).alias("_conv"))


def rule_list(rules: DataFrame) -> list:
    """The rules of a settings table as rows."""
    return rules.select("metric_type", "warning_threshold", "critical_threshold", "window_minutes", "min_samples",
                        "direction").collect()


def trailing_sums(agg: DataFrame, minutes: int) -> DataFrame:
    """The sums of `agg` (one row per timestamp) over [t - minutes, t] at every t, both ends inclusive."""
    width = minutes * 60_000_000
    sums = ("_n", "_lat", "_err", "_conv")
    us = F.unix_micros("timestamp")
    own = agg.withColumn("_us", us).withColumn("_home", F.floor(us / F.lit(width)))
    upto, onward = (Window.partitionBy("_home").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
                    for o in (F.asc("_us"), F.desc("_us")))
    own = own.select("timestamp", "_home", "_us", F.struct(*[F.sum(c).over(upto).alias(c) for c in sums]).alias("_now"),
                     F.struct(*[F.sum(c).over(onward).alias(c) for c in sums]).alias("_rest"))
    # What a bucket still holds from some row on counts in the next bucket until that row is a full window old.
    old = own.select(F.lit(None).cast("timestamp").alias("timestamp"), (F.col("_home") + 1).alias("_home"),
                     (F.col("_us") + width).alias("_us"), F.lit(None).cast(own.schema["_now"].dataType).alias("_now"), "_rest")
    later = Window.partitionBy("_home").orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, 0)
    both = own.withColumn("_rest", F.lit(None).cast(own.schema["_rest"].dataType)).unionByName(old)
    both = both.withColumn("_rest", F.last("_rest", ignorenulls=True).over(later)).filter(F.col("timestamp").isNotNull())
    return both.select("timestamp", *[(F.col(f"_now.{c}") + F.coalesce(F.col(f"_rest.{c}"), F.lit(0))).alias(c) for c in sums])


def timestamp_metrics(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (distinct timestamp, rule): samples and value over [t - window, t], both ends inclusive."""
    agg = per_timestamp(facts.filter(F.col("timestamp").isNotNull()))
    parts = []
    for rule in rule_list(rules):
        s = trailing_sums(agg, int(rule["window_minutes"]))
        n = F.col("_n")
        value = metric_value(F.lit(rule["metric_type"]), n, F.col("_lat"), F.col("_err"), F.col("_conv"),
                             F.lit(int(rule["window_minutes"])))
        parts.append(s.select("timestamp", F.lit(rule["metric_type"]).alias("metric_type"),
                              n.cast("bigint").alias("samples"),
                              F.when(n >= F.lit(int(rule["min_samples"])), value).alias("value")))
    if not parts:
        return facts.sparkSession.createDataFrame([], "timestamp timestamp, metric_type string, samples bigint, "
                                                      "value double")
    return reduce(DataFrame.unionByName, parts)


def trailing_metrics(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule's metric at every request row over the trailing window ending at it."""
    m = timestamp_metrics(facts, rules)
    return facts.select("request_id", "timestamp").join(m, "timestamp").select(
        "request_id", "timestamp", "metric_type", "samples", "value")


def severity(value: Column, direction: Column, warning: Column, critical: Column) -> tuple[Column, Column]:
    """(severity, threshold met) by the rule direction; nulls when nothing is breached."""
    above = direction == "above"
    crit = F.when(above, value >= critical).otherwise(value <= critical)
    warn = F.when(above, value >= warning).otherwise(value <= warning)
    sev = F.when(crit, "critical").when(warn, "warning")
    thr = F.when(crit, critical).when(warn, warning)
    return sev, thr


def alert_message(metric: Column, sev: Column, value: Column, threshold: Column) -> Column:
    """'<metric> <severity>: <value, 3 decimals> exceeds <threshold in shortest decimal form>'."""
    plain = F.regexp_replace(F.regexp_replace(threshold.cast("string").cast("decimal(38,17)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.concat(metric, F.lit(" "), sev, F.lit(": "), F.format_string("%.3f", value), F.lit(" exceeds "),
                    plain)


def threshold_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per (request row, rule) whose trailing value breaches a threshold."""
    r = F.broadcast(rules.select("metric_type", "warning_threshold", "critical_threshold", "direction"))
    sev, thr = severity(F.col("value"), F.col("direction"), F.col("warning_threshold"), F.col("critical_threshold"))
    a = (metrics.filter(F.col("value").isNotNull()).join(r, "metric_type")
         .select("request_id", "timestamp", "metric_type", sev.alias("severity"), F.col("value").alias("current_value"),
                 thr.alias("threshold_value"))
         .filter(F.col("severity").isNotNull()))
    return a.select("request_id", "timestamp", "metric_type", "severity", "current_value", "threshold_value",
                    alert_message(F.col("metric_type"), F.col("severity"), F.col("current_value"),
                                  F.col("threshold_value")).alias("message"),
                    F.lit(None).cast("string").alias("model_name"))


def _joined_incidents(spans: DataFrame, by: list[str], gap_us: int) -> DataFrame:
    """Spans of alerts joined where no more than the gap lies between one and the next within `by`."""
    order = Window.partitionBy(*by).orderBy("started_at")
    quiet = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    opens = spans.withColumn("_opens", F.coalesce((quiet > gap_us).cast("int"), F.lit(1)))
    numbered = opens.withColumn("_incident", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.bool_or("_critical").alias("_critical"), F.max("_highest").alias("_highest"),
        F.min("_lowest").alias("_lowest")).drop("_incident")


def alert_incidents(alerts: DataFrame, rules: DataFrame, gap: dt.timedelta = INCIDENT_GAP) -> DataFrame:
    """Alerts of one metric merged into incidents; more than `gap` without an alert ends an incident.

    Alerts shrink to one row per instant, then to the incidents of each day. Only
    these meet in one window per metric: at most one for every gap of the time
    covered, however many alerts there are.
    """
    gap_us = gap // dt.timedelta(microseconds=1)
    instants = alerts.groupBy("metric_type", F.col("timestamp").alias("started_at")).agg(
        F.count(F.lit(1)).alias("alerts"), F.bool_or(F.col("severity") == "critical").alias("_critical"),
        F.max("current_value").alias("_highest"), F.min("current_value").alias("_lowest"))
    days = instants.withColumn("ended_at", F.col("started_at")).withColumn("_day", F.to_date("started_at"))
    incidents = _joined_incidents(_joined_incidents(days, ["metric_type", "_day"], gap_us).drop("_day"), ["metric_type"], gap_us)
    return incidents.join(F.broadcast(rules.select("metric_type", "direction")), "metric_type").select(
        "metric_type", "started_at", "ended_at", "alerts", F.when(F.col("_critical"), "critical").otherwise("warning").alias("severity"),
        F.when(F.col("direction") == "above", F.col("_highest")).otherwise(F.col("_lowest")).alias("worst_value"))


def dashboard_window(facts: DataFrame, as_of) -> DataFrame:
    """Rows of the last five minutes up to as_of, or the ten latest rows when that is empty."""
    rows = up_to(facts, as_of)
    recent = rows.filter(F.col("timestamp") >= _ts(as_of) - F.expr(f"INTERVAL {DASHBOARD_MINUTES} MINUTES"))
    if recent.limit(1).count() > 0:
        return recent
    return rows.orderBy(F.desc("timestamp"), F.desc("request_id")).limit(DASHBOARD_FALLBACK_ROWS)


def dashboard_metrics(facts: DataFrame, as_of) -> DataFrame:
    """Current serving figures at as_of (all 0 when nothing precedes it)."""
    win = dashboard_window(facts, as_of)
    m = win.agg(
        F.count(F.lit(1)).alias("window_rows"), F.avg("response_time_ms").alias("avg_response_time_ms"),
        F.avg(F.col("error").cast("double")).alias("error_rate"),
        (F.count(F.lit(1)) / F.lit(float(DASHBOARD_MINUTES))).alias("requests_per_minute"),
        F.avg(F.col("has_conversion").cast("double")).alias("conversion_rate"),
        F.sum("conversion_value").alias("total_revenue"))
    total = up_to(facts, as_of).agg(F.count(F.lit(1)).alias("total_requests"))
    p95 = exact_percentile_column(win, [], "response_time_ms", 0.95, "p95_response_time_ms")
    z = F.lit(0.0)
    return m.crossJoin(total).crossJoin(p95).select(
        "window_rows", F.coalesce("avg_response_time_ms", z).alias("avg_response_time_ms"),
        F.coalesce("p95_response_time_ms", z).alias("p95_response_time_ms"),
        F.coalesce("error_rate", z).alias("error_rate"), "requests_per_minute",
        F.coalesce("conversion_rate", z).alias("conversion_rate"), F.coalesce("total_revenue", z).alias("total_revenue"),
        "total_requests")


def model_metrics(facts: DataFrame, as_of=None, last: int = RECENT) -> DataFrame:
    """Per model: mean latency and accuracy of its latest `last` rows, and its row count."""
    rows = up_to(facts, as_of)
    recent = top_k(rows, ["model"], latest_first(), last)
    m = recent.groupBy("model").agg(F.avg("response_time_ms").alias("avg_response_time_ms"),
                                    F.avg("accuracy").alias("avg_accuracy_score"))
    totals = rows.groupBy("model").agg(F.count(F.lit(1)).alias("total_requests"))
    return m.join(totals, "model").select("model", "avg_response_time_ms", "avg_accuracy_score", "total_requests")


def rule_rank(metric: Column) -> Column:
    expr = None
    for i, name in enumerate(RULE_ORDER):
        expr = F.when(metric == name, i) if expr is None else expr.when(metric == name, i)
    return expr.otherwise(len(RULE_ORDER))


def alert_feed(alerts: DataFrame, as_of=None, n: int = FEED) -> DataFrame:
    """The n latest alerts as structs, their severity counts and the all-time total."""
    rows = up_to(alerts, as_of)
    order = [F.desc("timestamp"), F.desc("request_id"), rule_rank(F.col("metric_type")).asc(), F.asc("metric_type")]
    first = top_k(rows, [], order, n)
    s = F.struct("timestamp", "metric_type", "severity", "current_value", "threshold_value", "message")
    feed = first.agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), s.alias("a")))),
                    lambda x: x["a"]).alias("recent_alerts"),
        F.count(F.when(F.col("severity") == "critical", 1)).alias("critical_count"),
        F.count(F.when(F.col("severity") == "warning", 1)).alias("warning_count"))
    return feed.crossJoin(rows.agg(F.count(F.lit(1)).alias("total_alerts"))).select(
        F.coalesce("recent_alerts", F.array().cast(
            "array<struct<timestamp:timestamp,metric_type:string,severity:string,current_value:double,"
            "threshold_value:double,message:string>>")).alias("recent_alerts"),
        "critical_count", "warning_count", "total_alerts")


def model_grades(metrics: DataFrame) -> DataFrame:
    """Latency grade of each served model."""
    rt = F.col("avg_response_time_ms")
    g = F.when(rt > GRADES[0][0], GRADES[0][1]).when(rt > GRADES[1][0], GRADES[1][1]).otherwise("A")
    return metrics.filter(F.col("model").isin(*GRADED_MODELS)).select("model", "avg_response_time_ms", g.alias("grade"))


def retraining_flags(metrics: DataFrame, retrain_log: DataFrame, as_of) -> DataFrame:
    """Models whose recent accuracy or latency calls for retraining, at most once a day."""
    t = _ts(as_of)
    last = (retrain_log.filter(F.col("retrained_at") <= t).groupBy("model_name")
            .agg(F.max("retrained_at").alias("_last")).withColumnRenamed("model_name", "model"))
    lr = F.coalesce(F.col("_last"), t - F.expr(f"INTERVAL {DEFAULT_LAST_RETRAIN_DAYS} DAYS"))
    days = F.floor((F.unix_micros(t) - F.unix_micros(lr)) / F.lit(86_400_000_000))
    acc, rt = F.col("avg_accuracy_score"), F.col("avg_response_time_ms")
    reasons = F.array_compact(F.array(
        F.when(acc < ACCURACY_FLOOR, F.concat(F.lit("accuracy dropped to "), F.format_string("%.2f", acc * 100.0),
                                              F.lit("%"))),
        F.when(rt > LATENCY_CEILING_MS, F.concat(F.lit("response time increased to "), F.format_string("%.1f", rt),
                                                 F.lit("ms")))))
    return (metrics.join(last, "model", "left").withColumn("last_retrained", lr).withColumn("_days", days)
            .filter(F.col("_days") >= MIN_DAYS_BETWEEN_RETRAINS).withColumn("reasons", reasons)
            .filter(F.size("reasons") > 0)
            .select("model", "reasons", acc.alias("current_accuracy"), rt.alias("current_response_time"),
                    "last_retrained"))


def cost_columns(requests_per_hour: Column, revenue_per_hour: Column) -> dict[str, Column]:
    cph = F.lit(CONTAINER_COST_PER_HOUR) + F.lit(REQUEST_COST) * requests_per_hour
    return {
        "requests_per_hour": requests_per_hour,
        "hourly_container_cost": F.lit(CONTAINER_COST_PER_HOUR),
        "hourly_request_cost": F.lit(REQUEST_COST) * requests_per_hour,
        "cost_per_hour": cph,
        "estimated_daily_cost": cph * 24.0,
        "estimated_monthly_cost": cph * 24.0 * 30.0,
        "revenue_per_hour": revenue_per_hour,
        "roi_ratio": F.try_divide(revenue_per_hour, cph),
        "cost_per_request": cph / F.greatest(requests_per_hour, F.lit(1.0)),
    }


def cost_analysis(facts: DataFrame) -> DataFrame:
    """Cost, revenue rate and return per tumbling five-minute window."""
    per = facts.groupBy(F.window("timestamp", COST_WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("conversion_value").alias("_rev"))
    rph = F.col("_n") / float(COST_WINDOW_MINUTES) * 60.0
    cols = cost_columns(rph, F.col("_rev") * (60.0 / COST_WINDOW_MINUTES))
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c.alias(k) for k, c in cols.items()])


def cost_advice(costs: DataFrame) -> DataFrame:
    """Advice codes per window: high cost per request, low traffic, low return."""
    advice = F.array_compact(F.array(
        F.when(F.col("cost_per_request") > 0.01, F.lit("high_cost_per_request")),
        F.when(F.col("requests_per_hour") < 20, F.lit("low_traffic")),
        F.when(F.col("roi_ratio") < 2, F.lit("low_roi"))))
    return costs.select("window_start", advice.alias("advice"))


def health_summary(dashboard: DataFrame, flags: DataFrame) -> DataFrame:
    """Health score, status and issues from current figures, their costs and retraining flags."""
    n_flags = flags.agg(F.count(F.lit(1)).cast("int").alias("models_flagged"))
    cols = cost_columns(F.col("requests_per_minute") * 60.0, F.col("total_revenue") * (60.0 / DASHBOARD_MINUTES))
    d = dashboard.crossJoin(n_flags).withColumns({"roi_ratio": cols["roi_ratio"],
                                                 "daily_cost_estimate": cols["estimated_daily_cost"]})
    roi = F.coalesce(F.col("roi_ratio"), F.lit(0.0))
    conds = [F.col("avg_response_time_ms") > LATENCY_CEILING_MS, F.col("error_rate") > 0.05,
             F.col("models_flagged") > 0, roi < 2.0]
    score = F.lit(100)
    for (_, pts), c in zip(HEALTH_DEDUCTIONS, conds):
        score = score - F.when(c, F.lit(pts)).otherwise(F.lit(0))
    issues = F.array_compact(F.array(*[F.when(c, F.lit(name)) for (name, _), c in zip(HEALTH_DEDUCTIONS, conds)]))
    status = None
    for edge, name in HEALTH_STATUS:
        status = F.when(F.col("health_score") >= edge, name) if status is None else \
            status.when(F.col("health_score") >= edge, name)
    return (d.withColumn("health_score", score.cast("int")).withColumn("issues", issues)
            .select("health_score", status.otherwise("poor").alias("status"), "issues", "total_requests",
                    "avg_response_time_ms", "conversion_rate", "daily_cost_estimate", "roi_ratio", "models_flagged"))
