"""Explicit schemas of the raw tables the jobs read.

Reading with a fixed schema keeps scans cheap (no inference pass) and makes a
drifted input fail loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(
    ("product_id", S), ("name", S), ("category", S), ("brand", S), ("price", D),
    ("rating", D), ("num_reviews", I), ("description", S), ("in_stock", B),
)

USERS = _struct(
    ("user_id", S), ("age", I), ("gender", S), ("location", S), ("signup_date", T.DateType()),
    ("preferred_brands", S), ("spending_power", S), ("avg_purchase_value", D),
    ("total_purchases", I),
)

INTERACTIONS = _struct(
    ("user_id", S), ("product_id", S), ("interaction_type", S), ("rating", D),
    ("timestamp", TS), ("product_price", D), ("product_category", S),
)

RECOMMENDATION = T.StructType([
    T.StructField("product_id", S), T.StructField("score", D), T.StructField("reason", S),
])

EXPERIMENT_ARMS = _struct(
    ("experiment_id", S), ("name", S), ("arm_order", I), ("model", S), ("share", D),
    ("start_date", TS), ("end_date", TS), ("min_sample_size", I), ("confidence_level", D),
)

EXPOSURES = _struct(
    ("experiment_id", S), ("request_id", S), ("timestamp", TS), ("user_id", S), ("model", S),
    ("response_time_ms", D), ("recommendations", T.ArrayType(RECOMMENDATION)),
)

ACTIONS = _struct(
    ("action_id", L), ("experiment_id", S), ("request_id", S), ("timestamp", TS), ("action", S),
    ("clicked_items", T.ArrayType(S)), ("conversion_value", D),
)

REQUEST_LOG = _struct(
    ("request_id", S), ("timestamp", TS), ("model", S), ("response_time_ms", D), ("success", B),
    ("user_action", S), ("conversion_value", D), ("accuracy_score", D),
)

REC_REQUESTS = _struct(
    ("request_id", S), ("timestamp", TS), ("user_id", S), ("model_type", S),
    ("num_recommendations", I),
)

ALERT_RULES = _struct(
    ("metric_type", S), ("warning_threshold", D), ("critical_threshold", D),
    ("window_minutes", I), ("min_samples", I), ("direction", S),
)

RETRAIN_LOG = _struct(("model_name", S), ("retrained_at", TS), ("trigger", S))

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "users": USERS,
    "interactions": INTERACTIONS,
    "experiment_arms": EXPERIMENT_ARMS,
    "exposures": EXPOSURES,
    "actions": ACTIONS,
    "request_log": REQUEST_LOG,
    "rec_requests": REC_REQUESTS,
    "alert_rules": ALERT_RULES,
    "retrain_log": RETRAIN_LOG,
}
