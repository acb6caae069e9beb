"""Stream jobs against their batch definitions, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from basketry.operators import monitoring as mo
from basketry.sources import schemas
from basketry.streaming import alerts as sa
from basketry.streaming import model_metrics as smm

T0 = dt.datetime(2026, 6, 20, tzinfo=dt.timezone.utc)


def _requests(n: int, seed: int = 7):
    """Made-up request log rows in time order, with repeated rows and equal timestamps."""
    rnd = random.Random(seed)
    rows, t = [], T0
    for i in range(n):
        t += dt.timedelta(seconds=rnd.choice([0, 5, 20, 40]))
        ok = rnd.random() > 0.1
        buy = rnd.random() < 0.1
        rows.append({"request_id": f"r{i:05d}", "timestamp": t, "model": rnd.choice(["cf", "cb", "hybrid"]),
                     "response_time_ms": rnd.uniform(10, 300), "success": ok,
                     "user_action": "purchase" if buy else None, "conversion_value": 20.0 if buy else 0.0,
                     "accuracy_score": rnd.choice([None, 0.7, 0.9])})
        if i % 50 == 0:
            rows.append(dict(rows[-1]))
    return rows


def _write(rows, schema, folder, chunks, start=0):
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, {"string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC"),
                                        "double": pa.float64(), "boolean": pa.bool_(), "bigint": pa.int64()}
                               .get(f.dataType.simpleString(), pa.string())) for f in schema.fields
                              if not f.dataType.simpleString().startswith("array")])
    step = -(-len(rows) // chunks)
    for k, i in enumerate(range(0, len(rows), step)):
        path = os.path.join(folder, f"part-{start + k:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows[i:i + step], schema=arrow_schema), path)
        os.utime(path, (1_700_000_000 + start + k,) * 2)


RULES = [("response_time", 100.0, 200.0, 5, 3, "above"), ("error_rate", 0.05, 0.1, 5, 3, "above"),
         ("throughput", 3.0, 1.0, 10, 1, "below"), ("conversion_rate", 0.1, 0.05, 30, 5, "below")]
RULE_SCHEMA = ("metric_type string, warning_threshold double, critical_threshold double, window_minutes int, "
               "min_samples int, direction string")


def _heartbeat(rows, gap_minutes):
    # A row far past the data so that every data window closes.
    hb = dict(rows[-1])
    hb.update(request_id="zz-heartbeat", timestamp=rows[-1]["timestamp"] + dt.timedelta(minutes=gap_minutes))
    return hb


def test_alert_stream_equals_batch_and_survives_restart(spark, scratch):
    rows = _requests(600)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    src = f"{scratch}/src"
    _write(rows[:300], schemas.REQUEST_LOG, src, 3)
    q = sa.run_stream_alerts(spark, src, rules, f"{scratch}/sink", f"{scratch}/ck")
    q.awaitTermination()
    _write(rows[300:] + [_heartbeat(rows, 120)], schemas.REQUEST_LOG, src, 3, start=3)
    q = sa.run_stream_alerts(spark, src, rules, f"{scratch}/sink", f"{scratch}/ck")
    q.awaitTermination()
    last = rows[-1]["timestamp"]
    got = sa.read_alerts(spark, f"{scratch}/sink").filter(F.col("window_start") <= F.lit(last))
    facts = mo.request_facts(spark.createDataFrame(rows, schemas.REQUEST_LOG))
    want = sa.window_alerts(facts, mo.rule_list(rules), None)
    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    g, w = rounded(got.collect()), rounded(want.collect())
    assert len(w) > 0
    assert g == w


def test_model_metric_stream_equals_batch_whatever_the_arrival_order(spark, scratch):
    rows = _requests(400)
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    _write(shuffled, schemas.REQUEST_LOG, f"{scratch}/src", 5)
    smm.run_stream_model_metrics(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    got = {r.model: r for r in smm.read_model_metrics(spark, f"{scratch}/sink").collect()}
    facts = mo.request_facts(spark.createDataFrame(rows, schemas.REQUEST_LOG))
    want = {r.model: r for r in mo.model_metrics(facts).collect()}
    assert set(got) == set(want)
    for m in want:
        assert got[m].total_requests == want[m].total_requests
        assert got[m].avg_response_time_ms == pytest.approx(want[m].avg_response_time_ms)
        assert got[m].avg_accuracy_score == pytest.approx(want[m].avg_accuracy_score)


def test_window_alert_definition_matches_brute_force(spark):
    rows = _requests(500, seed=9)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    facts = mo.request_facts(spark.createDataFrame(rows, schemas.REQUEST_LOG))
    got = {(r.window_start, r.metric_type): (r.samples, r.severity) for r in
           sa.window_alerts(facts, mo.rule_list(rules), None).collect()}
    want = {}
    t_min = min(r["timestamp"] for r in rows).replace(second=0, microsecond=0)
    t_max = max(r["timestamp"] for r in rows)
    for metric, warn, crit, minutes, min_samples, direction in RULES:
        start = t_min - dt.timedelta(minutes=minutes - 1)
        while start <= t_max:
            end = start + dt.timedelta(minutes=minutes)
            inside = [r for r in rows if start <= r["timestamp"] < end]
            n = len(inside)
            if n and n >= min_samples:
                value = {"response_time": sum(r["response_time_ms"] for r in inside) / n,
                         "error_rate": sum(not r["success"] for r in inside) / n,
                         "throughput": n / minutes,
                         "conversion_rate": sum(r["conversion_value"] > 0 for r in inside) / n}[metric]
                above = direction == "above"
                hit = (lambda t: value >= t) if above else (lambda t: value <= t)
                sev = "critical" if hit(crit) else "warning" if hit(warn) else None
                if sev:
                    want[(start.replace(tzinfo=None), metric)] = (n, sev)
            start += dt.timedelta(minutes=1)
    got = {(k[0].replace(tzinfo=None), k[1]): v for k, v in got.items()}
    assert len(want) > 0
    assert got == want


def test_model_metric_stream_restarts_from_checkpoint(spark, scratch):
    rows = _requests(300, seed=21)
    src = f"{scratch}/src"
    _write(rows[:150], schemas.REQUEST_LOG, src, 2)
    smm.run_stream_model_metrics(spark, src, f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    _write(rows[150:], schemas.REQUEST_LOG, src, 2, start=2)
    smm.run_stream_model_metrics(spark, src, f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    got = {r.model: r for r in smm.read_model_metrics(spark, f"{scratch}/sink").collect()}
    facts = mo.request_facts(spark.createDataFrame(rows, schemas.REQUEST_LOG))
    want = {r.model: r for r in mo.model_metrics(facts).collect()}
    assert set(got) == set(want)
    for m in want:
        assert got[m].total_requests == want[m].total_requests
        assert got[m].avg_response_time_ms == pytest.approx(want[m].avg_response_time_ms)


def test_stream_state_is_not_split_like_a_large_batch(spark, scratch):
    _write(_requests(100), schemas.REQUEST_LOG, f"{scratch}/src", 1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = smm.run_stream_model_metrics(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()
    parts = {state["numShufflePartitions"] for p in query.recentProgress for state in p["stateOperators"]}
    assert parts == {max(8, spark.sparkContext.defaultParallelism)}
