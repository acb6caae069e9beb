"""Live per-model latency and accuracy over each model's latest requests, in bounded state.

State per model holds at most `last` rows (the latest by event time, then
request id; copies kept separately) and the running row count. Rows are
placed by event time, so late arrivals land where they belong and arrival
order does not change the result. Each batch appends the touched models'
current figures with a version number to a Parquet changelog (exactly once
with the checkpoint); the result table is the latest version per model.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from basketry.operators import monitoring as mo
from basketry.session import start_stream
from basketry.streaming.alerts import read_request_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST = mo.RECENT
OUTPUT_SCHEMA = ("model string, avg_response_time_ms double, avg_accuracy_score double, total_requests long, "
                 "version long")
STATE_SCHEMA = "payload string"


ROWS_SCHEMA = "model string, ts_us long, request_id string, response_time_ms double, accuracy double, others long"


def _latest_rows(last: int):
    """Per task and model: the latest `last` rows, the first of them with the number of `others` left out."""
    def fn(batches):
        kept = None
        for pdf in batches:
            rows = pdf.assign(others=0) if kept is None else pd.concat([kept, pdf.assign(others=0)])
            rows = rows.sort_values(["ts_us", "request_id"], ascending=False)
            n = rows.groupby("model", dropna=False).agg(size=("others", "size"), others=("others", "sum"))
            kept = rows.groupby("model", dropna=False).head(last).assign(others=0)
            first = ~kept.duplicated("model")
            left = n["others"] + (n["size"] - last).clip(lower=0)
            kept.loc[first, "others"] = left.reindex(kept.loc[first, "model"]).to_numpy()
        if kept is not None:
            yield kept
    return fn


def _update(last: int):
    def fn(key, batches, state):
        if state.exists:
            st = json.loads(state.get[0])
        else:
            st = {"rows": [], "total": 0, "version": 0}
        rows = st["rows"]
        for pdf in batches:
            st["total"] += len(pdf) + int(pdf["others"].sum())
            for ts, rid, rt, acc in zip(pdf["ts_us"], pdf["request_id"], pdf["response_time_ms"], pdf["accuracy"]):
                rows.append([int(ts), str(rid), float(rt), None if pd.isna(acc) else float(acc)])
        rows.sort(key=lambda r: (r[0], r[1]), reverse=True)
        st["rows"] = rows[:last]
        st["version"] += 1
        state.update((json.dumps(st),))
        kept = st["rows"]
        accs = [r[3] for r in kept if r[3] is not None]
        yield pd.DataFrame({
            "model": [key[0]],
            "avg_response_time_ms": [sum(r[2] for r in kept) / len(kept) if kept else None],
            "avg_accuracy_score": [sum(accs) / len(accs) if accs else None],
            "total_requests": [st["total"]],
            "version": [st["version"]],
        })
    return fn


def model_metric_updates(facts: DataFrame, last: int = LAST) -> DataFrame:
    """Current figures of every model touched by a batch, with a per-model version."""
    rows = facts.select("model", F.unix_micros("timestamp").alias("ts_us"), "request_id", "response_time_ms",
                        "accuracy")
    # Each task sends at most `last` rows per model on, so a busy model does not pass its whole traffic to one task.
    rows = rows.mapInPandas(_latest_rows(last), ROWS_SCHEMA)
    return rows.groupBy("model").applyInPandasWithState(
        _update(last), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_stream_model_metrics(spark: SparkSession, source: str, sink: str, checkpoint: str, last: int = LAST,
                             max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the per-model metrics stream into its Parquet changelog."""
    facts = mo.request_facts(read_request_stream(spark, source, max_files_per_trigger))
    writer = (model_metric_updates(facts, last).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stream(spark, writer)


def read_model_metrics(spark: SparkSession, sink: str) -> DataFrame:
    """The result table: the latest version of every model's figures."""
    log = spark.read.parquet(sink)
    latest = log.withColumn("_r", F.row_number().over(Window.partitionBy("model").orderBy(F.desc("version"))))
    return latest.filter("_r = 1").select("model", "avg_response_time_ms", "avg_accuracy_score", "total_requests")
