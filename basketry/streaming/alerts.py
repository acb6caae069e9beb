"""Live alerting on sliding windows of the request stream.

For every rule, windows of the rule's length start on every whole minute
(half-open [start, end)). Requests are summed per minute, then one sliding
aggregation per rule adds up minute rows, all in one query. With a
watermark, append mode emits each window once, after it closes, and the
Parquet sink with its checkpoint makes a restart neither lose nor repeat
output. The same builder runs on a batch DataFrame, which is
the definition the stream must reproduce.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators import monitoring as mo
from basketry.session import start_stream
from basketry.sources import schemas

DEFAULT_DELAY = "10 minutes"
WINDOW_COLUMNS = ("window_start", "window_end", "metric_type", "samples", "value", "severity", "threshold_value")


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files under `source` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.REQUEST_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def window_alerts(facts: DataFrame, rules: list, delay: str | None = DEFAULT_DELAY) -> DataFrame:
    """Per rule and one-minute-sliding window: samples, value, severity and threshold; breaches only.

    Rows are first summed per minute (one stateful aggregate); each rule's
    sliding windows then add up minute rows, so the work of the sliding step
    grows with elapsed minutes, not with requests.
    rules: rows with metric_type, warning_threshold, critical_threshold, window_minutes, min_samples, direction.
    """
    src = facts.withWatermark("timestamp", delay) if facts.isStreaming and delay else facts
    minutes = (src.groupBy(F.window("timestamp", "1 minute").alias("m"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("response_time_ms").alias("_lat"),
                    F.sum(F.col("error").cast("long")).alias("_err"),
                    F.sum(F.col("has_conversion").cast("long")).alias("_conv"))
               .select(F.window_time("m").alias("_t"), "_n", "_lat", "_err", "_conv"))
    parts = []
    for rule in rules:
        width = int(rule["window_minutes"])
        agg = minutes.groupBy(F.window("_t", f"{width} minutes", "1 minute").alias("w")).agg(
            F.sum("_n").alias("_n"), F.sum("_lat").alias("_lat"), F.sum("_err").alias("_err"),
            F.sum("_conv").alias("_conv"))
        n = F.col("_n")
        value = F.when(n >= F.lit(int(rule["min_samples"])), mo.metric_value(
            F.lit(rule["metric_type"]), n, F.col("_lat"), F.col("_err"), F.col("_conv"), F.lit(width)))
        sev, thr = mo.severity(value, F.lit(rule["direction"]), F.lit(float(rule["warning_threshold"])),
                               F.lit(float(rule["critical_threshold"])))
        parts.append(agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                F.lit(rule["metric_type"]).alias("metric_type"), n.cast("bigint").alias("samples"),
                                value.alias("value"), sev.alias("severity"), thr.alias("threshold_value"))
                     .filter(F.col("severity").isNotNull()))
    if not parts:
        raise ValueError("no alert rules")
    return reduce(DataFrame.unionByName, parts)


def run_stream_alerts(spark: SparkSession, source: str, rules: DataFrame, sink: str, checkpoint: str,
                      delay: str = DEFAULT_DELAY, max_files_per_trigger: int | None = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the alert stream into an append-only Parquet sink; with `available_now` it stops when caught up."""
    facts = mo.request_facts(read_request_stream(spark, source, max_files_per_trigger))
    alerts = window_alerts(facts, mo.rule_list(rules), delay)
    writer = (alerts.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stream(spark, writer)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*WINDOW_COLUMNS)
