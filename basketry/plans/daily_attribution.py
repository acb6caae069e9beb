"""Nightly merge of new exposures and actions into a saved table of attributed exposures.

The table is stored by exposure date. Its manifest names, for every date, the run that last wrote it, so a night writes
only its own date and the earlier dates whose winning actions changed; all other dates stay as they are. An action that
comes before its exposure waits in a table of its own until the exposure arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from basketry.session import work_dir, written
from basketry.sources import sinks
from basketry.sources.tables import read_table

TABLE, WAITING = "attributed_exposures", "waiting_actions"
MANIFEST_SCHEMA = ("days array<struct<day: date, run: string, exposures: bigint, conversion_value: double>>, "
                   "waiting array<struct<day: date, run: string>>")
REPORT_SCHEMA = ("batch_date date, new_exposures bigint, changed_exposures bigint, total_exposures bigint, "
                 "total_conversion_value double")
ACTION = "struct<at: timestamp, action_id: bigint, action: string, clicked_items: array<string>, conversion_value: double>"
WAITING_SCHEMA = f"experiment_id string, request_id string, winner {ACTION}"
TABLE_SCHEMA = ("experiment_id string, request_id string, timestamp timestamp, user_id string, model string, response_time_ms double, "
                f"recommendations array<struct<product_id: string, score: double, reason: string>>, winner {ACTION}")
REQUEST = ["experiment_id", "request_id"]


def utc_day(at: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def last_actions(actions: DataFrame) -> DataFrame:
    """Each request's last action by time, then action id: structs compare field by field."""
    return actions.groupBy(*REQUEST).agg(F.max(F.struct(
        F.col("timestamp").alias("at"), "action_id", "action", "clicked_items", "conversion_value")).alias("winner"))


def _state(spark: SparkSession, root: str) -> tuple[dict, dict]:
    """(day -> (run, exposures, value), day -> run of its waiting actions) of the latest committed night."""
    token = sinks.latest_run(spark, root)
    if token is None:
        return {}, {}
    row = spark.read.schema(MANIFEST_SCHEMA).json(sinks.dataset_path(root, sinks.MANIFEST, token)).first()
    return {d.day: (d.run, d.exposures, d.conversion_value) for d in row.days or []}, {w.day: w.run for w in row.waiting or []}


def _saved(spark: SparkSession, root: str, days: dict) -> DataFrame:
    """The saved rows of `days`, with their date in `day`."""
    if not days:
        return spark.createDataFrame([], TABLE_SCHEMA).withColumn("day", F.lit(None).cast("date"))
    paths = [f"{sinks.dataset_path(root, TABLE, run)}/day={day}" for day, (run, *_) in sorted(days.items())]
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths).withColumn("day", utc_day("timestamp"))


def read_attributed(spark: SparkSession, root: str) -> DataFrame:
    """The saved table in the form of `attribute_actions`."""
    return _saved(spark, root, _state(spark, root)[0]).select(
        *REQUEST, "timestamp", "user_id", "model", "response_time_ms", "recommendations", F.col("winner.action").alias("user_action"),
        F.coalesce("winner.clicked_items", F.array().cast("array<string>")).alias("clicked_items"),
        F.coalesce("winner.conversion_value", F.lit(0.0)).alias("conversion_value"))


def merge_day(spark: SparkSession, root: str, day: dt.date, exposures: DataFrame, actions: DataFrame, arms: DataFrame) -> tuple:
    """Merge one date's exposures and actions into the table under `root`; returns the report row of the night.

    Merging a date again changes nothing.
    """
    days, waiting = _state(spark, root)
    token = sinks.new_run_token()
    latest = last_actions(actions)
    # The saved requests that today's actions belong to, and whether they get a new winner.
    order = lambda w: F.struct(F.col(f"{w}.at"), F.col(f"{w}.action_id"))
    newer = F.col("winner").isNull() | (order("_new") > order("winner"))
    met = written(_saved(spark, root, days).join(latest.withColumnRenamed("winner", "_new"), REQUEST)
                  .select(*REQUEST, "day", newer.alias("newer")), "attribution_matches")
    changed = {r.day: r["count"] for r in met.filter("newer").groupBy("day").count().collect()}  # a row per date

    known = F.broadcast(arms.select("experiment_id").distinct())
    fresh = exposures.join(known, "experiment_id", "left_semi").dropDuplicates(["request_id"])
    if day in days:
        fresh = fresh.join(_saved(spark, root, {day: days[day]}).select("request_id"), "request_id", "left_anti")
    candidates = latest
    if waiting:
        early = [sinks.dataset_path(root, WAITING, run) for run in waiting.values()]
        candidates = latest.unionByName(spark.read.schema(WAITING_SCHEMA).parquet(*early)).groupBy(*REQUEST).agg(F.max("winner").alias("winner"))
    fresh = fresh.join(candidates, REQUEST, "left").withColumn("day", F.lit(day))
    added = fresh.count()

    rewritten = {d: days[d] for d in days if d in changed or (added and d == day)}
    columns = [*REQUEST, "timestamp", "user_id", "model", "response_time_ms", "recommendations", "winner", "day"]
    rows = fresh.select(*columns)
    if rewritten:
        old = _saved(spark, root, rewritten).join(latest.withColumnRenamed("winner", "_new"), REQUEST, "left")
        rows = rows.unionByName(old.withColumn("winner", F.greatest("winner", "_new")).select(*columns))
    if added or rewritten:
        rows.write.partitionBy("day").parquet(sinks.dataset_path(root, TABLE, token))
        now = spark.read.schema(f"{TABLE_SCHEMA}, day date").parquet(sinks.dataset_path(root, TABLE, token))
        totals = now.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("winner.conversion_value"), F.lit(0.0)).alias("value"))
        days |= {r.day: (token, r.n, r.value) for r in totals.collect()}  # a row per date

    unmet = latest.join(met, REQUEST, "left_anti").join(fresh.select(*REQUEST), REQUEST, "left_anti")
    sinks.write_dataset(unmet, root, WAITING, token)
    waiting[day] = token
    manifest = [([(d, *part) for d, part in sorted(days.items())], sorted(waiting.items()))]
    sinks.commit_run(spark.createDataFrame(manifest, MANIFEST_SCHEMA), root, token)
    return (day, added, sum(n for d, n in changed.items() if d != day), sum(n for _, n, _ in days.values()),
            float(sum(v for *_, v in days.values())))


def run_daily_updates(spark: SparkSession, exposures: DataFrame, actions: DataFrame, arms: DataFrame, root: str) -> DataFrame:
    """Merge every date of the two logs in order, one night after another; one report row per date."""
    logs = []
    for log, name in ((exposures, "exposures_by_day"), (actions, "actions_by_day")):
        path = work_dir(spark, name)
        log.withColumn("day", utc_day("timestamp")).write.partitionBy("day").parquet(path)
        logs.append(spark.read.schema(StructType([*log.schema, StructField("day", DateType())])).parquet(path))
    dates = sorted(r.day for r in logs[0].select("day").union(logs[1].select("day")).distinct().collect())
    report = [merge_day(spark, root, day, *(log.filter(F.col("day") == F.lit(day)).drop("day") for log in logs), arms) for day in dates]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def daily_attribution_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly merges over all dates of `data_dir`, into a new table."""
    return run_daily_updates(spark, *(read_table(spark, data_dir, t) for t in ("exposures", "actions", "experiment_arms")),
                             work_dir(spark, "daily_attribution"))
