"""The retraining job: refits the models that monitoring flags and saves them as new versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketry.operators import monitoring as mo
from basketry.plans.collaborative import fit_cf, model_card, save_cf_model
from basketry.plans.content import train_content_model
from basketry.session import work_dir
from basketry.sources import sinks
from basketry.sources.tables import read_table, read_tables

# What each served model consists of. Other names have no trainer.
PARTS = {"cf": ["collaborative"], "cb": ["content_based"], "hybrid": ["collaborative", "content_based"]}
RESULT = ("job_id string, model string, reasons array<string>, retrained_parts array<string>, status string, "
          "trained_pairs bigint, rmse double, trained_profiles bigint")


def refit_collaborative(spark: SparkSession, users: DataFrame, interactions: DataFrame, products: DataFrame, model_dir: str) -> Row:
    """Fit, evaluate and save a new collaborative version; one whose error is no number never becomes current."""
    cells, model = fit_cf(interactions)
    card = model_card(users, products, cells, model)
    card = spark.createDataFrame(card.collect(), card.schema)  # one row, evaluated before the version is committed
    row = card.first()
    if row.n_pairs and not 0 <= row.rmse < float("inf"):
        raise ValueError(f"the refitted collaborative model has an error of {row.rmse}; the current version stays")
    save_cf_model(spark, model, card, model_dir)
    return row


def run_retraining(spark: SparkSession, flags: DataFrame, retrain_log: DataFrame, users: DataFrame, interactions: DataFrame,
                   products: DataFrame, as_of: dt.datetime, output_dir: str) -> DataFrame:
    """Refit the flagged models, save new versions and write the extended retraining log; one row per flagged model.

    Each part is fitted once, however many models share it, under
    `<output_dir>/collaborative` and `<output_dir>/content_based`. The log is written
    last: a run that stops before leaves its models flagged.
    """
    flagged = flags.select("model", "reasons").orderBy("model").collect()  # one row per served model
    wanted = {part for f in flagged for part in PARTS.get(f.model, [])}
    root = output_dir.rstrip("/")
    cf_card = refit_collaborative(spark, users, interactions, products, f"{root}/collaborative") if "collaborative" in wanted else None
    cb_card = train_content_model(spark, products, interactions, f"{root}/content_based").first() if "content_based" in wanted else None
    second = F.floor(F.unix_micros(F.lit(as_of).cast("timestamp")) / 1_000_000)
    epoch = spark.range(1).select(second).first()[0]
    rows = []
    for f in flagged:
        parts = PARTS.get(f.model, [])
        pairs, rmse = (cf_card.n_pairs, cf_card.rmse) if "collaborative" in parts else (None, None)
        rows.append((f"retrain_{f.model}_{epoch}", f.model, f.reasons, parts, "completed" if parts else "skipped", pairs, rmse,
                     cb_card.n_profiles if "content_based" in parts else None))
    result = spark.createDataFrame(rows, RESULT)
    done = result.filter(F.col("status") == "completed").select(
        F.col("model").alias("model_name"), F.lit(as_of).cast("timestamp").alias("retrained_at"),
        F.concat(F.lit("monitoring: "), F.array_join("reasons", "; ")).alias("trigger"))
    token = sinks.new_run_token()
    sinks.write_dataset(retrain_log.unionByName(done), root, "retrain_log", token)
    sinks.commit_run(result, root, token)
    return result


def retraining_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain what the request log of `data_dir` calls for at its latest request, into a fresh work folder."""
    users, inter, prod, log = read_tables(spark, data_dir, "users", "interactions", "products", "retrain_log")
    facts = mo.request_facts(read_table(spark, data_dir, "request_log"))
    as_of = facts.agg(F.max("timestamp")).first()[0]
    flags = mo.retraining_flags(mo.model_metrics(facts, as_of), log, as_of)
    return run_retraining(spark, flags, log, users, inter, prod, as_of, work_dir(spark, "retraining"))
