"""Versioned, atomically committed outputs.

A job run writes every dataset under `<root>/<name>/run=<token>` and commits
by writing its one-record JSON manifest under `<root>/_manifest/run=<token>`
last. Readers resolve the latest run that has a committed manifest, so a run
that stops part-way is invisible and a reader never mixes two runs. Nothing
is deleted: earlier versions stay until an operator expires them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def new_run_token() -> str:
    """A time-sortable, unique run token such as `r20260629T101500123456-1a2b3c4d`."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"r{now}-{uuid.uuid4().hex[:8]}"


def dataset_path(root: str, name: str, token: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={token}"


def write_dataset(df: DataFrame, root: str, name: str, token: str, fmt: str = "parquet") -> str:
    """Write one dataset of a run into its own fresh folder."""
    path = dataset_path(root, name, token)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small (one-row) DataFrame as a single JSON record file."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def commit_run(manifest: DataFrame, root: str, token: str) -> None:
    """Commit a run by writing its manifest last."""
    write_json_record(manifest, dataset_path(root, MANIFEST, token))


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Token of the latest committed run under `root`; None if no run was ever committed there.

    Only a missing folder means that. Any other failure to read is raised, so
    that a job never takes an unreadable history for an empty one.
    """
    try:
        runs = spark.read.schema("run string").json(f"{root.rstrip('/')}/{MANIFEST}").select("run")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = runs.agg(F.max("run")).first()
    return row[0] if row else None


def committed_run(spark: SparkSession, root: str) -> str:
    """Token of the latest committed run; raises an error if there is none."""
    token = latest_run(spark, root)
    if token is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return token


def read_dataset(spark: SparkSession, root: str, name: str, token: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read one dataset of the latest committed run (or of `token`)."""
    token = token or committed_run(spark, root)
    return spark.read.format(fmt).load(dataset_path(root, name, token))


def read_manifest(spark: SparkSession, root: str, token: str | None = None) -> DataFrame:
    token = token or committed_run(spark, root)
    return spark.read.json(dataset_path(root, MANIFEST, token))


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to an append-only Parquet log; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)
