"""Session settings the jobs rely on, and lineage cuts.

Jobs cut long lineages (iterative fits) with reliable checkpoints in the
shared folder the cluster names in `spark.checkpoint.dir`; nothing is written
to a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Parts that a stream's state has at least; a checkpoint keeps the number for good.
LEAST_STATE_PARTS = 8

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC session, adaptive execution)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (`spark.checkpoint.dir`); a session in
    local mode, whose only storage is the local disk, gets a fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        configured = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` from a Parquet table in the shared checkpoint folder: computed once, with a short lineage."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with its state in about as many parts as tasks run at once.

    Every micro-batch opens and commits every part of the state, however few rows arrive,
    so the many partitions that suit a large batch shuffle would cost more than the rows do.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, min(int(usual), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, usual)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for a job run: under `basketry.work.dir` if set, else the checkpoint folder."""
    import uuid
    base = spark.conf.get("basketry.work.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
