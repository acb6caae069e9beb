"""Connected components of large sparse graphs, and lineage cuts between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import work_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` from a Parquet table in the session's shared checkpoint folder, computed once."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest one, then do so for the smaller neighbours.

    `edges` has a > b. Both steps keep the components and shorten their paths.
    """
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    pairs = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
    return pairs.select("e.a", "e.b").where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b) that has links; component is its smallest reachable node.

    Nodes are of any orderable type. Edges with a null end and loops are left
    out, repeated edges count once, and no edges give no rows. The number of
    steps grows with the logarithm of the longest path; a node with very many
    edges is only ever reduced by a minimum.
    """
    ends = edges.where("a is not null and b is not null and a <> b")
    now = written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(now)
    while before[0]:
        now = written(_stars(now), "edges")
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
