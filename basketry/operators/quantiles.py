"""Exact interpolated percentiles per group without gathering a group's values in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, so a hot group (one arm with a third of all traffic, or a
whole-table quartile) lands in a single task. Here the value at position
p * (n - 1) of each group's sorted values is found in two passes:

1. `percentile_approx` gives each group's brackets, values a <= b whose ranks
   enclose the target ranks of every percentile at once;
2. one grouped count, combined inside each task, of the rows below a bracket and
   of the distinct values inside it gives the two neighbouring order statistics.

The result equals `percentile` (linear interpolation, as NumPy and DuckDB's
`quantile_cont`). A rank check confirms the brackets; groups that fail it are
done again with wider ones, which reach from minimum to maximum in the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import written

ACCURACY = 100_000
MARGIN = 10.0  # bracket half-width in units of the sketch's rank error


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      accuracy: int = ACCURACY) -> DataFrame:
    """Per group of `keys`: columns p0, p1, ... with the exact interpolated percentiles of `value`.

    Null values are ignored; a group with no values gets nulls. With no keys,
    the whole table is one group and the result has one row. Groups are few
    (arms, models, columns): their brackets are broadcast to the rows.
    """
    if not keys:
        whole = exact_percentiles(df.select(value, F.lit(0).alias("_all")), ["_all"], value, probs, accuracy)
        return df.sparkSession.range(1).select(F.lit(0).alias("_all")).join(whole, "_all", "left").drop("_all")
    base = df.select(*keys, F.col(value).cast("double").alias("_v"))
    todo, margin, done = base.filter(F.col("_v").isNotNull()), MARGIN / accuracy, []
    while True:
        found = written(_bracketed(todo, keys, probs, margin, accuracy), "percentiles")
        done.append(found.filter("_ok").drop("_ok"))
        missed = found.filter("NOT _ok").select(*keys)
        if margin >= 1.0 or not missed.limit(1).count():
            break
        todo, margin = todo.join(F.broadcast(missed), keys, "left_semi"), min(1.0, margin * 100)
    return base.select(*keys).distinct().join(reduce(DataFrame.unionByName, done), keys, "left")


def _bracketed(vals: DataFrame, keys: list[str], probs: list[float], margin: float, accuracy: int) -> DataFrame:
    """Percentiles p0, p1, ... of every group, and `_ok`: whether all its brackets held."""
    edges = [e for p in probs for e in (max(0.0, p - margin), min(1.0, p + margin))]
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.percentile_approx("_v", edges, accuracy).alias("_br"))
    v, br = F.col("_v"), F.col("_br")
    # A row below a bracket counts under the null value, a row inside under its own.
    entries = F.array_compact(F.array(*[
        F.when(v <= br[2 * i + 1], F.struct(F.lit(i).alias("_i"), F.when(v >= br[2 * i], v).alias("_x")))
        for i in range(len(probs))]))
    counts = (vals.join(F.broadcast(stats), keys).select(*keys, "_n", F.inline(entries))
              .groupBy(*keys, "_n", "_i", "_x").agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(*keys, "_i").orderBy(F.asc_nulls_first("_x")).rowsBetween(Window.unboundedPreceding, 0)
    pos = F.array(*[F.lit(float(p)) for p in probs])[F.col("_i")] * (F.col("_n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)
    ranked = counts.withColumn("_cum", F.sum("_c").over(upto)).filter(F.col("_x").isNotNull())
    picked = ranked.groupBy(*keys, "_i").agg(
        F.min(F.when(F.col("_cum") > lo, F.col("_x"))).alias("_vlo"),
        F.min(F.when(F.col("_cum") > hi, F.col("_x"))).alias("_vhi"), F.max(pos - lo).alias("_part"),
        ((F.min(F.col("_cum") - F.col("_c")) <= F.max(lo)) & (F.max("_cum") > F.max(hi))).alias("_held"))
    val = F.col("_vlo") + F.col("_part") * (F.col("_vhi") - F.col("_vlo"))
    return picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, val)).alias(f"p{i}") for i in range(len(probs))],
                                     (F.every("_held") & (F.count(F.lit(1)) == len(probs))).alias("_ok"))


def exact_percentile_column(df: DataFrame, keys: list[str], value: str, p: float, name: str,
                            accuracy: int = ACCURACY) -> DataFrame:
    """One exact percentile per group, named `name`."""
    return exact_percentiles(df, keys, value, [p], accuracy).withColumnRenamed("p0", name)
