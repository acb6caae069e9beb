"""Raw-table connectors: header CSV out and back in with the explicit schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import work_dir
from basketry.sources.tables import read_raw, read_table, write_raw

RAW_TABLES = ("products", "users", "interactions")


def csv_round_trip(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write tables as CSV, read them back with their schemas and count rows lost or gained."""
    write_raw(tables, out_dir)
    rows = []
    for name, df in tables.items():
        back = read_table(spark, out_dir, name, fmt="csv")
        rows.append(df.agg(F.count(F.lit(1)).alias("rows"))
                    .crossJoin(back.agg(F.count(F.lit(1)).alias("rows_back")))
                    .crossJoin(df.exceptAll(back).agg(F.count(F.lit(1)).alias("missing_after")))
                    .crossJoin(back.exceptAll(df).agg(F.count(F.lit(1)).alias("extra_after")))
                    .select(F.lit(name).alias("table_name"), "rows", "rows_back", "missing_after", "extra_after"))
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("exact", (F.col("missing_after") == 0) & (F.col("extra_after") == 0))


def raw_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the three raw shop tables through header CSV in a fresh work folder."""
    products, users, interactions = read_raw(spark, data_dir)
    return csv_round_trip(spark, dict(zip(RAW_TABLES, (products, users, interactions))), work_dir(spark, "csv"))
