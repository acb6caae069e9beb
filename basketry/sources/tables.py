"""Readers and writers for the raw tables.

Every table is read with its explicit schema, so Parquet scans prune columns
and push filters down, and CSV reads skip the inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import schemas


# CSV options that make a write and read-back lossless: microsecond timestamps, quoted multi-line text,
# spaces kept as stored.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table (`products`, `users`, `interactions`, ...) with its schema."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name, "parquet"))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(table_path(data_dir, name, "csv"))
    if fmt == "json":
        return reader.json(table_path(data_dir, name, "json"))
    raise ValueError(f"unknown format {fmt!r}")


def read_tables(spark: SparkSession, data_dir: str, *names: str, fmt: str = "parquet") -> list[DataFrame]:
    return [read_table(spark, data_dir, n, fmt) for n in names]


def read_raw(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three shop tables (products, users, interactions) as the feature job receives them."""
    products, users, interactions = read_tables(spark, data_dir, "products", "users", "interactions", fmt=fmt)
    return products, users, interactions


def write_raw(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write tables as header CSV under `out_dir/<name>.csv` (fails if a target exists)."""
    for name, df in tables.items():
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(table_path(out_dir, name, "csv"))
