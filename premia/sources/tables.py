"""Read the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("catalog_files", "schedule_runs", "sale_responses", "sale_log", "listing_snapshots")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, e.g. ``sale_log``, as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
