"""Merge-on-read: the newest version of every sale in the append-only log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALE_KEY = ("market_hash_name", "paint_index", "id")
# Version order: load time, then the response and the position it came from.
VERSION_ORDER = ("_ingested_at", "src_response_id", "src_pos")


def latest_sales(log: DataFrame, key=SALE_KEY, version=VERSION_ORDER) -> DataFrame:
    """One whole row per sale key: the one with the greatest version.

    The window is partitioned by the full sale key, so a hot item spreads
    over many tasks (its sales have distinct ids), and Spark trims each
    partition to its first row before the shuffle.  Filters on other columns
    must be applied to the result, never pushed below it, or an old version
    could come back.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in version])
    return (log.withColumn("_version_rank", F.row_number().over(w))
               .filter(F.col("_version_rank") == 1)
               .drop("_version_rank"))
