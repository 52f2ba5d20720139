"""Session settings and the shared storage locations the jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  UTC is required: sale months, snapshot dates and
# the rotation day are all defined on UTC calendar days.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WAREHOUSE_CONF = "spark.premia.warehouse.dir"


def build_session(app_name: str = "premia", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC and turn on dynamic partition overwrite.

    Calendar fields (sale month, snapshot date, day of month) are defined in
    UTC, and idempotent re-loads overwrite only their own partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``spark.premia.warehouse.dir`` when set, else a ``premia`` folder under
    ``spark.sql.warehouse.dir``; on a cluster both name shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/premia"
    return root.rstrip("/")


def intermediate_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables.

    The session's ``spark.checkpoint.dir`` where it is set, else a folder
    beside the tables the jobs write, which every executor can reach too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/intermediate"
    return root.rstrip("/")


def dataset_tag(path: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


# Folders written by :func:`stage` in this process, so they can be removed later.
_STAGED: list[str] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under :func:`intermediate_root` and read it back.

    Cuts the lineage of a result that several later steps scan (so an
    executor loss re-reads files instead of recomputing shuffles), and gives
    the readers column pruning and predicate pushdown.  The folder is
    recorded for :func:`release_staged`.
    """
    spark = df.sparkSession
    path = f"{intermediate_root(spark)}/premia-stage/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    _STAGED.append(path)
    return spark.read.parquet(path)


def release_staged(spark: SparkSession) -> int:
    """Delete the folders :func:`stage` wrote in this process; returns how many.

    Call it once the DataFrames returned by the jobs are no longer needed,
    since they may still read those folders.  Only folders this process
    created are removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STAGED:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed
