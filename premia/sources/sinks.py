"""Writers for the tables the jobs maintain.

Appends are partitioned by month and by a load id.  Each load writes with
dynamic partition overwrite, so only the partitions of that load are
replaced: a new load appends, while re-running (replaying) the same load
overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.validate import SALES_COLUMNS
from premia.session import stage


def new_load_id() -> str:
    return "L" + uuid.uuid4().hex


def month_key(ts_or_date: str) -> F.Column:
    """Year and month as the integer YYYYMM (UTC session zone)."""
    return (F.year(ts_or_date) * 100 + F.month(ts_or_date)).cast("int")


# Rows per writer task: a partition value (such as the current, busiest month)
# is split over as many tasks as its row count needs.
ROWS_PER_TASK_CONF = "spark.premia.write.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000


def _salt(df: DataFrame, partition_col: str, row_key: list[str]) -> F.Column:
    """Deterministic writer salt in ``0 .. ceil(rows of the value / rows per task) - 1``.

    One counting pass over the partition values (a handful of months or
    days) sizes the split of each value.
    """
    spark = df.sparkSession
    per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    counts = df.groupBy(partition_col).count().collect()
    spreads = {r[0]: max(1, -(-r["count"] // per_task)) for r in counts}
    if all(v == 1 for v in spreads.values()):
        return F.lit(0)
    pairs = [x for k, v in spreads.items() if k is not None for x in (F.lit(k), F.lit(v))]
    spread = F.coalesce(F.element_at(F.create_map(*pairs), F.col(partition_col)), F.lit(1))
    return F.pmod(F.xxhash64(*row_key), spread)


def write_load(df: DataFrame, path: str, partition_by: list[str], load_id: str,
               sort_by: list[str] | None = None, row_key: list[str] | None = None) -> None:
    """Write one load's rows under ``load_id``, replacing all that the load wrote before and nothing else.

    A partition that the load had but has no rows for any more, such as the quarantine
    of a load whose responses were mended, is overwritten with an empty one.

    Rows are clustered by the partition column plus a writer salt sized from
    that value's row count, so each task writes few files and no partition
    value lands in one task whatever its size.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out = df.withColumn("load_id", F.lit(load_id))
    if partition_by:
        out = out.repartition(*partition_by, _salt(df, partition_by[0], row_key or df.columns))
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    before = _load_partitions(read_table_or_empty(spark, path), partition_by, load_id)
    out.write.mode("overwrite").partitionBy(*partition_by, "load_id").parquet(path)
    if before:
        empty = spark.createDataFrame([], df.drop(*partition_by).schema)
        for values in before - _load_partitions(out, partition_by, load_id):
            folders = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_by, values)]
            empty.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *folders, f"load_id={load_id}"]))


def _load_partitions(table: DataFrame | None, partition_by: list[str], load_id: str) -> set[tuple]:
    """Values of the partition columns that a load has rows for; one empty tuple where there are no such columns."""
    if table is None:
        return set()
    return {tuple(r)[1:] for r in table.filter(F.col("load_id") == load_id).select("load_id", *partition_by).distinct().collect()}


def read_table_or_empty(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a written table; ``None`` (or an empty frame of ``schema``) when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def read_load(spark: SparkSession, path: str, load_id: str, columns, schema: str) -> DataFrame:
    """Rows of one load, read back from the table (the load partition is pruned)."""
    df = read_table_or_empty(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.filter(F.col("load_id") == load_id).select(*columns)


def append_sales(rows: DataFrame, path: str, load_id: str | None = None) -> str:
    """Append flat sale rows by column name, partitioned by sale month; duplicates kept.

    Returns the load id.  Empty input writes nothing.
    """
    load_id = load_id or new_load_id()
    out = rows.select(*SALES_COLUMNS).withColumn("sold_month", month_key("sold_at"))
    write_load(out, path, ["sold_month"], load_id,
               sort_by=["market_hash_name", "paint_index", "id"],
               row_key=["market_hash_name", "paint_index", "id", "src_response_id", "src_pos"])
    return load_id


LISTING_COLUMNS = (
    "listing_id", "_snapshot_date", "price", "market_hash_name", "def_index", "paint_index",
    "paint_seed", "float_value", "is_stattrak", "is_souvenir", "wear_name", "stickers",
    "keychains", "scm_price", "_ingested_at",
)


def listings_with_defaults(snapshots: DataFrame) -> DataFrame:
    """Listing rows with the table defaults: ``'[]'`` for attachments, 0 for ``scm_price``."""
    fills = {"stickers": F.coalesce("stickers", F.lit("[]")),
             "keychains": F.coalesce("keychains", F.lit("[]")),
             "scm_price": F.coalesce("scm_price", F.lit(0))}
    cols = [fills.get(c, F.col(c)).alias(c) for c in LISTING_COLUMNS]
    return snapshots.select(*cols, month_key("_snapshot_date").alias("snapshot_month"))


def append_listings(snapshots: DataFrame, path: str, load_id: str | None = None) -> str:
    """Append listing snapshots partitioned by snapshot month; never deduplicated."""
    load_id = load_id or new_load_id()
    write_load(listings_with_defaults(snapshots), path, ["snapshot_month"], load_id,
               row_key=["listing_id", "_snapshot_date", "_ingested_at"])
    return load_id


def archive_rows(responses: DataFrame) -> DataFrame:
    """Response rows with their archive day, item slug and file name; bodies untouched."""
    slug = F.lower(F.replace(F.col("market_hash_name"), F.lit(" "), F.lit("_")))
    return responses.select("response_id", F.to_date("fetched_at").alias("snapshot_date"),
                            slug.alias("slug"), F.concat(slug, F.lit("_sales_history.json")).alias("file_name"),
                            "body", "run_id", "market_hash_name", "paint_index", "fetched_at")


def write_archive(responses: DataFrame, path: str) -> None:
    """Save response bodies per day (Parquet keeps them byte for byte) for replay.

    A day that is archived again keeps the responses it has and gains the new
    ones; a response archived before is replaced.
    """
    spark = responses.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows = archive_rows(responses)
    archived = read_table_or_empty(spark, path)
    if archived is not None:
        days = rows.select("snapshot_date").distinct()
        kept = archived.join(days, "snapshot_date", "left_semi").join(rows.select("response_id"), "response_id", "left_anti")
        rows = stage(rows.unionByName(kept.select(*rows.columns)), "archive-days")
    (rows.repartition("snapshot_date", _salt(rows, "snapshot_date", ["response_id"]))
         .write.mode("overwrite").partitionBy("snapshot_date").parquet(path))
