"""A maintained table of the newest version of every sale.

The table is partitioned by a hash bucket of the catalog entry
``(market_hash_name, paint_index)``.  Responses, and so new log rows, come
per catalog entry and a day fetches one rotation batch, so a merge touches
few buckets: it reads only those (partition pruning), applies the
merge-on-read rule to their rows plus the new ones, stages the result in the
checkpoint folder, and overwrites just those bucket partitions.  Because the
rule is idempotent and ignores arrival order, replaying a merge leaves the
table unchanged and a late old version never replaces a newer one.  A hot
item makes its bucket large, so writes spread every bucket over several
tasks by a hash of the sale id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia import session as ss
from premia.operators import features as feat
from premia.operators.dedup import SALE_KEY, latest_sales
from premia.plans.ingest import SALES_SCHEMA
from premia.sources.sinks import read_table_or_empty

DEFAULT_BUCKETS = 64
BUCKETS_CONF = "spark.premia.latest.buckets"
# Writer tasks per bucket, so a bucket holding a hot item is not written by one task.
WRITE_SPREAD = 8


def buckets_for(spark) -> int:
    return int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def key_bucket(n: int) -> F.Column:
    """Bucket of a sale's catalog entry; every version of a sale lands in the same bucket."""
    return F.pmod(F.xxhash64(*SALE_KEY[:2]), F.lit(n)).cast("int")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spread = F.pmod(F.xxhash64("id"), F.lit(WRITE_SPREAD))
    (df.repartition("key_bucket", spread).sortWithinPartitions("key_bucket")
       .write.mode("overwrite").partitionBy("key_bucket").parquet(path))


def merge_latest(new_rows: DataFrame, table_path: str, buckets: int | None = None) -> DataFrame | None:
    """Merge ``new_rows`` (sales-log rows) into the latest-version table at ``table_path``.

    Returns the staged merged rows of the touched buckets (with
    ``key_bucket``), or ``None`` when there was nothing to merge.
    """
    spark = new_rows.sparkSession
    current = read_table_or_empty(spark, table_path)
    buckets = buckets or buckets_for(spark)
    if current is None:
        # First load: nothing is read from the table, so write straight to it.
        _overwrite_buckets(latest_sales(new_rows.withColumn("key_bucket", key_bucket(buckets))), table_path)
        return read_table_or_empty(spark, table_path)
    # New rows come from files (a read-back load or a file-stream micro-batch), so reading
    # them twice (bucket list, then merge) costs two scans and no staging.
    new = new_rows.withColumn("key_bucket", key_bucket(buckets))
    touched = [r[0] for r in new.select("key_bucket").distinct().collect()]
    if not touched:
        return None
    base = new
    if current is not None:
        base = current.filter(F.col("key_bucket").isin(touched)).unionByName(new.select(*current.columns))
    merged = ss.stage(latest_sales(base), "latest-merged")
    _overwrite_buckets(merged, table_path)
    return merged


def merge_new_files(log: DataFrame, table_path: str) -> None:
    """Merge the rows of those files of ``log`` that no earlier call has merged; the other files are not read.

    The merged files are listed beside the table by path, time and size, after
    their rows are in it; stopping in between only repeats a merge, which
    changes nothing.  The driver holds a number for each listed file, as it
    does when Spark lists the log.
    """
    listed = f"{table_path.rstrip('/')}-merged-files"
    source = F.xxhash64(*(F.col(f"_metadata.{c}") for c in ("file_path", "file_modification_time", "file_size")))
    known = read_table_or_empty(log.sparkSession, listed, "source_file bigint").toPandas()["source_file"].tolist()
    # A filter on file metadata alone is applied to the list of files, before any of them is opened.
    new = log.filter(~source.isin(known)) if known else log
    files = ss.stage(new.select(source.alias("source_file")).distinct(), "new-log-files")
    if not files.isEmpty():
        merge_latest(new, table_path)
        files.write.mode("append").parquet(listed)


def read_latest(spark, table_path: str) -> DataFrame:
    """The newest version of every sale merged so far; no rows before the first one."""
    return read_table_or_empty(spark, table_path, SALES_SCHEMA).drop("key_bucket")


def feature_rows_all(latest: DataFrame) -> DataFrame:
    """Feature projection of every latest row with ``kept`` = passes the price and apex filters."""
    r = feat.with_ratios(latest)
    kept = (feat.fx.is_clean() & (F.col("ratio_b") <= feat.fx.APEX_THRESHOLD)
            & (F.col("ratio_c") <= feat.fx.APEX_THRESHOLD))
    r = r.withColumn("kept", F.coalesce(kept, F.lit(False)))
    return feat.feature_projection(r, extra=["kept", "key_bucket"])


def refresh_features(merged: DataFrame, features_path: str) -> None:
    """Rewrite the feature partitions of the merged buckets.

    Every touched bucket still has latest rows, so its partition is always
    rewritten; rows that no longer pass the filters stay with ``kept`` false
    and readers drop them.
    """
    _overwrite_buckets(feature_rows_all(merged), features_path)


def read_features(spark, features_path: str) -> DataFrame:
    df = read_table_or_empty(spark, features_path)
    if df is None:
        return feat.feature_rows(spark.createDataFrame([], SALES_SCHEMA)).select(*feat.FEATURE_COLUMNS)
    return df.filter(F.col("kept")).select(*feat.FEATURE_COLUMNS)
