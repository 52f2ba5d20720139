"""One scheduled ingest run: due catalog entries, their responses and the rows loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.plans import ingest
from premia.sources import catalog, sinks


def run_report(run_id: int, runs: DataFrame, catalog_files: DataFrame, responses: DataFrame,
               ingested_at: datetime, tables: ingest.IngestTables) -> DataFrame:
    """Per due entry of run ``run_id``: responses landed for it and rows loaded from them.

    Responses are matched on the full catalog key (name and paint index,
    NULL matching NULL), never on the name alone.  Only the run's responses
    for due entries are read and loaded as the daily job does, and
    the snapshot date comes from the run's interval end.
    """
    run = runs.filter(F.col("run_id") == F.lit(run_id))
    due = catalog.rotation_batch(run, catalog.read_catalog(catalog_files), catalog.batch_count(catalog_files))
    entry = ((F.col("r.market_hash_name") == F.col("d.market_hash_name"))
             & F.col("r.paint_index").eqNullSafe(F.col("d.paint_index")))
    landed = responses.filter(F.col("run_id") == F.lit(run_id)).alias("r").join(due.alias("d"), entry, "left_semi")
    load_id = ingest.run_ingest(landed, runs, ingested_at, tables, load_id=f"R{run_id}")
    report = sinks.read_load(responses.sparkSession, tables.report, load_id,
                             ["response_id", "market_hash_name", "paint_index", "rows_inserted"],
                             ingest.REPORT_SCHEMA)
    per_entry = (report.groupBy("market_hash_name", "paint_index")
                       .agg(F.count_distinct("response_id").alias("n_responses"),
                            F.sum("rows_inserted").cast("bigint").alias("rows_inserted")))
    key = (due["market_hash_name"] == per_entry["market_hash_name"]) & \
          due["paint_index"].eqNullSafe(per_entry["paint_index"])
    return (due.join(per_entry, key, "left")
               .select(due["run_id"], due["batch_id"], due["entry_pos"], due["market_hash_name"],
                       due["paint_index"], F.coalesce(per_entry["n_responses"], F.lit(0)).cast("bigint").alias("n_responses"),
                       F.coalesce(per_entry["rows_inserted"], F.lit(0)).cast("bigint").alias("rows_inserted")))


def run_health(runs: DataFrame, due: DataFrame, landed: DataFrame) -> DataFrame:
    """How complete and how sound each run's responses are.

    ``due`` has the catalog entries of every run and ``landed`` one row per
    response with its ``status``.  Responses count only for entries due in
    their own run; a run without responses keeps its row.
    """
    match = ((F.col("d.run_id") == F.col("l.run_id")) & (F.col("d.market_hash_name") == F.col("l.market_hash_name"))
             & F.col("d.paint_index").eqNullSafe(F.col("l.paint_index")))
    missing = due.alias("d").join(landed.alias("l"), match, "left_anti").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_missing"))
    counted = landed.alias("l").join(due.alias("d"), match, "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        *(F.avg((F.col("status") == s).cast("double")).alias(f"share_{s}") for s in ("empty", "rejected", "malformed")))
    entries = due.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_due"))
    return (runs.join(entries, "run_id", "left").join(missing, "run_id", "left").join(counted, "run_id", "left")
            .fillna(0, ["n_due", "n_missing", "n_responses"])
            .select("run_id", F.to_date("data_interval_end").alias("snapshot_date"), "run_type", "state", "n_due",
                    "n_missing", "n_responses", "share_empty", "share_rejected", "share_malformed"))


def catalog_freshness(entries: DataFrame, due: DataFrame, landed: DataFrame, log: DataFrame, latest: DataFrame) -> DataFrame:
    """Per distinct catalog entry: its newest response, its newest load and the turns it has had since.

    ``due`` has the entries of every run and ``landed`` one row per response
    with its ``status``.  An entry without a paint index matches responses
    without one, and sales with index 0.  Every entry keeps its row.
    """
    name, paint = F.col("market_hash_name"), F.col("paint_index")
    entries = entries.select("market_hash_name", "paint_index").distinct()
    fetched = landed.groupBy("market_hash_name", "paint_index").agg(
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
        F.max(F.when(F.col("status") == "loaded", F.to_date("fetched_at"))).alias("last_fetched"))
    logged = log.groupBy("market_hash_name", "paint_index").agg(F.max("_snapshot_date").alias("last_logged"))
    sales = latest.groupBy("market_hash_name", "paint_index").agg(
        F.count(F.lit(1)).alias("n_sales"), F.max("sold_at").alias("last_sold_at"))
    turns = due.groupBy("market_hash_name", "paint_index").agg(F.collect_set("snapshot_date").alias("turns"))

    def with_entry(rows: DataFrame, other: DataFrame, index) -> DataFrame:
        other = other.withColumnsRenamed({"market_hash_name": "_name", "paint_index": "_paint"})
        return rows.join(other, name.eqNullSafe(F.col("_name")) & index.eqNullSafe(F.col("_paint")), "left").drop("_name", "_paint")

    stored = F.coalesce(paint, F.lit(0))
    rows = with_entry(with_entry(entries, fetched, paint), turns, paint)
    rows = with_entry(with_entry(rows, logged, stored), sales, stored)
    rows = rows.withColumn("last_loaded", F.greatest("last_fetched", "last_logged"))
    since = F.filter("turns", lambda day: F.coalesce(day > F.col("last_loaded"), F.lit(True)))
    return rows.select("market_hash_name", "paint_index", "last_status", "last_loaded",
                       F.coalesce(F.size(since), F.lit(0)).cast("bigint").alias("turns_since"),
                       F.coalesce("n_sales", F.lit(0)).alias("n_sales"), "last_sold_at")
