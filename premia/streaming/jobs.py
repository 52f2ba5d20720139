"""Streaming ingest, latest-version and feature maintenance, and running drift counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.plans import ingest, latest_table
from premia.sources import responses as rs
from premia.sources.sinks import read_table_or_empty
from premia.streaming import checkpoint_for, file_stream, run_to_completion


def batch_load_id(batch_id: int) -> str:
    return f"B{batch_id:012d}"


def incremental_ingest(spark: SparkSession, source: str, runs: DataFrame, tables: ingest.IngestTables,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Ingest responses as their files land.

    Each micro-batch skips responses an earlier micro-batch already loaded
    (the report table records them), then loads the rest exactly as the
    daily job does, under the micro-batch's load id.  ``_ingested_at`` is the
    micro-batch's load time.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(batch_id)
        fresh = rs.distinct_responses(batch)
        done = read_table_or_empty(spark, tables.report)
        if done is not None:
            earlier = done.filter(F.col("load_id") < load_id).select("response_id")
            fresh = fresh.join(earlier, "response_id", "left_anti")
        ingest.run_ingest(fresh, runs, datetime.now(timezone.utc), tables, load_id)

    stream = file_stream(spark, source, maxFilesPerTrigger=max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_for("incremental-ingest", tables.sales)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_latest(spark: SparkSession, source: str, table_path: str, features_path: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the latest-version table (and optionally the feature table) current as log rows land."""
    def process(batch: DataFrame, batch_id: int) -> None:
        merged = latest_table.merge_latest(batch, table_path)
        if merged is not None and features_path is not None:
            latest_table.refresh_features(merged, features_path)

    stream = file_stream(spark, source, maxFilesPerTrigger=max_files_per_trigger)
    job = "streaming-features" if features_path else "streaming-latest"
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_for(job, features_path or table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_drift(spark: SparkSession, source: str, table_path: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running schema-drift counts; each response counts once even when it lands again.

    Re-landed responses are dropped by streaming deduplication on
    ``response_id`` (its state holds one key per response), and the counts
    are a streaming aggregation written whole after every micro-batch.
    """
    stream = file_stream(spark, source, maxFilesPerTrigger=max_files_per_trigger)
    counts = rs.schema_drift_report(rs.parse_responses(stream.dropDuplicates(["response_id"])))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_for("streaming-drift", table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run(query) -> None:
    run_to_completion(query)
