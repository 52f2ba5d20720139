"""Streams over landed files equal the batch jobs, across restarts and re-landings."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from premia.operators.dedup import latest_sales
from premia.plans import ingest, latest_table
from premia.operators import features as feat
from premia.sources import responses as rs
from premia.streaming import jobs as sj

from .compare import _norm
from .conftest import data_dir


def _land(df, folder, n_files):
    """Write ``df`` into ``folder`` as ``n_files`` separate Parquet files, one landing at a time."""
    parts = df.randomSplit([1.0] * n_files, seed=11)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing-{i}")
        yield f"{folder}/landing-{i}"


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_incremental_ingest_survives_restarts_and_relandings(spark, tmp_path):
    src = data_dir("sf0.001")
    landed = spark.read.parquet(f"{src}/sale_responses.parquet")
    runs = spark.read.parquet(f"{src}/schedule_runs.parquet")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    tables = ingest.IngestTables.under(str(tmp_path / "stream"))
    batches = list(_land(landed, str(tmp_path / "parts"), 3))
    # Land the first part twice (a re-delivery) and stop after it; then land the rest and restart.
    for i, path in enumerate([batches[0], batches[0]]):
        spark.read.parquet(path).write.parquet(f"{landing}/file-a{i}")
    sj.run(sj.incremental_ingest(spark, f"{landing}/*", runs, tables, max_files_per_trigger=1))
    for i, path in enumerate(batches[1:]):
        spark.read.parquet(path).write.parquet(f"{landing}/file-b{i}")
    spark.read.parquet(batches[1]).write.parquet(f"{landing}/file-c")  # lands again later
    sj.run(sj.incremental_ingest(spark, f"{landing}/*", runs, tables, max_files_per_trigger=1))

    batch_tables = ingest.IngestTables.under(str(tmp_path / "batch"))
    load_id = ingest.run_ingest(landed, runs, datetime(2027, 1, 1, tzinfo=timezone.utc), batch_tables)
    want = ingest.loaded_rows(spark, batch_tables, load_id)
    got = spark.read.parquet(tables.sales).select(*want.columns)
    assert _rows(got, drop=("_ingested_at",)) == _rows(want, drop=("_ingested_at",))
    per_response = got.groupBy("src_response_id").agg(F.count_distinct("_ingested_at").alias("t"))
    assert per_response.filter("t > 1").count() == 0
    report = spark.read.parquet(tables.report).select("response_id", "market_hash_name", "paint_index",
                                                      "status", "rows_inserted")
    parsed = ingest.parsed_responses(landed, runs)
    assert _rows(report) == _rows(rs.ingest_report(parsed))


def test_streaming_latest_and_features_equal_batch(spark, tmp_path):
    src = data_dir("sf0.001")
    log = spark.read.parquet(f"{src}/sale_log.parquet")
    landing = str(tmp_path / "log")
    parts = list(_land(log, str(tmp_path / "parts"), 4))
    table, features = str(tmp_path / "latest"), str(tmp_path / "features")
    # Newest parts first, so older versions arrive after newer ones; stop and restart midway.
    for i, path in enumerate(reversed(parts[:2])):
        spark.read.parquet(path).write.parquet(f"{landing}/a{i}")
    sj.run(sj.streaming_latest(spark, f"{landing}/*", table, features, max_files_per_trigger=1))
    for i, path in enumerate(parts[2:]):
        spark.read.parquet(path).write.parquet(f"{landing}/b{i}")
    sj.run(sj.streaming_latest(spark, f"{landing}/*", table, features, max_files_per_trigger=1))
    want = latest_sales(log)
    got = latest_table.read_latest(spark, table).select(*want.columns)
    assert _rows(got) == _rows(want)
    want_f = feat.feature_rows(want)
    assert _rows(latest_table.read_features(spark, features).select(*want_f.columns)) == _rows(want_f)


def test_streaming_drift_counts_each_response_once(spark, tmp_path):
    src = data_dir("sf0.001")
    landed = spark.read.parquet(f"{src}/sale_responses.parquet")
    landing = str(tmp_path / "resp")
    for i in range(2):
        landed.write.parquet(f"{landing}/copy{i}")
    out = str(tmp_path / "drift")
    sj.run(sj.streaming_drift(spark, f"{landing}/*", out, max_files_per_trigger=1))
    want = rs.schema_drift_report(rs.parse_responses(rs.distinct_responses(landed)))
    assert _rows(spark.read.parquet(out)) == _rows(want.select("level", "field", "n"))
