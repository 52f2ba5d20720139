"""Empty tables, corrected loads and re-landed responses."""

import pytest

from premia import jobs
from premia.plans import ingest
from premia.sources import responses

from .conftest import data_dir

TABLES = ("sale_log", "sale_responses", "listing_snapshots", "schedule_runs")


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-rows")
    for name in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["append_sales", "load_listings", "archive_responses", "upsert_latest_sales",
                                 "daily_ingest", "quarantine_records", "listing_premium_summary"])
def test_writing_jobs_take_empty_tables(spark, no_rows, job):
    got = getattr(jobs, job)(spark, no_rows)
    assert got.count() == 0 and got.columns == getattr(jobs, job)(spark, data_dir("sf0.001")).columns


def test_a_corrected_load_leaves_no_old_row(spark, tmp_path):
    tables = ingest.IngestTables.under(str(tmp_path / "ingest"))
    source = data_dir("sf0.001")
    landed = spark.read.parquet(f"{source}/sale_responses.parquet").limit(40)
    runs = spark.read.parquet(f"{source}/schedule_runs.parquet")
    made_up = landed.limit(3).selectExpr("-response_id - 1 as response_id", *landed.columns[1:-1], "'[{' as body")
    ingest.run_ingest(landed.union(made_up), runs, jobs.DEFAULT_INGEST_TIME, tables)
    ingest.run_ingest(landed.limit(1), runs, jobs.DEFAULT_INGEST_TIME, tables, "other")
    rows = lambda path: spark.read.parquet(path).groupBy("load_id").count().collect()
    first = {path: {r["load_id"]: r["count"] for r in rows(path)} for path in (tables.sales, tables.quarantine)}
    mended = landed.withColumn("body", responses.F.lit("[]"))
    load = ingest.run_ingest(mended, runs, jobs.DEFAULT_INGEST_TIME, tables)
    assert first[tables.quarantine][load] >= 3 and first[tables.sales][load] > 0
    for path, before in first.items():
        assert {r["load_id"]: r["count"] for r in rows(path)} == {k: n for k, n in before.items() if k != load}


def test_only_repeated_bodies_are_shuffled(spark, monkeypatch):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d"), (None, "d")]
    frame = spark.createDataFrame(rows, "response_id bigint, body string")
    want = [(None, "d"), (1, "a"), (2, "b"), (3, "c")]
    assert sorted(map(tuple, responses.distinct_responses(frame).collect()), key=lambda r: r[0] or 0) == want
    once = responses.distinct_responses(frame.filter("response_id <> 2"))
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(responses, "MOST_REPEATED", 1)
    assert sorted(map(tuple, responses.distinct_responses(frame).collect()), key=lambda r: r[0] or 0) == want


def test_both_ingest_streams_keep_their_own_progress(spark):
    source = data_dir("sf0.001")
    loaded = jobs.incremental_ingest(spark, source).count()
    report = jobs.streaming_ingest_report(spark, source)
    assert report.agg({"rows_inserted": "sum"}).first()[0] == loaded
    assert jobs.incremental_ingest(spark, source).count() == loaded
