"""Laws of the jobs that write tables: round trips, replays and merges."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from premia import jobs
from premia.operators.dedup import latest_sales
from premia.plans import ingest, latest_table
from premia.sources import sinks

from .compare import _norm
from .conftest import data_dir

T = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_upsert_equals_merge_on_read_and_replay_is_stable(spark, tmp_path):
    d = data_dir("sf0.001")
    log = spark.read.parquet(f"{d}/sale_log.parquet")
    landed = spark.read.parquet(f"{d}/sale_responses.parquet")
    runs = spark.read.parquet(f"{d}/schedule_runs.parquet")
    tables = ingest.IngestTables.under(str(tmp_path / "ingest"))
    table = str(tmp_path / "latest")
    latest_table.merge_latest(log, table)
    load = ingest.run_ingest(landed, runs, T, tables)
    new_rows = ingest.loaded_rows(spark, tables, load)
    latest_table.merge_latest(new_rows, table)
    first = _rows(latest_table.read_latest(spark, table).select(*log.columns))
    want = latest_sales(log.unionByName(new_rows.select(*log.columns)))
    assert first == _rows(want)
    latest_table.merge_latest(new_rows, table)
    assert _rows(latest_table.read_latest(spark, table).select(*log.columns)) == first


def test_append_round_trip_keeps_duplicates_and_replay_overwrites(spark, tmp_path):
    d = data_dir("odd")
    log = spark.read.parquet(f"{d}/sale_log.parquet")
    path = str(tmp_path / "sales")
    sinks.append_sales(log, path, "L1")
    sinks.append_sales(log, path, "L1")          # replay of the same load
    sinks.append_sales(log.limit(5), path, "L2")  # a second load appends
    back = spark.read.parquet(path)
    assert back.count() == log.count() + 5
    cols = [c for c in log.columns]
    assert _rows(back.filter(F.col("load_id") == "L1").select(*cols)) == _rows(log.select(*cols))
    months = back.filter("load_id = 'L1'").groupBy("sold_month").count()
    want = log.groupBy((F.year("sold_at") * 100 + F.month("sold_at")).alias("sold_month")).count()
    assert _rows(months) == _rows(want)


def test_empty_append_writes_nothing(spark, tmp_path):
    d = data_dir("sf0.001")
    log = spark.read.parquet(f"{d}/sale_log.parquet").limit(0)
    path = str(tmp_path / "sales")
    sinks.append_sales(log, path, "L0")
    assert sinks.read_table_or_empty(spark, path) is None or spark.read.parquet(path).count() == 0


def test_daily_ingest_rerun_gives_same_rows(spark):
    d = data_dir("sf0.001")
    first = _rows(jobs.daily_ingest(spark, d))
    assert _rows(jobs.daily_ingest(spark, d)) == first
    sales = jobs._ingest_tables(spark, d).sales
    load = ingest.load_id_for(jobs.DEFAULT_INGEST_TIME)
    assert spark.read.parquet(sales).filter(F.col("load_id") == load).count() == len(first)


def test_archive_reads_back_the_response_rows(spark, tmp_path):
    d = data_dir("odd")
    landed = spark.read.parquet(f"{d}/sale_responses.parquet").dropDuplicates(["response_id"])
    path = str(tmp_path / "archive")
    sinks.write_archive(landed, path)
    back = spark.read.parquet(path).select(*landed.columns)
    assert _rows(back) == _rows(landed)


def test_listings_keep_every_row(spark):
    d = data_dir("odd")
    out = jobs.load_listings(spark, d)
    assert out.count() == spark.read.parquet(f"{d}/listing_snapshots.parquet").count()
    assert out.filter("stickers IS NULL OR keychains IS NULL OR scm_price IS NULL").count() == 0


def test_release_staged_removes_only_staged_folders(spark, tmp_path):
    import os

    from premia import session as ss

    ss.release_staged(spark)
    keep = str(tmp_path / "keep")
    spark.range(3).write.parquet(keep)
    staged = ss.stage(spark.range(5), "probe")
    assert staged.count() == 5
    folder = staged.inputFiles()[0].rsplit("/", 1)[0].replace("file://", "").replace("file:", "")
    assert ss.release_staged(spark) == 1
    assert not os.path.exists(folder) and os.path.exists(keep)
