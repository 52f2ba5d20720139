"""The scheduled run report against a plain reading of the catalog, runs and responses."""

import yaml

from premia import jobs
from premia.plans import ingest
from premia.sources import responses as rs

from .conftest import data_dir


def test_scheduled_run_matches_plain_reading(spark):
    d = data_dir("sf0.01")
    run_id = jobs.busiest_run(spark, d)
    files = spark.read.parquet(f"{d}/catalog_files.parquet").toPandas()
    runs = spark.read.parquet(f"{d}/schedule_runs.parquet")
    landed = spark.read.parquet(f"{d}/sale_responses.parquet")
    end = runs.filter(f"run_id = {run_id}").first()["data_interval_end"]
    batch = end.day % len(files)
    content = files.loc[files["file_name"] == f"batch_{batch}_skins.yaml", "content"].iloc[0]
    due = [(e.get("market_hash_name"), e.get("paint_index")) for e in yaml.safe_load(content)["skins"]]
    report = rs.ingest_report(ingest.parsed_responses(landed.filter(f"run_id = {run_id}"), runs)).toPandas()
    got = jobs.scheduled_ingest_run(spark, d).orderBy("entry_pos").toPandas()
    assert list(got["entry_pos"]) == list(range(len(due)))
    assert set(got["batch_id"]) == {batch} and set(got["run_id"]) == {run_id}
    for (name, paint), (_, row) in zip(due, got.iterrows()):
        same = report[(report["market_hash_name"] == name)
                      & ((report["paint_index"] == paint) if paint is not None else report["paint_index"].isna())]
        assert row["n_responses"] == same["response_id"].nunique()
        assert row["rows_inserted"] == int(same["rows_inserted"].sum())


def test_run_health_counts_due_entries_and_their_responses(spark):
    from premia.plans.run import run_health
    runs = spark.sql("select id as run_id, timestamp'2026-12-02' as data_interval_end, 'scheduled' as run_type, 'success' as state from range(1, 3)")
    due = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", None), (1, "c", 2), (2, "a", 1)], "run_id long, market_hash_name string, paint_index int")
    landed = spark.createDataFrame([(10, 1, "a", 1, "loaded"), (11, 1, "b", None, "empty"), (12, 1, "c", 3, "loaded"), (13, None, "a", 1, "loaded")],
                                   "response_id long, run_id long, market_hash_name string, paint_index int, status string")
    rows = {r.run_id: r[4:] for r in run_health(runs, due, landed).collect()}
    assert rows == {1: (4, 1, 2, 0.5, 0.0, 0.0), 2: (1, 1, 0, None, None, None)}
