"""Texts, times and numbers at the edge of the sale contract, and jobs run again on changed input."""

import shutil

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.functions import variant as V
from premia.sources import sinks

from .conftest import data_dir


@pytest.mark.parametrize("text,ok", [('[1, 2]', True), ('[1] trailing', False), ('[1]]', False), ('{"a": 1} junk', False),
                                     ('"x"', True), ('', False), ('{"a": [1, {"b": null}]}', True), ('1, 2', False), ('[1', False)])
def test_only_whole_json_documents_parse(spark, text, ok):
    assert spark.range(1).select(V.strict_parse(F.lit(text)).isNotNull()).first()[0] is ok


def test_times_numbers_and_ranges(spark):
    times = ["2026-01-31T23:30:00Z", "20260131T233000Z", "10:11:12", "2026-1-5 1:2", "2026-01-31T23:30:00.5+00:00"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(V.iso_time(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, True, False, False, True]
    numbers = ['"0.5"', '"0.5d"', '"0.5f"', '"NaN"', '" 12 "', '3000000000', '70000', '12.0']
    rows = spark.createDataFrame([(n,) for n in numbers], "t string").select(F.parse_json("t").alias("v")).select(
        V.is_number(F.col("v")), V.is_integer(F.col("v"), "int"), V.is_integer(F.col("v"), "smallint")).collect()
    assert [r[0] for r in rows] == [True, False, False, False, True, True, True, True]
    assert [r[1] for r in rows][5:] == [False, True, True] and [r[2] for r in rows][5:] == [False, False, True]


def test_upsert_merges_log_rows_added_later(spark, tmp_path):
    for table in ("sale_responses", "schedule_runs"):
        shutil.copy(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path)
    log = spark.read.parquet(f"{data_dir('sf0.001')}/sale_log.parquet")
    early = F.xxhash64("id") % 2 == 0
    log.filter(early).write.parquet(f"{tmp_path}/sale_log.parquet")
    before = jobs.upsert_latest_sales(spark, str(tmp_path)).count()
    log.filter(~early).write.mode("append").parquet(f"{tmp_path}/sale_log.parquet")
    key = ["market_hash_name", "paint_index", "id"]
    after = jobs.upsert_latest_sales(spark, str(tmp_path)).select(*key)
    expected = log.select(*key).union(jobs.daily_ingest(spark, str(tmp_path)).select(*key)).distinct()
    assert before < after.count() == expected.count() and not after.exceptAll(expected).count()


def test_two_archives_of_a_day_keep_both(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/sale_responses.parquet").dropDuplicates(["response_id"])
    for part in (0, 1):
        sinks.write_archive(rows.filter(F.col("response_id") % 2 == part), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive").count() == rows.count()
