import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.operators.order_stats import grouped_medians
from premia.plans.run import catalog_freshness

from .conftest import data_dir


def test_grouped_medians_equal_plain_medians(spark):
    rng = random.Random(5)
    groups = {0: [1.5], 1: [2.0, 1.0], 2: [3.0] * 40, 3: [rng.gauss(0, 1) for _ in range(30_001)],
              4: [float(rng.randint(0, 3)) for _ in range(20_000)], 5: [-1.0, -1.0, 7.0, 9.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]] + [(9, None)], "g int, v double")
    got = {r.g: (r.n, r["median"]) for r in grouped_medians(rows.repartition(7), ("g",), "v").collect()}
    assert got == {g: (len(vs), statistics.median(vs)) for g, vs in groups.items()}


def test_freshness_counts_the_turns_since_the_last_load(spark):
    day = lambda d: dt.date(2026, 12, d)
    at = lambda d: dt.datetime(2026, 12, d, 9)
    key = "market_hash_name string, paint_index int"
    entries = spark.createDataFrame([("a", None), ("a", 5), ("a", 5), ("b", 0), ("c", 1)], key)
    due = spark.createDataFrame([(n, p, day(d)) for n, p in [("a", None), ("a", 5), ("b", 0), ("c", 1)] for d in (1, 8, 8, 15)],
                                key + ", snapshot_date date")
    landed = spark.createDataFrame(
        [(1, "a", None, at(1), "loaded"), (2, "a", None, at(8), "empty"), (3, "a", 5, at(8), "loaded"), (4, "a", 5, at(8), "rejected")],
        "response_id long, market_hash_name string, paint_index int, fetched_at timestamp, status string")
    log = spark.createDataFrame([("a", 0, day(3), at(2)), ("b", 0, day(15), at(4)), ("a", 7, day(20), at(9))],
                                key + ", _snapshot_date date, sold_at timestamp")
    got = {(r[0], r[1]): tuple(r[2:]) for r in catalog_freshness(entries, due, landed, log, log).collect()}
    assert got == {("a", None): ("empty", day(3), 2, 1, at(2)), ("a", 5): ("rejected", day(8), 1, 0, None),
                   ("b", 0): (None, day(15), 0, 1, at(4)), ("c", 1): (None, None, 3, 0, None)}


def test_every_catalog_entry_has_its_freshness(spark):
    tables = data_dir("sf0.001")
    rows = jobs.catalog_freshness(spark, tables)
    assert rows.count() == jobs.read_catalog(spark, tables).select("market_hash_name", "paint_index").distinct().count()
    assert rows.filter("n_sales > 0 and last_loaded is null").isEmpty()
