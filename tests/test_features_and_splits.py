"""Feature expressions, time splits, order statistics, metrics and rotation."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.functions import features as fx
from premia.operators import features as feat
from premia.operators import models as M
from premia.operators import profile, split
from premia.operators.order_stats import exact_quantiles, kth_values
from premia.plans import ingest
from premia.sources import catalog
from premia.sources import responses as rs

from .rows import body, no_runs, responses, sale


def test_base_sale_features(spark):
    rows = rs.flatten_sales(ingest.parsed_responses(responses(spark, {1: body(sale())}), no_runs(spark)),
                            F.current_timestamp())
    f = feat.feature_rows(rows).first()
    assert f["target_b"] == pytest.approx(0.182322, abs=1e-6)
    assert f["target_c"] == pytest.approx(0.087011, abs=1e-6)
    assert f["float_position_in_bucket"] == pytest.approx(0.5, abs=1e-6)
    assert (f["n_stickers"], f["total_sticker_value"], f["max_sticker_value"]) == (2, 500, 500)
    assert f["sticker_to_base_ratio"] == pytest.approx(0.05)
    assert (f["fade_pct"], f["fade_rank"], f["fade_type"]) == (0.0, 0, "none")
    assert (f["blue_gem_playside"], f["keychain_ref_price"]) == (42.5, 80)


def test_blue_gem_text(spark):
    # Made-up blue-gem texts, including broken ones.
    texts = [None, "bad", "{}", '{"playside_blue": "12.5"}', '{"playside_blue": 7}', '{"playside_blue": true}',
             '[1, 2]', '{"Playside_blue": 3}', '{"playside_blue": null}', '{"playside_blue": "abc"}']
    df = spark.createDataFrame([(t,) for t in texts], "blue_gem string")
    got = [r[0] for r in df.select(fx.blue_gem_playside()).collect()]
    assert got == [0.0, 0.0, 0.0, 12.5, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_float_position_rules(spark):
    df = spark.createDataFrame([("Factory New", 0.14), ("factory new", 0.1), ("Not Painted", 0.5),
                                ("Battle-Scarred", 1.0)], "wear_name string, float_value float")
    got = [r[0] for r in df.select(fx.float_position()).collect()]
    assert got[0] == pytest.approx(2.0, abs=1e-6) and got[1] == 0.0 and got[2] == 0.0
    assert got[3] == pytest.approx(1.0, abs=1e-6)


def test_apex_filter_boundary(spark):
    df = spark.createDataFrame([(1000, 100, 100), (1001, 100, 100), (100, 0, 100)],
                               "price int, ref_base_price int, ref_predicted_price int")
    kept = feat.apex_filter(feat.with_ratios(df)).collect()
    assert [r["price"] for r in kept] == [1000]


def _days(spark, days):
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [("n", 1, str(i), base + timedelta(days=d)) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "market_hash_name string, paint_index int, id string, sold_at timestamp")


@pytest.mark.parametrize("days, sizes", [(list(range(1, 11)), (8, 2)), ([1, 2, 3, 4, 5, 6, 7, 7, 7, 7], (6, 4))])
def test_temporal_split_ties_go_to_test(spark, days, sizes):
    out = split.temporal_split(_days(spark, days)).groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in out}
    assert (got.get("train", 0), got.get("test", 0)) == sizes


def test_temporal_split_rejects_empty_and_full_train(spark):
    with pytest.raises(ValueError):
        split.split_cutoff(_days(spark, [1]).limit(0))
    with pytest.raises(ValueError):
        split.split_cutoff(_days(spark, [1, 2, 3]), test_frac=0.0)


def test_validation_split_cuts_by_position_through_ties(spark):
    days = [1] * 5 + [2] * 40 + [3] * 5
    flags, m, n_fit = split.validation_flags(_days(spark, days), 0.9)
    df = _days(spark, days).withColumn("is_val", flags)
    assert df.filter(~F.col("is_val")).count() == n_fit == 45
    last_fit = df.filter(~F.col("is_val")).agg(F.max("sold_at")).first()[0]
    first_val = df.filter(F.col("is_val")).agg(F.min("sold_at")).first()[0]
    assert last_fit <= first_val


def test_validation_split_cuts_between_rows_of_the_same_time(spark):
    days = [1] * 5 + [2] * 44 + [3]
    split_rows = split.validation_split(_days(spark, days)).groupBy("is_val", "sold_at").count().orderBy("is_val", "sold_at")
    assert [(r["is_val"], r["count"]) for r in split_rows.collect()] == [(False, 5), (False, 40), (True, 4), (True, 1)]


def test_kth_values_match_sorting_with_ties_and_skew(spark):
    rng = random.Random(3)
    # One hot group holding most rows, many repeated values, one tiny group.
    data = [("hot", float(rng.choice([0.5, 1.0, 1.0, 2.25, rng.random()]))) for _ in range(3000)]
    data += [("cold", float(v)) for v in (5.0, -1.0, 5.0)]
    df = spark.createDataFrame(data, "gid string, v double")
    wanted = [("hot", k) for k in (1, 2, 700, 1500, 2999, 3000)] + [("cold", k) for k in (1, 2, 3)]
    got = kth_values(df, wanted)
    for g, k in wanted:
        assert got[(g, k)] == sorted(v for gg, v in data if gg == g)[k - 1]


def test_quantiles_and_moments_of_small_series(spark):
    df = spark.createDataFrame([("s", v) for v in (1.0, 2.0, 3.0, 10.0)], "series string, v double")
    row = profile.distribution_stats(df).first()
    assert (row["p25"], row["median"], row["p75"]) == (1.75, 2.5, 4.75)
    assert row["std"] == pytest.approx(3.535534, abs=1e-6)
    assert row["skew"] == pytest.approx(1.018234, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(-0.7696, abs=1e-4)


def test_error_metrics(spark):
    df = spark.createDataFrame([(math.log(2), 0.0), (0.0, 0.0)], "label double, prediction double")
    m = M.error_metrics(df)
    assert m["rmse_log"] == pytest.approx(0.490129, abs=1e-6)
    assert m["mdape"] == pytest.approx(0.25)


def test_histogram_counts_sum_and_constant_series(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(101)] + [("c", 3.0)] * 5, "series string, v double")
    h = profile.histogram(df, 10).collect()
    h = sorted(h, key=lambda r: (r["series"], r["bin"]))
    a = [r for r in h if r["series"] == "a"]
    assert len(a) == 10 and sum(r["n"] for r in a) == 101 and a[-1]["n"] == 11
    c = [r for r in h if r["series"] == "c"]
    assert sum(r["n"] for r in c) == 5 and c[0]["lo"] == 2.5 and c[-1]["hi"] == 3.5


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 3))
    y = x @ [0.5, -1.0, 0.0] + 0.3 + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(*map(float, xi), float(yi)) for xi, yi in zip(x, y)], "a double, b double, c double, y double")
    stats = M.standardization(df, ("a", "b", "c"))
    model = M.fit_ridge(df, "y", stats, alpha=1.0, inputs=("a", "b", "c"))
    z = (x - x.mean(0)) / x.std(0)
    want = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
    assert list(model["coefficients"].values()) == pytest.approx(list(want), abs=1e-9)
    assert model["intercept"] == pytest.approx(y.mean())


def test_rotation_batch_days(spark):
    files = spark.createDataFrame(
        [(f"batch_{i}_skins.yaml", f"# batch {i}\nskins:\n- market_hash_name: \"Item {i}\"\n  paint_index: {i}\n"
                                   f"- paint_index: 7\n  market_hash_name: 'It''s {i}'  # note\n")
         for i in range(14)], "file_name string, content string")
    runs = spark.createDataFrame([(d, datetime(2026, 12, d, tzinfo=timezone.utc)) for d in (14, 28, 31)],
                                 "run_id bigint, data_interval_end timestamp")
    cat = catalog.read_catalog(files)
    due = catalog.rotation_batch(runs, cat, catalog.batch_count(files)).collect()
    got = sorted({(r["run_id"], r["batch_id"]) for r in due})
    assert got == [(14, 0), (28, 0), (31, 3)]
    names = sorted(r["market_hash_name"] for r in cat.filter("batch_id = 3").collect())
    assert names == ["It's 3", "Item 3"]
