"""Jobs without reference SQL: brute-force, bound and held-out checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.operators import features as feat
from premia.operators import profile
from premia.operators.order_stats import kth_values

from .conftest import data_dir


@pytest.fixture(scope="module")
def features_pdf(spark):
    return jobs.feature_frame(spark, data_dir("sf0.01")).toPandas()


def test_hexbin_matches_numpy(spark, features_pdf):
    got = {(r["feature"], r["target"], r["lattice"], r["i"], r["j"]): r["n"]
           for r in jobs.hexbin_density(spark, data_dir("sf0.01")).collect()}
    want = {}
    for x in feat.NUMERIC_FEATURES:
        for y in feat.TARGETS:
            xv = features_pdf[x].astype(float).to_numpy()
            yv = features_pdf[y].astype(float).to_numpy()
            def ext(v):
                lo, hi = v.min(), v.max()
                pad = 0.1 if hi == lo else (hi - lo) * 1e-9
                return lo - pad, hi + pad
            (x0, x1), (y0, y1) = ext(xv), ext(yv)
            u, v = (xv - x0) / ((x1 - x0) / 40), (yv - y0) / ((y1 - y0) / 23)
            ia, ja = np.round(u), np.round(v)  # numpy rounds half to even
            ib, jb = np.floor(u), np.floor(v)
            a = (u - ia) ** 2 + 3 * (v - ja) ** 2 < (u - ib - 0.5) ** 2 + 3 * (v - jb - 0.5) ** 2
            for k in range(len(u)):
                key = (x, y, "a", int(ia[k]), int(ja[k])) if a[k] else (x, y, "b", int(ib[k]), int(jb[k]))
                want[key] = want.get(key, 0) + 1
    assert got == want


def _rank_bounds(values, q):
    s = np.sort(values)
    n = len(s)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    return s[lo - 1], s[hi - 1]


def test_approx_quantiles_within_rank_bounds(spark):
    d = data_dir("sf0.01")
    series = profile.ratio_series(jobs.latest_sales(spark, d)).toPandas()
    approx = {r["series"]: r for r in jobs.approx_distribution_stats(spark, d).collect()}
    exact = {r["series"]: r for r in jobs.distribution_stats(spark, d).collect()}
    for s, grp in series.groupby("series"):
        v = grp["v"].to_numpy()
        for q, col in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
            lo, hi = _rank_bounds(v, q)
            assert lo <= approx[s][col] <= hi
        for col in ("n", "min", "max", "mean", "std", "skew", "kurtosis"):
            assert approx[s][col] == pytest.approx(exact[s][col], rel=1e-9)


def test_approx_cardinality_and_box_stats(spark, features_pdf):
    d = data_dir("sf0.01")
    approx = {r["column"]: r["n_distinct_approx"] for r in jobs.approx_cardinality(spark, d).collect()}
    for c in feat.CARDINALITY_COLUMNS:
        exact = features_pdf[c].nunique(dropna=True)
        if exact <= 100:
            assert approx[c] == exact
        else:
            assert abs(approx[c] - exact) <= 0.05 * exact
    boxes = jobs.approx_box_stats(spark, d).collect()
    for r in boxes:
        col = features_pdf[r["column"]].astype(str).str.lower() if r["column"].startswith("is_") \
            else features_pdf[r["column"]].astype(str)
        v = features_pdf.loc[col == r["value"], r["target"]].to_numpy()
        assert r["n"] == len(v)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo, hi = _rank_bounds(v, q)
            assert lo <= r[name] <= hi


def test_approx_baseline_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = jobs.trivial_baseline(spark, d).first()
    approx = jobs.approx_trivial_baseline(spark, d).first()
    assert (approx["n_test"], approx["rmse_log"]) == (exact["n_test"], exact["rmse_log"])
    test = jobs.training_data(spark, d).test.select("target_c").toPandas()["target_c"].to_numpy()
    lo, hi = _rank_bounds(np.abs(np.exp(test) - 1) / np.exp(test), 0.5)
    assert lo <= approx["mdape_approx"] <= hi


def test_training_roles(spark):
    d = data_dir("sf0.01")
    m = jobs.training_matrix(spark, d)
    roles = {r["role"]: r["count"] for r in m.groupBy("role").count().collect()}
    n_train = roles["fit"] + roles["val"]
    assert roles["fit"] == math.floor(n_train * 0.9)
    rows = jobs.training_data(spark, d).rows
    last_fit = rows.filter("role = 'fit'").agg(F.max("sold_at")).first()[0]
    assert last_fit <= rows.filter("role = 'val'").agg(F.min("sold_at")).first()[0]
    assert rows.filter("role != 'test'").agg(F.max("sold_at")).first()[0] < \
        rows.filter("role = 'test'").agg(F.min("sold_at")).first()[0]


def test_model_jobs_beat_the_trivial_predictions(spark):
    d = data_dir("sf0.001")
    board = {r["model"]: r for r in jobs.model_leaderboard(spark, d).collect()}
    base = jobs.trivial_baseline(spark, d).first()
    assert (board["baseline_c"]["rmse_log"], board["baseline_c"]["mdape"]) == (base["rmse_log"], base["mdape"])
    assert board["boosted_c"]["gain"] > 0
    assert sum(r["chosen"] for n, r in board.items() if n.endswith("_a")) == 1
    preds = jobs.boosted_trees_b(spark, d).toPandas()
    assert np.isfinite(preds["prediction"]).all()
    assert np.allclose(preds["multiplier"], np.exp(preds["prediction"]))
    imp = jobs.feature_importance(spark, d).toPandas()
    assert len(imp) == 15 and abs(imp["importance"].sum() - 100) < 1e-6 and (imp["importance"] >= 0).all()
    curve = jobs.learning_curve(spark, d).toPandas()
    for _, g in curve.groupby("target"):
        assert g["best"].sum() == 1 and (g[["train_rmse", "val_rmse"]] >= 0).all().all()
        assert g.loc[g["best"], "val_rmse"].iloc[0] <= g.loc[g["round"] == 1, "val_rmse"].iloc[0]
