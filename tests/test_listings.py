import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.operators import listings

from .conftest import data_dir


def test_sticker_values_use_the_newest_price_by_the_day(spark):
    day = lambda d: dt.datetime(2026, 11, d, 12)
    log = spark.createDataFrame(
        [(day(1), 1, 0, [(5, 0, 100), (6, 1, 0)]), (day(3), 2, 0, [(5, 0, 300)]), (day(3), 3, 0, [(5, 0, 250)]), (day(9), 4, 0, [(6, 0, 7)])],
        "_ingested_at timestamp, src_response_id long, src_pos int, stickers array<struct<sticker_id:bigint,slot:int,ref_price:int>>")
    asks = [("a", "x", 0, d, text) for d, text in [
        (dt.date(2026, 11, 2), '[{"stickerId": 5}, {"stickerId": 5}, {"stickerId": 6}]'), (dt.date(2026, 11, 4), '[{"stickerId": 5}]'),
        (dt.date(2026, 10, 1), '[{"stickerId": 5}]'), (dt.date(2026, 11, 5), "[]"), (dt.date(2026, 11, 6), None)]]
    frame = spark.createDataFrame(asks, "listing_id string, market_hash_name string, paint_index int, _snapshot_date date, stickers string")
    got = {r._snapshot_date.isoformat(): (r.n_stickers, r.total_sticker_value) for r in listings.sticker_values(frame, log).collect()}
    assert got == {"2026-11-02": (3, 200), "2026-11-04": (1, 250), "2026-10-01": (1, 0)}


def test_scored_listings_keep_their_laws(spark):
    tables = data_dir("sf0.001")
    scored = jobs.score_listings(spark, tables).toPandas()
    summary = jobs.listing_premium_summary(spark, tables).toPandas()
    assert len(scored) == summary["n_listings"].sum()
    known = scored["base_price"].notna()
    assert known.any() and (scored.loc[known, "multiplier"] > 0).all() and np.isfinite(scored.loc[known, "fair_price"]).all()
    assert scored.loc[~known, ["multiplier", "fair_price", "ask_over_fair"]].isna().all().all()
    test = jobs.training_data(spark, tables).test.select("target_b").toPandas()["target_b"]
    fit_mean = jobs.training_data(spark, tables).fit.agg(F.avg("target_b")).first()[0]
    assert scored["test_rmse_log"].nunique() == 1
    assert scored["test_rmse_log"][0] < min(np.sqrt((test ** 2).mean()), np.sqrt(((test - fit_mean) ** 2).mean()))
