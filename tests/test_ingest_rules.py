"""Validation, rejection, quarantine and flattening of landed responses."""

import json
import math

import pytest
from pyspark.sql import functions as F

from premia.plans import ingest
from premia.sources import responses as rs

from .rows import BASE_SALE, body, no_runs, responses, sale


def parsed(spark, bodies):
    return ingest.parsed_responses(responses(spark, bodies), no_runs(spark))


def validity(spark, *sales):
    p = parsed(spark, {1: body(*sales)})
    return [r["valid"] for r in rs.validate_sales(p).orderBy("sale_pos").collect()]


def test_empty_and_error_bodies_give_no_rows(spark):
    p = parsed(spark, {1: "[]", 2: json.dumps({"code": 200, "message": "no sales"}), 3: '[{"id": '})
    status = {r["response_id"]: r["status"] for r in rs.reject_responses(p).collect()}
    assert status == {1: "empty", 2: "empty", 3: "malformed"}
    assert rs.read_responses(p).count() == 0
    report = {r["response_id"]: r["rows_inserted"] for r in rs.ingest_report(p).collect()}
    assert report == {1: 0, 2: 0, 3: 0}


@pytest.mark.parametrize("changes, ok", [
    ({"extra_key": 1, "item__other": "x"}, True),
    ({"sold_at": ...}, False),
    ({"sold_at": "not a time"}, False),
    ({"price": "12"}, True),
    ({"price": 12.0}, True),
    ({"price": 12.5}, False),
    ({"id": 5}, False),
    ({"item__stickers": None}, False),
    ({"item__stickers": ...}, True),
    ({"item__fade": {}}, False),
    ({"item__fade": {"percentage": 80.5, "rank": 3, "type": "Dusk Fade"}}, True),
    ({"item__float_value": "0.11"}, True),
    ({"item__rarity": ...}, False),
    ({"item__blue_gem": {}}, True),
    ({"reference": {}}, True),
    ({"reference": None}, True),
    ({"reference": ...}, True),
    ({"reference__float_factor": ...}, True),
    ({"reference__base_price": 1.5}, False),
])
def test_sale_contract(spark, changes, ok):
    assert validity(spark, sale(**changes)) == [ok]


def test_sticker_reference_must_not_be_empty(spark):
    s = sale()
    s["item"]["stickers"][0]["reference"] = {}
    assert validity(spark, s) == [False]


def test_one_bad_sale_rejects_whole_response_and_quarantines_first(spark):
    good, bad1, bad2 = sale(id="g"), sale(id="b1", price=12.5), sale(id="b2", sold_at=...)
    p = parsed(spark, {7: body(good, bad1, bad2), 8: body(sale(id="other"))})
    decision = {r["response_id"]: (r["status"], r["first_bad_pos"]) for r in rs.reject_responses(p).collect()}
    assert decision == {7: ("rejected", 1), 8: ("loaded", None)}
    q = rs.quarantine_records(p, F.current_timestamp()).collect()
    assert len(q) == 1 and q[0]["response_id"] == 7 and json.loads(q[0]["raw"])["id"] == "b1"
    rows = rs.flatten_sales(p, F.current_timestamp()).collect()
    assert [r["id"] for r in rows] == ["other"]


def test_malformed_body_is_quarantined_verbatim(spark):
    p = parsed(spark, {9: '[{"id": "x", '})
    q = rs.quarantine_records(p, F.current_timestamp()).collect()
    assert [(r["response_id"], r["raw"]) for r in q] == [(9, '[{"id": "x", ')]


def test_unreferenced_sales_are_skipped_not_quarantined(spark):
    p = parsed(spark, {1: body(sale(id="a", reference={}), sale(id="b", reference=None),
                               sale(id="c", reference=...), sale(id="d"))})
    assert [r["id"] for r in rs.flatten_sales(p, F.current_timestamp()).collect()] == ["d"]
    assert rs.quarantine_records(p, F.current_timestamp()).count() == 0
    assert rs.ingest_report(p).first()["rows_inserted"] == 1


def test_flatten_applies_defaults(spark):
    s = sale(price="12", reference__float_factor=...)
    s["item"]["keychains"] = [{"stickerId": 3, "slot": 0, "name": "K"},
                              {"stickerId": 4, "slot": 1, "name": "L", "reference": {"price": 9, "quantity": 1}}]
    s["item"]["blue_gem"] = {}
    row = rs.flatten_sales(parsed(spark, {1: body(s)}), F.current_timestamp()).first()
    assert row["price"] == 12
    assert row["ref_float_factor"] == 0.0 and row["ref_keychain_price"] == 0
    assert (row["keychain_id"], row["keychain_name"], row["keychain_ref_price"]) == (3, "K", None)
    assert row["blue_gem"] is None
    assert [(x["sticker_id"], x["ref_price"], x["ref_qty"]) for x in row["stickers"]] == [(1, 500, 9), (2, 0, 0)]
    assert row["fade_pct"] is None and row["src_pos"] == 0 and row["src_response_id"] == 1
    assert str(row["sold_at"]) == "2026-01-31 23:30:00.123456"


def test_flatten_keeps_unicode_and_json_blue_gem(spark):
    s = sale(item__market_hash_name="★ Knife | Fade™ (Factory New)")
    raw = body(s).replace("★", "\\u2605")
    row = rs.flatten_sales(parsed(spark, {1: raw}), F.current_timestamp()).first()
    assert row["market_hash_name"] == "★ Knife | Fade™ (Factory New)"
    assert json.loads(row["blue_gem"]) == {"playside_blue": 42.5}


def test_normalize_defaults(spark):
    p = parsed(spark, {1: body(sale(reference={}), sale(reference__float_factor=...), sale(item__stickers=...))})
    rows = rs.normalize_defaults(p).orderBy("sale_pos").collect()
    assert [(r["has_reference"], r["float_factor"], r["keychain_price"]) for r in rows] == [
        (False, None, None), (True, 0.0, 0), (True, 1.1, 0)]
    assert [r["n_stickers_raw"] for r in rows] == [2, 2, 0]


def test_schema_drift_counts(spark):
    s = sale(reference__float_factor=...)
    s["item"]["stickers"][0]["reference"]["price"] = 12.0
    p = parsed(spark, {1: body(s, sale(sold_at=...), sale(reference={}), sale(reference=...))})
    n = {(r["level"], r["field"]): r["n"] for r in rs.schema_drift_report(p).collect()}
    assert len(n) == 19
    assert n[("root", "sold_at")] == 1 and n[("root", "reference")] == 1
    assert n[("reference", "float_factor")] == 2 and n[("reference", "base_price")] == 1
    assert n[("sticker", "reference.price")] == 1 and n[("item", "wear_name")] == 0


def test_first_sale_and_item_summaries(spark):
    p = parsed(spark, {1: body(sale(price=1000, reference__predicted_price=1000),
                               sale(price=3000, reference__predicted_price=1000),
                               sale(price="2000", reference__predicted_price=0)),
                       2: body(sale(), sale())})
    first = {r["response_id"]: r for r in rs.first_sale_profile(p).collect()}
    assert first[1]["price_usd"] == 10.0 and first[1]["sold_over_predicted"] == 1.0
    assert first[1]["n_stickers"] == 2 and first[1]["keychain_price_usd"] == 0.0
    prices = {r["response_id"]: r for r in rs.item_price_summary(p).collect()}
    assert (prices[1]["min_usd"], prices[1]["median_usd"], prices[1]["max_usd"]) == (10.0, 20.0, 30.0)
    ratios = {r["response_id"]: r for r in rs.item_ratio_summary(p).collect()}
    assert 1 not in ratios and 2 not in ratios  # fewer than three usable sales


def test_ratio_summary_median_of_even_count(spark):
    sales = [sale(price=p, reference__predicted_price=100) for p in (100, 200, 300, 400)]
    r = rs.item_ratio_summary(parsed(spark, {1: body(*sales)})).first()
    assert (r["n"], r["median_ratio"], r["max_over_median"]) == (4, 2.5, 4 / 2.5)
