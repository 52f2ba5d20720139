"""The Spark ingest path against a plain-Python reading of the sale contract, on the landed tables."""

import json
import math
import os
import re
from datetime import datetime, timezone

import pytest

from premia.plans import ingest
from premia.sources import responses as rs

from .conftest import data_dir

INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
NUM_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return INT64[0] <= v <= INT64[1]
    if isinstance(v, float):
        return math.isfinite(v) and v.is_integer() and INT64[0] <= v <= INT64[1]
    if isinstance(v, str):
        return bool(INT_TEXT.match(v)) and INT64[0] <= int(v) <= INT64[1]
    return False


def is_num(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and bool(NUM_TEXT.match(v))


def is_time(v):
    if not isinstance(v, str):
        return False
    try:
        datetime.fromisoformat(v.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def ref_ok(r):
    return r is None or (isinstance(r, dict) and is_int(r.get("price", None)) and "price" in r
                         and "quantity" in r and is_int(r["quantity"]))


def attachments_ok(item, key, keychain):
    if key not in item:
        return True
    arr = item[key]
    if not isinstance(arr, list):
        return False
    for a in arr:
        if not isinstance(a, dict):
            return False
        if not (is_int(a.get("stickerId")) and is_int(a.get("slot")) and isinstance(a.get("name"), str)):
            return False
        if not ref_ok(a.get("reference")):
            return False
        if keychain and a.get("pattern") is not None and not is_int(a["pattern"]):
            return False
    return True


def valid(s):
    if not isinstance(s, dict):
        return False
    if not (isinstance(s.get("id"), str) and is_time(s.get("sold_at")) and is_int(s.get("price"))):
        return False
    item = s.get("item")
    if not isinstance(item, dict):
        return False
    if not all(isinstance(item.get(k), str) for k in ("market_hash_name", "wear_name")):
        return False
    if not all(is_int(item.get(k)) for k in ("def_index", "paint_index", "paint_seed", "rarity")):
        return False
    if not is_num(item.get("float_value")):
        return False
    if not all(isinstance(item.get(k), bool) for k in ("is_stattrak", "is_souvenir")):
        return False
    if not (attachments_ok(item, "stickers", False) and attachments_ok(item, "keychains", True)):
        return False
    fade = item.get("fade")
    if fade is not None and not (isinstance(fade, dict) and is_num(fade.get("percentage"))
                                 and is_int(fade.get("rank")) and isinstance(fade.get("type"), str)):
        return False
    if item.get("blue_gem") is not None and not isinstance(item["blue_gem"], dict):
        return False
    ref = s.get("reference")
    if ref is None or ref == {}:
        return True
    if not isinstance(ref, dict):
        return False
    if not all(is_int(ref.get(k)) for k in ("base_price", "predicted_price", "quantity")):
        return False
    if "float_factor" in ref and not is_num(ref["float_factor"]):
        return False
    if "keychain_price" in ref and not is_int(ref["keychain_price"]):
        return False
    return True


def expected(bodies):
    out = {}
    for rid, b in bodies.items():
        try:
            doc = json.loads(b)
        except ValueError:
            out[rid] = ("malformed", None, 0, 0, [])
            continue
        if not isinstance(doc, list) or not doc:
            out[rid] = ("empty", None, 0, 0, [])
            continue
        flags = [valid(s) for s in doc]
        if all(flags):
            n = sum(1 for s in doc if isinstance(s.get("reference"), dict) and s["reference"])
            out[rid] = ("loaded", None, len(doc), n, flags)
        else:
            out[rid] = ("rejected", flags.index(False), len(doc), 0, flags)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, folder):
    tables_dir = data_dir(folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    landed = spark.read.parquet(f"{tables_dir}/sale_responses.parquet")
    runs = spark.read.parquet(f"{tables_dir}/schedule_runs.parquet")
    bodies = {r["response_id"]: r["body"] for r in landed.select("response_id", "body").collect()}
    want = expected(bodies)
    parsed = ingest.parsed_responses(landed, runs)
    got = {r["response_id"]: (r["status"], r["first_bad_pos"], r["n_sales"]) for r in rs.reject_responses(parsed).collect()}
    assert got == {k: v[:3] for k, v in want.items()}
    report = {r["response_id"]: r["rows_inserted"] for r in rs.ingest_report(parsed).collect()}
    assert report == {k: v[3] for k, v in want.items()}
    flags = {(r["response_id"], r["sale_pos"]): r["valid"] for r in rs.validate_sales(parsed).collect()}
    assert flags == {(k, i): f for k, v in want.items() for i, f in enumerate(v[4])}
    elements = {(r["response_id"], r["sale_pos"]): json.loads(r["sale"]) for r in rs.read_responses(parsed).collect()}
    for (rid, pos), sale in elements.items():
        assert sale == json.loads(bodies[rid])[pos]


def flat_expected(s):
    item, ref = s["item"], s["reference"]
    stickers = [(int(x["stickerId"]), int(x["slot"]), x["name"],
                 int((x.get("reference") or {}).get("price", 0)), int((x.get("reference") or {}).get("quantity", 0)))
                for x in item.get("stickers", [])]
    keychains = item.get("keychains", [])
    kc = keychains[0] if keychains else None
    fade = item.get("fade") or None
    sold = datetime.fromisoformat(s["sold_at"].replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    return (s["id"], sold, int(float(s["price"])), item["market_hash_name"], int(float(item["paint_index"])),
            tuple(stickers), None if kc is None else int(kc["stickerId"]),
            None if kc is None or not kc.get("reference") else int(kc["reference"]["price"]),
            None if fade is None else fade["type"],
            item.get("blue_gem") or None,
            int(float(ref["base_price"])), int(float(ref.get("keychain_price", 0))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flattened_rows_match_plain_python(spark, folder):
    tables_dir = data_dir(folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    landed = spark.read.parquet(f"{tables_dir}/sale_responses.parquet")
    runs = spark.read.parquet(f"{tables_dir}/schedule_runs.parquet")
    bodies = {r["response_id"]: r["body"] for r in landed.select("response_id", "body").collect()}
    want = {}
    for rid, (status, _, _, _, _) in expected(bodies).items():
        if status == "loaded":
            for pos, s in enumerate(json.loads(bodies[rid])):
                if isinstance(s.get("reference"), dict) and s["reference"]:
                    want[(rid, pos)] = flat_expected(s)
    rows = rs.flatten_sales(ingest.parsed_responses(landed, runs), ingest.time_literal(datetime(2027, 1, 1))).collect()
    got = {}
    for r in rows:
        got[(r["src_response_id"], r["src_pos"])] = (
            r["id"], r["sold_at"], r["price"], r["market_hash_name"], r["paint_index"],
            tuple((x["sticker_id"], x["slot"], x["name"], x["ref_price"], x["ref_qty"]) for x in r["stickers"]),
            r["keychain_id"], r["keychain_ref_price"], r["fade_type"],
            None if r["blue_gem"] is None else json.loads(r["blue_gem"]), r["ref_base_price"], r["ref_keychain_price"])
    assert got == want
