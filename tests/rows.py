"""Hand-built input rows for the tests.  All values are made up for the tests."""

from __future__ import annotations

import copy
import json
from datetime import datetime, timezone

# A complete sale in the landed format, made up for the tests.
BASE_SALE = {
    "id": "s1", "sold_at": "2026-01-31T23:30:00.123456Z", "price": 12000,
    "item": {"market_hash_name": "Rifle | Ember (Minimal Wear)", "def_index": 7, "paint_index": 44,
             "paint_seed": 321, "float_value": 0.11, "is_stattrak": False, "is_souvenir": False,
             "rarity": 5, "wear_name": "Minimal Wear",
             "stickers": [{"stickerId": 1, "slot": 0, "name": "A", "reference": {"price": 500, "quantity": 9}},
                          {"stickerId": 2, "slot": 1, "name": "B"}],
             "keychains": [{"stickerId": 3, "slot": 0, "name": "K", "reference": {"price": 80, "quantity": 4}}],
             "blue_gem": {"playside_blue": 42.5}},
    "reference": {"base_price": 10000, "float_factor": 1.1, "predicted_price": 11000, "quantity": 25},
}

RESPONSE_SCHEMA = ("response_id bigint, run_id bigint, market_hash_name string, paint_index int, "
                   "fetched_at timestamp, body string")
RUNS_SCHEMA = ("run_id bigint, data_interval_start timestamp, data_interval_end timestamp, "
               "started_at timestamp, run_type string, state string")
FETCHED = datetime(2026, 12, 5, 10, 0, tzinfo=timezone.utc)


def sale(**changes):
    """A copy of the base sale; ``item__x`` changes an item field, ``None`` values are kept, ``...`` removes."""
    s = copy.deepcopy(BASE_SALE)
    for key, value in changes.items():
        target = s
        parts = key.split("__")
        for p in parts[:-1]:
            target = target[p]
        if value is ...:
            target.pop(parts[-1], None)
        else:
            target[parts[-1]] = value
    return s


def body(*sales) -> str:
    return json.dumps(list(sales))


def responses(spark, bodies: dict):
    """Response rows ``{response_id: body}`` outside any run."""
    rows = [(rid, None, "Rifle | Ember (Minimal Wear)", 44, FETCHED, b) for rid, b in bodies.items()]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def no_runs(spark):
    return spark.createDataFrame([], RUNS_SCHEMA)
