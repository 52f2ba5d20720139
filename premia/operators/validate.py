"""The sale field contract: validation, defaults and flattening.

A sale is one element of a landed response array, held as a variant.  Every
check is a Spark expression evaluated where the body was parsed, so
validation needs no shuffle; nested stickers and keychains are checked with
higher-order functions over their arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from premia.functions import variant as V

SALES_COLUMNS = (
    "id", "sold_at", "price", "market_hash_name", "def_index", "paint_index", "paint_seed",
    "float_value", "is_stattrak", "is_souvenir", "rarity", "wear_name", "stickers",
    "keychain_id", "keychain_pattern", "keychain_name", "keychain_ref_price",
    "fade_pct", "fade_rank", "fade_type", "blue_gem",
    "ref_base_price", "ref_float_factor", "ref_predicted_price", "ref_quantity",
    "ref_keychain_price", "_ingested_at", "_snapshot_date", "src_response_id", "src_pos",
)

STICKER_TYPE = "array<struct<sticker_id:bigint,slot:smallint,name:string,ref_price:int,ref_qty:bigint>>"

# Required item fields and their kinds.
ITEM_STRINGS = ("market_hash_name", "wear_name")
ITEM_INTEGERS = {"def_index": "int", "paint_index": "int", "paint_seed": "bigint", "rarity": "smallint"}  # as stored
ITEM_NUMBERS = ("float_value",)
ITEM_BOOLEANS = ("is_stattrak", "is_souvenir")


def _check(ok: Column, path: str) -> Column:
    return F.when(~ok, F.lit(path))


def _price_ref_ok(ref: Column) -> Column:
    """A sticker or keychain reference: absent, null, or an object with integer price and quantity."""
    return V.absent_or_null(ref) | (V.is_object(ref)
                                    & V.is_integer(V.at(ref, "$.price"), "int") & V.is_integer(V.at(ref, "$.quantity")))


def _attachment_ok(a: Column, keychain: bool) -> Column:
    ok = (V.is_object(a) & V.is_integer(V.at(a, "$.stickerId")) & V.is_integer(V.at(a, "$.slot"), "smallint")
          & V.is_string(V.at(a, "$.name")) & _price_ref_ok(V.at(a, "$.reference")))
    if keychain:
        pattern = V.at(a, "$.pattern")
        ok = ok & (V.absent_or_null(pattern) | V.is_integer(pattern))
    return ok


def _attachment_errors(sale: Column, field: str, keychain: bool) -> Column:
    """Errors of an optional attachment list: absent is fine, null or a non-list fails."""
    raw = V.at(sale, f"$.item.{field}")
    arr = V.as_array(raw)
    per_element = F.transform(
        F.coalesce(arr, F.array().cast("array<variant>")),
        lambda a, i: F.when(~_attachment_ok(a, keychain),
                            F.concat(F.lit(f"item.{field}["), i.cast("string"), F.lit("]"))))
    list_error = F.when(~V.absent(raw) & arr.isNull(), F.array(F.lit(f"item.{field}")))
    return F.coalesce(list_error, per_element)


def sale_errors(sale: Column) -> Column:
    """``array<string>`` of failed field paths; empty exactly when the sale is valid.

    Unknown keys never matter.  Integers accept whole decimals and integer
    strings, numbers accept numeric strings, and ``sold_at`` must parse as
    an ISO-8601 time.  Fields are read by full path from the sale, so no
    sub-object is copied out.
    """
    def at(path):
        return V.at(sale, path)

    item_obj = V.is_object(at("$.item"))
    ref = at("$.reference")
    fade = at("$.item.fade")
    blue_gem = at("$.item.blue_gem")
    sold_at = at("$.sold_at")

    checks = [
        _check(V.is_object(sale), "$"),
        _check(V.is_string(at("$.id")), "id"),
        _check(V.is_string(sold_at) & V.iso_time(V.get(sold_at, "$", "string")).isNotNull(), "sold_at"),
        _check(V.is_integer(at("$.price"), "int"), "price"),
        _check(item_obj, "item"),
    ]
    item_checks = []
    for f in ITEM_STRINGS:
        item_checks.append((V.is_string(at(f"$.item.{f}")), f"item.{f}"))
    for f in ITEM_INTEGERS:
        item_checks.append((V.is_integer(at(f"$.item.{f}"), ITEM_INTEGERS[f]), f"item.{f}"))
    for f in ITEM_NUMBERS:
        item_checks.append((V.is_number(at(f"$.item.{f}")), f"item.{f}"))
    for f in ITEM_BOOLEANS:
        item_checks.append((V.is_bool(at(f"$.item.{f}")), f"item.{f}"))
    fade_ok = V.absent_or_null(fade) | (V.is_object(fade) & V.is_number(at("$.item.fade.percentage"))
                                         & V.is_integer(at("$.item.fade.rank")) & V.is_string(at("$.item.fade.type")))
    item_checks.append((fade_ok, "item.fade"))
    item_checks.append((V.absent_or_null(blue_gem) | V.is_object(blue_gem), "item.blue_gem"))
    factor = at("$.reference.float_factor")
    kc_price = at("$.reference.keychain_price")
    ref_ok = (V.absent_or_null(ref)
              | (V.is_object(ref)
                 & (V.is_empty_object(ref)
                    | (V.is_integer(at("$.reference.base_price"), "int") & V.is_integer(at("$.reference.predicted_price"), "int")
                       & V.is_integer(at("$.reference.quantity"))
                       & (V.absent(factor) | V.is_number(factor))
                       & (V.absent(kc_price) | V.is_integer(kc_price, "int"))))))
    checks.append(_check(ref_ok, "reference"))

    scalar_errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    item_errors = F.filter(F.array(*[_check(ok, path) for ok, path in item_checks]), lambda e: e.isNotNull())
    attachments = F.concat(F.filter(_attachment_errors(sale, "stickers", False), lambda e: e.isNotNull()),
                           F.filter(_attachment_errors(sale, "keychains", True), lambda e: e.isNotNull()))
    nested = F.when(item_obj, F.concat(item_errors, attachments)).otherwise(F.array().cast("array<string>"))
    return F.concat(scalar_errors, nested)


def has_reference(sale: Column) -> Column:
    """The sale carries a non-empty reference object (absent, null and ``{}`` mean none)."""
    ref = V.at(sale, "$.reference")
    return V.is_object(ref) & ~V.is_empty_object(ref)


def normalized_defaults(sale: Column) -> list[Column]:
    """The contract's defaults for one valid sale, as named columns."""
    with_ref = has_reference(sale)
    return [
        with_ref.alias("has_reference"),
        F.coalesce(F.size(V.as_array(V.at(sale, "$.item.stickers"))), F.lit(0)).cast("int").alias("n_stickers_raw"),
        F.coalesce(F.size(V.as_array(V.at(sale, "$.item.keychains"))), F.lit(0)).cast("int").alias("n_keychains"),
        F.when(with_ref, F.coalesce(V.get(sale, "$.reference.float_factor", "double"), F.lit(0.0))).alias("float_factor"),
        F.when(with_ref, F.coalesce(V.get(sale, "$.reference.keychain_price", "int"), F.lit(0))).alias("keychain_price"),
    ]


def flat_sale_columns(sale: Column) -> list[Column]:
    """The flat sales-table columns of one valid, referenced sale.

    Stickers keep their order and get price and quantity 0 without a
    reference; only the first keychain is kept and its price stays NULL
    without a reference; ``blue_gem`` becomes JSON text, NULL when absent,
    null or empty.
    """
    fade = V.at(sale, "$.item.fade")
    stickers = F.coalesce(V.as_array(V.at(sale, "$.item.stickers")), F.array().cast("array<variant>"))
    sticker_rows = F.transform(stickers, lambda s: F.struct(
        V.get(s, "$.stickerId", "bigint").alias("sticker_id"),
        V.get(s, "$.slot", "smallint").alias("slot"),
        V.get(s, "$.name", "string").alias("name"),
        F.coalesce(V.get(s, "$.reference.price", "int"), F.lit(0)).alias("ref_price"),
        F.coalesce(V.get(s, "$.reference.quantity", "bigint"), F.lit(0).cast("bigint")).alias("ref_qty")))
    keychain = F.get(V.as_array(V.at(sale, "$.item.keychains")), 0)
    fade_on = V.is_object(fade)
    return [
        V.get(sale, "$.id", "string").alias("id"),
        V.iso_time(V.get(sale, "$.sold_at", "string")).alias("sold_at"),
        V.get(sale, "$.price", "int").alias("price"),
        V.get(sale, "$.item.market_hash_name", "string").alias("market_hash_name"),
        V.get(sale, "$.item.def_index", "int").alias("def_index"),
        V.get(sale, "$.item.paint_index", "int").alias("paint_index"),
        V.get(sale, "$.item.paint_seed", "bigint").alias("paint_seed"),
        V.get(sale, "$.item.float_value", "double").cast("float").alias("float_value"),
        V.get(sale, "$.item.is_stattrak", "boolean").alias("is_stattrak"),
        V.get(sale, "$.item.is_souvenir", "boolean").alias("is_souvenir"),
        V.get(sale, "$.item.rarity", "smallint").alias("rarity"),
        V.get(sale, "$.item.wear_name", "string").alias("wear_name"),
        sticker_rows.cast(STICKER_TYPE).alias("stickers"),
        V.get(keychain, "$.stickerId", "bigint").alias("keychain_id"),
        V.get(keychain, "$.pattern", "bigint").alias("keychain_pattern"),
        V.get(keychain, "$.name", "string").alias("keychain_name"),
        V.get(keychain, "$.reference.price", "int").alias("keychain_ref_price"),
        F.when(fade_on, V.get(sale, "$.item.fade.percentage", "double").cast("float")).alias("fade_pct"),
        F.when(fade_on, V.get(sale, "$.item.fade.rank", "bigint")).alias("fade_rank"),
        F.when(fade_on, V.get(sale, "$.item.fade.type", "string")).alias("fade_type"),
        V.object_json(V.at(sale, "$.item.blue_gem")).alias("blue_gem"),
        V.get(sale, "$.reference.base_price", "int").alias("ref_base_price"),
        F.coalesce(V.get(sale, "$.reference.float_factor", "double"), F.lit(0.0)).cast("float").alias("ref_float_factor"),
        V.get(sale, "$.reference.predicted_price", "int").alias("ref_predicted_price"),
        V.get(sale, "$.reference.quantity", "bigint").alias("ref_quantity"),
        F.coalesce(V.get(sale, "$.reference.keychain_price", "int"), F.lit(0)).alias("ref_keychain_price"),
    ]
