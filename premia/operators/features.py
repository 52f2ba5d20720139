"""Targets and model features derived from the deduplicated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions import features as fx
from premia.operators.dedup import SALE_KEY

# Numeric feature columns profiled and correlated, in display order.
NUMERIC_FEATURES = (
    "float_value", "float_position_in_bucket", "n_stickers", "total_sticker_value",
    "max_sticker_value", "sticker_to_base_ratio", "fade_pct", "fade_rank",
    "blue_gem_playside", "keychain_ref_price",
)
# Low-cardinality columns whose values are counted and box-plotted.
CATEGORY_COLUMNS = ("wear_name", "fade_type", "is_stattrak", "is_souvenir", "rarity")
# Categorical columns whose distinct values are counted.
CARDINALITY_COLUMNS = ("def_index", "paint_seed", "rarity", "fade_type", "wear_name",
                       "is_stattrak", "is_souvenir")
TARGETS = ("target_b", "target_c")

FEATURE_COLUMNS = (
    "market_hash_name", "paint_index", "id", "float_value", "float_position_in_bucket",
    "n_stickers", "total_sticker_value", "max_sticker_value", "sticker_to_base_ratio",
    "fade_pct", "fade_rank", "fade_type", "blue_gem_playside", "keychain_ref_price",
    "def_index", "paint_seed", "rarity", "wear_name", "is_stattrak", "is_souvenir",
    "target_b", "target_c", "sold_at",
)


# Sale columns the feature build reads, in the order the training input lists them.
FEATURE_INPUT_COLUMNS = (
    "price", "ref_base_price", "ref_predicted_price", "float_value", "wear_name", "def_index",
    "paint_index", "paint_seed", "rarity", "is_stattrak", "is_souvenir", "stickers",
    "keychain_ref_price", "fade_pct", "fade_rank", "fade_type", "blue_gem", "market_hash_name", "sold_at",
)


def feature_input(latest: DataFrame) -> DataFrame:
    """The 19 sale columns the features derive from, plus ``id`` to keep the sale key; no filter."""
    return latest.select(*FEATURE_INPUT_COLUMNS, "id")


def with_ratios(sales: DataFrame) -> DataFrame:
    """Add ``ratio_b`` (over the base price) and ``ratio_c`` (over the predicted price)."""
    return (sales.withColumn("ratio_b", fx.ratio(F.col("price"), F.col("ref_base_price")))
                 .withColumn("ratio_c", fx.ratio(F.col("price"), F.col("ref_predicted_price"))))


def sale_targets(latest: DataFrame, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """Raw ratios, log targets and the apex and clean flags per sale."""
    r = with_ratios(latest)
    apex = (F.coalesce(F.col("ratio_b") > threshold, F.lit(True))
            | F.coalesce(F.col("ratio_c") > threshold, F.lit(True)))
    return r.select(
        *SALE_KEY, "ratio_b", "ratio_c",
        fx.log_target(F.col("ratio_b")).alias("target_b"),
        fx.log_target(F.col("ratio_c")).alias("target_c"),
        apex.alias("apex"),
        fx.is_clean().alias("clean"),
    )


def clean_sales(latest: DataFrame) -> DataFrame:
    """Sales whose price and both reference prices are positive."""
    return latest.filter(fx.is_clean())


def apex_filter(with_ratio: DataFrame, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """Keep sales whose two ratios are both at most the threshold."""
    return with_ratio.filter((F.col("ratio_b") <= threshold) & (F.col("ratio_c") <= threshold))


def eda_input(latest: DataFrame) -> DataFrame:
    """The profiling input: 12 sale columns plus the sticker count."""
    return latest.select(
        "id", "sold_at", "price", "ref_base_price", "ref_predicted_price",
        "market_hash_name", "wear_name", "is_stattrak", "is_souvenir", "float_value",
        fx.n_stickers().alias("n_stickers"), "_snapshot_date", "paint_index")


def float_position(latest: DataFrame) -> DataFrame:
    return latest.select(*SALE_KEY, "wear_name", "float_value",
                         fx.float_position().alias("float_position_in_bucket"))


def sticker_features(latest: DataFrame) -> DataFrame:
    return latest.select(
        *SALE_KEY,
        fx.n_stickers().alias("n_stickers"),
        fx.total_sticker_value().alias("total_sticker_value"),
        fx.max_sticker_value().alias("max_sticker_value"),
        fx.sticker_to_base_ratio().alias("sticker_to_base_ratio"))


def blue_gem_playside(latest: DataFrame) -> DataFrame:
    return latest.select(*SALE_KEY, fx.blue_gem_playside().alias("blue_gem_playside"))


def feature_projection(with_ratio: DataFrame, extra=()) -> DataFrame:
    """The 17 features, two log targets, key and sale time of rows carrying ``ratio_b``/``ratio_c``."""
    return with_ratio.select(
        *SALE_KEY,
        "float_value",
        fx.float_position().alias("float_position_in_bucket"),
        fx.n_stickers().alias("n_stickers"),
        fx.total_sticker_value().alias("total_sticker_value"),
        fx.max_sticker_value().alias("max_sticker_value"),
        fx.sticker_to_base_ratio().alias("sticker_to_base_ratio"),
        F.coalesce(F.col("fade_pct"), F.lit(0.0).cast("float")).alias("fade_pct"),
        F.coalesce(F.col("fade_rank"), F.lit(0).cast("bigint")).alias("fade_rank"),
        F.coalesce(F.col("fade_type"), F.lit("none")).alias("fade_type"),
        fx.blue_gem_playside().alias("blue_gem_playside"),
        F.coalesce(F.col("keychain_ref_price"), F.lit(0)).alias("keychain_ref_price"),
        "def_index", "paint_seed", "rarity", "wear_name", "is_stattrak", "is_souvenir",
        fx.log_target(F.col("ratio_b")).alias("target_b"),
        fx.log_target(F.col("ratio_c")).alias("target_c"),
        "sold_at", *extra,
    )


def feature_rows(latest: DataFrame, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """Model-ready rows: clean prices, apex outliers removed, 17 features, two log targets.

    Filters run on the newest versions only, and everything after the
    deduplication is one projection-and-filter stage.
    """
    return feature_projection(apex_filter(with_ratios(clean_sales(feature_input(latest))), threshold))
