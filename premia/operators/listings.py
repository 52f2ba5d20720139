"""Open listings beside completed sales: asking prices against what an item last sold for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.functions import features as fx
from premia.operators.features import clean_sales

ITEM = ("market_hash_name", "paint_index")
# What is known of a listing on its day and of a sale alike; never the item's name or its asking price.
LISTING_NUMERIC = ("float_value", "float_position_in_bucket", "n_stickers", "total_sticker_value",
                   "sticker_to_base_ratio", "is_stattrak", "is_souvenir")
LISTING_CATEGORICAL = ("def_index", "wear_name")


def open_listings(snapshots: DataFrame) -> DataFrame:
    """One row per listing, item and day: the one loaded last, then the cheapest; prices of 0 or less drop out."""
    order = Window.partitionBy("listing_id", *ITEM, "_snapshot_date").orderBy(F.desc("_ingested_at"), "price")
    return (snapshots.withColumn("_place", F.row_number().over(order)).filter("_place = 1").drop("_place")
            .filter("price > 0"))


def newest_by_day(values: DataFrame, asked: DataFrame, key: tuple) -> DataFrame:
    """For each ``(key, day)`` of ``asked``, the greatest ``newest`` among ``values`` up to that day.

    ``values`` has one row per key and day, so the running maximum of a busy key
    goes over its days and not over all its rows.
    """
    asked = asked.select(*key, "day").distinct().withColumn("asked", F.lit(True))
    rows = values.select(*key, "day", "newest").unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*key).orderBy("day")
    return rows.withColumn("newest", F.max("newest").over(so_far)).filter("asked").drop("asked")


def with_newest_sale(listings: DataFrame, latest: DataFrame) -> DataFrame:
    """Listings with ``newest``: ``sold_at, id, price, ref_base_price`` of their item's newest sale up to their day."""
    daily = (clean_sales(latest).groupBy(*ITEM, F.to_date("sold_at").alias("day"))
             .agg(F.max(F.struct("sold_at", "id", "price", "ref_base_price")).alias("newest")))
    listings = listings.withColumn("day", F.col("_snapshot_date"))
    return listings.join(newest_by_day(daily, listings, ITEM), [*ITEM, "day"], "left").drop("day")


def listing_premium_summary(snapshots: DataFrame, latest: DataFrame) -> DataFrame:
    """Per item and day, how many listings are open, what they ask, and that over the newest sale."""
    days = (open_listings(snapshots).groupBy("_snapshot_date", *ITEM)
            .agg(F.count(F.lit(1)).alias("n_listings"), F.min("price").alias("min_ask"),
                 F.percentile("price", 0.5).alias("median_ask")))
    return with_newest_sale(days, latest).select(
        "_snapshot_date", *ITEM, "n_listings", "min_ask", "median_ask",
        F.col("newest.sold_at").alias("last_sold_at"), F.col("newest.price").alias("last_price"),
        F.col("newest.ref_base_price").alias("last_base_price"),
        (F.col("median_ask") / F.col("newest.price")).alias("ask_over_sale"),
        (F.col("median_ask") / F.col("newest.ref_base_price")).alias("ask_over_base"))


def sticker_values(listings: DataFrame, log: DataFrame) -> DataFrame:
    """``listing_id``, item and day with ``total_sticker_value``: each sticker at its newest price by then.

    A sticker's price is the one that the sales log last saw on a sold item; one never seen with a price counts 0.
    """
    seen = (log.select("_ingested_at", "src_response_id", "src_pos", F.explode("stickers").alias("s"))
            .filter("s.ref_price > 0").groupBy(F.col("s.sticker_id").alias("sticker_id"), F.to_date("_ingested_at").alias("day"))
            .agg(F.max(F.struct("_ingested_at", "src_response_id", "src_pos", "s.slot", "s.ref_price")).alias("newest")))
    applied = listings.select("listing_id", *ITEM, F.col("_snapshot_date").alias("day"),
                              F.explode(F.from_json("stickers", "array<struct<stickerId:bigint>>").stickerId).alias("sticker_id"))
    priced = applied.join(newest_by_day(seen, applied, ("sticker_id",)), ["sticker_id", "day"], "left")
    return (priced.groupBy("listing_id", *ITEM, F.col("day").alias("_snapshot_date"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_stickers"),
                 F.coalesce(F.sum("newest.ref_price"), F.lit(0)).alias("total_sticker_value")))


def listing_inputs(snapshots: DataFrame, latest: DataFrame, log: DataFrame) -> DataFrame:
    """Open listings with ``base_price``, their item's newest base price, and the inputs that price them."""
    listings = open_listings(snapshots)
    return (with_newest_sale(listings, latest)
            .join(sticker_values(listings, log), ["listing_id", *ITEM, "_snapshot_date"], "left")
            .fillna(0, ["n_stickers", "total_sticker_value"])
            .withColumn("base_price", F.col("newest.ref_base_price"))
            .withColumn("float_position_in_bucket", fx.float_position())
            .withColumn("sticker_to_base_ratio", fx.ratio(F.col("total_sticker_value"), F.col("base_price")))
            .select("listing_id", "_snapshot_date", *ITEM, "price", "base_price", *LISTING_NUMERIC, *LISTING_CATEGORICAL))
