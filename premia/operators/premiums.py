"""What buyers pay for beyond the item: patterns and stickers; and how appraisals change after a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.operators.dedup import SALE_KEY, VERSION_ORDER
from premia.operators.features import apex_filter, clean_sales, with_ratios
from premia.operators.order_stats import grouped_medians

FINISH = ("def_index", "paint_index")
PATTERN = (*FINISH, "paint_seed")


def pattern_premium(rows: DataFrame) -> DataFrame:
    """Per pattern, its median price premium over that of its finish, in training and in test rows.

    ``rows`` are feature rows with their ``role``.  Test rows never enter
    ``multiplier``, so a model may use it as an input; a pattern that only
    test rows show has no row.
    """
    rows = rows.filter("paint_index > 0").select(*PATTERN, (F.col("role") == "test").alias("is_test"), "target_b")
    finish = grouped_medians(rows, (*FINISH, "is_test"), "target_b").select(*FINISH, "is_test", F.col("median").alias("usual"))
    both = grouped_medians(rows, (*PATTERN, "is_test"), "target_b").join(finish, [*FINISH, "is_test"])
    multiplier = F.exp(F.col("median") - F.col("usual"))
    of = lambda test, value: F.max(F.when(F.col("is_test") == test, value))
    return (both.groupBy(*PATTERN)
            .agg(of(False, F.col("n")).alias("n_train"), of(False, multiplier).alias("multiplier"),
                 F.coalesce(of(True, F.col("n")), F.lit(0)).alias("n_test"), of(True, multiplier).alias("test_multiplier"))
            .filter("n_train is not null"))


def paid_stickers(latest: DataFrame) -> DataFrame:
    """One row per sale and distinct priced sticker on it: ``sticker_id, copies, name, ref_prices, paid_share``.

    ``paid_share`` is what the sale brought over the predicted price of the
    item, as a share of all its priced stickers.  Sales are those of the feature rows.
    """
    sales = apex_filter(with_ratios(clean_sales(latest))).select(
        (F.col("price").cast("bigint") - F.col("ref_predicted_price")).alias("over"),
        F.filter("stickers", lambda s: s.sticker_id.isNotNull() & (s.ref_price > 0)).alias("priced"))
    total = F.aggregate("priced", F.lit(0).cast("bigint"), lambda t, s: t + s.ref_price)
    each = sales.select("priced", (F.col("over") / total).alias("paid_share"),
                        F.explode(F.array_distinct("priced.sticker_id")).alias("sticker_id"))
    each = each.withColumn("same", F.filter("priced", lambda s: s.sticker_id == F.col("sticker_id")))
    return each.select("sticker_id", F.size("same").alias("copies"), F.array_max("same.name").alias("name"),
                       F.col("same.ref_price").alias("ref_prices"), "paid_share")


def sticker_premium(stickers: DataFrame) -> DataFrame:
    """Median sticker price and paid share per sticker and number of copies on the item, from :func:`paid_stickers`."""
    key = ("sticker_id", "copies")
    names = stickers.groupBy(*key).agg(F.max("name").alias("name"))
    prices = grouped_medians(stickers.select(*key, F.explode("ref_prices").alias("ref_price")), key, "ref_price")
    shares = grouped_medians(stickers, key, "paid_share")
    return (shares.withColumnRenamed("median", "median_paid_share")
            .join(prices.select(*key, F.col("median").alias("median_ref_price")), list(key)).join(names, list(key))
            .select(*key, "name", F.col("n").alias("n_sales"), "median_ref_price", "median_paid_share"))


def appraisal_revisions(log: DataFrame) -> DataFrame:
    """Per sale loaded more than once, its first and its newest predicted price, and which is nearer the sold price.

    A sale is loaded once a day at most, so the set of its load times stays
    small.  Where a price is not positive, ``revision`` and ``moved`` are NULL.
    """
    version = F.struct(*VERSION_ORDER)
    sales = log.groupBy(*SALE_KEY).agg(
        F.size(F.collect_set("_ingested_at")).cast("bigint").alias("n_loads"),
        F.max_by(F.struct("price", "ref_predicted_price"), version).alias("newest"),
        F.min_by("ref_predicted_price", version).alias("first_predicted")).filter("n_loads > 1")
    sales = sales.select(*SALE_KEY, "n_loads", "newest.price", "first_predicted",
                         F.col("newest.ref_predicted_price").alias("newest_predicted"))
    first, newest = (F.abs(F.col(c).cast("bigint") - F.col("price")) for c in ("first_predicted", "newest_predicted"))
    known = F.least("price", "first_predicted", "newest_predicted") > 0
    moved = F.when(newest < first, "closer").when(newest > first, "away").otherwise("same")
    return sales.select("*", F.when(known, F.col("newest_predicted") / F.col("first_predicted")).alias("revision"),
                        F.when(known, moved).alias("moved"))
