"""Per-sale feature expressions.

All are plain Spark expressions, so they stay inside whole-stage codegen and
collapse into the projection that reads the sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from premia.functions import variant as V

# Apex outlier threshold: a sale above this multiple of either reference price
# is an outlier.
APEX_THRESHOLD = 10.0

# Named wear buckets as (name, lower bound, width) of the 0..1 wear score.
WEAR_BUCKETS = (
    ("Factory New", 0.0, 0.07),
    ("Minimal Wear", 0.07, 0.08),
    ("Field-Tested", 0.15, 0.23),
    ("Well-Worn", 0.38, 0.07),
    ("Battle-Scarred", 0.45, 0.55),
)


def ratio(price: Column, denominator: Column) -> Column:
    """``price / denominator`` in double; NULL when the denominator is 0."""
    return F.try_divide(price.cast("double"), denominator.cast("double"))


def log_target(r: Column) -> Column:
    """Natural log of a positive ratio; NULL for NULL or non-positive ratios."""
    return F.when(r > 0, F.ln(r))


def is_clean(price="price", base="ref_base_price", predicted="ref_predicted_price") -> Column:
    """All three prices are positive."""
    return (F.col(price) > 0) & (F.col(base) > 0) & (F.col(predicted) > 0)


def float_position(float_value="float_value", wear_name="wear_name",
                   buckets=WEAR_BUCKETS) -> Column:
    """Where the wear score sits inside its named bucket, unclamped; 0.0 for other names."""
    fv = F.col(float_value).cast("double")
    expr = None
    for name, lo, width in buckets:
        branch = (fv - F.lit(lo)) / F.lit(width)
        cond = F.col(wear_name) == F.lit(name)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr.otherwise(F.lit(0.0))


def n_stickers(stickers="stickers") -> Column:
    """Number of applied stickers, unpriced ones included."""
    return F.coalesce(F.size(F.col(stickers)), F.lit(0)).cast("int")


def total_sticker_value(stickers="stickers") -> Column:
    """Sum of sticker reference prices as a long; 0 without stickers."""
    return F.coalesce(
        F.aggregate(F.col(stickers), F.lit(0).cast("bigint"),
                    lambda acc, s: acc + F.coalesce(s["ref_price"].cast("bigint"), F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"))


def max_sticker_value(stickers="stickers") -> Column:
    """Largest sticker reference price; 0 without stickers."""
    return F.coalesce(F.array_max(F.col(stickers)["ref_price"]), F.lit(0)).cast("int")


def sticker_to_base_ratio(stickers="stickers", base="ref_base_price") -> Column:
    """Sticker value over the base price; NULL when the base price is 0."""
    return ratio(total_sticker_value(stickers), F.col(base))


def blue_gem_playside(blue_gem="blue_gem", key="playside_blue") -> Column:
    """Play-side blue score from the free-form blue-gem JSON text.

    A JSON number is taken as is and a decimal-number string converts; any
    other input (NULL, bad JSON, not an object, missing key, other types)
    gives 0.0.
    """
    value = V.at(V.strict_parse(F.col(blue_gem)), f"$.{key}")
    return F.coalesce(F.when(V.is_number(value), V.get(value, "$", "double")), F.lit(0.0))
