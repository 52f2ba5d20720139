"""Exact order statistics without a global sort.

Percentiles over a whole column are usually computed by sorting it or by
holding a group's values in one task.  Both break at scale, and a skewed
group may hold a third of all rows.  Here the k-th smallest value of each
group is found by histogram refinement: every pass counts the rows of the
still-open value ranges in equal-width buckets (a distributed aggregation with
partial combining), keeps the one bucket that holds the wanted rank, and
narrows the range to that bucket's observed minimum and maximum.  Only bucket
counts reach the driver; a few passes resolve any double exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_PASSES = 64
# Budget of (range, bucket) cells collected per pass.
CELL_BUDGET = 200_000
# Rank accuracy of the approximate quantiles that seed the search.
SEED_ACCURACY = 10_000


def group_summary(values: DataFrame, gid: str = "gid", v: str = "v") -> dict:
    """``{group: (n, min, max)}`` over non-NULL values."""
    rows = (values.filter(F.col(v).isNotNull())
                  .groupBy(gid).agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
                  .collect())
    return {r[0]: (r["n"], r["lo"], r["hi"]) for r in rows}


def kth_values(values: DataFrame, wanted: list, summary: dict | None = None,
               gid: str = "gid", v: str = "v", hints: dict | None = None) -> dict:
    """Exact k-th smallest value (1-based) for each ``(group, k)`` in ``wanted``.

    ``values`` holds a string group column and a double value column; NULL
    values are ignored.  Returns ``{(group, k): value}``.  ``hints`` may map
    a wanted key to a value range expected to hold it (for instance from
    approximate quantiles); the first pass then counts the rows below that
    range instead of scanning the whole group range, and a range that turns
    out not to hold the rank falls back to the group's full range.
    """
    spark = values.sparkSession
    values = values.filter(F.col(v).isNotNull()).select(F.col(gid).alias("_g"), F.col(v).cast("double").alias("_v"))
    if summary is None:
        summary = group_summary(values, "_g", "_v")
    result: dict = {}
    # open[(group, lo, hi, counts_below)] -> list of (original key, remaining rank)
    open_ranges: dict = defaultdict(list)
    for key in dict.fromkeys(wanted):
        g, k = key
        if g not in summary:
            raise ValueError(f"group {g!r} has no values")
        n, lo, hi = summary[g]
        if not 1 <= k <= n:
            raise ValueError(f"rank {k} outside 1..{n} for group {g!r}")
        hint = (hints or {}).get(key)
        if k == 1:
            result[key] = lo
        elif k == n:
            result[key] = hi
        elif hint is not None and hint[0] is not None and lo <= hint[0] <= hint[1] <= hi:
            open_ranges[(g, float(hint[0]), float(hint[1]), True)].append((key, k))
        else:
            open_ranges[(g, lo, hi, False)].append((key, k))

    schema = T.StructType([T.StructField("_rid", T.IntegerType()), T.StructField("_g", T.StringType()),
                           T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType()),
                           T.StructField("_below", T.BooleanType())])
    for _ in range(MAX_PASSES):
        if not open_ranges:
            return result
        ranges = list(open_ranges.items())
        buckets = max(16, min(4096, CELL_BUDGET // len(ranges)))
        table = spark.createDataFrame(
            [(i, g, float(lo), float(hi), below) for i, ((g, lo, hi, below), _) in enumerate(ranges)], schema)
        # The range table has one row per open rank request, a bound known here,
        # so broadcasting it is safe.  Rows under a seeded range land in bucket -1.
        width = (F.col("_hi") - F.col("_lo")) / F.lit(buckets)
        bucket = (F.when(F.col("_v") < F.col("_lo"), F.lit(-1))
                   .when(F.col("_hi") > F.col("_lo"),
                         F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(buckets - 1)))
                   .otherwise(F.lit(0)).cast("int"))
        cells = (values.join(F.broadcast(table), "_g")
                       .filter(((F.col("_v") >= F.col("_lo")) | F.col("_below")) & (F.col("_v") <= F.col("_hi")))
                       .groupBy("_rid", bucket.alias("_b"))
                       .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
                       .collect())
        by_range = defaultdict(list)
        for c in cells:
            by_range[c["_rid"]].append((c["_b"], c["n"], c["lo"], c["hi"]))
        next_ranges: dict = defaultdict(list)
        for rid, ((g, lo, hi, counts_below), requests) in enumerate(ranges):
            hist = sorted(by_range[rid])
            under = sum(cnt for b, cnt, _, _ in hist if b < 0)
            hist = [h for h in hist if h[0] >= 0]
            inside = sum(cnt for _, cnt, _, _ in hist)
            for key, k in requests:
                if counts_below:
                    if not under < k <= under + inside:
                        # The seeded range missed the rank: search the whole group range.
                        n, glo, ghi = summary[g]
                        next_ranges[(g, glo, ghi, False)].append((key, k))
                        continue
                    k -= under
                below = 0
                for _, cnt, blo, bhi in hist:
                    if below + cnt >= k:
                        break
                    below += cnt
                else:
                    raise RuntimeError("rank not found; input changed during the search")
                if blo == bhi:
                    result[key] = blo
                elif (blo, bhi) == (lo, hi):
                    # No progress (values too close for bucket arithmetic):
                    # the range then holds very few distinct values; count them.
                    result[key] = _resolve_by_values(values, g, lo, hi, k)
                else:
                    next_ranges[(g, blo, bhi, False)].append((key, k - below))
        open_ranges = next_ranges
    raise RuntimeError("order statistic search did not converge")


def _resolve_by_values(values: DataFrame, g: str, lo: float, hi: float, k: int) -> float:
    rows = (values.filter((F.col("_g") == g) & (F.col("_v") >= lo) & (F.col("_v") <= hi))
                  .groupBy("_v").count().orderBy("_v").collect())
    seen = 0
    for r in rows:
        seen += r["count"]
        if seen >= k:
            return r["_v"]
    raise RuntimeError("rank not found")


def interpolation_ranks(n: int, q: float) -> tuple[int, int, float]:
    """1-based ranks around position ``(n - 1) * q`` and the interpolation weight."""
    pos = (n - 1) * q
    low = math.floor(pos)
    frac = pos - low
    high = low + 1 if frac > 0 else low
    return low + 1, high + 1, frac


def exact_quantiles(values: DataFrame, probs, gid: str = "gid", v: str = "v",
                    summary: dict | None = None) -> dict:
    """Linearly interpolated quantiles per group, as ``{group: {q: value}}``.

    The interpolation is between order statistics at ``(n - 1) * q``, so the
    median of an even count is the mean of the two middle values.  One pass
    computes each group's count and range with approximate quantiles just
    below and above every wanted one; those bracket the exact order
    statistics, so refinement starts from a narrow range.  ``summary`` is
    accepted for callers that have it and is recomputed in that pass.
    """
    values = values.select(F.col(gid).alias("gid"), F.col(v).cast("double").alias("v")).filter(F.col("v").isNotNull())
    probs = list(probs)
    delta = 3.0 / SEED_ACCURACY
    seeds = sorted({min(1.0, max(0.0, q + d)) for q in probs for d in (-delta, delta)})
    rows = (values.groupBy("gid")
                  .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.percentile_approx("v", seeds, SEED_ACCURACY).alias("approx"))
                  .collect())
    summary = {r["gid"]: (r["n"], r["lo"], r["hi"]) for r in rows}
    approx = {r["gid"]: dict(zip(seeds, r["approx"])) for r in rows}
    wanted, hints = [], {}
    for g, (n, _, _) in summary.items():
        for q in probs:
            a, b, _ = interpolation_ranks(n, q)
            lo_seed = approx[g][min(1.0, max(0.0, q - delta))]
            hi_seed = approx[g][min(1.0, max(0.0, q + delta))]
            for k in (a, b):
                wanted.append((g, k))
                hints[(g, k)] = (lo_seed, hi_seed)
    kth = kth_values(values, wanted, summary, hints=hints)
    out = {}
    for g, (n, _, _) in summary.items():
        out[g] = {}
        for q in probs:
            a, b, frac = interpolation_ranks(n, q)
            va, vb = kth[(g, a)], kth[(g, b)]
            out[g][q] = va + frac * (vb - va)
    return out


def grouped_medians(rows: DataFrame, key: tuple, value: str) -> DataFrame:
    """``*key, n, median``: the exact median of ``value`` in each group, however many groups there are.

    NULL values don't count; the median of an even count is the mean of the two middle values.
    Approximate quantiles just below and above the middle leave a small part of each group, in which
    the middle is then counted out, so a busy group is never sorted or held as a whole.  Key columns
    must not be NULL.
    """
    rows = rows.select(*key, F.col(value).cast("double").alias("_v")).filter("_v is not null")
    delta = 3.0 / SEED_ACCURACY
    ends = F.percentile_approx("_v", [0.5 - delta, 0.5 + delta], SEED_ACCURACY)
    bounds = rows.groupBy(*key).agg(F.count("_v").alias("n"), ends.alias("_ends"))
    near = F.when(F.col("_v") >= F.col("_ends")[0], F.col("_v"))  # all values below count as one
    counted = (rows.join(bounds, list(key)).filter(F.col("_v") <= F.col("_ends")[1])
               .groupBy(*key, "n", near.alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*key).orderBy(F.col("_v").asc_nulls_first()))
    reached = counted.withColumn("_upto", upto)
    lower, upper = (F.min(F.when(F.col("_upto") >= F.expr(rank), F.col("_v"))) for rank in ("(n + 1) div 2", "n div 2 + 1"))
    return reached.groupBy(*key).agg(F.first("n").alias("n"), ((lower + upper) / 2).alias("median"))
