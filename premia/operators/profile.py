"""Profiling of the sales and the feature rows.

Each operator returns the table behind a chart or printout: counts, moments,
quantiles, histograms, correlations, hexagonal densities and box statistics.
Aggregations run on Spark with partial combining; only per-series or
per-group summaries (bounded by the number of series and category values)
pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.functions import features as fx
from premia.operators.dedup import SALE_KEY
from premia.operators.features import (CARDINALITY_COLUMNS, CATEGORY_COLUMNS, NUMERIC_FEATURES,
                                       TARGETS, clean_sales, with_ratios)
from premia.operators.order_stats import exact_quantiles, group_summary

QUARTILES = (0.25, 0.5, 0.75)


def _long(df: DataFrame, pairs, name_col: str = "series", value_col: str = "v",
          keep=()) -> DataFrame:
    """Unpivot ``(label, column expression)`` pairs into long form."""
    items = F.array(*[F.struct(F.lit(label).alias(name_col), expr.alias(value_col)) for label, expr in pairs])
    return df.select(*keep, F.inline(items))


def as_text(col: str) -> F.Column:
    """Category value as text: booleans 'true'/'false', integers in decimal."""
    return F.col(col).cast("string")


# ---------------------------------------------------------------- sale quality

def quality_report(latest: DataFrame) -> DataFrame:
    """Non-positive price counts and shares, and rows left by the positive-price filter."""
    n = F.count(F.lit(1))
    agg = latest.agg(
        n.alias("n_rows"),
        F.count_if(F.col("price") <= 0).alias("n_price_le0"),
        F.count_if(F.col("ref_base_price") <= 0).alias("n_base_le0"),
        F.count_if(F.col("ref_predicted_price") <= 0).alias("n_pred_le0"),
        F.count_if(fx.is_clean()).alias("n_clean"))
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.col("n_rows").cast("double"))
    return agg.select(
        "n_rows", "n_price_le0", share("n_price_le0").alias("share_price_le0"),
        "n_base_le0", share("n_base_le0").alias("share_base_le0"),
        "n_pred_le0", share("n_pred_le0").alias("share_pred_le0"), "n_clean")


def apex_counts(latest: DataFrame, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """Rows above the threshold per ratio, and rows the apex filter keeps and removes."""
    r = with_ratios(clean_sales(latest))
    return (r.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col("ratio_b") > threshold).alias("n_above_b"),
                  F.count_if(F.col("ratio_c") > threshold).alias("n_above_c"),
                  F.count_if((F.col("ratio_b") <= threshold) & (F.col("ratio_c") <= threshold)).alias("n_kept"))
             .withColumn("n_removed", F.col("n_rows") - F.col("n_kept"))
             .select("n_rows", "n_above_b", "n_above_c", "n_kept", "n_removed"))


def ratio_series(latest: DataFrame, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """Long form ``(series, v)`` of the raw ratios of clean sales, with and without outliers."""
    r = with_ratios(clean_sales(latest))
    kept = (F.col("ratio_b") <= threshold) & (F.col("ratio_c") <= threshold)
    pairs = [("ratio_b_all", F.col("ratio_b")), ("ratio_c_all", F.col("ratio_c")),
             ("ratio_b_clean", F.when(kept, F.col("ratio_b"))),
             ("ratio_c_clean", F.when(kept, F.col("ratio_c")))]
    return _long(r, pairs).filter(F.col("v").isNotNull())


_STATS_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("min", T.DoubleType()), T.StructField("p25", T.DoubleType()),
    T.StructField("median", T.DoubleType()), T.StructField("p75", T.DoubleType()),
    T.StructField("max", T.DoubleType()), T.StructField("max_over_median", T.DoubleType()),
    T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
    T.StructField("skew", T.DoubleType()), T.StructField("kurtosis", T.DoubleType())])


def distribution_stats(series: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """n, min, quartiles, max, max/median and population moments per series.

    Exact quartiles come from order-statistic refinement; ``approx=True``
    uses ``percentile_approx`` (rank error at most ``n / accuracy``) in the
    same single pass as the moments.
    """
    aggs = [F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
            F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
            F.skewness("v").alias("skew"), F.kurtosis("v").alias("kurtosis")]
    if approx:
        aggs.append(F.percentile_approx("v", list(QUARTILES), accuracy).alias("q"))
    moments = {r["series"]: r for r in series.groupBy("series").agg(*aggs).collect()}
    if approx:
        quarts = {s: dict(zip(QUARTILES, r["q"])) for s, r in moments.items()}
    else:
        summary = {s: (r["n"], r["min"], r["max"]) for s, r in moments.items()}
        quarts = exact_quantiles(series.select(F.col("series").alias("gid"), "v"), QUARTILES, summary=summary)
    rows = []
    for s in sorted(moments):
        m, q = moments[s], quarts[s]
        med = q[0.5]
        rows.append((s, m["n"], m["min"], q[0.25], med, q[0.75], m["max"],
                     (m["max"] / med) if med else None, m["mean"], m["std"], m["skew"], m["kurtosis"]))
    return series.sparkSession.createDataFrame(rows, _STATS_SCHEMA)


def log_transform_advice(stats: DataFrame, spread: float = 5.0, skew: float = 1.5) -> DataFrame:
    """Advise a log target when max/median exceeds ``spread`` or |skew| exceeds ``skew``."""
    use = (F.coalesce(F.col("max_over_median") > spread, F.lit(False))
           | F.coalesce(F.abs(F.col("skew")) > skew, F.lit(False)))
    return stats.select("series", "max_over_median", "skew", use.alias("use_log"))


def top_outliers(latest: DataFrame, k: int = 20, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """The ``k`` largest ratios above the threshold, per ratio."""
    r = with_ratios(clean_sales(latest))
    keep = [*SALE_KEY, "wear_name", "float_value", "ratio_b", "ratio_c"]
    pairs = [("ratio_b", F.when(F.col("ratio_b") > threshold, F.col("ratio_b"))),
             ("ratio_c", F.when(F.col("ratio_c") > threshold, F.col("ratio_c")))]
    long = _long(r, pairs, "ratio", "value", keep=keep).filter(F.col("value").isNotNull())
    w = Window.partitionBy("ratio").orderBy(F.col("value").desc(), *SALE_KEY)
    return (long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select("ratio", F.col("rank").cast("int"), "value", *SALE_KEY,
                        "wear_name", "float_value", "ratio_b", "ratio_c"))


def preview(df: DataFrame, key, n: int = 5) -> DataFrame:
    """Row count and the first ``n`` rows in key order (a top-n, not a full sort)."""
    total = df.count()
    return df.orderBy(*key).limit(n).withColumn("n_rows", F.lit(total).cast("bigint"))


# ---------------------------------------------------------------- histograms

def histogram(series: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram per series over [min, max], the last bin closed.

    A constant series is widened to [v - 0.5, v + 0.5].  Empty bins are
    included; the bin skeleton is exploded from the per-series range, not
    cross joined.
    """
    series = series.filter(F.col("v").isNotNull())
    ranges = (series.groupBy("series").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
                    .select("series",
                            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
                            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0")))
    # One row per series: a bound fixed by the caller, so the broadcast is safe.
    width = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    binned = (series.join(F.broadcast(ranges), "series")
                    .select("series", F.least(F.floor((F.col("v") - F.col("lo0")) / width),
                                              F.lit(bins - 1)).cast("int").alias("bin"))
                    .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("n")))
    skeleton = ranges.select("series", "lo0", "hi0", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    return (skeleton.join(binned, ["series", "bin"], "left")
                    .select("series", "bin",
                            (F.col("lo0") + F.col("bin") * w).alias("lo"),
                            (F.col("lo0") + (F.col("bin") + 1) * w).alias("hi"),
                            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def ratio_histogram(latest: DataFrame, bins: int = 200, threshold: float = fx.APEX_THRESHOLD) -> DataFrame:
    """Raw and log ratio histograms of the clean sales, apex outliers removed."""
    r = with_ratios(clean_sales(latest))
    r = r.filter((F.col("ratio_b") <= threshold) & (F.col("ratio_c") <= threshold))
    pairs = [("ratio_b", F.col("ratio_b")), ("ratio_c", F.col("ratio_c")),
             ("log_ratio_b", fx.log_target(F.col("ratio_b"))),
             ("log_ratio_c", fx.log_target(F.col("ratio_c")))]
    return histogram(_long(r, pairs), bins)


def feature_histogram(features: DataFrame, bins: int = 100) -> DataFrame:
    """Histogram of each numeric feature column."""
    pairs = [(c, F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    return histogram(_long(features, pairs), bins)


# ---------------------------------------------------------------- categories

def _category_long(features: DataFrame, columns) -> DataFrame:
    return _long(features, [(c, as_text(c)) for c in columns], "column", "value")


def value_counts(features: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Rows per value of each low-cardinality column (NULL is its own value)."""
    return (_category_long(features, columns).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("column"), F.col("n").desc()))


def cardinality(features: DataFrame, columns=CARDINALITY_COLUMNS) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value."""
    per_value = _category_long(features, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
                     .select("column", "n_distinct", (F.col("n_distinct") == 1).alias("constant")))


def approx_cardinality(features: DataFrame, columns=CARDINALITY_COLUMNS, rsd: float = 0.01,
                       exact_below: int = 100) -> DataFrame:
    """HyperLogLog distinct counts per column (NULL not counted).

    The columns are unpivoted so one grouped sketch serves them all (one
    sketch per column would multiply the aggregation buffer).  Columns whose
    estimate is near or below ``exact_below`` are recounted exactly; their
    value sets are small by then.
    """
    long = _category_long(features, columns).filter(F.col("value").isNotNull())
    est = {r["column"]: r["n"] for r in
           long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("n")).collect()}
    small = [c for c in columns if est.get(c, 0) <= exact_below * 1.2]
    exact = {}
    if small:
        per_value = long.filter(F.col("column").isin(small)).groupBy("column", "value").agg(F.count(F.lit(1)))
        exact = {r["column"]: r["n"] for r in per_value.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(c, int(exact.get(c, est.get(c, 0)))) for c in columns]
    df = features.sparkSession.createDataFrame(rows, "column string, n_distinct_approx bigint")
    return df.withColumn("constant", F.col("n_distinct_approx") == 1)


def top_categories(features: DataFrame, column: str = "def_index", k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of a column, ranked."""
    counts = features.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(column)).limit(k)
    # The window runs over the k rows left after the limit.
    w = Window.orderBy(F.col("n").desc(), F.col(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, "n")


# ---------------------------------------------------------------- correlation

def covariance_matrix(df: DataFrame, columns) -> tuple[list[str], list, list]:
    """``(columns, covariance, std)``: population covariance matrix and deviations.

    Two passes: means and deviations first (Spark aggregates; a constant
    column has deviation exactly 0), then the Gram matrix of the centred
    values, accumulated per partition with NumPy and summed on Spark.  Only
    the ``p x p`` matrix reaches the driver.
    """
    from premia.operators.models import gram

    cols = list(columns)
    first = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
                   F.count(F.lit(1)).alias("n")).first()
    means = [first[f"m{i}"] for i in range(len(cols))]
    stds = [first[f"s{i}"] for i in range(len(cols))]
    if not first["n"] or any(m is None for m in means):
        return cols, [[None] * len(cols) for _ in cols], stds
    centred = [F.col(c).cast("double") - F.lit(m) for c, m in zip(cols, means)]
    xtx, _, _, n = gram(df, centred, F.lit(0.0))
    cov = [[float(xtx[i, j]) / n for j in range(len(cols))] for i in range(len(cols))]
    for i in range(len(cols)):
        for j in range(len(cols)):
            if not stds[i] or not stds[j]:
                cov[i][j] = 0.0
    return cols, cov, stds


def _pearson(cov, i, j) -> float | None:
    if cov[i][i] <= 0 or cov[j][j] <= 0 or cov[i][j] is None:
        return None
    if i == j:
        return 1.0
    return max(-1.0, min(1.0, cov[i][j] / math.sqrt(cov[i][i] * cov[j][j])))


def correlation_matrix(features: DataFrame, columns=NUMERIC_FEATURES) -> DataFrame:
    """Population covariance and Pearson r for every ordered pair of the numeric features.

    r is NULL when either column is constant (the diagonal included).
    """
    cols, cov, _ = covariance_matrix(features.select(*columns), columns)
    rows = [(x, y, cov[i][j], _pearson(cov, i, j)) for i, x in enumerate(cols) for j, y in enumerate(cols)]
    return features.sparkSession.createDataFrame(rows, "x string, y string, covariance double, r double")


def target_correlation(features: DataFrame, columns=NUMERIC_FEATURES, targets=TARGETS) -> DataFrame:
    """r of each feature with each target, ranked by |r| within the target (NULL last)."""
    cols, cov, _ = covariance_matrix(features.select(*columns, *targets), [*columns, *targets])
    rows = []
    for t in targets:
        ti = cols.index(t)
        scored = [(f, _pearson(cov, ti, cols.index(f))) for f in columns]
        ranked = sorted(scored, key=lambda fr: (fr[1] is None, -abs(fr[1] or 0.0), fr[0]))
        rows += [(t, f, r, k + 1) for k, (f, r) in enumerate(ranked)]
    return features.sparkSession.createDataFrame(rows, "target string, feature string, r double, rank int")


# ---------------------------------------------------------------- hexbin

def hexbin_density(features: DataFrame, columns=NUMERIC_FEATURES, targets=TARGETS,
                   gridsize: int = 40) -> DataFrame:
    """Counts of (feature, target) points on a hexagonal grid ``gridsize`` cells wide.

    Two offset rectangular lattices ('a' at integer centres, 'b' at half
    offsets) together form the hexagon centres; each point joins the nearer
    centre under the hexagonal metric.  The rows are unpivoted to (feature,
    x, target, y) so one cell expression serves every pair; the grid of each
    pair comes from a broadcast table with one row per pair.
    """
    spark = features.sparkSession
    ny = int(gridsize / math.sqrt(3))
    ext_aggs = []
    for c in [*columns, *targets]:
        ext_aggs += [F.min(F.col(c).cast("double")).alias(f"mn__{c}"), F.max(F.col(c).cast("double")).alias(f"mx__{c}")]
    ext = features.agg(*ext_aggs).first()

    def extent(c):
        lo, hi = ext[f"mn__{c}"], ext[f"mx__{c}"]
        if lo is None:
            return None
        pad = 0.1 if hi == lo else (hi - lo) * 1e-9
        return lo - pad, hi + pad

    grid = []
    for x in columns:
        for y in targets:
            ex, ey = extent(x), extent(y)
            if ex is not None and ey is not None:
                grid.append((x, y, ex[0], (ex[1] - ex[0]) / gridsize, ey[0], (ey[1] - ey[0]) / ny))
    grids = spark.createDataFrame(grid, "feature string, target string, x0 double, sx double, y0 double, sy double")
    xs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns])
    ys = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in targets])
    long = (features.select(F.inline(xs), *targets).select("feature", "x", F.inline(ys))
                    .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    u = (F.col("x") - F.col("x0")) / F.col("sx")
    v = (F.col("y") - F.col("y0")) / F.col("sy")
    cells = (long.join(F.broadcast(grids), ["feature", "target"])
                 .select("feature", "target", u.alias("u"), v.alias("v"))
                 .select("feature", "target", "u", "v",
                         F.bround("u", 0).alias("ia"), F.bround("v", 0).alias("ja"),
                         F.floor("u").alias("ib"), F.floor("v").alias("jb")))
    da = (F.col("u") - F.col("ia")) ** 2 + 3 * (F.col("v") - F.col("ja")) ** 2
    db = (F.col("u") - F.col("ib") - 0.5) ** 2 + 3 * (F.col("v") - F.col("jb") - 0.5) ** 2
    is_a = da < db
    return (cells.select("feature", "target", F.when(is_a, "a").otherwise("b").alias("lattice"),
                         F.when(is_a, F.col("ia")).otherwise(F.col("ib")).cast("int").alias("i"),
                         F.when(is_a, F.col("ja")).otherwise(F.col("jb")).cast("int").alias("j"))
                 .groupBy("feature", "target", "lattice", "i", "j").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- box stats

_SEP = "\u0001"
_NULL = "\u0000"


def box_stats(features: DataFrame, columns=CATEGORY_COLUMNS, targets=TARGETS,
              approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers of each target per category value.

    Exact quartiles use order-statistic refinement over all groups at once
    (no group is gathered into one task); ``approx=True`` uses
    ``percentile_approx``.  Whiskers come from a second aggregation against
    the broadcast quartile table (one row per group).
    """
    spark = features.sparkSession
    pairs = [(f"{c}{_SEP}{t}", c, t) for c in columns for t in targets]
    items = F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value"),
                               F.lit(t).alias("target"), F.col(t).cast("double").alias("v"))
                      for _, c, t in pairs])
    long = (features.select(F.inline(items)).filter(F.col("v").isNotNull())
                    .withColumn("gid", F.concat_ws(_SEP, "column", F.coalesce("value", F.lit(_NULL)), "target")))
    if approx:
        q = (long.groupBy("gid", "column", "value", "target")
                 .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(QUARTILES), accuracy).alias("q"))
                 .select("gid", "column", "value", "target", "n",
                         F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    else:
        quarts = exact_quantiles(long.select("gid", "v"), QUARTILES)
        rows = []
        for gid in quarts:
            column, value, target = gid.split(_SEP)
            rows.append((gid, column, None if value == _NULL else value, target,
                         quarts[gid][0.25], quarts[gid][0.5], quarts[gid][0.75]))
        q = spark.createDataFrame(rows, "gid string, column string, value string, target string, "
                                        "q1 double, median double, q3 double")
    # One row per (column, value, target) group: bounded by category counts.
    q = q.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = q.select("gid", "lo_fence", "hi_fence")
    whiskers = (long.join(F.broadcast(fences), "gid")
                    .groupBy("gid")
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_lo"),
                         F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_hi")))
    if "n" not in q.columns:
        q = q.join(whiskers.select("gid", F.col("n_rows").alias("n")), "gid")
    w = Window.partitionBy("column", "target").orderBy(F.col("median").desc(), F.col("value"))
    return (q.join(whiskers, "gid")
             .select("column", "value", "target", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                     F.row_number().over(w).cast("int").alias("order_rank")))


# ---------------------------------------------------------------- log history

def ingest_history(log: DataFrame) -> DataFrame:
    """Rows, responses and distinct sales appended per catalog entry and snapshot day."""
    return (log.groupBy("_snapshot_date", "market_hash_name", "paint_index")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("src_response_id").alias("n_responses"),
                    F.count_distinct("id").alias("n_sales")))
