"""Whole profiling jobs: every profile table written under one report folder.

Each job stages its input once (the deduplicated sales or the feature rows)
so the many profile aggregations scan files instead of recomputing the
deduplication, writes each table, and returns an index of what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from premia import session as ss
from premia.operators import features as feat
from premia.operators import profile


def _write_all(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], out_dir: str) -> DataFrame:
    index = []
    for name, build in tables.items():
        path = f"{out_dir}/{name}"
        build().write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "table string, rows bigint, path string")


def target_profile(latest: DataFrame, out_dir: str) -> DataFrame:
    """Quality and apex counts, ratio distributions, log advice, histograms and top outliers."""
    spark = latest.sparkSession
    sales = ss.stage(latest, "profile-latest")
    series = ss.stage(profile.ratio_series(sales), "profile-ratios")
    stats = profile.distribution_stats(series)
    return _write_all(spark, {
        "quality_report": lambda: profile.quality_report(sales),
        "apex_counts": lambda: profile.apex_counts(sales),
        "distribution_stats": lambda: stats,
        "log_transform_advice": lambda: profile.log_transform_advice(stats),
        "ratio_histogram": lambda: profile.ratio_histogram(sales),
        "top_outliers": lambda: profile.top_outliers(sales),
    }, out_dir)


def feature_profile(latest: DataFrame, out_dir: str) -> DataFrame:
    """Value counts, cardinalities, top categories, histograms, correlations, hexbins and box statistics."""
    spark = latest.sparkSession
    rows = ss.stage(feat.feature_rows(latest), "profile-features")
    return _write_all(spark, {
        "value_counts": lambda: profile.value_counts(rows),
        "cardinality": lambda: profile.cardinality(rows),
        "top_categories": lambda: profile.top_categories(rows),
        "feature_histogram": lambda: profile.feature_histogram(rows),
        "correlation_matrix": lambda: profile.correlation_matrix(rows),
        "target_correlation": lambda: profile.target_correlation(rows),
        "hexbin_density": lambda: profile.hexbin_density(rows),
        "box_stats": lambda: profile.box_stats(rows),
    }, out_dir)
