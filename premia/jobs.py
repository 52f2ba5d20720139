"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
input tables as ``<name>.parquet``.  Jobs that maintain tables write them
under :func:`premia.session.warehouse_root`, in a folder tagged by the input
folder, and return what they wrote read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia import session as ss
from premia.operators import dedup, features, listings, premiums, profile
from premia.operators import split as splits
from premia.operators import models
from premia.plans import backtest, ingest, latest_table, profiling, retraining, training
from premia.plans import run as runplan
from premia.sources import catalog, responses, sinks
from premia.sources.tables import read_table
from premia.streaming import jobs as stream_jobs

# Load time used by the ingest jobs when none is given, so that re-running a
# job on the same input reproduces the same rows.  It is later than every
# load recorded in the sales log.
DEFAULT_INGEST_TIME = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _prepare(spark: SparkSession) -> None:
    ss.ensure_utc(spark)


def output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job writes table ``name`` for the input folder ``tables_dir``."""
    return f"{ss.warehouse_root(spark)}/{ss.dataset_tag(tables_dir)}/{name}"


# ---------------------------------------------------------------- sales

def latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every sale in the sales log."""
    _prepare(spark)
    return dedup.latest_sales(read_table(spark, tables_dir, "sale_log"))


def sale_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price ratios, their logs and the apex/clean flags per sale."""
    return features.sale_targets(latest_sales(spark, tables_dir))


def eda_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiling input columns of the deduplicated sales."""
    return features.eda_input(latest_sales(spark, tables_dir))


def float_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.float_position(latest_sales(spark, tables_dir))


def sticker_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.sticker_features(latest_sales(spark, tables_dir))


def blue_gem_playside(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.blue_gem_playside(latest_sales(spark, tables_dir))


def feature_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated sale columns the features are built from."""
    return features.feature_input(latest_sales(spark, tables_dir))


def preview_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the feature rows and the first five in sale-key order."""
    return profile.preview(features.feature_rows(latest_sales(spark, tables_dir)), dedup.SALE_KEY)


def ingest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended per catalog entry and snapshot day, before deduplication."""
    _prepare(spark)
    return profile.ingest_history(read_table(spark, tables_dir, "sale_log"))


# ---------------------------------------------------------------- feature table

def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model-ready feature table and return it read back."""
    rows = features.feature_rows(latest_sales(spark, tables_dir))
    path = output_dir(spark, tables_dir, "features")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows staged once per job, for jobs that scan them several times."""
    return ss.stage(features.feature_rows(latest_sales(spark, tables_dir)), "features")


# ---------------------------------------------------------------- target profiling

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quality_report(latest_sales(spark, tables_dir))


def apex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.apex_counts(latest_sales(spark, tables_dir))


def _ratio_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.stage(profile.ratio_series(latest_sales(spark, tables_dir)), "ratio-series")


def distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distribution_stats(_ratio_series(spark, tables_dir))


def approx_distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distribution_stats(_ratio_series(spark, tables_dir), approx=True)


def log_transform_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.log_transform_advice(distribution_stats(spark, tables_dir))


def ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.ratio_histogram(latest_sales(spark, tables_dir))


def top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_outliers(latest_sales(spark, tables_dir))


# ---------------------------------------------------------------- feature profiling

def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(features.feature_rows(latest_sales(spark, tables_dir)))


def cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cardinality(features.feature_rows(latest_sales(spark, tables_dir)))


def approx_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_cardinality(feature_frame(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_categories(features.feature_rows(latest_sales(spark, tables_dir)))


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.feature_histogram(feature_frame(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(feature_frame(spark, tables_dir))


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.target_correlation(feature_frame(spark, tables_dir))


def hexbin_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.hexbin_density(feature_frame(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(feature_frame(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(feature_frame(spark, tables_dir), approx=True)


# ---------------------------------------------------------------- splits

def _split_frame(spark: SparkSession, tables_dir: str, test_frac: float = 0.2):
    feats = feature_frame(spark, tables_dir)
    n, cutoff = splits.split_cutoff(feats, test_frac)
    return splits.temporal_split(feats, test_frac, cutoff_micros=cutoff), cutoff


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest fifth of the feature rows as test, ties on the cutoff to test."""
    df, _ = _split_frame(spark, tables_dir)
    return df.select("market_hash_name", "paint_index", "id", "sold_at", "split")


def split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and time range of both sides of the split, and a leak flag."""
    df, cutoff = _split_frame(spark, tables_dir)
    per = df.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.min("sold_at").alias("first_sold_at"),
                                  F.max("sold_at").alias("last_sold_at"))
    # ``per`` has one row per side of the split, so this window sees two rows.
    both = Window.partitionBy(F.lit(1))
    test_min = F.min(F.when(F.col("split") == "test", F.col("first_sold_at"))).over(both)
    train_max = F.max(F.when(F.col("split") == "train", F.col("last_sold_at"))).over(both)
    return per.select("split", "n", "first_sold_at", "last_sold_at",
                      F.timestamp_micros(F.lit(cutoff)).alias("cutoff"),
                      F.coalesce(test_min <= train_max, F.lit(False)).alias("leak"))


def validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows in time order: first nine tenths fit, the rest validate."""
    df, _ = _split_frame(spark, tables_dir)
    train = df.filter(F.col("split") == "train")
    return splits.validation_split(train).select("market_hash_name", "paint_index", "id", "sold_at", "is_val")


# ---------------------------------------------------------------- landed responses

def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return ingest.parsed_responses(read_table(spark, tables_dir, "sale_responses"),
                                   read_table(spark, tables_dir, "schedule_runs"))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sale element of every landed array body."""
    return responses.read_responses(_parsed(spark, tables_dir))


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.validate_sales(_parsed(spark, tables_dir))


def reject_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.reject_responses(_parsed(spark, tables_dir))


def normalize_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.normalize_defaults(_parsed(spark, tables_dir))


def flatten_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat sales rows of the loading responses, before any append."""
    return responses.flatten_sales(_parsed(spark, tables_dir), ingest.time_literal(DEFAULT_INGEST_TIME))


def first_sale_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.first_sale_profile(_parsed(spark, tables_dir))


def item_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.item_price_summary(_parsed(spark, tables_dir))


def item_ratio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.item_ratio_summary(_parsed(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.schema_drift_report(_parsed(spark, tables_dir))


def _ingest_tables(spark: SparkSession, tables_dir: str) -> ingest.IngestTables:
    return ingest.IngestTables.under(output_dir(spark, tables_dir, "ingest"))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dead-letter rows of a load and return them."""
    t = DEFAULT_INGEST_TIME
    tables, load_id = _ingest_tables(spark, tables_dir), ingest.load_id_for(t)
    rows = responses.quarantine_records(_parsed(spark, tables_dir), ingest.time_literal(t))
    sinks.write_load(rows, tables.quarantine, [], load_id)
    return sinks.read_load(spark, tables.quarantine, load_id, ingest.schema_columns(ingest.QUARANTINE_SCHEMA),
                           ingest.QUARANTINE_SCHEMA)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-response load report of a load and return it."""
    tables, load_id = _ingest_tables(spark, tables_dir), ingest.load_id_for(DEFAULT_INGEST_TIME)
    sinks.write_load(responses.ingest_report(_parsed(spark, tables_dir)), tables.report, [], load_id)
    return sinks.read_load(spark, tables.report, load_id, ingest.schema_columns(ingest.REPORT_SCHEMA),
                           ingest.REPORT_SCHEMA)


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed response into the sales table; return the rows loaded."""
    _prepare(spark)
    tables = _ingest_tables(spark, tables_dir)
    load_id = ingest.run_ingest(read_table(spark, tables_dir, "sale_responses"),
                                read_table(spark, tables_dir, "schedule_runs"), DEFAULT_INGEST_TIME, tables)
    return ingest.loaded_rows(spark, tables, load_id)


def archive_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every landed body per item and day, and return the archive read back."""
    _prepare(spark)
    path = output_dir(spark, tables_dir, "response_archive")
    sinks.write_archive(responses.distinct_responses(read_table(spark, tables_dir, "sale_responses")), path)
    schema = "response_id bigint, snapshot_date date, slug string, file_name string, body string"
    return sinks.read_table_or_empty(spark, path, schema).select("response_id", "snapshot_date", "slug", "file_name", "body")


def append_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the whole sales log to the sales table; rows per sale month of this load."""
    _prepare(spark)
    path = f"{_ingest_tables(spark, tables_dir).sales}"
    load_id = sinks.append_sales(read_table(spark, tables_dir, "sale_log"), path)
    written = sinks.read_load(spark, path, load_id, ["sold_month"], "sold_month int")
    return written.groupBy("sold_month").agg(F.count(F.lit(1)).alias("n"))


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the listing snapshots with their defaults; return this load's rows."""
    _prepare(spark)
    path = output_dir(spark, tables_dir, "listings")
    snapshots = read_table(spark, tables_dir, "listing_snapshots")
    load_id = sinks.append_listings(snapshots, path)
    schema = sinks.listings_with_defaults(snapshots).schema
    return sinks.read_load(spark, path, load_id, schema.names, schema)


# ---------------------------------------------------------------- catalog and runs

def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries of the rotation batch files."""
    return catalog.read_catalog(read_table(spark, tables_dir, "catalog_files"))


def rotation_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries due on every scheduled run."""
    _prepare(spark)
    files = read_table(spark, tables_dir, "catalog_files")
    return catalog.rotation_batch(read_table(spark, tables_dir, "schedule_runs"), catalog.read_catalog(files),
                                  catalog.batch_count(files))


def busiest_run(spark: SparkSession, tables_dir: str) -> int:
    """The run with the most landed responses (ties to the larger id)."""
    row = (read_table(spark, tables_dir, "sale_responses").filter(F.col("run_id").isNotNull())
           .groupBy("run_id").agg(F.count_distinct("response_id").alias("n"))
           .orderBy(F.col("n").desc(), F.col("run_id").desc()).first())
    if row is None:
        raise ValueError("no response belongs to a run")
    return int(row["run_id"])


def scheduled_ingest_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One daily run: its due entries, the responses landed for them and the rows loaded."""
    _prepare(spark)
    run_id = busiest_run(spark, tables_dir) if run_id is None else run_id
    files = read_table(spark, tables_dir, "catalog_files")
    runs = read_table(spark, tables_dir, "schedule_runs")
    tables = ingest.IngestTables.under(output_dir(spark, tables_dir, f"run-{run_id}"))
    return runplan.run_report(run_id, runs, files, read_table(spark, tables_dir, "sale_responses"),
                              DEFAULT_INGEST_TIME, tables)


def ingest_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: due entries, those without a response, and how many responses were empty, rejected or malformed."""
    status = responses.reject_responses(_parsed(spark, tables_dir)).select("response_id", "status")
    landed = read_table(spark, tables_dir, "sale_responses").select(
        "response_id", "run_id", "market_hash_name", "paint_index").dropDuplicates(["response_id"])
    return runplan.run_health(read_table(spark, tables_dir, "schedule_runs"), rotation_batch(spark, tables_dir),
                              landed.join(status, "response_id"))


def catalog_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog entry, when its sales last loaded and how many of its turns have passed since."""
    landed = _parsed(spark, tables_dir).select("response_id", "market_hash_name", "paint_index", "fetched_at", "status")
    return runplan.catalog_freshness(read_catalog(spark, tables_dir), rotation_batch(spark, tables_dir), landed,
                                     read_table(spark, tables_dir, "sale_log"), latest_sales(spark, tables_dir))


def upsert_latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a day's landed responses into the maintained latest-version table."""
    _prepare(spark)
    table = output_dir(spark, tables_dir, "latest_sales")
    latest_table.merge_new_files(read_table(spark, tables_dir, "sale_log"), table)
    tables = _ingest_tables(spark, tables_dir)
    load_id = ingest.run_ingest(read_table(spark, tables_dir, "sale_responses"),
                                read_table(spark, tables_dir, "schedule_runs"), DEFAULT_INGEST_TIME, tables)
    latest_table.merge_latest(ingest.loaded_rows(spark, tables, load_id), table)
    return latest_table.read_latest(spark, table)


# ---------------------------------------------------------------- training and models

def training_data(spark: SparkSession, tables_dir: str) -> training.TrainingData:
    """Feature rows with their role, staged once for all fits and scores."""
    return training.prepare(feature_frame(spark, tables_dir))


def _split_columns(spark: SparkSession, tables_dir: str, *columns: str) -> training.TrainingData:
    """Only these columns of the feature rows, with their side of the time split (training rows stay whole)."""
    rows = features.feature_rows(latest_sales(spark, tables_dir)).select("sold_at", *columns)
    return training.split_only(ss.stage(rows, "split-columns"))


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs per feature row with its role: fit, val or test."""
    rows = training_data(spark, tables_dir).rows
    nums = [models.numeric(c).alias(c) for c in models.NUMERIC_INPUTS]
    cats = [F.col(c).cast("string").alias(c) for c in models.CATEGORICAL_INPUTS]
    return rows.select("market_hash_name", "paint_index", "id", "role", *nums, *cats, "target_b", "target_c")


def _metrics_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def trivial_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the marketplace's own appraisal (zero log premium) on the newest fifth."""
    m = training.trivial_baseline(_split_columns(spark, tables_dir, "target_c"))
    return _metrics_frame(spark, [("target_c", m["n"], m["rmse_log"], m["mdape"])],
                          "target string, n_test bigint, rmse_log double, mdape double")


def approx_trivial_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = training.trivial_baseline(_split_columns(spark, tables_dir, "target_c"), approx=True)
    return _metrics_frame(spark, [("target_c", m["n"], m["rmse_log"], m["mdape"])],
                          "target string, n_test bigint, rmse_log double, mdape_approx double")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean and population std of the eleven numeric inputs."""
    stats = models.standardization(_split_columns(spark, tables_dir, *models.NUMERIC_INPUTS).train)
    return _metrics_frame(spark, [(c, *stats[c]) for c in models.NUMERIC_INPUTS],
                          "feature string, mean double, std double")


def ridge_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model A (ridge) coefficients on the standardized scale, with its test errors."""
    model, _, m = training.ridge(training_data(spark, tables_dir))
    rows = [("intercept", model["intercept"])] + list(model["coefficients"].items())
    return _metrics_frame(spark, [(t, b, m["rmse_log"], m["mdape"]) for t, b in rows],
                          "term string, coefficient double, rmse_log double, mdape double")


def additive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model A (additive splines) coefficients per basis column, with its test errors."""
    model, m = training.additive(training_data(spark, tables_dir))
    rows = [(name, b, m["rmse_log"], m["mdape"]) for name, b in zip(model["names"], model["coefficients"])]
    return _metrics_frame(spark, rows, "term string, coefficient double, rmse_log double, mdape double")


def _boosted(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    data = training_data(spark, tables_dir)
    fit = training.fit_trees(data, target)
    return training.tree_predictions(fit, data.test)


def boosted_trees_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model B: boosted trees for the log premium over the base price, on the test rows."""
    return _boosted(spark, tables_dir, "target_b")


def boosted_trees_c(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model C: boosted trees for the log premium over the predicted price, on the test rows."""
    return _boosted(spark, tables_dir, "target_c")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model B's inputs ranked by the trees' own importance, summing to 100."""
    fit = training.fit_trees(training_data(spark, tables_dir), "target_b")
    ranked = sorted(training.feature_importance(fit), key=lambda r: (-r[1], r[0]))
    return _metrics_frame(spark, [(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                          "feature string, importance double, rank int")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and validation RMSE after each boosting round, for both tree models."""
    data = training_data(spark, tables_dir)
    rows = []
    for fit in training.fit_several([(data, "target_b", None), (data, "target_c", None)]):
        for r, (tr, va) in enumerate(training.learning_curve(fit, data), start=1):
            rows.append((fit.target, r, tr, va, r == fit.best_round))
    return _metrics_frame(spark, rows, "target string, round int, train_rmse double, val_rmse double, best boolean")


TUNING_TRIALS = 40


def tune_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty seeded trials per target, scored on the validation rows only."""
    trials = training.tune(training_data(spark, tables_dir), ("target_b", "target_c"), TUNING_TRIALS)
    rows = [(r["target"], r["trial"], r["params"], r["rounds"], r["val_rmse"], r["best"]) for r in trials]
    return _metrics_frame(spark, rows, "target string, trial int, params map<string,double>, rounds int, "
                                       "val_rmse double, best boolean")


def _leaderboard(spark: SparkSession, data: training.TrainingData, params_b=None, params_c=None) -> DataFrame:
    _, _, ridge_m = training.ridge(data)
    _, additive_m = training.additive(data)
    base = training.trivial_baseline(data)
    fits = training.fit_several([(data, "target_b", params_b), (data, "target_c", params_c)])
    scored = {name: models.error_metrics(ss.stage(training.tree_predictions(fit, data.test).select("label", "prediction"), name))
              for name, fit in zip(("boosted_b", "boosted_c"), fits)}
    a_choice = "ridge_a" if ridge_m["rmse_log"] <= additive_m["rmse_log"] else "additive_a"

    def gain(m, target):
        if target != "target_c" or not base["rmse_log"]:
            return None
        return (base["rmse_log"] - m["rmse_log"]) / base["rmse_log"]

    entries = [("ridge_a", "target_b", ridge_m, a_choice == "ridge_a"),
               ("additive_a", "target_b", additive_m, a_choice == "additive_a"),
               ("boosted_b", "target_b", scored["boosted_b"], True),
               ("boosted_c", "target_c", scored["boosted_c"], True),
               ("baseline_c", "target_c", base, True)]
    rows = [(n, t, m["rmse_log"], m["mdape"], gain(m, t), chosen) for n, t, m, chosen in entries]
    return _metrics_frame(spark, rows, "model string, target string, rmse_log double, mdape double, "
                                       "gain double, chosen boolean")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate model against the trivial baseline on the test rows."""
    return _leaderboard(spark, training_data(spark, tables_dir))


def train_and_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job: split, tune both tree models, fit all candidates, compare on test."""
    data = training_data(spark, tables_dir)
    trials = training.tune(data, ("target_b", "target_c"), TUNING_TRIALS)
    best = {r["target"]: r["params"] for r in trials if r["best"]}
    return _leaderboard(spark, data, best["target_b"], best["target_c"])


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This week's model against last week's on the newest sales; the better one is saved as the live model."""
    return retraining.retrain(training_data(spark, tables_dir), output_dir(spark, tables_dir, "live_model"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model of sold over predicted price, refitted before every quarter and tested on it."""
    rows = backtest.walk_forward(feature_frame(spark, tables_dir))
    return _metrics_frame(spark, rows, backtest.SCHEMA)


# ---------------------------------------------------------------- listings

def listing_premium_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking prices per item and day against the item's newest sale."""
    return listings.listing_premium_summary(read_table(spark, tables_dir, "listing_snapshots"), latest_sales(spark, tables_dir))


def score_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every open listing should sell for, by a model of completed sales, beside what it asks."""
    data = training_data(spark, tables_dir)
    fit = training.fit_trees(data, "target_b", inputs=training.TreeInputs(
        listings.LISTING_NUMERIC, listings.LISTING_CATEGORICAL))
    rmse = models.error_metrics(training.tree_predictions(fit, data.test), approx=True)["rmse_log"]
    rows = listings.listing_inputs(read_table(spark, tables_dir, "listing_snapshots"), latest_sales(spark, tables_dir),
                                   read_table(spark, tables_dir, "sale_log"))
    multiplier = F.when(F.col("base_price").isNotNull(), F.exp("prediction"))
    return (training.with_prediction(fit, rows).withColumn("multiplier", multiplier)
            .withColumn("fair_price", F.col("base_price") * F.col("multiplier"))
            .select("listing_id", "_snapshot_date", *listings.ITEM, "price", "base_price", "multiplier", "fair_price",
                    (F.col("price") / F.col("fair_price")).alias("ask_over_fair"), F.lit(rmse).alias("test_rmse_log")))


# ---------------------------------------------------------------- what buyers pay for

def pattern_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the paint-seed lookup table (how each pattern sells against its finish) and return it read back."""
    rows = _split_columns(spark, tables_dir, *premiums.PATTERN, "target_b").rows
    path = output_dir(spark, tables_dir, "pattern_premium")
    premiums.pattern_premium(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sticker_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of a sticker's own price buyers pay on top of the item, per sticker and number of copies."""
    return premiums.sticker_premium(ss.stage(premiums.paid_stickers(latest_sales(spark, tables_dir)), "paid-stickers"))


def appraisal_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the predicted price of a completed sale changes in later loads, and whether toward the sold price."""
    _prepare(spark)
    return premiums.appraisal_revisions(read_table(spark, tables_dir, "sale_log"))


# ---------------------------------------------------------------- streaming

def landing_source(tables_dir: str, name: str) -> str:
    """Files of table ``name`` as a stream source (a glob over the landing folder)."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def _stream_ingest(spark: SparkSession, tables_dir: str, name: str) -> ingest.IngestTables:
    """Run the streaming ingest into the tables ``name``; streams with tables of their own can run at once."""
    _prepare(spark)
    tables = ingest.IngestTables.under(output_dir(spark, tables_dir, name))
    stream_jobs.run(stream_jobs.incremental_ingest(
        spark, landing_source(tables_dir, "sale_responses"), read_table(spark, tables_dir, "schedule_runs"), tables))
    return tables


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest responses as a stream with a checkpoint; return every row appended so far."""
    tables = _stream_ingest(spark, tables_dir, "stream-ingest")
    cols = ingest.schema_columns(ingest.SALES_SCHEMA)
    df = sinks.read_table_or_empty(spark, tables.sales)
    return spark.createDataFrame([], ingest.SALES_SCHEMA) if df is None else df.select(*cols)


def streaming_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-response load report kept current by the streaming ingest."""
    tables = _stream_ingest(spark, tables_dir, "stream-report")
    df = sinks.read_table_or_empty(spark, tables.report)
    cols = ingest.schema_columns(ingest.REPORT_SCHEMA)
    return spark.createDataFrame([], ingest.REPORT_SCHEMA) if df is None else df.select(*cols)


def streaming_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running drift counts of the responses landed so far."""
    _prepare(spark)
    path = output_dir(spark, tables_dir, "stream-drift")
    stream_jobs.run(stream_jobs.streaming_drift(spark, landing_source(tables_dir, "sale_responses"), path))
    return spark.read.parquet(path).select("level", "field", "n")


def streaming_latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-version table maintained while sales-log rows stream in."""
    _prepare(spark)
    path = output_dir(spark, tables_dir, "stream-latest")
    stream_jobs.run(stream_jobs.streaming_latest(spark, landing_source(tables_dir, "sale_log"), path))
    return latest_table.read_latest(spark, path).select(*ingest.schema_columns(ingest.SALES_SCHEMA))


def streaming_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table maintained while sales-log rows stream in."""
    _prepare(spark)
    latest_path = output_dir(spark, tables_dir, "stream-features-latest")
    features_path = output_dir(spark, tables_dir, "stream-features")
    stream_jobs.run(stream_jobs.streaming_latest(spark, landing_source(tables_dir, "sale_log"), latest_path,
                                                 features_path))
    return latest_table.read_features(spark, features_path)


# ---------------------------------------------------------------- whole profiling jobs

def target_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every target-profiling table; return the index of tables written."""
    return profiling.target_profile(latest_sales(spark, tables_dir), output_dir(spark, tables_dir, "target_profile"))


def feature_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every feature-profiling table; return the index of tables written."""
    return profiling.feature_profile(latest_sales(spark, tables_dir), output_dir(spark, tables_dir, "feature_profile"))
