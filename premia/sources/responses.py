"""Landed sale-history responses: parsing, validation and per-response summaries.

Each landed response is one row with a JSON ``body``.  The body is parsed
once into a variant; the sales array, every sale's validation errors, the
load decision and the per-response counts are then computed inside that same
row with array functions.  Nothing here shuffles a body except those of
responses that landed more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.functions import variant as V
from premia.operators.validate import flat_sale_columns, has_reference, normalized_defaults, sale_errors

LANDED_COLUMNS = ("response_id", "run_id", "market_hash_name", "paint_index", "fetched_at", "body")


# Up to this many ids of repeated responses are sent to all tasks (8 bytes each).
MOST_REPEATED = 500_000


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; rows sharing it are copies of one landing.

    The repeated ids are found first, on the id column alone, so that only the bodies of
    those responses are shuffled.  If there are too many to broadcast, all rows are.
    """
    repeated = (responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                .select(F.col("response_id").alias("repeated_id")).limit(MOST_REPEATED + 1).toArrow())
    if repeated.num_rows > MOST_REPEATED:
        return responses.dropDuplicates(["response_id"])
    if not repeated.num_rows:
        return responses
    ids = F.broadcast(responses.sparkSession.createDataFrame(repeated))
    same = F.col("response_id").eqNullSafe(F.col("repeated_id"))
    return (responses.join(ids, same, "left_anti")
            .union(responses.join(ids, same, "left_semi").dropDuplicates(["response_id"])))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse bodies and decide, per response, whether it loads.

    Adds ``sales`` (``array<variant>``, NULL when the body is not an array),
    ``sale_errors`` (``array<array<string>>``), ``n_sales``, ``status``
    ('malformed', 'empty', 'rejected' or 'loaded') and ``first_bad_pos``.
    """
    doc = V.strict_parse(F.col("body"))
    parsed = (responses.withColumn("_doc", doc)
                       .withColumn("sales", V.as_array(F.col("_doc")))
                       .withColumn("sale_errors", F.transform("sales", sale_errors)))
    bad = F.transform("sale_errors", lambda e: F.size(e) > 0)
    first_bad = F.array_position(bad, F.lit(True)).cast("int") - 1
    status = (F.when(F.col("_doc").isNull(), "malformed")
               .when(F.coalesce(F.size("sales"), F.lit(0)) == 0, "empty")
               .when(first_bad >= 0, "rejected")
               .otherwise("loaded"))
    return (parsed.withColumn("n_sales", F.coalesce(F.size("sales"), F.lit(0)).cast("int"))
                  .withColumn("status", status)
                  .withColumn("first_bad_pos", F.when(F.col("status") == "rejected", first_bad))
                  .drop("_doc"))


def sale_elements(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per sale element: ``response_id``, ``sale_pos``, ``sale`` and ``errors``."""
    zipped = F.arrays_zip(F.col("sales").alias("sale"), F.col("sale_errors").alias("errors"))
    return parsed.select("response_id", *extra, F.posexplode(zipped).alias("sale_pos", "_z")) \
                 .select("response_id", *extra, F.col("sale_pos").cast("int"),
                         F.col("_z.sale").alias("sale"), F.col("_z.errors").alias("errors"))


def read_responses(parsed: DataFrame) -> DataFrame:
    """Sale elements as compact JSON text, one row per array element (no validation needed)."""
    return parsed.select("response_id", F.posexplode("sales").alias("sale_pos", "sale")) \
                 .select("response_id", F.col("sale_pos").cast("int"), F.to_json("sale").alias("sale"))


def validate_sales(parsed: DataFrame) -> DataFrame:
    """Per sale element: ``valid`` and the list of failed field paths."""
    return sale_elements(parsed).select("response_id", "sale_pos", (F.size("errors") == 0).alias("valid"),
                                        "errors")


def reject_responses(parsed: DataFrame) -> DataFrame:
    """Per response: load status, first invalid position and sale count."""
    return parsed.select("response_id", "status", "first_bad_pos", "n_sales")


def normalize_defaults(parsed: DataFrame) -> DataFrame:
    """Contract defaults of every valid sale."""
    valid = sale_elements(parsed).filter(F.size("errors") == 0)
    return valid.select("response_id", "sale_pos", *normalized_defaults(F.col("sale")))


def quarantine_records(parsed: DataFrame, quarantined_at: Column) -> DataFrame:
    """Dead-letter rows: the first invalid sale of a rejected response, or a malformed body."""
    bad = F.col("sales")[F.col("first_bad_pos")]
    errs = F.col("sale_errors")[F.col("first_bad_pos")]
    error = (F.when(F.col("status") == "malformed", F.lit("body is not valid JSON"))
              .otherwise(F.concat(F.lit("invalid sale at position "), F.col("first_bad_pos").cast("string"),
                                  F.lit(": "), F.array_join(errs, ", "))))
    raw = F.when(F.col("status") == "malformed", F.col("body")).otherwise(F.to_json(bad))
    return (parsed.filter(F.col("status").isin("rejected", "malformed"))
                  .select("response_id", error.alias("error"), raw.alias("raw"),
                          quarantined_at.alias("quarantined_at")))


def flatten_sales(parsed: DataFrame, ingested_at: Column) -> DataFrame:
    """Flat sales rows of loading responses; sales without a reference are skipped.

    Needs ``snapshot_date`` on ``parsed`` (see :func:`with_snapshot_date`).
    """
    loading = parsed.filter(F.col("status") == "loaded")
    elems = loading.select("response_id", "snapshot_date", F.posexplode("sales").alias("src_pos", "sale"))
    return (elems.filter(has_reference(F.col("sale")))
                 .select(*flat_sale_columns(F.col("sale")),
                         ingested_at.alias("_ingested_at"),
                         F.col("snapshot_date").alias("_snapshot_date"),
                         F.col("response_id").alias("src_response_id"),
                         F.col("src_pos").cast("int").alias("src_pos")))


def rows_to_insert(parsed: DataFrame) -> Column:
    """Rows a response adds to the sales table: its referenced sales when it loads, else 0."""
    n = F.size(F.filter(F.coalesce("sales", F.array().cast("array<variant>")), has_reference))
    return F.when(F.col("status") == "loaded", n).otherwise(F.lit(0)).cast("bigint")


def ingest_report(parsed: DataFrame) -> DataFrame:
    """Per response: landed entry, status and rows inserted before deduplication."""
    return parsed.select("response_id", "market_hash_name", "paint_index", "status",
                         rows_to_insert(parsed).alias("rows_inserted"))


def with_snapshot_date(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``snapshot_date``: the run's interval-end date, or the fetch date without a run.

    The run table has one row per daily run, so it is small; adaptive
    execution broadcasts it when its measured size allows.
    """
    ends = runs.select("run_id", F.to_date("data_interval_end").alias("_run_date"))
    return (responses.join(ends, "run_id", "left")
                     .withColumn("snapshot_date", F.coalesce("_run_date", F.to_date("fetched_at")))
                     .drop("_run_date"))


# ---------------------------------------------------------------- summaries

def _sales_or_empty() -> Column:
    return F.coalesce(F.col("sales"), F.array().cast("array<variant>"))


def first_sale_profile(parsed: DataFrame) -> DataFrame:
    """The first sale of each non-empty array response, in dollars and counts."""
    s = F.get(F.col("sales"), 0)
    ref = V.at(s, "$.reference")
    item = V.at(s, "$.item")

    def num(v, path):
        x = V.at(v, path)
        return F.when(V.is_number(x), V.get(x, "$", "double"))

    price = num(s, "$.price")
    predicted = num(ref, "$.predicted_price")
    kc = V.at(ref, "$.keychain_price")
    keychain_usd = F.when(V.is_object(ref) & ~V.is_empty_object(ref), F.when(V.absent(kc), F.lit(0.0)).otherwise(num(ref, "$.keychain_price")) / 100)
    seed = V.at(item, "$.paint_seed")

    def count(field):
        held = V.at(item, f"$.{field}")  # a value that is no list has no count
        return F.when(V.absent_or_null(held), F.lit(0)).otherwise(
            F.when(V.is_array(held), F.size(V.as_array(held)))).cast("int")
    return (parsed.filter(F.col("n_sales") > 0)
                  .select("response_id",
                          F.when(V.is_string(V.at(s, "$.sold_at")), V.get(s, "$.sold_at", "string")).alias("sold_at"),
                          (price / 100).alias("price_usd"),
                          num(item, "$.float_value").alias("float_value"),
                          F.when(V.is_integer(seed), V.get(seed, "$", "bigint")).alias("paint_seed"),
                          count("stickers").alias("n_stickers"),
                          count("keychains").alias("n_keychains"),
                          V.object_json(V.at(item, "$.fade")).alias("fade"),
                          V.object_json(V.at(item, "$.blue_gem")).alias("blue_gem"),
                          (num(ref, "$.base_price") / 100).alias("base_usd"),
                          (predicted / 100).alias("predicted_usd"),
                          keychain_usd.alias("keychain_price_usd"),
                          F.try_divide(price, F.when(predicted != 0, predicted)).alias("sold_over_predicted")))


def _median_sorted(arr: Column) -> Column:
    """Median of a sorted, NULL-free array: the mean of the two middle values for an even count."""
    n = F.size(arr)
    lo = F.get(arr, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(arr, F.ceil((n - 1) / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def item_price_summary(parsed: DataFrame) -> DataFrame:
    """Per response with sales: count, dollar min/median/max, spread and time range.

    Computed inside each response row from its sales array (a response holds
    one item's history), so no shuffle is needed.
    """
    prices = F.array_sort(F.filter(F.transform(_sales_or_empty(), lambda s: F.when(
        V.is_number(V.at(s, "$.price")), V.get(s, "$.price", "double") / 100)), lambda x: x.isNotNull()))
    times = F.filter(F.transform(_sales_or_empty(), lambda s: F.when(
        V.is_string(V.at(s, "$.sold_at")), V.iso_time(V.get(s, "$.sold_at", "string")))),
        lambda x: x.isNotNull())
    return (parsed.filter(F.col("n_sales") > 0)
                  .withColumn("_p", prices).withColumn("_t", times)
                  .select("response_id", "market_hash_name", "paint_index", "n_sales",
                          F.array_min("_p").alias("min_usd"), _median_sorted(F.col("_p")).alias("median_usd"),
                          F.array_max("_p").alias("max_usd"),
                          F.try_divide(F.array_max("_p"), F.when(_median_sorted(F.col("_p")) != 0,
                                                                 _median_sorted(F.col("_p")))).alias("max_over_median"),
                          F.array_min("_t").alias("first_sold_at"), F.array_max("_t").alias("last_sold_at")))


def item_ratio_summary(parsed: DataFrame, min_sales: int = 3) -> DataFrame:
    """Per response with at least ``min_sales`` usable sales: spread of price over predicted price."""
    def ratio(s):
        ref = V.at(s, "$.reference")
        pred = V.at(ref, "$.predicted_price")
        price = V.at(s, "$.price")
        usable = (V.is_object(ref) & V.is_number(pred) & V.is_number(price)
                  & F.coalesce(V.get(pred, "$", "double") != 0, F.lit(False)))
        return F.when(usable, V.get(price, "$", "double") / V.get(pred, "$", "double"))

    ratios = F.array_sort(F.filter(F.transform(_sales_or_empty(), ratio), lambda x: x.isNotNull()))
    med = _median_sorted(F.col("_r"))
    return (parsed.withColumn("_r", ratios)
                  .filter(F.size("_r") >= min_sales)
                  .select("response_id", F.size("_r").cast("int").alias("n"),
                          F.array_min("_r").alias("min_ratio"), med.alias("median_ratio"),
                          F.array_max("_r").alias("max_ratio"),
                          F.try_divide(F.array_max("_r"), med).alias("max_over_median")))


# ---------------------------------------------------------------- schema drift

# Fields whose absence the drift report counts, by level.
DRIFT_ROOT = ("id", "sold_at", "price", "item", "reference")
DRIFT_ITEM = ("market_hash_name", "def_index", "paint_index", "paint_seed", "float_value",
              "is_stattrak", "is_souvenir", "rarity", "wear_name")
DRIFT_REFERENCE = ("base_price", "float_factor", "predicted_price", "quantity")


def _count_in(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred)).cast("bigint")


def drift_counts(parsed: DataFrame) -> DataFrame:
    """Per response, the 19 ``(level, field, n)`` drift counts of its sales.

    Stricter than validation: an absent reference or float factor counts.
    The last row counts stickers whose non-empty reference lacks an integer
    price (``12.0`` and ``"12"`` do not count as integers here).
    """
    sales = _sales_or_empty()

    def missing(parent: str | None, field: str):
        # Closure per field: Spark reads a two-argument lambda as (element, index).
        def pred(s):
            if parent is None:
                return V.absent(V.at(s, f"$.{field}"))  # a sale that is no object lacks every key
            return V.is_object(V.at(s, f"$.{parent}")) & V.absent(V.at(s, f"$.{parent}.{field}"))
        return pred

    rows = [("root", f, _count_in(sales, missing(None, f))) for f in DRIFT_ROOT]
    rows += [("item", f, _count_in(sales, missing("item", f))) for f in DRIFT_ITEM]
    rows += [("reference", f, _count_in(sales, missing("reference", f))) for f in DRIFT_REFERENCE]

    def bad_sticker_price(st):
        ref = V.at(st, "$.reference")
        price = V.at(ref, "$.price")
        json_int = F.coalesce(V.kind(price).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False))
        return V.is_object(ref) & ~V.is_empty_object(ref) & ~json_int

    stickers = F.flatten(F.transform(sales, lambda s: F.coalesce(
        V.as_array(V.at(s, "$.item.stickers")), F.array().cast("array<variant>"))))
    rows.append(("sticker", "reference.price", _count_in(stickers, bad_sticker_price)))
    items = F.array(*[F.struct(F.lit(l).alias("level"), F.lit(f).alias("field"), n.alias("n")) for l, f, n in rows])
    return parsed.select("response_id", F.inline(items))


def schema_drift_report(parsed: DataFrame) -> DataFrame:
    """Drift counts summed over all responses: 19 rows."""
    return drift_counts(parsed).groupBy("level", "field").agg(F.sum("n").cast("bigint").alias("n"))
