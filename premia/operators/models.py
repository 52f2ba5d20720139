"""Regressors for the log price premium and their scoring.

Linear and additive models are fitted from sufficient statistics: the Gram
matrix ``X'X`` and ``X'y`` are aggregated on Spark (partial sums per
partition, combined by a shuffle of a few thousand cells), and only that
small system is solved on the driver.  Scores
are Spark aggregations; the median error is an exact order statistic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.operators.order_stats import exact_quantiles

# Model inputs: eleven numeric ones (flags as 0/1) and four categoricals.
NUMERIC_INPUTS = (
    "float_value", "float_position_in_bucket", "n_stickers", "total_sticker_value",
    "sticker_to_base_ratio", "fade_pct", "fade_rank", "blue_gem_playside", "keychain_ref_price",
    "is_stattrak", "is_souvenir",
)
CATEGORICAL_INPUTS = ("def_index", "wear_name", "rarity", "fade_type")
# Additive model terms: smooth splines, plain linear terms and two-level factors.
SMOOTH_TERMS = ("float_value", "float_position_in_bucket", "total_sticker_value", "sticker_to_base_ratio",
                "fade_pct", "blue_gem_playside", "keychain_ref_price")
LINEAR_TERMS = ("n_stickers", "fade_rank")
FACTOR_TERMS = ("is_stattrak", "is_souvenir")


def numeric(col: str) -> Column:
    """A model input as double; booleans become 1.0 and 0.0."""
    return F.col(col).cast("double")


# ---------------------------------------------------------------- scoring

def error_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                  approx: bool = False, accuracy: int = 10_000) -> dict:
    """``{"n", "rmse_log", "mdape"}`` of log-space predictions.

    ``rmse_log`` is the root mean squared error of the logs; ``mdape`` is the
    median of ``|exp(y) - exp(p)| / exp(y)``, exact (mean of the two middle
    values for an even count) unless ``approx``.
    """
    err = F.abs(F.exp(F.col(label)) - F.exp(F.col(prediction))) / F.exp(F.col(label))
    base = scored.select(F.col(label).alias("y"), F.col(prediction).alias("p"), err.alias("e"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2)).alias("rmse")]
    if approx:
        aggs.append(F.percentile_approx("e", 0.5, accuracy).alias("med"))
    row = base.agg(*aggs).first()
    if row["n"] == 0:
        return {"n": 0, "rmse_log": None, "mdape": None}
    if approx:
        med = row["med"]
    else:
        values = base.select(F.lit("all").alias("gid"), F.col("e").alias("v"))
        med = exact_quantiles(values, [0.5])["all"][0.5]
    return {"n": row["n"], "rmse_log": row["rmse"], "mdape": med}


def grouped_error_metrics(scored: DataFrame, group: str) -> dict[str, dict]:
    """:func:`error_metrics` of rows ``(group, label, prediction)`` for each value of the text column ``group``."""
    y, p = F.col("label"), F.col("prediction")
    rows = scored.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((y - p) ** 2)).alias("rmse_log")).collect()
    errors = scored.select(F.col(group).alias("gid"), (F.abs(F.exp(y) - F.exp(p)) / F.exp(y)).alias("v"))
    medians = exact_quantiles(errors, [0.5])
    return {r[group]: {"n": r["n"], "rmse_log": r["rmse_log"], "mdape": medians[r[group]][0.5]} for r in rows}


# ---------------------------------------------------------------- standardisation

def standardization(train: DataFrame, inputs=NUMERIC_INPUTS) -> dict:
    """Training mean and population standard deviation of each input."""
    row = train.agg(*[F.avg(numeric(c)).alias(f"m_{c}") for c in inputs],
                    *[F.stddev_pop(numeric(c)).alias(f"s_{c}") for c in inputs]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in inputs}


def standardized(col: str, stats: dict) -> Column:
    """``(x - mean) / std`` with training statistics; 0 for a constant input."""
    mean, std = stats[col]
    if not std:
        return F.lit(0.0)
    return (numeric(col) - F.lit(mean)) / F.lit(std)


# ---------------------------------------------------------------- Gram matrices

MERGERS = 8  # tasks that add up the partial sums of all partitions


def gram(df: DataFrame, inputs: list, label, design=None) -> tuple[np.ndarray, np.ndarray, float, int]:
    """``(X'X, X'y, y'y, n)`` for the design built from ``inputs`` and a label.

    ``design`` maps a ``(rows, len(inputs))`` NumPy array to the design
    matrix (default: the inputs themselves).  Each task adds up its partition
    with NumPy and emits one packed row (the upper triangle and the other
    sums); ``MERGERS`` tasks add those up, so the driver receives at most that
    many packed matrices whatever the number of rows and partitions.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            if len(pdf):
                raw, y = pdf.drop(columns="y").to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float)
                x = raw if design is None else design(raw)
                xtx = x.T @ x
                sums = np.concatenate([xtx[np.triu_indices(len(xtx))], x.T @ y, [y @ y, len(y)]])
                total = sums if total is None else total + sums
        if total is not None:
            yield pd.DataFrame({"sums": [total]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.sum(np.stack(pdf["sums"]), axis=0) for pdf in batches if len(pdf))
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total]})

    cols = [(c if isinstance(c, Column) else numeric(c)).alias(f"x{i}") for i, c in enumerate(inputs)]
    y = label if isinstance(label, Column) else F.col(label)
    parts = (df.select(*cols, y.cast("double").alias("y")).mapInPandas(partial, "sums array<double>")
             .repartition(MERGERS).mapInPandas(merged, "sums array<double>").collect())
    if not parts:
        raise ValueError("no training rows")
    total = np.sum([r["sums"] for r in parts], axis=0)
    p = round((math.sqrt(9 + 8 * (len(total) - 2)) - 3) / 2)  # p (p + 1) / 2 + p sums before the last two
    xtx = np.zeros((p, p))
    xtx[np.triu_indices(p)] = total[:-2 - p]
    return xtx + np.triu(xtx, 1).T, total[-2 - p:-2], float(total[-2]), round(total[-1])


# ---------------------------------------------------------------- ridge (Model A)

def fit_ridge(train: DataFrame, label: str, stats: dict, alpha: float = 1.0,
              inputs=NUMERIC_INPUTS) -> dict:
    """L2-penalised least squares on standardized inputs, intercept unpenalised.

    Inputs are centred on the training rows, so the intercept is the label
    mean and the slopes solve ``(Z'Z + alpha I) b = Z'y``.  A constant input
    is all zeros after standardisation and gets coefficient 0.
    """
    xtx, xty, _, n = gram(train, [standardized(c, stats) for c in inputs], label)
    y_mean = train.agg(F.avg(label)).first()[0]
    # Z has zero column means on the training rows, so Z'y is already centred.
    slopes = np.linalg.solve(xtx + alpha * np.eye(len(inputs)), xty)
    return {"intercept": float(y_mean), "coefficients": dict(zip(inputs, map(float, slopes))), "n": n}


def ridge_prediction(model: dict, stats: dict) -> Column:
    expr = F.lit(model["intercept"])
    for c, b in model["coefficients"].items():
        expr = expr + F.lit(b) * standardized(c, stats)
    return expr


# ---------------------------------------------------------------- additive model (Model A)

N_SPLINES = 20
SPLINE_LAMBDA = 0.6


def spline_ranges(train: DataFrame, terms=SMOOTH_TERMS) -> dict:
    """Training range of each smooth term; constant terms are left out."""
    row = train.agg(*[F.min(numeric(c)).alias(f"lo_{c}") for c in terms],
                    *[F.max(numeric(c)).alias(f"hi_{c}") for c in terms]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in terms
            if row[f"lo_{c}"] is not None and row[f"hi_{c}"] > row[f"lo_{c}"]}


def _segment(x: Column, lo: float, hi: float, n_seg: int) -> tuple[Column, Column]:
    t = (F.least(F.greatest(x, F.lit(lo)), F.lit(hi)) - F.lit(lo)) / F.lit((hi - lo) / n_seg)
    seg = F.least(F.floor(t), F.lit(n_seg - 1)).cast("int")
    return seg, t - seg


def _cubic_weights(u):
    """The four non-zero uniform cubic B-spline values on a segment at offset ``u``."""
    return [(1 - u) ** 3 / 6, (3 * u ** 3 - 6 * u ** 2 + 4) / 6, (-3 * u ** 3 + 3 * u ** 2 + 3 * u + 1) / 6,
            u ** 3 / 6]


def additive_terms(ranges: dict) -> tuple[list[str], list[str]]:
    """Input columns in design order and the name of every design column.

    Each smooth term contributes ``N_SPLINES`` uniform cubic B-splines over
    its training range (values outside are clamped to it); linear terms
    enter as they are; each factor contributes one indicator per level; the
    last column is the intercept.
    """
    inputs = [*ranges, *LINEAR_TERMS, *FACTOR_TERMS]
    names = [f"s({c})[{k}]" for c in ranges for k in range(N_SPLINES)]
    names += [f"l({c})" for c in LINEAR_TERMS]
    names += [f"f({c})[{lv}]" for c in FACTOR_TERMS for lv in (0, 1)]
    return inputs, names + ["intercept"]


def additive_design_builder(ranges: dict):
    """NumPy function from the raw input columns to the additive design matrix."""
    bounds = [ranges[c] for c in ranges]
    n_lin, n_fac, n_splines = len(LINEAR_TERMS), len(FACTOR_TERMS), N_SPLINES

    def build(raw):
        import numpy as _np

        n_seg = n_splines - 3
        blocks = []
        for j, (lo, hi) in enumerate(bounds):
            t = (_np.clip(raw[:, j], lo, hi) - lo) / ((hi - lo) / n_seg)
            seg = _np.minimum(_np.floor(t), n_seg - 1).astype(int)
            u = t - seg
            w = [(1 - u) ** 3 / 6, (3 * u ** 3 - 6 * u ** 2 + 4) / 6,
                 (-3 * u ** 3 + 3 * u ** 2 + 3 * u + 1) / 6, u ** 3 / 6]
            block = _np.zeros((len(raw), n_splines))
            rows = _np.arange(len(raw))
            for k in range(4):
                block[rows, seg + k] += w[k]
            blocks.append(block)
        k0 = len(bounds)
        blocks.append(raw[:, k0:k0 + n_lin])
        for f in range(n_fac):
            v = raw[:, k0 + n_lin + f]
            blocks.append(_np.column_stack([(v == 0).astype(float), (v == 1).astype(float)]))
        blocks.append(_np.ones((len(raw), 1)))
        return _np.hstack(blocks)

    return build


def additive_penalty(names: list[str], lam: float = SPLINE_LAMBDA, ridge: float = 1e-8) -> np.ndarray:
    """Second-difference penalty on each spline's coefficients, L2 on linear and
    factor terms, and a tiny ridge so the system is definite (each spline
    basis sums to one, like the intercept)."""
    p = len(names)
    pen = np.eye(p) * ridge
    i = 0
    while i < p:
        name = names[i]
        if name.startswith("s("):
            k = N_SPLINES
            d = np.diff(np.eye(k), n=2, axis=0)
            pen[i:i + k, i:i + k] += lam * d.T @ d
            i += k
        elif name == "intercept":
            i += 1
        else:
            pen[i, i] += lam
            i += 1
    return pen


def fit_additive(train: DataFrame, label: str) -> dict:
    """Penalised B-spline (P-spline) additive fit of ``label``."""
    ranges = spline_ranges(train)
    inputs, names = additive_terms(ranges)
    xtx, xty, _, n = gram(train, inputs, label, additive_design_builder(ranges))
    coef = np.linalg.solve(xtx + additive_penalty(names), xty)
    return {"ranges": ranges, "names": names, "coefficients": [float(b) for b in coef], "n": n}


def additive_prediction(model: dict) -> Column:
    """Prediction as a Spark expression: four coefficient lookups per spline term."""
    coefs, names = model["coefficients"], model["names"]
    pos = {n: i for i, n in enumerate(names)}
    expr = F.lit(coefs[pos["intercept"]])
    n_seg = N_SPLINES - 3
    for c, (lo, hi) in model["ranges"].items():
        start = pos[f"s({c})[0]"]
        table = F.array(*[F.lit(b) for b in coefs[start:start + N_SPLINES]])
        seg, u = _segment(numeric(c), lo, hi, n_seg)
        for k, w in enumerate(_cubic_weights(u)):
            expr = expr + w * F.element_at(table, seg + k + 1)
    for c in LINEAR_TERMS:
        expr = expr + F.lit(coefs[pos[f"l({c})"]]) * numeric(c)
    for c in FACTOR_TERMS:
        expr = expr + F.when(numeric(c) == 1, F.lit(coefs[pos[f"f({c})[1]"]])) \
                       .when(numeric(c) == 0, F.lit(coefs[pos[f"f({c})[0]"]])).otherwise(F.lit(0.0))
    return expr
