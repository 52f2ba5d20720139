"""The training job: time split, candidate models and their comparison on the newest sales.

The feature rows are staged once with their role ('fit', 'val' or 'test'),
so every fit, score and trial reads the same files instead of recomputing
the deduplication.
"""

from __future__ import annotations

import math
import pickle
import random
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from premia import session as ss
from premia.operators import boosting as B
from premia.operators import models as M
from premia.operators import split as splits
from premia.operators.dedup import SALE_KEY


@dataclass
class TrainingData:
    """Feature rows with ``role`` and the split's cutoff time (micros)."""
    rows: DataFrame
    cutoff_micros: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("role") != "test")

    @property
    def fit(self) -> DataFrame:
        return self.rows.filter(F.col("role") == "fit")

    @property
    def val(self) -> DataFrame:
        return self.rows.filter(F.col("role") == "val")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("role") == "test")


def prepare(features: DataFrame, test_frac: float = 0.2, fit_frac: float = 0.9) -> TrainingData:
    """Split feature rows by time into test, then training rows into fit and validation."""
    _, cutoff = splits.split_cutoff(features, test_frac)
    df = splits.temporal_split(features, test_frac, cutoff_micros=cutoff)
    train = df.filter(F.col("split") == "train")
    is_val, _, _ = splits.validation_flags(train, fit_frac)
    role = (F.when(F.col("split") == "test", "test").when(is_val, "val").otherwise("fit"))
    return TrainingData(ss.stage(df.withColumn("role", role).drop("split"), "training-rows"), cutoff)


def split_only(rows: DataFrame, test_frac: float = 0.2) -> TrainingData:
    """Rows split by time into test and training rows, without a validation part."""
    _, cutoff = splits.split_cutoff(rows, test_frac)
    is_test = F.col("sold_at") >= F.timestamp_micros(F.lit(cutoff))
    return TrainingData(rows.withColumn("role", F.when(is_test, "test").otherwise("fit")), cutoff)


# ---------------------------------------------------------------- baseline and linear models

def trivial_baseline(data: TrainingData, target: str = "target_c", approx: bool = False) -> dict:
    """Error of predicting a zero log premium on the test rows."""
    scored = data.test.select(F.col(target).alias("label"), F.lit(0.0).alias("prediction"))
    return M.error_metrics(scored, approx=approx)


def ridge(data: TrainingData, target: str = "target_b", alpha: float = 1.0) -> tuple[dict, dict, dict]:
    """Model A (ridge): ``(model, standardisation, test metrics)``."""
    stats = M.standardization(data.train)
    model = M.fit_ridge(data.train, target, stats, alpha)
    scored = data.test.select(F.col(target).alias("label"), M.ridge_prediction(model, stats).alias("prediction"))
    return model, stats, M.error_metrics(ss.stage(scored, "ridge-scores"))


def additive(data: TrainingData, target: str = "target_b") -> tuple[dict, dict]:
    """Model A (additive splines): ``(model, test metrics)``."""
    model = M.fit_additive(data.train, target)
    scored = data.test.select(F.col(target).alias("label"), M.additive_prediction(model).alias("prediction"))
    return model, M.error_metrics(ss.stage(scored, "additive-scores"))


# ---------------------------------------------------------------- boosted trees

DEFAULT_TREE_PARAMS = {"learning_rate": 0.1, "depth": 5.0, "l2": 3.0, "random_strength": 1.0, "bagging_temperature": 0.5}

# One task fits one ensemble on a random block of this many training rows, and the prediction
# is the mean over at most so many ensembles.  Beyond their product the rows are a sample.
BLOCK_ROWS, MOST_BLOCKS = 200_000, 8
TUNING_ROWS = 100_000  # training rows that each tuning trial is fitted and scored on, at most
SCORED_ROWS = 50_000  # rows that trees score at once: on short columns, calling NumPy takes most of the time


@dataclass
class TreeInputs:
    """Names of the model's inputs: numbers (or flags) and categories."""
    numeric: tuple = M.NUMERIC_INPUTS
    categorical: tuple = M.CATEGORICAL_INPUTS

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def columns(self) -> list:
        return ([M.numeric(c).alias(f"in_{c}") for c in self.numeric]
                + [F.col(c).cast("string").alias(f"in_{c}") for c in self.categorical])

    def binning(self, data: TrainingData, target: str) -> B.Binning:
        """Bins learned from the fit rows, or from all training rows where the split leaves none to fit."""
        rows = (data.train if data.fit.isEmpty() else data.fit).select(F.col(target).cast("double").alias("label"), *self.columns())
        return B.learn_binning(rows, tuple(f"in_{c}" for c in self.numeric),
                               tuple(f"in_{c}" for c in self.categorical), "label")


@dataclass
class TreeFit:
    target: str
    inputs: TreeInputs
    binning: B.Binning
    ensembles: list
    params: dict
    best_round: int = 0    # the round with the lowest validation error; later trees are not used
    val_rmse: list = field(default_factory=list)


def _training_blocks(data: TrainingData, target: str, inputs: TreeInputs, rows: int) -> tuple[DataFrame, int]:
    """Training rows with their ``block``, dealt at random into blocks of about ``rows``; the number of blocks."""
    train = data.train
    n_blocks = max(1, -(-train.count() // rows))
    block = F.pmod(F.xxhash64(*SALE_KEY), F.lit(n_blocks)).cast("int")
    return train.select(block.alias("block"), (F.col("role") == "val").alias("is_val"),
                        F.col(target).cast("double").alias("label"), *inputs.columns()), n_blocks


def _fit_and_steering(codes: np.ndarray, label: np.ndarray, is_val: np.ndarray) -> tuple:
    """Fit and validation rows; where one of them is missing, all rows do its work."""
    fit, val = (~is_val, is_val) if is_val.any() and not is_val.all() else (np.ones(len(label), bool),) * 2
    return codes[fit], label[fit], codes[val], label[val]


def fit_trees(data: TrainingData, target: str, params: dict | None = None, patience: int = 50, most_rounds: int = 2000,
              inputs: TreeInputs | None = None, seed: int = 7) -> TreeFit:
    """Boosted trees (squared loss) on the fit rows, until ``patience`` rounds bring no gain on the validation rows."""
    return fit_several([(data, target, params)], patience, most_rounds, inputs, seed)[0]


def fit_several(wanted: list[tuple[TrainingData, str, dict | None]], patience: int = 50, most_rounds: int = 2000,
                inputs: TreeInputs | None = None, seed: int = 7) -> list[TreeFit]:
    """:func:`fit_trees` for several ``(data, target, params)``; all their ensembles are tasks of one Spark job."""
    inputs = inputs or TreeInputs()
    fits, parts, owner = [], [], []  # owner: the fit that each ensemble belongs to
    for data, target, params in wanted:
        rows, n_blocks = _training_blocks(data, target, inputs, BLOCK_ROWS)
        parts.append(rows.filter(F.col("block") < MOST_BLOCKS).withColumn("block", F.col("block") + F.lit(len(owner))))
        owner += [len(fits)] * min(n_blocks, MOST_BLOCKS)
        fits.append(TreeFit(target, inputs, inputs.binning(data, target), [], {**DEFAULT_TREE_PARAMS, **(params or {})}))
    settings = [(f.binning, f.params) for f in fits]

    def fit_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[int, list] = {}
        for frame in frames:  # only the bins of the rows are kept
            for block, rows in frame.groupby("block"):
                codes = settings[owner[block]][0].codes(rows)
                blocks.setdefault(block, []).append((codes, rows["label"].to_numpy(), rows["is_val"].to_numpy(bool)))
        for block, found in blocks.items():
            ready = _fit_and_steering(*map(np.concatenate, zip(*found)))
            model, _ = B.fit_ensemble(*ready, settings[owner[block]][1], patience, most_rounds, seed)
            yield pd.DataFrame({"block": [block], "model": [pickle.dumps(model)]})

    models = (reduce(DataFrame.union, parts).repartitionById(len(owner), F.col("block"))
              .mapInPandas(fit_blocks, "block int, model binary").collect())
    for r in sorted(models, key=lambda r: r["block"]):  # sorting on Spark would fit every ensemble twice, first to sample the order
        fits[owner[r["block"]]].ensembles.append(pickle.loads(r["model"]))
    for fit, (data, _, _) in zip(fits, wanted):
        fit.val_rmse = round_errors(fit, data.val).get("val") or round_errors(fit, data.fit)["fit"]
        fit.best_round = int(np.argmin(fit.val_rmse)) + 1
    return fits


def learning_curve(fit: TreeFit, data: TrainingData) -> list[tuple[float, float]]:
    """RMSE on the fit rows and on the validation rows after each round."""
    return list(zip(round_errors(fit, data.fit).get("fit") or fit.val_rmse, fit.val_rmse))


def _joined(parts: Iterator, join) -> Iterator:
    """Consecutive ``parts`` of a task's rows, joined until they have ``SCORED_ROWS`` rows."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= SCORED_ROWS:
            yield join(held)
            held, n = [], 0
    if n:
        yield join(held)


def round_errors(fit: TreeFit, rows: DataFrame) -> dict[str, list[float]]:
    """RMSE on the rows of each role after every round, summed on Spark."""
    n_rounds = max(len(m.values) for m in fit.ensembles)

    def squares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for frame in _joined(frames, pd.concat):
            for role, part in frame.groupby("role"):
                codes, label = fit.binning.codes(part), part["label"].to_numpy()
                steps = [m.steps(codes) for m in fit.ensembles]
                now, total = [None] * len(steps), np.empty(n_rounds)
                for r in range(n_rounds):  # an ensemble that stopped earlier stays as it is
                    now = [next(s, before) for s, before in zip(steps, now)]
                    total[r] = np.sum((label - sum(now) / len(now)) ** 2)
                before = sums.get(role, (0, 0.0))
                sums[role] = (before[0] + len(part), before[1] + total)
        yield pd.DataFrame([(role, n, total) for role, (n, total) in sums.items()], columns=["role", "n", "squares"])

    parts = (rows.select("role", F.col(fit.target).cast("double").alias("label"), *fit.inputs.columns())
             .mapInPandas(squares, "role string, n long, squares array<double>"))
    sums = (parts.select("role", "n", F.posexplode("squares").alias("round", "square")).groupBy("role", "round")
            .agg(F.sqrt(F.sum("square") / F.sum("n")).alias("rmse")).orderBy("role", "round").collect())
    out: dict[str, list[float]] = {}
    for r in sums:
        out.setdefault(r["role"], []).append(r["rmse"])
    return out


def with_prediction(fit: TreeFit, df: DataFrame) -> DataFrame:
    """``df`` with the model's ``prediction``; every other column passes through as it is."""
    kept = df.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _joined(batches, pa.Table.from_batches):
            codes = fit.binning.codes(rows.select([f"in_{c}" for c in fit.inputs.names]).to_pandas())
            values = sum(m.predict(codes, fit.best_round) for m in fit.ensembles) / len(fit.ensembles)
            yield from rows.select(kept).append_column("prediction", pa.array(values)).to_batches()

    schema = StructType([*df.schema.fields, StructField("prediction", DoubleType())])
    return df.select(*kept, *fit.inputs.columns()).mapInArrow(predict, schema)


def tree_predictions(fit: TreeFit, df: DataFrame) -> DataFrame:
    """Sale key, label, predicted log premium and its price multiplier."""
    names = [*SALE_KEY, "label"]
    used = [c for c in fit.inputs.names if c not in names]
    out = with_prediction(fit, df.select(*SALE_KEY, F.col(fit.target).cast("double").alias("label"), *used))
    return out.select(*names, "prediction", F.exp("prediction").alias("multiplier"))


def feature_importance(fit: TreeFit) -> list[tuple[str, float]]:
    """The squared error that splits on each input removed, scaled to sum to 100."""
    gains = sum(m.gains for m in fit.ensembles)
    total = float(gains.sum())
    return [(name, float(v) * 100 / total if total else 0.0) for name, v in zip(fit.inputs.names, gains)]


# ---------------------------------------------------------------- tuning

SEARCH_SPACE = {
    "learning_rate": ("log", 0.01, 0.15),
    "depth": ("int", 4, 8),
    "l2": ("log", 1, 10),
    "random_strength": ("log", 0.001, 5),
    "bagging_temperature": ("uniform", 0, 1),
}


def sample_params(trials: int, seed: int = 42) -> list[dict]:
    """Seeded random search over ``SEARCH_SPACE``."""
    rng = random.Random(seed)
    draw = {"log": lambda lo, hi: math.exp(rng.uniform(math.log(lo), math.log(hi))),
            "int": lambda lo, hi: float(rng.randint(lo, hi)), "uniform": rng.uniform}
    return [{name: draw[kind](lo, hi) for name, (kind, lo, hi) in SEARCH_SPACE.items()} for _ in range(trials)]


def tune(data: TrainingData, targets: tuple[str, ...], trials: int = 40, patience: int = 50, most_rounds: int = 2000,
         seed: int = 42) -> list[dict]:
    """One model per target and sampled setting, fitted on fit rows and scored on validation rows."""
    found = tune_several([(data, target) for target in targets], trials, patience, most_rounds, seed)
    return [r for own in sorted(found, key=lambda own: own[0]["target"]) for r in own]


def tune_several(wanted: list[tuple[TrainingData, str]], trials: int = 40, patience: int = 50, most_rounds: int = 2000,
                 seed: int = 42) -> list[list[dict]]:
    """The trials for each ``(data, target)``.

    All trials of one of them share the binned rows (at most about ``TUNING_ROWS``, at random), and all run as
    the tasks of one Spark job.  Each stops by the rule of the final models; test rows are never read.
    """
    settings, parts, inputs = sample_params(trials, seed), [], TreeInputs()
    for data, target in wanted:
        binning = inputs.binning(data, target)
        rows, _ = _training_blocks(data, target, inputs, TUNING_ROWS)
        sample = rows.filter("block = 0").toPandas()
        parts.append(_fit_and_steering(binning.codes(sample), sample["label"].to_numpy(), sample["is_val"].to_numpy(bool)))
    # Small steps and deep trees take longest; starting with them keeps all cores busy to the end.
    order = sorted(range(trials), key=lambda k: settings[k]["learning_rate"] / settings[k]["depth"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in frame["id"]:
                part, trial = k % len(parts), order[k // len(parts)]
                _, errors = B.fit_ensemble(*parts[part], settings[trial], patience, most_rounds)
                yield pd.DataFrame({"part": [part], "trial": [trial + 1], "rounds": [int(np.argmin(errors)) + 1],
                                    "val_rmse": [min(errors)]})

    n = trials * len(parts)
    found = (wanted[0][0].rows.sparkSession.range(0, n, 1, n)
             .mapInPandas(run, "part int, trial int, rounds int, val_rmse double").collect())
    out = []
    for part, (_, target) in enumerate(wanted):
        own = sorted((r for r in found if r["part"] == part), key=lambda r: r["trial"])
        best = min(own, key=lambda r: (r["val_rmse"], r["trial"]))
        out.append([{"target": target, "trial": r["trial"], "rounds": r["rounds"], "val_rmse": r["val_rmse"],
                     "params": settings[r["trial"] - 1], "best": r is best} for r in own])
    return out
