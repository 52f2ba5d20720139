"""Boosted regression trees on binned inputs.

Every input is cut into at most ``BINS`` bins once, by quantiles computed on Spark;
categories are ordered by their mean label.  A tree then needs only sums per node, input
and bin.  One ensemble is fitted inside one task, on a block of rows whose number is
bounded by the caller, so hundreds of rounds cost one Spark job instead of several each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 64
WHOLE_LEVELS = 5  # levels of a tree whose nodes are compared for all rows at once
JOINT_CODES = 1024  # inputs are summed together where their bins have at most so many combinations


@dataclass
class Binning:
    """Upper edges of the bins of numeric inputs; codes of categories, and the code for unseen ones."""
    edges: dict[str, np.ndarray]
    levels: dict[str, dict[str, int]]
    unseen: dict[str, int]

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        """Bin numbers, one row per row of ``rows`` and one column per input."""
        out = [np.searchsorted(e, rows[c].to_numpy(float)) for c, e in self.edges.items()]
        out += [rows[c].map(lv).fillna(self.unseen[c]).to_numpy() for c, lv in self.levels.items()]
        return np.stack(out, axis=1).astype(np.uint8)


def learn_binning(rows: DataFrame, numeric: tuple, categorical: tuple, label: str) -> Binning:
    """Quantile bins of the numeric inputs and label-ordered codes of the categories (text columns)."""
    shares = [k * 2 / BINS for k in range(1, BINS // 2)]
    # Half of the edges come from the values other than zero, as most rows lack stickers or patterns.
    cuts = rows.agg(*[F.percentile_approx(c, shares).alias(f"all_{c}") for c in numeric],
                    *[F.percentile_approx(F.when(F.col(c) != 0, F.col(c)), shares).alias(f"some_{c}") for c in numeric],
                    F.avg(label).alias("mean")).first()
    if cuts["mean"] is None:
        raise ValueError("no training rows")
    edges = {c: np.unique(np.array([*(cuts[f"all_{c}"] or []), *(cuts[f"some_{c}"] or [])], float)) for c in numeric}
    frequent = Window.partitionBy("input").orderBy(F.desc("n"), "level")
    means = (rows.select(F.col(label).alias("y"), F.explode(F.array(
                *[F.struct(F.lit(c).alias("input"), F.col(c).alias("level")) for c in categorical])).alias("c"))
             .groupBy("c.input", "c.level").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
             .withColumn("place", F.row_number().over(frequent)).filter(F.col("place") < BINS).toPandas())
    levels, unseen = {}, {}
    for c in categorical:
        own = means[means["input"] == c].sort_values(["mean", "level"])
        levels[c] = {level: k for k, level in enumerate(own["level"])}
        unseen[c] = min(int(np.searchsorted(own["mean"], cuts["mean"])), max(0, len(own) - 1))
    return Binning(edges, levels, unseen)


@dataclass
class Ensemble:
    """Trees of equal depth: a split for each inner node, a value for each leaf."""
    start: float
    depth: int
    inputs: list = field(default_factory=list)   # per tree, by node: the input it looks at
    cuts: list = field(default_factory=list)     # and the last bin that goes left
    values: list = field(default_factory=list)   # per tree, by leaf
    gains: np.ndarray | None = None              # squared error removed, by input

    def leaves(self, k: int, columns: np.ndarray) -> np.ndarray:
        """Each row's leaf in tree ``k``; ``columns`` holds the bins with one row per input.

        The first levels compare whole columns for every node and pick from the bottom up, which costs
        less per row than looking up each row's own node; in deeper levels the nodes are too many.
        """
        inputs, cuts, top = self.inputs[k], self.cuts[k], min(self.depth, WHOLE_LEVELS)

        def below(at: int, levels: int) -> np.ndarray:
            right = np.greater(columns[inputs[at]], cuts[at]).view(np.uint8)
            if levels == 1:
                return right
            low, high = below(2 * at + 1, levels - 1), below(2 * at + 2, levels - 1)
            high |= np.uint8(1 << (levels - 1))
            high ^= low
            high &= np.negative(right, out=right)  # all bits where the row goes right
            high ^= low
            return high
        node = below(0, top).astype(np.int64)
        flat, rows = columns.reshape(-1), np.arange(columns.shape[1])
        for level in range(top, self.depth):
            at = node + ((1 << level) - 1)
            node = 2 * node + (flat[(inputs * len(rows))[at] + rows] > cuts[at])
        return node

    def steps(self, codes: np.ndarray):
        """The prediction after each round, in one array that is updated in place."""
        out, columns = np.full(len(codes), self.start), np.ascontiguousarray(codes.T)
        for k, values in enumerate(self.values):
            out += values[self.leaves(k, columns)]
            yield out

    def predict(self, codes: np.ndarray, rounds: int) -> np.ndarray:
        out, columns = np.full(len(codes), self.start), np.ascontiguousarray(codes.T)
        for k in range(min(rounds, len(self.values))):
            out += self.values[k][self.leaves(k, columns)]
        return out


class BinnedRows:
    """Bins by input, laid out so that few passes over the rows add up all inputs.

    Inputs that are mostly in one bin keep only the rows outside it.  The others share codes, each for the
    bins of several inputs; sums by code are then added up to sums by bin.
    All bins of all inputs stand side by side: those of input ``j`` are the cells ``starts[j]`` to ``ends[j]``.
    """

    def __init__(self, codes: np.ndarray):
        self.columns = np.ascontiguousarray(codes.T)
        self.widths = self.columns.max(axis=1).astype(int) + 1
        self.ends = np.cumsum(self.widths)
        self.starts = self.ends - self.widths
        self.input = np.repeat(np.arange(len(self.widths)), self.widths)  # by cell
        self.usual = [int(np.bincount(c).argmax()) for c in self.columns]
        other = [np.flatnonzero(c != u) for c, u in zip(self.columns, self.usual)]
        self.rare = [j for j, rows in enumerate(other) if 8 * len(rows) < len(codes)]
        none = np.zeros(0, np.int64)
        self.rows = np.concatenate([none, *(other[j] for j in self.rare)])
        self.cells = np.concatenate([none, *(self.columns[j][other[j]] + self.starts[j] for j in self.rare)])
        self.groups: list[list[int]] = []
        for j in sorted(set(range(len(other))) - set(self.rare), key=lambda j: -self.widths[j]):
            group = next((g for g in self.groups if math.prod(self.widths[g]) * self.widths[j] <= JOINT_CODES), None)
            if group is None:
                self.groups.append(group := [])
            group.append(j)
        # NumPy copies rows fastest whose length is a power of two.
        self.codes = np.zeros((len(codes), 1 << max(0, len(self.groups) - 1).bit_length()), np.uint16)
        for k, group in enumerate(self.groups):
            self.codes[:, k] = np.ravel_multi_index(self.columns[group], self.widths[group])

    def sums(self, pull: np.ndarray, whole: np.ndarray, node: np.ndarray, part: np.ndarray | None = None) -> np.ndarray:
        """``pull`` summed by node and cell, of all rows or those where ``part`` is true; ``whole`` has its sums by node.

        Its real part is the weighted residual and its imaginary part the weight, so one pass adds up both.
        """
        out = np.zeros((len(whole), len(self.input)), complex)
        codes, own, first, rows, cells = self.codes, pull, node, self.rows, self.cells
        if part is not None:
            chosen, k = np.flatnonzero(part), np.flatnonzero(part.take(rows))
            codes, own, first = codes.take(chosen, axis=0), pull.take(chosen), node.take(chosen)
            rows, cells = rows.take(k), cells.take(k)
        first = first.astype(np.int64)
        for k, group in enumerate(self.groups):
            widths = self.widths[group]
            size = math.prod(widths)
            by_code = np.zeros(len(whole) * size, complex)
            np.add.at(by_code, first * size + codes[:, k], own)
            by_code = by_code.reshape(-1, *widths)
            for axis, j in enumerate(group, start=1):
                others = tuple(a for a in range(1, len(group) + 1) if a != axis)
                out[:, self.starts[j]:self.ends[j]] = by_code.sum(axis=others) if others else by_code
        np.add.at(out.reshape(-1), node.take(rows) * np.int64(len(self.input)) + cells, pull.take(rows))
        for j in self.rare:
            out[:, self.starts[j] + self.usual[j]] = whole - out[:, self.starts[j]:self.ends[j]].sum(axis=1)
        return out


def _grow(model: Ensemble, binned: BinnedRows, residual: np.ndarray, weight: np.ndarray, p: dict, rng) -> np.ndarray:
    """Add one tree fitted to the residuals; returns what it adds to each row.

    While the tree grows, the halves of node ``k`` are ``2 * k`` and, with less weight, ``2 * k + 1``: only
    the rows of lighter halves are summed, the rest is the other half.  ``place`` has the nodes' places from left to right.
    """
    n_inputs, n = binned.columns.shape
    pull = np.empty(n, complex)
    pull.real, pull.imag = residual * weight, weight
    noise = p["random_strength"] * float(np.mean(residual ** 2))
    drawn = np.flatnonzero(np.arange(BINS) < binned.widths[:, None])
    score = lambda s: s.real ** 2 / (s.imag + p["l2"])
    node, place = np.zeros(n, np.min_scalar_type((1 << model.depth) - 1)), np.zeros(1, np.int64)
    whole = pull.sum(keepdims=True)
    inputs, cuts, sums = [], [], binned.sums(pull, whole, node)
    for level in range(model.depth):
        nodes = np.arange(len(whole))
        left = np.cumsum(sums, axis=1)
        left -= whole[:, None] * binned.input  # the bins of each earlier input add up to the whole node
        right = whole[:, None] - left
        gain = score(left) + score(right) - score(whole)[:, None]
        noisy = gain + noise * rng.standard_normal((len(nodes), n_inputs * BINS)).take(drawn, axis=1)[place]
        noisy[(left.imag <= 0.5) | (right.imag <= 0.5)] = -np.inf
        best = noisy.argmax(axis=1)
        split = np.where(np.isfinite(noisy[nodes, best]), gain[nodes, best], 0)
        where = binned.input[best]
        cut = np.where(split > 0, best - binned.starts[where], BINS).astype(np.uint8)  # a node without gain sends all rows left
        np.add.at(model.gains, where, np.maximum(split, 0))
        in_order = np.argsort(place)
        inputs.append(where[in_order])
        cuts.append(cut[in_order])
        low = np.where(split > 0, left[nodes, best], whole)
        to_right = (whole - low).imag <= low.imag  # the lighter half is the right one
        light = np.where(to_right, whole - low, low)
        is_light = _lighter_half(binned.columns, node, where, cut, to_right)
        if level + 1 < model.depth:
            part = binned.sums(pull, light, node, is_light)
            sums = np.stack([sums - part, part], axis=1).reshape(-1, len(binned.input))
        whole = np.stack([whole - light, light], axis=1).reshape(-1)
        place = np.stack([2 * place + ~to_right, 2 * place + to_right], axis=1).reshape(-1)
        node = 2 * node + is_light
    values = p["learning_rate"] * whole.real / (whole.imag + p["l2"])
    model.inputs.append(np.concatenate(inputs))
    model.cuts.append(np.concatenate(cuts))
    model.values.append(values[np.argsort(place)])
    return values.take(node)


def _lighter_half(columns: np.ndarray, node: np.ndarray, where: np.ndarray, cut: np.ndarray, to_right: np.ndarray) -> np.ndarray:
    """Whether each row goes to the lighter half of its node; as in ``Ensemble.leaves``, few nodes compare whole columns."""
    n = len(node)
    if len(where) > 1 << WHOLE_LEVELS:
        at = where * n
        at = at.take(node)
        at += np.arange(n)
        return (columns.reshape(-1).take(at) > cut.take(node)) == to_right.take(node)
    out = np.zeros(n, bool)
    for k, (j, c, right) in enumerate(zip(where, cut, to_right)):
        out |= (columns[j] > c if right else columns[j] <= c) & (node == k)
    return out


def fit_ensemble(codes: np.ndarray, label: np.ndarray, steering: np.ndarray, steering_label: np.ndarray, params: dict,
                 patience: int = 50, most_rounds: int = 2000, seed: int = 7) -> tuple[Ensemble, list[float]]:
    """Squared-loss boosting until ``patience`` rounds bring no gain on the steering rows; their RMSE per round.

    ``params``: ``learning_rate``, ``depth``, ``l2`` (penalty of leaf values), ``random_strength`` (noise
    added to the gain of splits) and ``bagging_temperature`` (0: equal row weights, 1: exponential ones).
    """
    rng = np.random.default_rng(seed)
    binned, steering = BinnedRows(codes), np.ascontiguousarray(steering.T)
    model = Ensemble(float(label.mean()), int(params["depth"]), gains=np.zeros(codes.shape[1]))
    residual, steered = label - model.start, np.full(len(steering_label), model.start)
    errors, best, best_round = [], math.inf, 0
    while len(errors) < most_rounds and len(errors) - best_round < patience:
        weight = rng.standard_exponential(len(label)) ** params["bagging_temperature"]
        residual -= _grow(model, binned, residual, weight, params, rng)
        steered += model.values[-1][model.leaves(len(errors), steering)]
        errors.append(float(np.sqrt(np.mean((steering_label - steered) ** 2))))
        if errors[-1] < best:
            best, best_round = errors[-1], len(errors)
    return model, errors
