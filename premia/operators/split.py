"""Time-ordered train/test and fit/validation splits.

The cut positions are exact order statistics found by histogram refinement
(see ``order_stats``), so no global sort and no single-partition window is
needed however many rows share a timestamp.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.operators.dedup import SALE_KEY
from premia.operators.order_stats import kth_values

_ALL = "all"
_HASH_BITS = (1 << 52) - 1  # a 52-bit hash is exact as a double


def _micros(col: str):
    return F.unix_micros(F.col(col)).cast("double")


def split_cutoff(features: DataFrame, test_frac: float = 0.2, time_col: str = "sold_at") -> tuple[int, int]:
    """``(n, cutoff)``: the row count and the time (micros) at 0-based position
    ``floor(n * (1 - test_frac))`` of the rows in time order."""
    n = features.count()
    if n == 0:
        raise ValueError("temporal split of an empty input")
    idx = math.floor(n * (1.0 - test_frac))
    if not 0 <= idx < n:
        raise ValueError(f"test_frac={test_frac} leaves no test rows (cut position {idx} of {n})")
    values = features.select(F.lit(_ALL).alias("gid"), _micros(time_col).alias("v"))
    cutoff = kth_values(values, [(_ALL, idx + 1)])[(_ALL, idx + 1)]
    return n, int(cutoff)


def temporal_split(features: DataFrame, test_frac: float = 0.2, time_col: str = "sold_at",
                   cutoff_micros: int | None = None) -> DataFrame:
    """Add ``split``: 'train' before the cutoff time, 'test' from it on.

    Rows tied on the cutoff all go to test, so no test row is older than a
    training row.
    """
    if cutoff_micros is None:
        _, cutoff_micros = split_cutoff(features, test_frac, time_col)
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    return features.withColumn("split", F.when(F.col(time_col) < cutoff, "train").otherwise("test"))


def first_rows(rows: DataFrame, counts: list[int], time_col: str = "sold_at", key=SALE_KEY) -> list:
    """For each number in ``counts``, a boolean column that is true for so many first rows in time order.

    Rows tied on the boundary time are cut by a hash of the sale key.  All numbers, which lie between 1
    and the number of rows, are looked for in the same passes.
    """
    t = _micros(time_col)
    found = kth_values(rows.select(F.lit(_ALL).alias("gid"), t.alias("v")), [(_ALL, n) for n in counts])
    ends = [found[(_ALL, n)] for n in counts]
    tally = rows.agg(*[F.count_if(t < e).alias(f"below{i}") for i, e in enumerate(ends)],
                     *[F.count_if(t == e).alias(f"tied{i}") for i, e in enumerate(ends)]).first()
    needs = [n - tally[f"below{i}"] for i, n in enumerate(counts)]
    cut = [i for i, need in enumerate(needs) if need < tally[f"tied{i}"]]
    out = [t <= e for e in ends]
    if not cut:
        return out
    h = F.xxhash64(*key).bitwiseAND(F.lit(_HASH_BITS)).cast("double")
    group = F.unix_micros(F.col(time_col)).cast("string")
    tied = rows.filter(t.isin([ends[i] for i in cut]))
    hashes = kth_values(tied.select(group.alias("gid"), h.alias("v")), [(str(int(ends[i])), needs[i]) for i in cut])
    limits = {i: hashes[(str(int(ends[i])), needs[i])] for i in cut}
    tally = tied.agg(*[F.count_if((t == ends[i]) & (h < hk)).alias(f"less{i}") for i, hk in limits.items()],
                     *[F.count_if((t == ends[i]) & (h == hk)).alias(f"same{i}") for i, hk in limits.items()]).first()
    for i, hk in limits.items():
        rest, on_hash = needs[i] - tally[f"less{i}"], (t == ends[i]) & (h == hk)
        chosen = on_hash
        if rest < tally[f"same{i}"]:
            # Hash collision on the boundary: order the (tiny) colliding set by key.
            chosen = F.lit(False)
            for row in sorted(tuple(r) for r in tied.filter(on_hash).select(*key).collect())[:rest]:
                cond = on_hash
                for c, val in zip(key, row):
                    cond = cond & F.col(c).eqNullSafe(F.lit(val))
                chosen = chosen | cond
        out[i] = (t < ends[i]) | ((t == ends[i]) & (h < hk)) | chosen
    return out


def validation_flags(train: DataFrame, fit_frac: float = 0.9, time_col: str = "sold_at",
                     key=SALE_KEY):
    """Boolean column: True for validation rows, False for the first
    ``floor(m * fit_frac)`` training rows in time order.

    Rows tied on the boundary time are cut by a hash of the sale key, so
    exactly that many rows fit.  Returns ``(is_val column, m, n_fit)``.
    """
    m = train.count()
    n_fit = math.floor(m * fit_frac)
    if n_fit <= 0:
        return F.lit(True), m, n_fit
    if n_fit >= m:
        return F.lit(False), m, n_fit
    return ~first_rows(train, [n_fit], time_col, key)[0], m, n_fit


def validation_split(train: DataFrame, fit_frac: float = 0.9, time_col: str = "sold_at") -> DataFrame:
    """Training rows with ``is_val``."""
    is_val, _, _ = validation_flags(train, fit_frac, time_col)
    return train.withColumn("is_val", is_val)
