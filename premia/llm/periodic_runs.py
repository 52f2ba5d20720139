"""Periodic runs of words, found on a grammar that stores repeated text once.

A run is a stretch of words that repeats with some smallest period, at least
``TIMES`` times, and that no neighbouring word continues.  Loops of generated text
and copied table rows look like this.

The word ids of many texts are compressed by Re-Pair: the pairs of neighbours that
occur most often become nonterminals, again and again, until every text is one
symbol.  (Pairs that occur once are joined last, two by two, so the grammar stays
shallow.)  Any run lies across the boundary inside exactly one smallest symbol that
holds it whole.  So for each nonterminal, once for all its occurrences, only the
runs across its own boundary are computed; each occurrence then places them in its
text.  Symbols inside a longer run report pieces of it, which the whole run absorbs
when the intervals are merged.

Words ``period`` apart are compared by prefix hashes modulo two primes.  A task holds
one piece of its texts at a time (or one text, if it is longer).

Defined cases: a null text has no words; a run never spans two texts; rows are
independent, so repeated or null ids and extra columns change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm import words as w

TIMES = 4         # periods that a run holds at least
LEAST_WORDS = 6   # and words
PRIMES = (2_147_483_647, 2_147_483_629)
_NAME = np.uint64(0x9E3779B97F4A7C15)
CHECKED = 1 << 20  # (boundary, period) pairs looked at together


class _Equal:
    """Compares stretches of a word sequence by their hashes."""

    def __init__(self, ids: np.ndarray):
        self.prefix, self.power = [], []
        for k, prime in enumerate(PRIMES):
            letter = (w.mix(ids.astype(np.uint64) + np.uint64(k + 1)) % np.uint64(prime)).astype(np.int64)
            power = np.ones(1, np.int64)
            step = base = 1_000_003 + 2 * k
            while power.size <= ids.size:
                power = np.concatenate([power, power * step % prime])
                step = step * step % prime
            self.power.append(power[:ids.size + 1])
            self.prefix.append(np.concatenate([[0], np.cumsum(letter * power[:ids.size] % prime) % prime]))

    def __call__(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``shift`` words later."""
        same = np.ones(at.size, bool)
        for prefix, power, prime in zip(self.prefix, self.power, PRIMES):
            here = (prefix[at + length] - prefix[at]) % prime * power[shift] % prime
            same &= here == (prefix[at + length + shift] - prefix[at + shift]) % prime
        return same

    def extent(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it, if ``back``) equal those ``shift`` later, up to ``most``."""
        got = np.zeros(at.size, np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            more = got + step
            k = np.flatnonzero(more <= most)
            k = k[self(at[k] - more[k] if back else at[k], shift[k], more[k])]
            got[k] = more[k]
            step >>= 1
        return got


def crossing_runs(ids: np.ndarray, equal: _Equal, low: np.ndarray, cut: np.ndarray, high: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(symbol, start, end, period)`` of the runs across ``cut`` within ``low:high``, for many symbols.

    A run of four periods holds the comparison of the word at ``cut``, or of the one
    a period earlier, with the word a period later, and at least one and a half
    periods of equal comparisons on one side of it.
    """
    found = [np.zeros((4, 0), np.int64)]
    periods = (high - low) // TIMES
    total = np.cumsum(periods)
    first = 0
    while first < low.size:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + CHECKED, "right")))
        many = periods[first:last]
        symbol = np.repeat(np.arange(first, last), many)
        q = np.arange(symbol.size) - np.repeat(np.cumsum(many) - many, many) + 1
        for anchor in (cut[symbol], cut[symbol] - q):
            k = np.flatnonzero((anchor >= low[symbol]) & (anchor + q < high[symbol]))
            k = k[ids[anchor[k]] == ids[anchor[k] + q[k]]]
            s, p, at = symbol[k], q[k], anchor[k]
            half = (3 * p + 1) // 2
            right, left = at + half + p <= high[s], at + 1 - half >= low[s]
            right[right] = equal(at[right], p[right], half[right])
            left &= ~right
            left[left] = equal(at[left] + 1 - half[left], p[left], half[left])
            k = right | left
            s, p, at = s[k], p[k], at[k]
            end = at + equal.extent(at, p, high[s] - p - at, back=False) + p
            start = at - equal.extent(at, p, at - low[s], back=True)
            k = (end - start >= np.maximum(LEAST_WORDS, TIMES * p)) & (start < cut[s]) & (cut[s] < end)
            found.append(np.stack([s[k], start[k], end[k], p[k]]))
        first = last
    symbol, start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start, symbol))  # multiples of a period give the same stretch again
    symbol, start, end, period = symbol[order], start[order], end[order], period[order]
    new = np.ones(symbol.size, bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return symbol[new], start[new], end[new], period[new]


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace: none overlap, and each outranks the pairs it overlaps.

    ``rank`` is -1 where two neighbours are no pair.  In a stretch of equal ranks every second pair is chosen.
    """
    edge = np.concatenate([[-1], rank, [-1]])
    top = (rank >= 0) & (rank >= edge[:-2]) & (rank >= edge[2:])
    starts = top.copy()
    starts[1:] &= ~top[:-1]
    places = np.arange(rank.size)
    offset = places - np.maximum.accumulate(np.where(starts, places, 0))
    return np.flatnonzero(top & (offset % 2 == 0))


def find_runs(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of all runs, by start and period; text i has the word ids ``bounds[i]:bounds[i + 1]``."""
    equal = _Equal(ids)
    at = np.arange(ids.size)                       # first word of each symbol
    symbol = w.mix(ids.astype(np.uint64) + _NAME)
    text = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))
    found = [np.zeros((3, 0), np.int64)]
    repeats = True
    while at.size:
        pair = w.mix(symbol[:-1] * _NAME + symbol[1:] + np.uint64(1))  # the same name wherever it occurs
        joined = text[:-1] == text[1:]
        if not joined.any():
            break
        rank = np.where(joined, 0, -1)
        if repeats:
            _, name, count = np.unique(pair, return_inverse=True, return_counts=True)
            by_count = np.empty(count.size, np.int64)
            by_count[np.argsort(count, kind="stable")] = np.arange(1, count.size + 1)
            rank[joined] = np.where(count > 1, by_count, 0)[name[joined]]
            repeats = bool((rank > 0).any())
            if repeats:
                rank[rank == 0] = -1  # what occurs once waits
        chosen = _chosen(rank)
        end = np.append(at[1:], ids.size)
        _, once, which = np.unique(pair[chosen], return_index=True, return_inverse=True)
        k = chosen[once]
        long = np.flatnonzero(end[k + 1] - at[k] >= LEAST_WORDS)
        s, start, stop, period = crossing_runs(ids, equal, at[k[long]], at[k[long] + 1], end[k[long] + 1])
        if s.size:
            s = long[s]
            place = at[k[s]]
            order = np.argsort(which, kind="stable")  # all occurrences of each nonterminal
            first = np.searchsorted(which[order], s)
            many = np.searchsorted(which[order], s, "right") - first
            run = np.repeat(np.arange(s.size), many)
            nth = np.arange(run.size) - np.repeat(np.cumsum(many) - many, many)
            moved = at[chosen[order[first[run] + nth]]] - place[run]
            found.append(np.stack([start[run] + moved, stop[run] + moved, period[run]]))
        symbol[chosen] = pair[chosen]
        keep = np.ones(at.size, bool)
        keep[chosen + 1] = False
        at, symbol, text = at[keep], symbol[keep], text[keep]
    return _whole(*np.concatenate(found, axis=1))


def _whole(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The intervals that lie in no other one of the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (int(end.max(initial=0)) + 1)  # beyond all ends of smaller periods
    new = np.ones(start.size, bool)
    new[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, ids in w.pieces(batch.column(1), batch.column(0)):
            found = w.words(texts)
            start, end, period = find_runs(found.hashes(), found.bounds)
            edge = np.zeros(found.starts.size + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, end, -1)
            keep = np.cumsum(edge[:-1]) == 0
            first = np.searchsorted(start, found.bounds)
            runs, kept = [], []
            for i in range(len(texts)):
                a, b, base = first[i], first[i + 1], found.bounds[i]
                runs.append([{"start": int(s - base), "length": int(e - s), "period": int(p)}
                             for s, e, p in zip(start[a:b], end[a:b], period[a:b])])
                kept.append(found.joined(i, keep[base:found.bounds[i + 1]] if b > a else None))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found.counts.astype(np.int64)), pa.array(runs, _RUNS), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_words``, its ``runs`` (start, length, period) and the text ``collapsed``.

    The collapsed text keeps one period of every run; its words are joined by one space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _describe, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of all runs and the collapsed text."""
    found = periodic_runs(docs)
    # Quotients of doubles order runs of up to 2**26 words exactly.
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"].cast("double") / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.s")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.p")).alias("period"),
        F.expr("1000 * top.length div -top.p").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
