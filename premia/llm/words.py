"""Words of many texts at once, as NumPy arrays over an Arrow string column.

A task reads its rows as Arrow batches.  The helpers here find the words of a
whole batch on the UTF-8 bytes and hash them without a Python loop over words,
so operators on words or word windows stay cheap per byte.  Batches are cut
into pieces of bounded size first, which bounds the arrays' memory (one text
longer than that is a piece of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

# Bytes that belong to a word when words are split at ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes that belong to a word when only letters and digits count (every byte
# of a non-ASCII character counts as a letter).
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# ASCII capital letters to small ones; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_WORD_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD1342543DE82EF95 | 1
_M64 = (1 << 64) - 1


def _powers(base: int, n: int, cache: dict = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = cache.get(base)
    if have is None or have.size < n:
        table = np.full(max(n, 4096), base, np.uint64)
        table[0] = 1
        cache[base] = have = np.multiply.accumulate(table)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def pieces(column: pa.Array, *others: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple]:
    """Cut a text column (and columns beside it) into runs of rows of about ``max_bytes`` each."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + max_bytes, "right")))
        yield (texts.slice(start, end - start), *(o.slice(start, end - start) for o in others))
        start = end


@dataclass
class Words:
    """The words of a run of texts: byte spans in ``data`` and, per text, its range of words."""
    data: np.ndarray     # UTF-8 bytes of all texts
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    bounds: np.ndarray   # words bounds[i]:bounds[i+1] belong to text i
    text_bounds: np.ndarray  # bytes text_bounds[i]:text_bounds[i+1] belong to text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(self.bounds.size - 1), self.counts)

    def hashes(self, table: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of every word's bytes, mapped through ``table`` first (such as ``LOWER``)."""
        if not self.starts.size:
            return np.zeros(0, np.uint64)
        length = self.ends - self.starts
        first = np.cumsum(length) - length
        within = np.arange(int(length.sum())) - np.repeat(first, length)
        data = self.data[np.repeat(self.starts, length) + within]
        if table is not None:
            data = table[data]
        value = (data.astype(np.uint64) + np.uint64(1)) * _powers(_WORD_BASE, int(length.max()))[within]
        return mix(np.add.reduceat(value, first))

    def joined(self, i: int, keep: np.ndarray | None = None) -> bytes:
        """The words of text ``i`` (those where ``keep`` holds), joined by one space."""
        raw = self.data[self.text_bounds[i]:self.text_bounds[i + 1]].tobytes().split()
        return b" ".join(raw if keep is None else [w for w, k in zip(raw, keep) if k])


def words(texts: pa.Array, is_word: np.ndarray = NON_SPACE) -> Words:
    """Find the words (longest runs of ``is_word`` bytes) of every text of a large-string array."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < data.size)]  # a word ends with its text
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive words, over all texts in one run.

    A prefix sum of ``hash * base**i`` gives each window as one difference,
    brought to a common power.  Windows that span two texts are in the result
    too; :func:`inside_text` tells them apart.
    """
    n = hashes.size - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    inverse = pow(_WINDOW_BASE, -1, 1 << 64)
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.add.accumulate(hashes * _powers(_WINDOW_BASE, hashes.size))])
    return mix((total[size:] - total[:-size]) * _powers(inverse, n))


def inside_text(w: Words, size: int) -> np.ndarray:
    """For every window of :func:`windows`: whether all its words belong to one text."""
    n = w.starts.size - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    return w.text_of[:n] == w.text_of[size - 1:]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling the width."""
    out, width = values, 1
    while width * 2 <= size:
        out, width = np.minimum(out[:-width], out[width:]), width * 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out
