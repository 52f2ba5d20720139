import re

import numpy as np
import pyarrow as pa

from premia.llm import words as w

from .conftest import ODD_TEXTS


def test_words_match_a_regular_expression_and_hash_by_content():
    texts = [t or "" for t in ODD_TEXTS]
    found = w.words(pa.array(texts, pa.large_string()))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    assert found.counts.tolist() == [len(p) for p in plain]
    flat = [x.encode() for p in plain for x in p]
    assert [found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)] == flat
    assert len(set(zip(flat, found.hashes().tolist()))) == len(set(flat)) == len(set(found.hashes().tolist()))


def test_windows_are_equal_exactly_when_their_words_are():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 3, 400).astype(np.uint64)
    got = w.windows(w.mix(values), 5)
    keys = {}
    for i, h in enumerate(got.tolist()):
        assert keys.setdefault(tuple(values[i:i + 5]), h) == h
    assert len(set(keys.values())) == len(keys)


def test_sliding_min():
    v = np.random.default_rng(2).integers(0, 1000, 100)
    for size in (1, 2, 3, 7, 8, 31):
        assert w.sliding_min(v, size).tolist() == [v[i:i + size].min() for i in range(101 - size)]


def test_pieces_keep_every_row():
    texts = pa.array(["x" * n for n in (5, 50, 0, 7, 900, 1)])
    got = [t for p, in w.pieces(texts, max_bytes=60) for t in p.to_pylist()]
    assert got == texts.to_pylist()
