import math

import numpy as np
import pytest

from premia.llm import vector_duplicates as vd

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows, similarity=0.95):
    """Every pair's cosine in double precision, then linked rows joined into components."""
    def good(v):
        return v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v, np.float32).astype(float) if good(v) else None for _, v, *_ in rows]
    unit = [None if u is None else u / np.linalg.norm(u) for u in unit]
    links = [[j for j, v in enumerate(unit) if j != i and u is not None and v is not None and u.size == v.size
              and u @ v >= similarity] for i, u in enumerate(unit)]
    out = []
    for i, (vec_id, *_) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = [k for k in links[todo.pop()] if k not in seen]
            seen.update(new)
            todo += new
        ids = [rows[k][0] for k in seen if rows[k][0] is not None]
        component = min(ids) if ids else None
        out.append((vec_id, len(links[i]), component, vec_id == component))
    return sorted(out, key=repr)


def vectors(rng, n, dim=24):
    """Random directions, each with copies at angles on both sides of the threshold."""
    out = []
    while len(out) < n:
        base = rng.normal(size=dim)
        out.append(base)
        for angle in rng.choice([0.0, 0.05, 0.2, 0.315, 0.318, 0.3176, 0.33, 0.6], rng.integers(0, 9)):
            side = rng.normal(size=dim)
            side -= side @ base / (base @ base) * base
            out.append((base * math.cos(angle) + side / np.linalg.norm(side) * np.linalg.norm(base) * math.sin(angle))
                       * rng.choice([1.0, 7.5, 1e-3]))
    return [[float(np.float32(x)) for x in v] for v in out[:n]]


@pytest.mark.parametrize("tile", [8192, 60])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vd, "TILE", tile)
    rng = np.random.default_rng(3)
    rows = [(int(k), v, 0) for k, v in zip(rng.permutation(400), vectors(rng, 400))]
    rows += [(1000 + k, rows[5][1], 1) for k in range(30)]
    got = vd.duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == brute(rows)


def test_products_in_steps_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vd, "STEP", 7)
    monkeypatch.setattr(vd, "RECHECK", 3)
    rows = [(k, v, None) for k, v in enumerate(vectors(np.random.default_rng(4), 150))]
    got = vd.duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == brute(rows)


def test_odd_vectors_and_empty_table(spark):
    rows = [(1, None, 0), (2, [], 0), (3, [0.0, 0.0], 0), (4, [1.0, None], 0), (5, [math.nan, 1.0], 0),
            (6, [math.inf, 1.0], 0), (7, [1.0, 2.0], None), (8, [2.0, 4.0], 0), (9, [1.0, 2.0, 0.0], 0),
            (7, [1.0, 2.0], None), (None, [1.0, 2.0], 0), (None, [-1.0, 0.0], 0), (12, [1e-38, 2e-38], 0),
            (7, [-3.0, 1.0], 0), (13, [3e38, 3e38], 0), (14, [3e38, 3.1e38], 0)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as n", "3 as tile", "4 as x")
    assert sorted(map(tuple, vd.duplicate_vectors(frame).collect()), key=repr) == brute(rows)
    assert vd.duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rounding_error_stays_within_its_bound():
    rng = np.random.default_rng(5)
    unit = vd.unit_vectors(rng.normal(size=(300, 64)) * rng.exponential(size=(300, 64)) ** 3)
    rounded, scale, lost = vd.quantise(unit)
    near = rounded * scale[:, None]
    assert (np.abs(near @ near.T - unit @ unit.T) <= lost[:, None] + (1 + lost[:, None]) * lost + 1e-12).all()
