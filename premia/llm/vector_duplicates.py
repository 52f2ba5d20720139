"""Near-duplicate vectors by tiled products of int8-quantised vectors and exact verification.

Vectors are rounded to one byte a component.  For every vector the length of
what the rounding lost is kept, which bounds how far the product of two rounded
vectors can be from their cosine.  Most pairs are settled by that product:
they are certainly below the threshold or certainly above it.  Only the pairs
in between are computed again in double precision, so the links are exact.

Equal vectors are one vector with a count from the start.  The others are dealt
into tiles of about ``TILE`` vectors, and each pair of tiles is one task's work.
A task returns a count for each vector and one link to its group within the two
tiles, never the pairs themselves, so a large group of near copies costs no more
rows than its members.

The number of products grows with the square of the distinct vectors, as every
exact comparison of unstructured vectors does; the data sent between machines
grows with that square divided by the tile size.

Defined cases: a vector that is null, empty or zero, or that holds a null or
non-finite component, is linked to nothing; vectors of different lengths aren't
linked; each row counts as a vector of its own, also where its id repeats or is
null; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.llm.components import connected
from premia.session import stage

SIMILARITY = 0.95
TILE = 8192       # vectors that travel together
STEP = 2048       # rows and columns of one product
RECHECK = 1 << 16  # pairs computed in double precision at once

_TILE_SCHEMA = "dim int, tile int, ids binary, copies binary, vectors binary, rounded binary, scale binary, lost binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite and one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 with their scales, and the length of what each lost."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    return rounded, scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # so that no square leaves the range of doubles
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """All vectors of one tile in one row."""
    vectors = np.stack(rows["embedding"].to_numpy())
    rounded, scale, lost = quantise(unit_vectors(vectors))
    parts = (rows["id"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64), vectors, rounded, scale, lost)
    return pd.DataFrame([[*key, *(p.tobytes() for p in parts)]], columns=[c.split()[0] for c in _TILE_SCHEMA.split(", ")])


class _Tile:
    def __init__(self, row: pd.Series):
        self.ids, self.copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64)
        n = self.ids.size
        kind = np.float32 if len(row["vectors"]) == 4 * n * row["dim"] else np.float64
        self.unit = unit_vectors(np.frombuffer(row["vectors"], kind).reshape(n, -1))
        self.scale, self.lost = np.frombuffer(row["scale"]), np.frombuffer(row["lost"])
        self.near = np.frombuffer(row["rounded"], np.int8).reshape(n, -1) * self.scale.astype(np.float32)[:, None]


def linked_pairs(a: _Tile, b: _Tile, rows: slice, columns: slice, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` of the vectors of two tiles whose cosine is at least ``similarity``."""
    rounding = a.near.shape[1] * 2.0 ** -22  # of the product itself, in single precision
    widest = a.lost.max() + (1 + a.lost.max()) * b.lost.max() + rounding
    product = a.near[rows] @ b.near[columns].T
    i, j = np.nonzero(product >= np.float32(similarity - widest - rounding))
    value = product[i, j].astype(np.float64)
    i, j = i + rows.start, j + columns.start
    bound = a.lost[i] + (1 + a.lost[i]) * b.lost[j] + rounding
    linked = value - bound >= similarity
    open_ = np.flatnonzero(~linked & (value + bound >= similarity))
    for at in range(0, open_.size, RECHECK):
        k = open_[at:at + RECHECK]
        linked[k] = np.einsum("ij,ij->i", a.unit[i[k]], b.unit[j[k]]) >= similarity
    return i[linked], j[linked]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group labels after the members ``a`` and ``b`` of each link are put into one group."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]


def _compare(similarity: float) -> Callable:
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Linked vectors of two tiles (or of one with itself): their links' number and their group."""
        _, low, high = key
        found = pd.DataFrame({"id": [], "n": [], "root": []}, dtype=np.int64)
        if low != high and len(rows) < 2:  # the other tile has no vectors of this length
            return found
        tiles = [_Tile(row) for _, row in rows.sort_values("tile").iterrows()]
        a, b = tiles[0], tiles[-1]
        shift = 0 if a is b else a.ids.size  # place of the second tile's vectors among all
        ids = np.concatenate([t.ids for t in tiles])
        copies = np.concatenate([t.copies for t in tiles])
        links, group = np.zeros(ids.size), np.arange(ids.size)
        for top in range(0, a.ids.size, STEP):
            for left in range(top if a is b else 0, b.ids.size, STEP):
                i, j = linked_pairs(a, b, slice(top, top + STEP), slice(left, left + STEP), similarity)
                j = j + shift
                if a is b and left == top:
                    i, j = i[i < j], j[i < j]
                if i.size:
                    links += np.bincount(i, copies[j], ids.size) + np.bincount(j, copies[i], ids.size)
                    group = join_groups(group, i, j)
        some = links > 0
        return pd.DataFrame({"id": ids[some], "n": links[some].astype(np.int64), "root": ids[group[some]]})
    return compare


def _digest() -> list[Column]:
    """Two independent hashes of a vector, equal for equal vectors only."""
    return [F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit("second"), "embedding").alias("y")]


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """The different usable vectors: ``id`` in the order of their smallest ``vec_id``, their ``copies``, the vector."""
    rows = vectors.filter(usable(F.col("embedding"))).select("vec_id", "embedding", *_digest())
    firsts = rows.groupBy("x", "y").agg(F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies"),
                                        F.first("embedding").alias("embedding"))
    order = F.col("low").asc_nulls_last(), F.col("x"), F.col("y")
    return stage(firsts.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")


def vector_links(firsts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per pair of tiles, the linked vectors ``id``, the rows ``n`` they are linked to and a member ``root`` of their group."""
    n_tiles = max(1, -(-firsts.count() // TILE))
    tiles = (firsts.select("id", "copies", "embedding", F.size("embedding").alias("dim"),
                           F.pmod(F.xxhash64("id"), F.lit(n_tiles)).cast("int").alias("tile"))
             .groupBy("dim", "tile").applyInPandas(_pack, _TILE_SCHEMA))
    pairs = (stage(tiles, "vector-tiles").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}))
    return stage(pairs.groupBy("dim", "low", "high").applyInPandas(_compare(similarity), "id bigint, n bigint, root bigint"),
                 "vector-links")


def duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``(vec_id, embedding)``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows whose vectors have a cosine of at least
    ``similarity`` to this one, ``component_id`` is the smallest ``vec_id`` that
    links lead to, and ``kept`` marks the row that stands for its component.
    """
    firsts = distinct_vectors(vectors)
    links = vector_links(firsts, similarity)
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    lows = firsts.select(F.col("id").alias("component"), F.col("low").alias("component_low"))
    classes = (firsts.join(counts, "id", "left").join(groups, "id", "left").join(lows, "component", "left")
               .select("x", "y", F.coalesce("component_low", "low").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.struct(*_digest())).alias("key"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", "key.x", "key.y").join(classes, ["x", "y"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
