"""Near-duplicate groups by ProbMinHash signatures, banding and exact verification.

Every distinct text gets a signature: for each of its word shingles, arrivals
of a Poisson process are drawn with random signature positions, and each
position keeps the shingle that arrives first.  Two texts agree in a position
with their probability Jaccard similarity.  Generation stops as soon as no
later arrival can win a position.  Every shingle weighs the same, as in the
comparison of the sets; a text that repeats some has a second signature, in
which they weigh as often as they occur.

Bands of equal signature values put similar texts into common buckets.  Pairs
whose shingle sets have a Jaccard similarity of at least ``similarity`` are
links, and the connected components of the links are the groups.  They are
found in two steps, so that the pairs within a large group need not be compared:

1. Each member of a bucket is compared with the bucket's most central text (the
   one whose buckets hold the most texts, which in a group of edited copies is
   the least edited one) and with its neighbours when all members are sorted by
   their further signature values.
2. All members of different groups in a bucket are compared, first by their signatures and then by
   their shingles, so every link between texts that share a bucket is found.  Buckets are cut into
   tiles of about ``TILE`` texts, and a task holds two tiles at most, whatever the size of a bucket.
   The pairs live in the task's arrays only: rows stand for texts, and what a tile adds is one link
   for each group that it joins to another.

The first step leaves few texts for the second one, whose cost grows with the square of the texts
that are alike but not similar.  Without ``complete`` only some of them are compared: those that few
others share a shingle with, and, in rounds until one finds no link, one drawn text of each bucket
with the members of other groups.  In all steps, pairs whose signatures differ too much to be
similar are left out before the texts are read.

Equal texts are one text from the start, so copies cost nothing further.
Defined cases: a null text equals an empty one, and such texts form a group; a
text of fewer than ``SHINGLE_WORDS`` words is one shingle; extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm import words as w
from premia.llm.components import connected
from premia.llm.rows import change_rows, ids_differ, keyed_by_row, numbered, with_row_key
from premia.session import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
NEIGHBOURS = 2
TILE = 2048        # texts of a bucket that are compared with as many others at a time
PLACE = ("bucket", "i", "j")  # a bucket and two of its tiles
SKETCH_MARGIN = 5  # standard deviations that a signature may agree less than the texts do


def shingles(found: w.Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the hashes of its runs of ``size`` lower-case words (one run if it is shorter)."""
    hashes = found.hashes(w.LOWER)
    runs = w.windows(hashes, size)
    out = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        if b - a >= size:
            out.append(runs[a:b - size + 1])
        elif b > a:
            out.append(w.windows(hashes[a:b], b - a))
        else:
            out.append(np.zeros(1, np.uint64))
    return out


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((w.mix(seed) >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def prob_minhash(values: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The ProbMinHash signature of a weighted set of 64-bit values.

    The k-th arrival of a value comes after k exponential waits of rate
    ``weight`` and goes to a position drawn from its own hash.  Round k draws
    the k-th arrival of all values that still come before the latest winner.
    """
    best = np.full(size, np.inf)
    winner = np.zeros(size, np.uint64)
    arrival = np.zeros(values.size)
    seed = w.mix(values)
    while values.size:
        arrival = arrival - np.log(_uniform(seed)) / weights
        if np.isfinite(limit := best.max()):
            alive = arrival < limit
            values, weights, arrival, seed = values[alive], weights[alive], arrival[alive], seed[alive]
        position = ((seed >> np.uint64(7)) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-arrival, kind="stable")  # the earliest is written last
        first = np.full(size, np.inf)
        who = np.zeros(size, np.uint64)
        first[position[order]] = arrival[order]
        who[position[order]] = values[order]
        better = first < best
        best[better], winner[better] = first[better], who[better]
        seed = w.mix(seed + np.uint64(0x9E3779B97F4A7C15))
    return winner


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = BANDS * BAND_ROWS
    for batch in batches:
        for texts, ids in w.pieces(batch.column(1), batch.column(0)):
            sets = [np.unique(s, return_counts=True) for s in shingles(w.words(texts))]
            repeats = [i for i, (_, n) in enumerate(sets) if n.max() > 1]
            rows = [prob_minhash(v, np.ones(v.size), size) for v, _ in sets] + [prob_minhash(*sets[i], size) for i in repeats]
            ids = ids.to_numpy(zero_copy_only=False)
            ids = np.concatenate([ids, ids[np.array(repeats, int)]])
            rows = np.array(rows, np.uint64)
            # One byte of each position, beside the first band only.
            sketch = np.full((len(rows), BANDS), None, object)
            sketch[:len(sets), 0] = [r.tobytes() for r in (w.mix(rows[:len(sets)]) & np.uint64(255)).astype(np.uint8)]
            rows = rows.reshape(len(rows), BANDS, BAND_ROWS)
            key = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(BAND_ROWS):
                key = w.mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
            # What the rows after a band hold, as the order among the members of one bucket.
            order = np.roll(rows[:, :, 0], -1, axis=1) >> np.uint64(1)
            buckets = np.full(sketch.shape, None, object)
            buckets[:len(sets), 0] = [k.tobytes() for k in key[:len(sets)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, BANDS)), pa.array(key.reshape(-1).view(np.int64)),
                 pa.array(order.reshape(-1).view(np.int64)), pa.array(sketch.reshape(-1), pa.binary()),
                 pa.array(buckets.reshape(-1), pa.binary())], ["id", "bucket", "place", "sketch", "buckets"])


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows next to each other in the same bucket; the rows arrive sorted."""
    tail = None
    for frame in frames:
        frame = frame if tail is None else pd.concat([tail, frame], ignore_index=True)
        for step in range(1, NEIGHBOURS + 1):
            a, b = frame.iloc[:-step], frame.iloc[step:]
            same = a["bucket"].to_numpy() == b["bucket"].to_numpy()
            yield pd.DataFrame({"a": a["id"].to_numpy()[same], "b": b["id"].to_numpy()[same]})
        tail = frame.iloc[-NEIGHBOURS:]


def signature_bands(texts: DataFrame) -> DataFrame:
    """Rows ``id, bucket, place`` of distinct texts ``(id, text)``; one row of each id has its ``sketch`` and all its ``buckets``."""
    return stage(texts.select("id", "text").mapInArrow(
        _signatures, "id bigint, bucket bigint, place bigint, sketch binary, buckets binary"), "signature-bands")


def shared_buckets(bands: DataFrame) -> DataFrame:
    """The rows ``id, bucket, place`` of buckets with several texts, and their number ``n``."""
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return stage(bands.select("id", "bucket", "place").join(shared, "bucket"), "shared-buckets")


def first_candidates(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of each member with its bucket's centre and neighbours; linear in the texts."""
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = (members.join(weight, "id").groupBy("bucket")
               .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("top"))
               .select("bucket", (-F.col("top.minus_id")).alias("centre")))
    to_centre = members.join(centres, "bucket").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    beside = (members.repartitionByRange("bucket", "place", "id").sortWithinPartitions("bucket", "place", "id")
              .select("id", "bucket").mapInPandas(_neighbours, "a bigint, b bigint"))
    return (to_centre.union(beside).filter("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _least_equal(similarity: float) -> float:
    """In how many positions the signatures of similar texts agree at least."""
    size = BANDS * BAND_ROWS
    return size * similarity - SKETCH_MARGIN * (size * similarity * (1 - similarity)) ** 0.5


def _unpacked(column: pa.Array | pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _alike_sketches(similarity: float):
    """Task function: the pairs whose signatures (third and fourth column) agree as often as those of similar texts do."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (_unpacked(batch.column(i), np.uint8, BANDS * BAND_ROWS) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= _least_equal(similarity)))
    return check


def mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows ``bucket, part, id`` of the buckets whose members are in several groups; ``part`` names a group."""
    placed = members.join(groups, "id", "left").select("bucket", F.coalesce("component", "id").alias("part"), "id").distinct()
    mixed = (placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .filter("low < high").select("bucket"))
    return stage(placed.join(mixed, "bucket"), "mixed-buckets")


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``PLACE``; they arrive sorted by it."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        place = np.stack([rest[c].to_numpy() for c in PLACE])
        ends = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(ends[:-1], ends[1:]):
            yield rest.slice(a, b - a)
        rest = rest.slice(ends[-1])
    if rest is not None and len(rest):
        yield rest


def _alike_in_tiles(similarity: float):
    """Task function: each text with its ``others``, the texts of other groups that have signatures like similar texts.

    A pair is left to the first bucket that holds both texts.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            bucket, i, j = (rows[c][0].as_py() for c in PLACE)
            ids, part, tile = (rows[c].to_numpy() for c in ("id", "part", "tile"))
            sketch, buckets = _unpacked(rows["sketch"], np.uint8, BANDS * BAND_ROWS), _unpacked(rows["buckets"], np.int64, BANDS)
            others, used = [ids[:0]] * len(ids), np.zeros(len(ids), bool)
            for x in range(len(ids) - 1):
                y = np.flatnonzero((part[x + 1:] != part[x]) & ((tile[x + 1:] != tile[x]) | (i == j))) + x + 1
                y = y[(sketch[y] == sketch[x]).sum(axis=1) >= _least_equal(similarity)]
                y = y[~((buckets[y] == buckets[x]) & (buckets[x] < bucket)).any(axis=1)]
                if y.size:
                    others[x], used[x], used[y] = ids[y], True, True
            if used.any():
                found = rows.select([*PLACE, "id", "part"]).append_column("others", pa.array(others, pa.list_(pa.int64())))
                yield from found.filter(pa.array(used)).combine_chunks().to_batches()
    return check


def alike_in_buckets(placed: DataFrame, bands: DataFrame, similarity: float) -> DataFrame:
    """Rows ``bucket, i, j, id, part, others``: all texts to compare with texts of other groups in their bucket."""
    last = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE - 1).cast("int").alias("last"))
    rows = (placed.join(last, "bucket").join(bands.filter("sketch is not null").select("id", "sketch", "buckets"), "id")
            .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("last") + 1).cast("int"))
            .withColumn("other_tile", F.explode(F.sequence(F.lit(0), "last")))
            .select("bucket", F.least("tile", "other_tile").alias("i"), F.greatest("tile", "other_tile").alias("j"),
                    "id", "part", "tile", "sketch", "buckets"))
    return (rows.repartition(*PLACE).sortWithinPartitions(*PLACE)
            .mapInArrow(_alike_in_tiles(similarity), "bucket bigint, i int, j int, id bigint, part bigint, others array<bigint>"))


def drawn_candidates(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs of one text drawn from each bucket, another one each ``turn``, with the members of other groups."""
    drawn = (placed.groupBy("bucket").agg(F.max(F.struct(F.xxhash64("id", F.lit(turn)), "id", "part")).alias("top"))
             .select("bucket", F.col("top.id").alias("other"), F.col("top.part").alias("other_part")))
    return placed.join(drawn, "bucket").filter("part <> other_part").select(*_ordered("id", "other")).distinct()


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, ids in w.pieces(batch.column(1), batch.column(0)):
            sets = [np.unique(s) for s in shingles(w.words(texts))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids.to_numpy(zero_copy_only=False), [s.size for s in sets])),
                 pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])


def rare_shingle_candidates(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs of ``texts`` in different groups that share a shingle: all of them where up to three texts do, else the outermost two.

    Counts and extremes say which texts these are, so a shingle that all texts share gathers no rows.
    """
    parts = placed.select("id", "part").distinct()
    ends = (texts.select("id", "text").mapInArrow(_distinct_shingles, "id bigint, shingle bigint")
            .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
                                    F.bit_xor("id").alias("all")).filter("n > 1"))
    middle = F.when(F.col("n") == 3, F.col("all").bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high")))
    pairs = (ends.withColumn("middle", middle)
             .select(F.expr("stack(3, low, high, low, middle, middle, high) as (a, b)")).dropna().distinct())
    return (pairs.join(parts.toDF("a", "x"), "a").join(parts.toDF("b", "y"), "b").filter("x <> y").select("a", "b"))


def alike(pairs: DataFrame, bands: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose signatures agree often enough for similar texts."""
    sketches = bands.filter("sketch is not null").select("id", "sketch")
    return (pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(_alike_sketches(similarity), "a bigint, b bigint"))


def _similar(similarity: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, a, b in w.pieces(batch.column(2), batch.column(3), batch.column(0), batch.column(1)):
                other = [np.unique(s) for s in shingles(w.words(next(w.pieces(right, max_bytes=1 << 40))[0]))]
                keep = []
                for x, y in zip(map(np.unique, shingles(w.words(left))), other):
                    both = np.intersect1d(x, y, assume_unique=True).size
                    keep.append(both >= similarity * (x.size + y.size - both))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def links(texts: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of the pairs ``(a, b)`` of texts ``(id, text)`` whose shingle sets are at least ``similarity`` alike."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(similarity), "a bigint, b bigint")


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as the links ``(a, b)``, one for each group but the smallest of those joined."""
    groups, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:a.size], place[a.size:]
    first = np.arange(groups.size)
    while (first[a] != first[b]).any():
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
    moved = np.flatnonzero(first != np.arange(groups.size))
    return groups[moved], groups[first[moved]]


def _links_in_tiles(similarity: float):
    """Task function: links between the groups of texts that are similar to one of their ``others``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            ids, part, sets = rows["id"].to_numpy(), rows["part"].to_numpy(), []
            for texts, in w.pieces(rows["text"].combine_chunks()):
                sets += map(np.unique, shingles(w.words(texts)))
            size, order = np.array([s.size for s in sets]), np.argsort(ids)
            values, column = np.unique(np.concatenate(sets), return_inverse=True)
            starts, pairs = np.append(0, np.cumsum(size)), []
            for x, others in enumerate(rows["others"].to_pylist()):
                if others:
                    y = order[np.searchsorted(ids, others, sorter=order)]
                    has = np.zeros(values.size, bool)
                    has[column[starts[x]:starts[x + 1]]] = True
                    both = np.add.reduceat(has[column], starts[:-1], dtype=np.int64)[y]
                    y = y[both >= similarity * (size[x] + size[y] - both)]
                    pairs.append(np.stack([np.full(y.size, part[x]), part[y]]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, _joined(*np.concatenate(pairs, axis=1)))], ["a", "b"])
    return check


def links_in_buckets(texts: DataFrame, alike: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between groups that hold similar texts, from the rows of :func:`alike_in_buckets`."""
    return (alike.join(texts.select("id", "text"), "id").repartition(*PLACE).sortWithinPartitions(*PLACE)
            .select(*PLACE, "id", "part", "others", "text").mapInArrow(_links_in_tiles(similarity), "a bigint, b bigint"))


def similar_groups(texts: DataFrame, similarity: float = SIMILARITY, complete: bool = True) -> DataFrame:
    """Columns ``id`` and ``component`` for every distinct text ``(id, text)`` that is similar to another."""
    bands = signature_bands(texts)
    members = shared_buckets(bands)
    groups = connected(links(texts, first_candidates(members), similarity))
    if complete:
        found = stage(alike_in_buckets(mixed_buckets(members, groups), bands, similarity), "alike-texts")
        texts = stage(texts.join(found.select("id").distinct(), "id", "left_semi"), "mixed-texts")
        more = stage(links_in_buckets(texts, found, similarity), "further-links")
        return groups if more.isEmpty() else connected(groups.toDF("a", "b").union(more))
    turn = 0
    while True:
        placed = mixed_buckets(members, groups)
        if turn == 0:  # later rounds read these texts only, not the whole table
            texts = stage(texts.join(placed.select("id").distinct(), "id", "left_semi"), "mixed-texts")
        pairs = drawn_candidates(placed, turn)
        if turn == 0:
            pairs = pairs.union(rare_shingle_candidates(texts, placed)).distinct()
        more = stage(links(texts, alike(pairs, bands, similarity), similarity), "further-links")
        if more.isEmpty():
            return groups
        groups = connected(groups.toDF("a", "b").union(more))
        turn += 1


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest doc_id of its group), ``n_copies``.

    ``n_copies`` counts the documents with exactly the same text, itself included.  Rows that
    share a ``doc_id`` or have none are documents of their own; a group without any id has none.
    """
    docs = docs.select("doc_id", "text")
    if ids_differ(docs):
        return _groups(docs, similarity)
    rows = numbered(docs)
    ids = rows.select("row_key", "doc_id")
    found = _groups(keyed_by_row(rows), similarity).withColumnRenamed("doc_id", "row_key")
    return (found.join(ids, "row_key").join(ids.toDF("class_id", "class_doc"), "class_id")
            .select("doc_id", F.col("class_doc").alias("class_id"), "n_copies"))


def _groups(docs: DataFrame, similarity: float) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.md5(text).alias("digest"))
    firsts = keyed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n_copies"))
    firsts = stage(firsts, "distinct-texts")
    texts = (docs.select(F.col("doc_id").alias("id"), text.alias("text"))
             .join(firsts.select("id"), "id", "left_semi"))
    groups = similar_groups(texts, similarity)
    classes = (firsts.join(groups, "id", "left")
               .select("digest", "n_copies", F.coalesce("component", "id").alias("class_id")))
    return keyed.join(classes, "digest").select("doc_id", "class_id", "n_copies")


def one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays."""
    def firsts(docs: DataFrame) -> DataFrame:
        rows = with_row_key(docs)
        groups = _groups(keyed_by_row(rows), similarity)
        gone = groups.filter("doc_id <> class_id").select(F.col("doc_id").alias("row_key"))
        return rows.join(gone, "row_key", "left_anti").select(*docs.columns)
    return change_rows(docs, firsts)
