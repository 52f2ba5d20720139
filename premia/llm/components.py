"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.session import stage


def connected(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id linked to it) for every id in ``(a, b)`` links.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise.
    Each round is written out, so a lost executor repeats one round only, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .filter("u <> v").distinct(), "links")
    before = None
    while True:
        edges = stage(_to_smallest(_to_smallest(edges, both_ways=True), both_ways=False), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node (larger ones if ``both_ways``, else all smaller) to its smallest neighbour."""
    sides = edges.union(edges.select("v", "u")).toDF("u", "v") if both_ways else edges
    low = sides.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = sides.join(low, "u")
    moved = joined.filter("v > u") if both_ways else joined
    pairs = moved.select(F.col("v").alias("x"), "low")
    if not both_ways:
        pairs = pairs.union(low.select("u", "low"))
    return (pairs.filter("x <> low").select(F.greatest("x", "low").alias("u"), F.least("x", "low").alias("v"))
            .distinct())
