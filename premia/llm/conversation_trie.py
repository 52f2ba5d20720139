"""The prefix trie of conversations: what they share from their first turn on.

A node is a sequence of turns that some conversation starts with; conversations
that begin alike share nodes until they part.  The trie shows which prompts and
openings are common, where they branch, and how much text a cache of prefixes saves.

Each turn is named by a digest of the conversation up to it.  Turns are taken in
blocks of ``BLOCK``: conversations with the same block after the same opening are
grouped first.  A block without siblings holds a chain of nodes with the same
conversations, which is written out as it is.  Only where several blocks follow the
same opening are their turns compared one by one, to find where they part.

Sums over subtrees need no walk through the tree.  Every node belongs to its smallest
conversation, and a conversation's nodes are the last ones on its path.  So a subtree's
sum is that of the conversations passing through its top, which the same grouping
gives, less what the top's own conversation holds above it.

Defined cases: turns with a null number come first, turns with equal numbers are ordered
by role and text; a null role or text equals an empty one; rows without ``conv_id`` are
left out; extra columns are ignored; no conversation, no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premia.session import stage

BLOCK = 4
IDS_IN_ROW = 1000  # ids joined to one text before they are digested


def _digest(*parts) -> Column:
    """Two independent hashes as one name."""
    return F.struct(F.xxhash64(*parts).alias("x"), F.xxhash64(F.lit("second"), *parts).alias("y"))


def conversation_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Blocks ``conv_id, before, node, turns, ended`` of every conversation, the textless start included.

    ``before`` and ``node`` name the conversation up to the block and with it;
    ``ended`` marks its last block.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(1).alias("part"), "turn", role.alias("role"), text.alias("text"))
    starts = (said.select("conv_id").union(conversations.select("conv_id").filter("conv_id is not null")).distinct()
              .select("conv_id", F.lit(0).alias("part"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")))
    order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (starts.union(said).withColumn("depth", F.row_number().over(order).cast("bigint") - 1)
              .withColumn("own", F.when(F.col("part") == 1, _digest("depth", "role", "text")))
              .withColumn("node", F.struct(*[F.coalesce(F.bit_xor(f"own.{c}").over(so_far), F.lit(0)).alias(c) for c in "xy"]))
              .withColumn("before", F.lag("node").over(order))
              .withColumn("ended", F.lead("depth").over(order).isNull()))
    turn = F.struct("depth", "before", "node", F.octet_length("text").cast("bigint").alias("size"))
    blocks = (placed.groupBy("conv_id", F.floor(F.col("depth") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.bool_or("ended").alias("ended")))
    return stage(blocks.select("conv_id", F.col("turns")[0]["before"].alias("before"),
                               F.element_at("turns", -1)["node"].alias("node"), "turns", "ended"), "conversation-blocks")


def per_node(blocks: DataFrame, **sums: Column) -> DataFrame:
    """Nodes ``depth, before, node, size``, the smallest ``conv_id`` passing each, and ``sums`` over all that do."""
    groups = stage(blocks.groupBy("before", "turns").agg(F.min("conv_id").alias("conv_id"),
                                                         *[F.sum(c).alias(name) for name, c in sums.items()]), "block-groups")
    parting = (groups.filter("before is not null").groupBy("before").agg(F.count(F.lit(1)).alias("siblings"))
               .filter("siblings > 1"))
    groups = groups.join(parting, "before", "left")
    one_by_one = F.col("before").isNull() | F.col("siblings").isNotNull()
    nodes = lambda rows: rows.select(F.inline("turns"), "conv_id", *sums)
    parted = (nodes(groups.filter(one_by_one)).groupBy("depth", "before", "node", "size")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in sums]))
    return nodes(groups.filter(~one_by_one)).unionByName(parted)


def _join_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of up to ``IDS_IN_ROW`` ids of one node, from rows sorted by node and id."""
    for frame in frames:
        key = frame["x"].ne(frame["x"].shift()) | frame["y"].ne(frame["y"].shift())
        place = frame.groupby(key.cumsum()).cumcount() // IDS_IN_ROW
        grouped = frame.assign(ids=frame["conv_id"].astype(str)).groupby([key.cumsum(), place], sort=False)
        yield grouped.agg(x=("x", "first"), y=("y", "first"), first=("conv_id", "first"), ids=("ids", ",".join))


def _digest_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each node, from rows sorted by node and first id."""
    node = digest = None
    for frame in frames:
        done = []
        for x, y, ids in zip(frame["x"], frame["y"], frame["ids"]):
            if (x, y) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["x", "y", "ends_sha256"])


def end_digests(blocks: DataFrame) -> DataFrame:
    """For every node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    The ids are sorted and joined over all tasks, so a node where a large share of
    the conversations ends sends few rows to the task that digests them in order.
    """
    keys = ["x", "y"]
    ends = blocks.filter("ended").select("node.x", "node.y", "conv_id")
    joined = (ends.repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id")
              .mapInPandas(_join_ids, "x bigint, y bigint, first bigint, ids string"))
    return (joined.repartition(*keys).sortWithinPartitions(*keys, "first")
            .mapInPandas(_digest_ids, "x bigint, y bigint, ends_sha256 string")
            .select(F.struct(*keys).alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` names conversations in its ``conv_id``, so that those without
    turns count too.  Columns: ``conv_id``, the smallest conversation that starts with
    the node; ``depth``, its turns; ``parent_conv_id``; ``n_convs``, ``n_children`` and
    ``n_leaves``; ``saved_tokens``, the bytes of text below and in the node that a
    cache of prefixes saves; ``ends_sha256``, a digest of the conversations that end here.
    """
    blocks = conversation_blocks(turns, turns if conversations is None else conversations)
    nodes = stage(per_node(blocks, n_convs=F.lit(1)), "trie-nodes")
    children = nodes.groupBy(F.col("before").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    nodes = stage(nodes, "trie-nodes")

    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("own_saved"),
                                       F.count_if(F.col("n_children") == 0).alias("own_leaves"))
    passing = (per_node(blocks.join(own, "conv_id"), saved_by_all=F.col("own_saved"), n_leaves=F.col("own_leaves"))
               .select("node", "saved_by_all", "n_leaves"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.select(F.col("node").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
            .join(passing, "node").join(end_digests(blocks), "node", "left").join(parents, "before", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved_by_all") - F.col("saved_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
