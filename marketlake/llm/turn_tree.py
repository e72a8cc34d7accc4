"""The tree of conversation beginnings: what conversations share, and what training on shared turns once would save.

A node stands for the conversations that start with the same turns. Totals over subtrees are passed upwards in time order:
nodes come sorted by falling depth, and each one sends its totals to its parent through a priority queue that hands them
out when the parent's turn comes. Subtrees that few conversations pass through are shards of their own. Nodes above
them, at most ``TOP_NODES``, take in what the shards' roots send and are worked off last.

Spark's sorts spill to disk. A queue never holds more entries than its shard has conversations, so it needn't.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from hashlib import sha256
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import WORD, fixed, shuffle_partitions

# Nodes that more than one in this many turns pass through are above the shards; there are never more of them than this.
TOP_NODES = 100_000
SHARD_CONVERSATIONS = 1000
# Conversation ids joined to one piece of text.
PIECE = 1000

ROOT = bytes(16)


def _blocks(rows: DataFrame, key: str, order: list, name: str) -> DataFrame:
    """The rows range-sorted into tasks of even size, whatever the size of a key; column ``block`` numbers the tasks."""
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), key, *order)
    return fixed(ranged.withColumn("block", F.spark_partition_id()), name)


def _along(blocks: DataFrame, key: str, order: list, totals: dict[str, Column], combine) -> DataFrame:
    """Add running totals within each key, this row included, for keys of any size.

    Each block is summed by itself. What a key has gathered before a block comes from a table with a row per block.
    """
    inputs = blocks.withColumns({f"_{n}": c for n, c in totals.items()})
    edges = blocks.groupBy("block").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    tails = (inputs.join(F.broadcast(edges), "block").where(F.col(key) == F.col("_last"))
             .groupBy("block", "_first", "_last").agg(*[combine(f"_{n}").alias(f"_{n}") for n in totals]))
    same = Window.partitionBy("_last").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    gathered = tails.select("block", "_first", "_last", *[combine(f"_{n}").over(same).alias(f"_{n}") for n in totals])
    before = Window.orderBy("block")
    carried = gathered.select("block", F.col("_first").alias("_key"), *[
        F.when(F.lag("_last").over(before) == F.col("_first"), F.lag(f"_{n}").over(before)).alias(f"_{n}_carried")
        for n in totals])
    within = Window.partitionBy("block", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = inputs.select(*blocks.columns, *[combine(f"_{n}").over(within).alias(f"_{n}") for n in totals])
    joined = own.join(F.broadcast(carried.withColumnRenamed("block", "_block")),
                      (F.col("block") == F.col("_block")) & (F.col(key) == F.col("_key")), "left")
    add = (lambda a, b: a.bitwiseXOR(b)) if combine is F.bit_xor else (lambda a, b: a + b)
    return joined.select(*blocks.columns, *[
        add(F.col(f"_{n}"), F.coalesce(f"_{n}_carried", F.lit(0))).alias(n) for n in totals])


def numbered_turns(turns: DataFrame, columns: list[str]) -> DataFrame:
    """``conv_id``, ``position`` (from 1, turns in order, null first) and the named columns of every turn.

    Equal turn numbers are ordered by role and text. Turns without conv_id are left out.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.where("conv_id is not null").withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    blocks = _blocks(rows.select("conv_id", "turn", "role", "text"), "conv_id", order, "turns")
    return _along(blocks, "conv_id", order, {"position": F.lit(1).cast("long")}, F.sum).select(
        "conv_id", "position", *columns)


def _binary(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _paths(turns: DataFrame) -> DataFrame:
    """A row per conversation and depth: the node there, its parent and the words of the turn.

    A node's id combines the hashes of its turns, each taken with its position, so that it can be summed in blocks.
    """
    order = [F.col("turn").asc_nulls_first(), "high", "low"]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("high"), F.xxhash64(F.lit(2), text, role).alias("low"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = _along(_blocks(rows, "conv_id", order, "turns"), "conv_id", order, {"depth": F.lit(1).cast("long")}, F.sum)
    own = {n: F.xxhash64("depth", n) for n in ("high", "low")}
    summed = _along(placed.withColumns(own), "conv_id", ["depth"], {"to_high": F.col("high"), "to_low": F.col("low")},
                    F.bit_xor)
    return fixed(summed.select(
        "conv_id", "depth", "words", _binary(F.col("to_high"), F.col("to_low")).alias("node"),
        _binary(F.col("to_high").bitwiseXOR(F.col("high")), F.col("to_low").bitwiseXOR(F.col("low"))).alias("parent")),
        "paths")


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, in order and comma-joined.

    The ids are joined to pieces by many tasks; one task then reads a node's pieces in order and keeps only the digest's
    state, so that any number of conversations may end at a node.
    """
    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for node, group in groupby(zip(frame["node"], frame["conv_id"].tolist()), lambda r: r[0]):
                ids = [i for _, i in group]
                found += [(node, ids[n], ",".join(map(str, ids[n:n + PIECE]))) for n in range(0, len(ids), PIECE)]
            yield pd.DataFrame(found, columns=["node", "start", "ids"])

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for frame in frames:
            done = []
            for node, ids in zip(frame["node"], frame["ids"]):
                if node == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = node, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["node", "ends_sha256"])

    tasks = shuffle_partitions(ends.sparkSession)
    pieces = (ends.repartitionByRange(tasks, "node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(join, "node binary, start long, ids string"))
    return (pieces.repartition(tasks, "node").sortWithinPartitions("node", "start")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Totals of each node's subtree, for whole shards of nodes.

    ``nodes`` holds shard, depth, node, parent, saved (the node's own) and children and leaves (those outside the shard's
    nodes). A parent outside the shard gets nothing here.
    """
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue: list[tuple] = []
        for frame in frames:
            found = []
            for shard, depth, node, parent, children, leaves, saved in zip(*[frame[c].tolist() for c in columns]):
                now = (shard, -depth, node)
                while queue and queue[0][:3] < now:
                    heapq.heappop(queue)  # sent by a shard's root to a node above the shard
                while queue and queue[0][:3] == now:
                    *_, more_leaves, more_saved = heapq.heappop(queue)
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                heapq.heappush(queue, (shard, 1 - depth, parent, leaves, saved))
                found.append((node, children, leaves, saved))
            yield pd.DataFrame(found, columns=["node", "n_children", "n_leaves", "saved_tokens"])

    columns = ["shard", "depth", "node", "parent", "children", "leaves", "saved"]
    return (nodes.select(*columns).repartition(shuffle_partitions(nodes.sparkSession), "shard")
            .sortWithinPartitions("shard", F.desc("depth"), "node")
            .mapInPandas(send, "node binary, n_children long, n_leaves long, saved_tokens long"))


def turn_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), as nodes of a tree.

    ``conversations`` may list further ids of conversations, which have no turns. Returns per node conv_id (the smallest of
    its conversations), depth (turns; the root has none), parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children in its subtree), saved_tokens (over its subtree, the words of each node's last turn times its conversations
    but one) and ends_sha256 (of the ids of conversations that end here).

    Null turn numbers come first, equal ones are ordered by content, null roles and texts are empty, repeated rows are
    turns of their own, and turns without conv_id are left out. No conversations give no nodes. Other columns are ignored.
    """
    paths = _paths(turns)
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        last = last.union(named.join(last, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node")))
    ends = fixed(last.select(F.col("conv_id").cast("long"), "node"), "ends")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = fixed(paths.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.count("*").alias("n_convs"), F.min("conv_id").cast("long").alias("conv_id")).union(root), "nodes")

    # The part of a conversation that it shares with no other is a chain; its first node counts for the tree above.
    own = nodes.where("n_convs = 1 and depth > 0")
    chains = own.groupBy("conv_id").agg(F.min_by("parent", "depth").alias("node"))
    below = chains.groupBy("node").agg(F.count("*").alias("children"))
    shared = fixed(nodes.where("n_convs > 1 or depth = 0").join(below, "node", "left").select(
        *nodes.columns, F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("children", F.lit(0)).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "shared-nodes")

    # Each turn lies in one node, so fewer than TOP_NODES nodes hold more than one in TOP_NODES turns.
    limit = max(SHARD_CONVERSATIONS, paths.count() // TOP_NODES)
    is_top = (F.col("n_convs") > limit) | (F.col("depth") == 0)
    top, low = shared.where(is_top), shared.where(~is_top)
    top_ids = F.broadcast(top.select("node"))
    shard_roots = paths.join(top_ids, "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    in_shards = fixed(_pass_up(low.join(shard_roots, "conv_id")), "shard-totals")
    sent = (low.join(F.broadcast(top.select(F.col("node").alias("parent"))), "parent", "left_semi").join(in_shards, "node")
            .groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_children"), F.sum("n_leaves").alias("_leaves"),
                                                        F.sum("saved_tokens").alias("_saved")))
    above = _pass_up(top.join(sent, "node", "left").select(
        F.lit(b"").alias("shard"), "depth", "node", F.coalesce("parent", F.lit(b"")).alias("parent"),
        *[(F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in ("children", "leaves", "saved")]))
    totals = in_shards.union(above)

    # A node's parent is in the same chain, a top node, or a node with at most ``limit`` children.
    names = [F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv"))),
             low.select(F.col("node").alias("parent"), F.col("conv_id").alias("low_conv"))]
    named = nodes.join(names[0], "parent", "left").join(names[1], "parent", "left")
    ended = _id_digests(ends)
    goes_on = F.col("ends_sha256").isNull().cast("long")
    return named.join(totals, "node", "left").join(ended, "node", "left").select(
        "conv_id", "depth",
        F.when(F.col("depth") > 0, F.coalesce("top_conv", "low_conv", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", goes_on).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
