"""The prefix trie of a set of conversations: which openings they share, and what caching them would save.

A node is a distinct sequence of first turns. Every turn gets a 128-bit digest of its place, role and text, and
the running sums of these digests name the openings, so a long conversation can be summed in blocks and no task
ever holds one whole. Totals over subtrees come from contracting the tree in rounds of joins: leaves are raked
into their parents, then chains of only children are compressed by taking out nodes that don't touch. Afterwards
the nodes taken out get their totals back, last round first. The number of rounds follows the logarithm of the
number of nodes, however deep the tree is.

Defined results: turns are ordered by ``turn``, NULL first, then by role and text; NULL roles and texts count as
empty; repeated rows are turns of their own; a conversation without turns belongs to the root alone; a NULL
``conv_id`` is left out; no conversations give no rows. Other columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso.llm.common import SPACES, land, whole_text

#: Turns are numbered and summed in blocks of this many turn numbers.
BLOCK_TURNS = 1024

#: How many conversation ids are joined to one text before a task hashes a node's list of ids.
IDS_JOINED = 4096

#: The two halves of a digest, summed as decimals, which cannot overflow; the root's sums are zero.
HALVES = ["high", "low"]
ROOT = "0-0"


def with_earlier_blocks(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with each sum over all earlier blocks of the conversation."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "block").agg(*[value.alias(name) for name, value in sums.items()])
    return rows.join(totals.select("conv_id", "block", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums]), ["conv_id", "block"])


def openings(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth`` in its conversation, its ``words``, the ``opening`` that it ends and the ``parent`` opening."""
    texts = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    blocks = texts.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62)))
    block = Window.partitionBy("conv_id", "block")
    placed = land(spark, blocks.select(
        "conv_id", "block", F.row_number().over(block.orderBy("turn", "role", "text")).alias("place"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("said"),
        F.size(F.regexp_extract_all("text", F.lit(f"[^{SPACES}]+"), F.lit(0))).cast("long").alias("words")), "placed-turns")
    deep = with_earlier_blocks(placed, {"turns": F.count("*")}).withColumn("depth", F.col("place") + F.col("turns"))
    digest = F.md5(F.concat_ws(":", "depth", "said"))
    own = {f"{half}_own": F.conv(F.substring(digest, first, 16), 16, 10).cast("decimal(20,0)") for half, first in zip(HALVES, (1, 17))}
    summed = with_earlier_blocks(deep.withColumns(own), {half: F.sum(f"{half}_own") for half in HALVES})
    ends = [F.sum(f"{half}_own").over(block.orderBy("place")) + F.col(half) for half in HALVES]
    return summed.select("conv_id", "depth", "words", F.concat_ws("-", *ends).alias("opening"),
                         F.concat_ws("-", *[end - F.col(f"{half}_own") for half, end in zip(HALVES, ends)]).alias("parent"))


def trie_nodes(ends: DataFrame, conversations: DataFrame) -> DataFrame:
    """(node, parent, opening, n_convs, words) for every distinct opening; ``words`` are those of its last turn.

    A node's name is its smallest member and its depth.
    """
    found = ends.groupBy("opening").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
                                        F.max("words").alias("words"), F.max("parent").alias("above"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("opening"), "conv_id", F.lit(0).alias("depth"), "n_convs", F.lit(0).alias("words"), F.lit(None).cast("string").alias("above"))
    nodes = found.unionByName(root).withColumn("node", F.struct("conv_id", F.col("depth").cast("long").alias("depth")))
    parents = nodes.select(F.col("opening").alias("above"), F.col("node").alias("parent"))
    return nodes.join(parents, "above", "left").select("node", "parent", "opening", "n_convs", "words")


def subtree_sums(spark: SparkSession, tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values) with each value summed over the node's subtree; ``tree`` has node, parent (root: NULL) and values.

    ``passed`` is what nodes already taken out add between a node and its present parent.
    """
    passed = [f"{v}_passed" for v in values]
    alive = tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(p) for p in passed])
    done, chains, turn = [], [], 0
    while True:
        parents = alive.filter("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
        leaves = land(spark, alive.join(parents, "node", "left_anti"), "raked")
        done.append(leaves.select("node", *values))
        gained = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(p)).alias(f"{v}_gained") for v, p in zip(values, passed)])
        rest = land(spark, alive.join(parents, "node", "left_semi").join(gained, "node", "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"{v}_gained", F.lit(0))).alias(v) for v in values], *passed), "inner-nodes")
        if rest.isEmpty():
            break
        only = rest.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min(F.struct("node", *passed)).alias("child")).filter("children = 1")
        chosen = takes_turn("node", turn) & ~takes_turn("child.node", turn)
        chain = land(spark, rest.filter("parent IS NOT NULL").join(only, "node").filter(chosen).select(
            "node", "parent", F.col("child.node").alias("child"), *[(F.col(v) + F.col(f"child.{p}")).alias(v) for v, p in zip(values, passed)], *passed), "chains")
        chains.append(chain)
        moved = chain.select(F.col("child").alias("node"), F.col("parent").alias("to"), *[(F.col(v) + F.col(p)).alias(f"{p}_new") for v, p in zip(values, passed)])
        alive = land(spark, rest.join(chain, "node", "left_anti").join(moved, "node", "left").select(
            "node", F.coalesce("to", "parent").alias("parent"), *values, *[F.coalesce(f"{p}_new", p).alias(p) for p in passed]), "contracted")
        turn += 1
    totals = done[0]
    for part in done[1:]:
        totals = totals.unionByName(part)
    for chain in reversed(chains):
        below = totals.select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
        back = chain.join(below, "child").select("node", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
        totals = totals.unionByName(land(spark, back, "expanded"))
    return totals


def takes_turn(name: str, turn: int) -> Column:
    """Whether a node may be taken out in this round: every other one of a chain by depth, in late rounds by chance."""
    if turn < 32:
        return F.shiftright(F.col(f"{name}.depth"), turn) % 2 == 1
    return F.xxhash64(name, F.lit(turn)) % 2 == 0


def joined_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows (opening, conv_id) as comma-joined runs of the ids of one opening."""
    for frame in frames:
        runs: list[tuple] = []
        for opening, conv_id in zip(frame["opening"], frame["conv_id"]):
            if not runs or runs[-1][0] != opening or len(runs[-1][2]) == IDS_JOINED:
                runs.append((opening, conv_id, []))
            runs[-1][2].append(str(conv_id))
        yield pd.DataFrame([(opening, first, ",".join(ids)) for opening, first, ids in runs], columns=["opening", "first", "ids"])


def hashed_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted runs of ids as one SHA-256 per opening, read as a stream."""
    current, digest = None, hashlib.sha256()
    for frame in frames:
        done = []
        for opening, ids in zip(frame["opening"], frame["ids"]):
            if opening == current:
                digest.update(b",")
            else:
                done.append((current, digest.hexdigest()))
                current, digest = opening, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["opening", "ends_sha256"]).dropna()
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["opening", "ends_sha256"])


def ending_lists(ends: DataFrame, conversations: DataFrame) -> DataFrame:
    """(opening, ends_sha256): the digest of the ascending ids of the conversations that end with an opening."""
    last = ends.groupBy("conv_id").agg(F.max_by("opening", "depth").alias("opening"))
    closed = conversations.join(last, "conv_id", "left").select(F.coalesce("opening", F.lit(ROOT)).alias("opening"), "conv_id")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    runs = closed.repartitionByRange("opening", "conv_id").sortWithinPartitions("opening", "conv_id").mapInPandas(
        joined_ids, f"opening string, first {kind}, ids string")
    return runs.repartition("opening").sortWithinPartitions("opening", "first").mapInPandas(hashed_lists, "opening string, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more conversations, such as those without turns. A node is known by
    ``conv_id``, its smallest member, and ``depth``; ``parent_conv_id`` is NULL for the root. ``n_convs`` counts
    the conversations with this opening, ``n_children`` the next openings, ``n_leaves`` the childless nodes below
    or at the node; ``saved_tokens`` are the words that a shared cache of openings saves in its subtree;
    ``ends_sha256`` is the digest of the ids of the conversations that end here.
    """
    ends = land(spark, openings(spark, turns), "openings")
    ids = ends.select("conv_id") if conversations is None else ends.select("conv_id").union(conversations.select("conv_id").filter("conv_id IS NOT NULL"))
    ids = land(spark, ids.distinct(), "conversations")
    nodes = land(spark, trie_nodes(ends, ids), "trie-nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = land(spark, nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "trie")
    totals = subtree_sums(spark, tree, ["n_leaves", "saved_tokens"])
    whole = tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(ending_lists(ends, ids), "opening", "left")
    return whole.select("node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
