"""The trie of conversations that begin alike: which openings many share, and what sharing them saves.

A node is a distinct opening: the first ``d`` turns, equal in role and text. It is named by
the smallest conversation that begins with it, so a depth and a conversation name a node.
The trie is never walked turn by turn. As in a van Emde Boas layout it is cut at half its
depth: the openings at the cut get their names, and the trie above and all tries below
are cut in the same way, all at once, until each piece is one turn deep. Totals come back
the other way: pieces of one turn join to pieces of two, four and so on, and the roots
of the lower tries add theirs to every node above them in the upper one. A trie of depth
``d`` so takes about ``2 log d`` steps over the table of turns, however many conversations
share an opening and however long they are.

Conversations without turns belong to the root alone, turns without a conversation to none. A NULL role or text counts as an
empty one. Turns are equal when two 64-bit hashes of role and text are. Without any
conversation there is no node. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.operators.ranking import global_rank
from catalogforge.sources.staging import staged


class Trie(NamedTuple):
    """``nodes``: a row per opening. ``ends``: for each conversation the node of all its turns."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns of each conversation from 0, in the order of ``turn``.

    A NULL ``turn`` comes first; equal ones follow role and text. A conversation may be of any length.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranked = global_rank(turns, [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("text")])
    first = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    return ranked.join(first, "conv_id").select("conv_id", (F.col("rank") - F.col("first")).alias("position"), "role", "text")


def _name_openings(turns: DataFrame, conversations: DataFrame, depth: int) -> DataFrame:
    """``conv_id, depth, node``: the smallest conversation that shares each conversation's first turns."""
    root = conversations.agg(F.min("conv_id").alias("node")).where("node IS NOT NULL")
    names = staged(conversations.crossJoin(F.broadcast(root)).select("conv_id", F.lit(0).cast("long").alias("depth"), "node"), "names")
    step = 1 << max(depth - 1, 0).bit_length()
    while step and depth:
        # Every stretch of turns from a named opening to the next cut.
        stretch = turns.where(F.expr(f"position div {step} % 2 = 0")) \
            .groupBy("conv_id", F.expr(f"position div {step} * {step}").alias("depth")) \
            .agg(F.count("*").alias("turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")) \
            .where(F.col("turns") == step)
        cut = staged(stretch.join(names, ["conv_id", "depth"]).drop("turns"), "cut")
        same = ["depth", "node", "a", "b"]
        named = cut.join(cut.groupBy(*same).agg(F.min("conv_id").alias("name")), same) \
            .select("conv_id", (F.col("depth") + step).alias("depth"), F.col("name").alias("node"))
        names = names.union(staged(named, "names"))
        step //= 2
    return names


def _add_up(nodes: DataFrame, names: DataFrame, depth: int) -> DataFrame:
    """``node, depth, n_leaves, saved``: sums over all nodes that begin with a node, itself included."""
    totals, step = nodes, 1
    while step <= depth:
        # The next lower roots below each node of an upper trie, through the conversation that names them.
        below = names.where(F.expr(f"depth div {step} % 2 = 0")) \
            .select(F.col("node").alias("above"), F.col("depth").alias("top"), F.col("conv_id").alias("node"),
                    F.expr(f"(depth div {step} + 1) * {step}").alias("depth"))
        grafted = totals.join(below, ["node", "depth"]) \
            .select(F.col("above").alias("node"), F.col("top").alias("depth"), "n_leaves", "saved")
        totals = staged(totals.union(grafted).groupBy("node", "depth")
                        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")), "totals")
        step *= 2
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """Build the trie of ``turns(conv_id, position, role, text)``, numbered from 0 without gaps.

    ``conversations(conv_id)`` names them all, those without turns included. Nodes have
    ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved``. The last two
    are totals of all nodes that begin with this one: childless nodes, and characters of
    last turns that need not be stored again for each further conversation.
    """
    filled = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = staged(turns.select(
        "conv_id", F.col("position").cast("long").alias("position"), F.length(filled[1]).cast("long").alias("chars"),
        *(F.xxhash64(F.lit(seed), "position", *filled).alias(seed) for seed in ("a", "b"))), "turns")
    conversations = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    depth = (turns.agg(F.max("position")).first()[0] or 0) + 1 if not turns.isEmpty() else 0
    names = _name_openings(turns, conversations, depth)

    members = names.groupBy("node", "depth").agg(F.count("*").alias("n_convs"))
    parent = names.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    last = turns.select(F.col("conv_id").alias("node"), (F.col("position") + 1).alias("depth"), "chars")
    linked = members.join(parent, ["node", "depth"], "left").join(last, ["node", "depth"], "left")
    linked = staged(linked, "linked")
    children = linked.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count("*").alias("n_children"))
    nodes = staged(linked.join(children, ["node", "depth"], "left").fillna(0, ["n_children", "chars"]), "nodes")

    own = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    nodes = nodes.join(_add_up(own, names, depth), ["node", "depth"]).select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved")
    lengths = names.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    return Trie(nodes, names.join(lengths, ["conv_id", "depth"]))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node, depth, digest``: SHA-256 of the ids of the conversations that end at a node.

    Ids are hashed in ascending order with commas between, as they stream by in sorted order, so even
    a node with very many is never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for node, depth, conversation in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "conv_id"))):
                if (node, depth) != now:
                    if state:
                        done.append((*now, state.hexdigest()))
                    now, state = (node, depth), hashlib.sha256(str(conversation).encode())
                else:
                    state.update(f",{conversation}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ([],) * 3, kinds)], names)
            done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*now, state.hexdigest()), kinds)], names)

    names, kinds = ["node", "depth", "digest"], [pa.int64(), pa.int64(), pa.string()]
    return ends.select(F.col("node").cast("long"), F.col("depth").cast("long"), "conv_id").repartition("node", "depth") \
        .sortWithinPartitions("node", "depth", "conv_id").mapInArrow(digest, "node long, depth long, digest string")
