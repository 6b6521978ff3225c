"""A trie of the ways in which conversations begin.

Conversations are cut into shards.  In a shard, a bitset for each (position, turn)
tells which conversations have that turn there.  Depth first, the bitset of a node
is met with those of the next position: each result is a child, its bits are the
child's conversations.  Shards hold parts of nodes; nodes are known by a digest of
the turns that lead to them, so parts are added up by digest.

A node belongs to its smallest conversation.  What a conversation owns is one chain
of nodes, from some depth down to its last turn.  A subtree is thus the rest of one
chain and whole chains that branch off below: a second pass over the shards adds
those up, whatever the depth of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.scratch import Scratch

#: Most conversations in a shard, and bits in a bitset.
SHARD_CONVERSATIONS = 4096
#: Most turns in a shard; a longer conversation goes on in the next one.
SHARD_TURNS = 1 << 16

ROOT = b""


@dataclass
class Path:
    """The turns of one conversation that are in a shard."""

    conv_id: int
    depth: int = 0
    key: bytes = ROOT
    turns: list[tuple[bytes, int]] = field(default_factory=list)
    ended: bool = True
    #: Where the chain of nodes that it owns begins, and what is on that chain.
    top: int = -1
    leaves: int = 0
    saved: int = 0

    @property
    def end(self) -> int:
        return self.depth + len(self.turns)


class Node(NamedTuple):
    key: bytes
    parent: int  # place of the parent in the shard's list; -1: none
    parent_key: bytes | None
    depth: int
    members: int
    size: int


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[list[Path]]:
    """Shards from rows that are sorted by conversation and turn.

    A path that is cut gets its last ``key`` from ``grow`` before it goes on.
    """
    shard, n, path = [], 0, None
    for batch in batches:
        for conv_id, digest, size, top, leaves, saved in batch[
                ["conv_id", "digest", "size", "top", "leaves", "saved"]].itertuples(index=False, name=None):
            if path is None or path.conv_id != conv_id:
                if len(shard) == SHARD_CONVERSATIONS or n >= SHARD_TURNS:
                    yield shard
                    shard, n = [], 0
                path = Path(conv_id)
                shard.append(path)
            elif n >= SHARD_TURNS:
                path.ended = False
                yield shard
                path, n = Path(conv_id, path.end, path.key, top=path.top, leaves=path.leaves, saved=path.saved), 0
                shard = [path]
            if digest is None:
                path.top, path.leaves, path.saved = top, leaves, saved
            else:
                path.turns.append((digest, size))
                n += 1
    if shard:
        yield shard


def grow(shard: list[Path]) -> tuple[list[Node], dict[int, int]]:
    """The shard's nodes, parents first, and the conversations that end at each depth."""
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for slot, path in enumerate(shard):
        for depth, (digest, _) in enumerate(path.turns, path.depth + 1):
            postings[depth, digest] = postings.get((depth, digest), 0) | 1 << slot
        if path.ended:
            ended[path.end] = ended.get(path.end, 0) | 1 << slot
    resumed = shard[0].depth > 0
    nodes: list[Node] = []
    everyone = (1 << len(shard)) - 1
    todo = [Node(ROOT, -1, None, 0, everyone & ~1 if resumed else everyone, 0)] if len(shard) > resumed else []
    if resumed:
        todo.append(Node(shard[0].key, -1, None, shard[0].depth, 1, 0))
    while todo:
        node = todo.pop()
        at = -1
        if not (resumed and node.members == 1 and node.depth == shard[0].depth):  # else a shard before has it
            at = len(nodes)
            nodes.append(node)
        last = shard[-1]
        if not last.ended and node.depth == last.end and node.members >> len(shard) - 1:
            last.key = node.key
        rest = node.members & ~ended.get(node.depth, 0)
        if not last.ended and node.depth == last.end:
            rest &= ~(1 << len(shard) - 1)
        while rest:
            path = shard[(rest & -rest).bit_length() - 1]
            digest, size = path.turns[node.depth - path.depth]
            members = rest & postings[node.depth + 1, digest]
            rest ^= members
            key = blake2b(node.key + digest, digest_size=16).digest()
            todo.append(Node(key, at, node.key, node.depth + 1, members, size))
    return nodes, ended


def slots(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def node_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shard's part of every node."""
    for shard in shards(batches):
        nodes, ended = grow(shard)
        yield pd.DataFrame([
            (n.key, n.parent_key, n.depth, shard[next(slots(n.members))].conv_id, n.members.bit_count(), n.size,
             [shard[s].conv_id for s in slots(n.members & ended.get(n.depth, 0))]) for n in nodes],
            columns=["key", "parent_key", "depth", "conv_id", "n_convs", "size", "ends"])


def chains_below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is on the chains that branch off below each node, by shard."""
    for shard in shards(batches):
        nodes, _ = grow(shard)
        leaves, saved = [0] * len(nodes), [0] * len(nodes)
        for at in range(len(nodes) - 1, -1, -1):
            node, last = nodes[at], shard[-1]
            if not last.ended and node.depth == last.end and node.members >> len(shard) - 1 and last.top > node.depth:
                leaves[at] += last.leaves  # its chain begins in a later shard
                saved[at] += last.saved
            if node.parent >= 0:
                owner = shard[next(slots(node.members))]
                begins = owner.top == node.depth
                leaves[node.parent] += leaves[at] + begins * owner.leaves
                saved[node.parent] += saved[at] + begins * owner.saved
        yield pd.DataFrame([(n.key, x, y) for n, x, y in zip(nodes, leaves, saved) if x or y],
                           columns=["key", "leaves", "saved"])


@dataclass(frozen=True)
class Trie:
    """``nodes``: a row for each distinct way to begin, the root included.

    key, parent_key, depth, conv_id (the smallest conversation), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree) and
    saved_bytes (text that needs no second copy in the subtree).

    ``ends``: the conversations that end at a node, as sorted lists (key, first,
    conv_ids).  Each list is from one shard; ordered by ``first`` they make up one
    sorted list.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first; where that ties, by a digest of role
    and text.  Null roles and texts count as empty, and rows without conv_id as no
    conversation's.  ``conversations`` (conv_id) may name some that have no turns:
    they end at the root.  Without conversations there are no nodes.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"),
        F.unhex(F.substring(said, 1, 32)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        rows = rows.unionByName(named.join(rows.select("conv_id"), "conv_id", "left_anti"), allowMissingColumns=True)
    rows = scratch.store(rows, "turns")

    def in_order(part: DataFrame) -> DataFrame:
        whole = part.select("conv_id", "turn", "digest", *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in part.columns else F.lit(0).cast("long").alias(c)
            for c in ("size", "top", "leaves", "saved")])
        return whole.repartitionByRange("conv_id").sortWithinPartitions(
            "conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "digest")

    parts = scratch.store(in_order(rows).mapInPandas(
        node_parts, "key binary, parent_key binary, depth long, conv_id long, n_convs long, size long, ends array<long>"), "parts")
    merged = scratch.store(parts.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.max("size").alias("size")), "merged")
    children = merged.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = scratch.store(merged.join(children, "key", "left").select(
        "key", "parent_key", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("own")), "nodes")

    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaves"), F.sum("own").alias("saved"))
    below = in_order(rows.where("digest is not null").unionByName(chains, allowMissingColumns=True)).mapInPandas(
        chains_below, "key binary, leaves long, saved long").groupBy("key").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    rest = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = scratch.store(nodes.select("*", F.sum("leaf").over(rest).alias("on_chain"), F.sum("own").over(rest).alias("own_chain"))
                           .join(below, "key", "left").select(
        "key", "parent_key", "depth", "conv_id", "n_convs", "n_children",
        (F.col("on_chain") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_chain") + F.coalesce("saved", F.lit(0))).alias("saved_bytes")), "summed")
    # Stored on both sides, so that Spark can split a parent with very many children.
    parents = summed.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(summed.join(parents, "parent_key", "left"),
                parts.where(F.size("ends") > 0).select("key", F.col("ends")[0].alias("first"), F.col("ends").alias("conv_ids")))
