"""A trie of all conversations: which ones begin alike, and how many words that would save.

Every distinct beginning of a conversation is a node. Equal conversations count once, with their number.
The distinct ones are sorted by the hashes of their turns and cut into ranges. Each range is built by one
task as a ternary search tree: a node leads to the turns before it, after it and below it. Turns are numbers
of the range's dictionary. The middle conversation goes in first, then the middles of the halves, which
keeps the tree balanced.

Neighbouring ranges share the nodes on the path between them. Everything that belongs to a node once, not
once for each member, is counted in the last range that has it, so the sums over the ranges are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.vectors import runs
from shelfline.plans.workspace import staged

#: About so many turns in a range, and the least number of ranges, so that small tables use several tasks as well.
TURNS_PER_RANGE = 1 << 18
LEAST_RANGES = 8
WORD = r"[^\x20\x09-\x0D]+"
NODE = ("start_range int, depth bigint, parent_range int, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


class TernaryTree:
    """The trie of one range. Node 0 is the root; a node always comes after its parent."""

    def __init__(self):
        self.turn, self.before, self.after, self.below = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.words = [-1], [0], [0]

    def _new(self, turn: int, parent: int, words: int) -> int:
        for values, value in ((self.turn, turn), (self.before, -1), (self.after, -1), (self.below, -1),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.words, words)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Add a conversation; returns the node at which it ends."""
        parent = 0
        for turn, count in zip(turns, words, strict=True):
            links, at, node = self.below, parent, self.below[parent]
            while node != -1 and self.turn[node] != turn:
                links, at = (self.before if turn < self.turn[node] else self.after), node
                node = links[at]
            if node == -1:
                node = links[at] = self._new(turn, parent, count)
            parent = node
        return parent

    def path(self, node: int, depth: int) -> list[int]:
        """The nodes from the root down to a node, as far as the given depth."""
        nodes = []
        while node != -1:
            nodes.append(node)
            node = self.parent[node]
        return nodes[::-1][: depth + 1]


def middle_first(size: int) -> Iterator[int]:
    """0 to ``size - 1``: the middle, then the middles of both halves, and so on."""
    waiting = [(0, size)]
    while waiting:
        start, end = waiting.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            waiting += [(middle + 1, end), (start, middle)]


def _first_range(place: int, depth: int, shared: list[int], within: list[int]) -> int:
    """The range in which the node starts that leads from the range before ``place`` into it at this depth."""
    place -= 1
    while place and min(within[place], shared[place - 1]) >= depth:
        place -= 1
    return place


def _range_nodes(place: int, rows: pa.Table, shared: list[int], within: list[int]) -> pa.RecordBatch:
    """The nodes of one range.

    ``shared[i]`` is the depth to which the last conversation of range i and the first one of the next range
    are the same, ``within[i]`` that of the first and the last one of range i. Nodes that other ranges have too
    are named by the range in which they start and their depth.
    """
    turns, words = rows.column("turns").combine_chunks(), rows.column("words").combine_chunks()
    codes = np.unique(turns.flatten().to_numpy(), return_inverse=True)[1].tolist()
    counts = words.flatten().to_pylist()
    edges = np.cumsum([0, *turns.value_lengths().to_pylist()]).tolist()
    tree, ends = TernaryTree(), [0] * len(rows)
    for i in middle_first(len(rows)):
        ends[i] = tree.insert(codes[edges[i] : edges[i + 1]], counts[edges[i] : edges[i + 1]])

    size = len(tree.turn)
    members, lowest, digest = [0] * size, [None] * size, [None] * size
    for node, n, low, ids in zip(ends, *(rows.column(c).to_pylist() for c in ("n_convs", "conv_id", "ends_sha256")), strict=True):
        members[node], lowest[node], digest[node] = n, low, ids
    start: list[int | None] = [None] * size
    if place:
        for depth, node in enumerate(tree.path(ends[0], shared[place - 1])):
            start[node] = _first_range(place, depth, shared, within)
    goes_on = [False] * size
    for node in tree.path(ends[-1], shared[place]) if shared[place] >= 0 else []:
        goes_on[node] = True
        start[node] = place if start[node] is None else start[node]

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        once = not goes_on[node]
        leaves[node] += once and tree.below[node] == -1
        saved[node] += (members[node] - once) * tree.words[node]
        if node:
            parent = tree.parent[node]
            members[parent] += members[node]
            lowest[parent] = lowest[node] if lowest[parent] is None else min(lowest[parent], lowest[node])
            children[parent] += once
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    parents = tree.parent[1:]
    columns = [start, tree.depth, [None, *(start[p] for p in parents)], lowest,
               [None, *(lowest[p] if start[p] is None else None for p in parents)], members, children, leaves, saved, digest]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(
            columns, [pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 6, pa.string()], strict=True)],
        names=[column.split()[0] for column in NODE.split(", ")])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct conversation: how many there are, the smallest id and a digest of all ids.

    Rows are sorted, so the ids pass through one after the other and are never held together.
    """
    sequence, count, lowest, digest = None, 0, None, None

    def done(found: list[tuple]) -> pa.RecordBatch:
        names = ["sequence", "n_convs", "conv_id", "ends_sha256"]
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names=names)

    for batch in batches:
        found = []
        for (key,), piece in runs(iter([batch]), "sequence"):
            ids = piece.column("conv_id").to_pylist()
            text = ",".join(map(str, ids)).encode()
            if key == sequence:
                digest.update(b"," + text)
            else:
                if digest:
                    found.append((sequence, count, lowest, digest.hexdigest()))
                sequence, count, lowest, digest = key, 0, ids[0], hashlib.sha256(text)
            count += len(ids)
        yield done(found)
    if digest:
        yield done([(sequence, count, lowest, digest.hexdigest())])


def _agreement(one: str, other: str) -> Column:
    """How many turns two conversations have in common before they differ."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``conv_id, turn, role, text``.

    ``conversations`` may name further ``conv_id``, which have no turns. Turns are ordered by ``turn``, null
    first; among equal ones the order is fixed but arbitrary. A null role or text counts as empty. Repeated
    rows are turns of their own. Rows without an id are left out; ids are integers. An empty table gives no rows.

    Columns: ``conv_id`` (the smallest that begins like this), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in the subtree that nothing continues),
    ``saved_tokens`` (words that need not be repeated when all conversations share their common turns, over
    the subtree) and ``ends_sha256``, a digest of the ids of the conversations that end here.

    Turns are compared by 64-bit hashes, and only with others that follow the same beginning. The hashes of
    one conversation are held together, 12 bytes for each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
        "turn", F.xxhash64(role, text).alias("hash"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"),
                                                     F.lit(None).cast(said.schema["said"].dataType).alias("said")))
    whole = said.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv_id", F.col("said.hash").alias("turns"), F.col("said.words").alias("words"))
    whole = staged(whole.withColumn("sequence", F.unhex(F.md5(F.array_join("turns", ",").cast("binary")))), "conversations")

    members = whole.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(
        _members, "sequence binary, n_convs bigint, conv_id bigint, ends_sha256 string")
    different = whole.groupBy("sequence").agg(F.any_value("turns").alias("turns"), F.any_value("words").alias("words"))
    total = whole.agg(F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()[0]
    ranges = max(LEAST_RANGES, ceil(total / TURNS_PER_RANGE))
    cut = different.join(members, "sequence").drop("sequence").repartitionByRange(ranges, "turns")
    cut = staged(cut.withColumn("part", F.spark_partition_id()), "conversation_ranges")

    # One row for each range; no conversation follows the last range, which shares nothing, not even the root.
    following = F.lead("first").over(Window.orderBy("part"))
    borders = (cut.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
               .withColumn("following", following)
               .select("part", F.coalesce(_agreement("last", "following"), F.lit(-1)).alias("shared"),
                       _agreement("first", "last").alias("within")).orderBy("part").collect())
    place = {row["part"]: i for i, row in enumerate(borders)}
    shared, within = [row["shared"] for row in borders], [row["within"] for row in borders]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for (key,), piece in runs(batches, "part"):
            if key != part and held:
                yield _range_nodes(place[part], pa.Table.from_batches(held), shared, within)
                held = []
            part = key
            held.append(piece)
        if held:
            yield _range_nodes(place[part], pa.Table.from_batches(held), shared, within)

    nodes = staged(cut.repartition(ranges, "part").sortWithinPartitions("part", "turns").mapInArrow(build, NODE), "trie_nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("start_range IS NOT NULL").groupBy("start_range", "depth").agg(
        F.min("parent_range").alias("parent_range"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    own = nodes.where("start_range IS NULL")
    parents = merged.select(F.col("start_range").alias("parent_range"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("above"))
    below_shared = own.where("parent_range IS NOT NULL").unionByName(merged).join(parents, ["parent_range", "depth"], "left")
    complete = below_shared.withColumn("parent_conv_id", F.col("above")).drop("above")
    complete = complete.unionByName(own.where("parent_range IS NULL"))
    return complete.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
