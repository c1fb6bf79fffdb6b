"""The trie of all conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns; the conversations that start with
it are its members.  Conversations are sorted by their turns and cut into ranges
at splitters, which are conversations themselves.  Beginnings of a splitter are
the only nodes that can have members on both sides of it: together they form
the skeleton, a small trie that every task gets.  A task reads its range in
order and finishes all other nodes on its own; for skeleton nodes it gives sums
of its part, which a last step adds up.

A node is closed by the range that holds its last member, which the next
splitter tells, so every child and every leaf is counted exactly once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.scratch import stored
from dockyard.llm.streams import TURN_ORDER, batches_of, rows_of, with_turn_order
from dockyard.session import ship_package

#: Characters of a turn's digest; a conversation's path is the digests of its turns in a row.
DIGEST = 32
#: A range holds about so many turns, which bounds what its task remembers.
TURNS_PER_RANGE = 500_000
#: Splitters have at most so many turns, which bounds the skeleton to this many nodes a splitter.
SPLITTER_TURNS = 256
SAMPLES_PER_RANGE = 16
#: Ids of conversations that end at a skeleton node are handed on in lists of this length.
IDS_PER_PART = 50_000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: Finished nodes have no `key`; those under a skeleton node miss only their parent's id.
PART = f"{NODE}, key string, parent_key string, range int, part int, ends string"


class _Open:
    """A node that is still getting members.  Its counts cover what has been read of its subtree."""

    __slots__ = ("key", "points", "shared", "least", "members", "children", "leaves", "saved", "grown", "ends", "parts", "digest", "finished")

    def __init__(self, path: str, points: int, shared: bool):
        self.key = _key(path) if shared else None
        self.points, self.shared = points, shared
        self.least: int | None = None
        self.members = self.children = self.leaves = self.saved = self.parts = 0
        self.grown = False
        #: Ids of conversations that end here: in a list for skeleton nodes, else only in the digest.
        self.ends: list[str] = []
        self.digest = hashlib.sha256()
        #: Finished children, which wait for this node's id.
        self.finished: list[tuple] = []

    def take(self, conv_id: int) -> None:
        """Count a conversation that ends here; they come in ascending order."""
        if self.shared:
            self.ends.append(str(conv_id))
        else:
            self.digest.update(f",{conv_id}".encode() if self.members else str(conv_id).encode())
        self.members += 1
        self.least = conv_id if self.least is None else min(self.least, conv_id)

    def part(self, depth: int, parent: _Open | None, number: int, counts: tuple) -> tuple:
        """A row for the last step to add up."""
        row = (self.least, depth, None, *counts, None, self.key, parent and parent.key, number, self.parts, ",".join(self.ends) or None)
        self.parts += 1
        self.ends = []
        return row


def _common(one: str, other: str) -> int:
    """How many turns two paths share from the start."""
    turns = min(len(one), len(other)) // DIGEST
    return next((at for at in range(turns) if one[at * DIGEST : (at + 1) * DIGEST] != other[at * DIGEST : (at + 1) * DIGEST]), turns)


def _key(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:DIGEST]


def _leave(stack: list[_Open], number: int, ended: bool) -> Iterator[tuple]:
    """Take the deepest node off the stack, add it to its parent, and give what is finished.

    `ended` tells that no later conversation, of any range, is a member.
    """
    node = stack.pop()
    depth = len(stack)
    parent = stack[-1] if stack else None
    node.saved += (node.members - ended) * node.points
    node.leaves += ended and not node.grown
    if parent is not None:
        parent.members += node.members
        parent.children += ended
        parent.leaves += node.leaves
        parent.saved += node.saved
        parent.least = node.least if parent.least is None else min(parent.least, node.least)
    counts = (node.members, node.children, node.leaves, node.saved)
    if node.shared:
        yield node.part(depth, parent, number, counts)
        return
    for least, below, *rest in node.finished:
        yield least, below, node.least, *rest
    row = (node.least, depth, *counts, node.digest.hexdigest(), None, parent.key, number, None, None)
    if parent.shared:
        yield *row[:2], None, *row[2:]
    else:
        parent.finished.append(row)


def range_nodes(number: int, lower: str | None, upper: str | None, conversations: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of one range, and its part of the skeleton nodes, as rows of PART.

    `conversations` are (conv_id, path, code points of each turn), sorted by
    path and id.  `lower` and `upper` are the paths of the splitters around the
    range, None at either end of the table.
    """
    borders = [border for border in (lower, upper) if border is not None]
    stack, last = [_Open("", 0, True)], ""
    for conv_id, path, points in conversations:
        common = _common(last, path)
        while len(stack) > common + 1:
            yield from _leave(stack, number, True)
        if len(points) > common:
            skeleton = max((_common(path, border) for border in borders), default=0)
            for depth in range(common + 1, len(points) + 1):
                stack[-1].grown = True
                stack.append(_Open(path[: depth * DIGEST] if depth <= skeleton else "", points[depth - 1], depth <= skeleton))
        node = stack[-1]
        node.take(conv_id)
        if len(node.ends) == IDS_PER_PART:
            yield node.part(len(stack) - 1, stack[-2] if len(stack) > 1 else None, number, (0, 0, 0, 0))
        last = path
    open_still = -1 if upper is None else _common(last, upper)
    while stack:
        yield from _leave(stack, number, len(stack) - 1 > open_still)


def add_parts(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Skeleton nodes from the parts of all ranges, sorted by key, range and part."""
    for key, rows in groupby(parts, itemgetter(0)):
        least, sums, digest, begun = None, [0, 0, 0, 0], hashlib.sha256(), False
        for _, parent_key, depth, smallest, *counts, ends in rows:
            if smallest is not None:
                least = smallest if least is None else min(least, smallest)
            sums = [total + count for total, count in zip(sums, counts)]
            if ends:
                digest.update(f",{ends}".encode() if begun else ends.encode())
                begun = True
        yield least, depth, None, *sums, digest.hexdigest(), key, parent_key


def choose_splitters(paths: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Conversations that cut the table into about equal ranges, from a sample of bounded size."""
    sample = paths.filter(F.size("points") <= SPLITTER_TURNS).orderBy(F.xxhash64("conv_id"), "conv_id").limit(ranges * SAMPLES_PER_RANGE)
    rows = sorted((row["path"], row["conv_id"]) for row in sample.select("path", "conv_id").collect())
    return rows[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of `turns` (conv_id, turn, role, text; other columns are ignored).

    A node is named by its smallest member and its depth.  Columns: the
    smallest member of its parent (null for the root); members; children;
    childless nodes in its subtree, itself included; the code points that its
    subtree would save if shared turns were stored once; and the SHA-256 of the
    ids of conversations that end at it, ascending and joined by commas.

    Conversations listed in `conversations` (conv_id) count even without turns.
    Turns without conv_id are left out; null roles and texts are empty; turns
    without number come first, and turns with equal numbers in order of role
    and text.  Without any conversation there are no nodes.
    """
    spark = turns.sparkSession
    ship_package(spark)
    read = with_turn_order(turns).select("conv_id", F.struct(*TURN_ORDER, F.char_length("text").alias("points")).alias("step"))
    if conversations is not None:
        read = read.unionByName(conversations.filter("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    steps = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    paths = stored(steps.select("conv_id", F.array_join("steps.content", "").alias("path"), F.col("steps.points").alias("points")), "paths")

    turns_in_all = paths.agg(F.sum(F.size("points"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns_in_all // TURNS_PER_RANGE)
    splitters = choose_splitters(paths, ranges)

    @F.pandas_udf("int")
    def range_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, place) for place in zip(path, conv_id)], dtype="int32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = [None, *(path for path, _ in splitters), None]

        def read_ranges() -> Iterator[tuple]:
            for number, rows in groupby(rows_of(batches), itemgetter(0)):
                yield from range_nodes(number, borders[number], borders[number + 1], (row[1:] for row in rows))

        return batches_of(read_ranges(), PART)

    placed = paths.withColumn("range", range_of("path", "conv_id")).repartitionById(len(splitters) + 1, F.col("range"))
    nodes = stored(placed.sortWithinPartitions("range", "path", "conv_id").select("range", "conv_id", "path", "points").mapInArrow(run, PART), "trie")

    parts = nodes.filter("key is not null").repartition("key").sortWithinPartitions("key", "range", "part")
    skeleton = stored(
        parts.select("key", "parent_key", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
        .mapInArrow(lambda batches: batches_of(add_parts(rows_of(batches)), f"{NODE}, key string, parent_key string"), f"{NODE}, key string, parent_key string"),
        "skeleton")
    # The skeleton has at most SPLITTER_TURNS nodes for each splitter, so every task can hold it.
    names = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    under = nodes.filter("key is null and parent_key is not null").select(*skeleton.drop("key").columns).unionByName(skeleton.drop("key"))
    columns = [column.split()[0] for column in NODE.split(", ")]
    named = under.join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("parent")).select(*columns)
    return nodes.filter("key is null and parent_key is null").select(*columns).unionByName(named)
