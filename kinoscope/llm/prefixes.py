"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node. Totals over subtrees are found
by time-forward processing. Nodes are sorted by reverse level order, deepest first,
and each sends its totals ahead to its parent through a priority queue, from which
the parent takes them when its turn comes. Neither the tree nor a level of it has
to fit in memory: sorts are Spark's own, and the queue spills to disk.

Conversations are dealt to tasks in the order of their turns, so a task holds whole
subtrees, except along its first and last conversation. Nodes there may go on in the
next task; they are set aside with what their finished children brought. In a second,
short pass these shard roots are merged and pass their totals on in the same way. A
turn, an opening or a whole conversation that a third of all rows repeat is spread
over tasks like any other.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import _arrow_schema
from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint

#: Bytes of a turn's fingerprint.
MARK = 16
#: Messages that a queue keeps in memory, and output rows of a batch.
QUEUED, ROWS = 1 << 17, 1 << 13

#: A node before its children have reported. ``key`` and ``parent_key`` are set where other tasks may hold the node too.
LISTED = ("depth int, node binary, parent binary, chars long, n_convs long, conv_id long, n_children long, n_leaves long, "
          "saved long, ends binary, key binary, parent_key binary, part int")
#: A node with the totals of its subtree, or, where ``key`` is set, with what this task's finished children brought.
TOTALLED = ("depth int, node binary, parent_conv_id long, chars long, n_convs long, conv_id long, n_children long, "
            "n_leaves long, saved long, ends binary, key binary, parent_key binary, part int")


@dataclass
class Trie:
    """``nodes``: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars), one row per node.

    ``ends``: (conv_id, depth, part, ends), the ids of the conversations that end at a
    node in rising order. A node where very many end has several rows, by rising part.
    """

    nodes: DataFrame
    ends: DataFrame


class SpillingQueue:
    """A priority queue that moves its messages to disk, in sorted runs, whenever it holds more than ``limit``."""

    def __init__(self, limit: int = QUEUED):
        self.limit = limit
        self.near: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.near, message)
        if len(self.near) > self.limit:
            file = tempfile.TemporaryFile()
            for item in sorted(self.near):
                pickle.dump(item, file)
            file.seek(0)
            self.near = []
            self._next_of(file)

    def _next_of(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def take(self, receiver: tuple) -> Iterator[tuple]:
        """Removes and returns the messages to ``receiver``, which start with it, in order."""
        while True:
            stored = self.runs and (not self.near or self.runs[0][0] < self.near[0])
            first = self.runs[0][0] if stored else self.near[0] if self.near else ()
            if first[:len(receiver)] != receiver:
                return
            if stored:
                _, _, file = heapq.heappop(self.runs)
                self._next_of(file)
            else:
                heapq.heappop(self.near)
            yield first


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _keys(path: bytes) -> list[bytes]:
    """A key for every prefix of a path: the root's, then each made from the one before and the turn."""
    keys = [b""]
    for at in range(0, len(path), MARK):
        keys.append(hashlib.md5(keys[-1] + path[at:at + MARK]).digest())
    return keys


def _list_nodes(conversations: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of (path, conv_id, chars) rows that are sorted by path and id.

    ``nodes`` holds those on the way to the current conversation, as [node, chars, ends].
    """
    part, made = TaskContext.get().partitionId(), 0
    nodes: list[list] = []
    path, first_keys = b"", []

    def row(depth: int, keys: list[bytes]) -> tuple:
        node, chars, ends = nodes[depth]
        shared = depth < len(keys)
        return (depth, node, nodes[depth - 1][0] if depth else None, chars, len(ends), ends[0] if ends else None, 0, 0, 0,
                ends.tobytes() if ends else None, keys[depth] if shared else None,
                keys[depth - 1] if shared and depth else None, part)

    for own, conv_id, chars in conversations:
        same = 0
        if nodes:
            most = min(len(own), len(path))
            differ = np.flatnonzero(np.frombuffer(own, np.uint8, most) != np.frombuffer(path, np.uint8, most))
            same = (int(differ[0]) if len(differ) else most) // MARK
            while len(nodes) > same + 1:
                # Nodes on the way to the task's first conversation may have begun in the task before.
                yield row(len(nodes) - 1, first_keys)
                nodes.pop()
            del first_keys[same + 1:]
        else:
            first_keys = _keys(own)
        for depth in range(len(nodes), len(own) // MARK + 1):
            nodes.append([made.to_bytes(8, "big"), chars[depth - 1] if depth else 0, array("q")])
            made += 1
        nodes[-1][2].append(conv_id)
        path = own
    last_keys = _keys(path)
    while nodes:
        yield row(len(nodes) - 1, last_keys)
        nodes.pop()


def _pass_totals(nodes: Iterator[tuple], limit: int = QUEUED) -> Iterator[tuple]:
    """Totals of nodes that come in reverse level order.

    A message holds the whole row of a finished node. Its receiver takes the one with
    the smallest conversation first, so it knows its own and can name it in the others.
    """
    queue = SpillingQueue(limit)
    for depth, node, parent, chars, n_convs, conv_id, n_children, n_leaves, saved, ends, key, parent_key, part in nodes:
        for *_, first, child in queue.take((-depth, node)):
            conv_id = first if conv_id is None else min(conv_id, first)
            n_convs, n_children = n_convs + child[4], n_children + 1
            n_leaves, saved = n_leaves + child[7], saved + child[8]
            yield (*child[:2], None if key is not None else conv_id, *child[3:11], key, part)
        if key is None:
            n_leaves, saved = max(n_leaves, 1), saved + (n_convs - 1) * chars
        done = (depth, node, None, chars, n_convs, conv_id, n_children, n_leaves, saved, ends, key, parent_key, part)
        if key is None and parent is not None:
            queue.push((1 - depth, parent, conv_id, done))
        else:
            yield done


def _with_totals(listed: DataFrame) -> DataFrame:
    """``listed`` sorted by reverse level order in each partition, and its totals passed on."""
    schema = _arrow_schema(listed, TOTALLED)
    return listed.sortWithinPartitions(F.col("depth").desc(), "node").mapInArrow(
        lambda batches: _batches(_pass_totals(_rows(batches)), schema), TOTALLED)


def build(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
          role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, and of the ids in ``conversations`` that have no turns.

    Turns are equal when role and text are; null ones count as empty. They follow each
    other by turn number, null first, and equal numbers in an order that depends on role
    and text alone. Repeated rows are turns of their own. Conversation ids are whole
    numbers; rows without one are left out. A node is named by the smallest id of its
    conversations and its depth. ``saved_chars`` sums over a subtree what every text
    costs in all conversations but one. Without conversations there are no nodes. The
    fingerprints of a conversation's turns, 16 bytes each, must fit in a row.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("mark"),
                    F.length(text).alias("chars"))
    paths = turns.select(F.col(conv_col).cast("long").alias("conv_id"), turn.alias("t")).where("conv_id is not null") \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        paths = paths.join(ids, "conv_id", "full")
    turns_of = F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType))
    paths = paths.select(F.unhex(F.array_join(F.transform(turns_of, lambda t: t["mark"]), "")).alias("path"), "conv_id",
                         F.transform(turns_of, lambda t: t["chars"]).alias("chars"))
    listed_schema = _arrow_schema(turns, LISTED)
    listed = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        lambda batches: _batches(_list_nodes(_rows(batches)), listed_schema), LISTED)
    shards = checkpoint(_with_totals(listed), "trie_shards")

    shared, finished = shards.where("key is not null"), shards.where("key is null")
    total = lambda name: F.sum(name).alias(name)
    merged = shared.groupBy(F.col("key").alias("node")).agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent"), F.first("chars").alias("chars"),
        total("n_convs"), F.min("conv_id").alias("conv_id"), total("n_children"), total("n_leaves"), total("saved"))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (("ends", "binary"), ("key", "binary"), ("parent_key", "binary"))]
    columns = [c.split()[0] for c in LISTED.split(", ")]
    # One task takes the shard roots: two conversations' openings per partition, however many conversations there are.
    roots = checkpoint(_with_totals(merged.select("*", *empty, F.lit(0).alias("part")).select(*columns).repartition(1)), "trie_roots")
    named = roots.select(F.col("node").alias("root"), F.col("conv_id").alias("root_conv_id"))
    size = measure(named)

    totals = ["n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_chars")]
    inner = lookup_join(finished, named, F.col("parent_key") == F.col("root"), "left", size)
    nodes = inner.select("conv_id", "depth", F.coalesce("parent_conv_id", "root_conv_id").alias("parent_conv_id"), *totals) \
        .unionByName(roots.select("conv_id", "depth", "parent_conv_id", *totals))
    ended = lookup_join(shards.where("ends is not null").select("conv_id", "depth", "part", "ends", "key"), named,
                        F.col("key") == F.col("root"), "left", size)
    ends = ended.select(F.coalesce("root_conv_id", "conv_id").alias("conv_id"), "depth", "part", "ends")
    return Trie(nodes, _unpacked(ends))


def _unpacked(ends: DataFrame) -> DataFrame:
    schema = "conv_id long, depth int, part int, ends array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(raw, np.int64) for raw in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.list_(pa.int64()))],
                                             names=["conv_id", "depth", "part", "ends"])

    return ends.mapInArrow(run, schema)
