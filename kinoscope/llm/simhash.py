"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all word shingles. Documents are linked when their fingerprints differ in few
bits, and links join documents into groups.

Links between different fingerprints are found without comparing all pairs.
The bits are cut into ``radius + 2`` blocks. Two fingerprints within the
radius agree on at least two blocks, so each fingerprint is filed under every
pair of its blocks. Each file becomes BK-trees, where the children of a node
are keyed by their distance to it, and a search follows only edges within the
radius. A large file is cut into several trees of bounded size, and every
fingerprint of the file is searched in each of them, by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import map_texts
from kinoscope.llm.components import smallest_reachable
from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint

SEED = 42
TREE_SIZE = 1024
_CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all shingles; 0 without a word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _CHUNK):
        part = words[start:start + _CHUNK + shingle - 1]
        grams = [b" ".join(part)] if len(part) < shingle else map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.fromiter((digest(g, SEED) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every whole text, the 64 bits as a signed number.

    Words are runs of anything but ASCII white space, with A to Z lower-cased.
    A text of fewer words than a shingle counts as one shingle; a null text
    has no word.
    """
    id_type = docs.select(id_col).dtypes[0][1]

    def hash_all(ids: list, texts: list) -> dict[str, list]:
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return {"doc_id": ids, "fingerprint": found.view(np.int64)}

    return map_texts(docs, id_col, text_col, f"doc_id {id_type}, fingerprint bigint", hash_all)


class BKTree:
    """Fingerprints by distance: node 0 is the root; ``children[node]`` maps a distance to a child."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        for new in range(1, len(values)):
            node = 0
            while True:
                distance = (int(values[new]) ^ int(values[node])).bit_count()
                below = self.children[node].get(distance)
                if below is None:
                    self.children[node][distance] = new
                    break
                node = below

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(node, places of queries within ``radius`` of it), following all queries through the tree together."""
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, here = waiting.pop()
            distances = np.bitwise_count(queries[here] ^ self.values[node]).astype(np.int16)
            near = here[distances <= radius]
            if len(near):
                yield node, near
            for key, child in self.children[node].items():
                within = here[np.abs(distances - key) <= radius]
                if len(within):
                    waiting.append((child, within))


class TreeLinks:
    """Links that join fingerprints to a tree: one per query, and one per pair of tree parts they bring together."""

    def __init__(self, values: np.ndarray, radius: int):
        self.tree, self.radius = BKTree(values), radius
        self.parts = list(range(len(values)))

    def _part(self, node: int) -> int:
        while self.parts[node] != node:
            self.parts[node] = node = self.parts[self.parts[node]]
        return node

    def link(self, queries: np.ndarray, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Links for ``queries``; with ``own`` they are the tree's own values, in order."""
        values = self.tree.values
        first = np.arange(len(queries)) if own else np.full(len(queries), -1)
        joined = []
        for node, near in self.tree.search(queries, self.radius):
            for other in set(first[near].tolist()) - {-1, node}:
                a, b = self._part(node), self._part(other)
                if a != b:
                    self.parts[a] = b
                    joined.append((node, other))
            new = near[first[near] < 0]
            first[new] = node
        sides = np.array(joined, np.int64).reshape(-1, 2)
        asked = np.flatnonzero(first >= 0) if not own else np.empty(0, np.int64)
        return (np.concatenate([values[sides[:, 0]], queries[asked]]),
                np.concatenate([values[sides[:, 1]], values[first[asked]]]))


def _blocks(value: Column, radius: int) -> Column:
    """The file names of a fingerprint: every pair of its ``radius + 2`` blocks of bits."""
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    part = [F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            for low, high in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), part[i], F.lit(j), part[j]) for i, j in combinations(range(n), 2)))


def near_links(distinct: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` holds each fingerprint once. Fingerprints within the radius
    are always connected, directly or through others; links that would only
    repeat a connection within one tree are left out.
    """
    filed = checkpoint(distinct.select("fingerprint", F.explode(_blocks(F.col("fingerprint"), radius)).alias("file")),
                       "simhash_files")
    sizes = filed.groupBy("file").count().where("count > 1").select(
        "file", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    searches = (filed.join(sizes, "file")
                .select("file", "fingerprint", own.alias("own"),
                        F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
                .select("file", "tree", (F.col("own") != F.col("tree")).alias("asks"), "fingerprint"))
    return (searches.repartition("file", "tree").sortWithinPartitions("file", "tree", "asks")
            .mapInArrow(lambda batches: _search_files(batches, radius), "a bigint, b bigint"))


def _search_files(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows come tree by tree, first the fingerprints of the tree, then those that ask it; one tree is held at a time."""
    at, own, tree = None, [], None

    def plant() -> TreeLinks | None:
        if not own:
            return None
        values = np.concatenate(own)
        grown = TreeLinks(values, radius)
        found.append(grown.link(values, own=True))
        return grown

    for batch in batches:
        found: list = []
        file, number, asks = (np.asarray(batch.column(i)) if i < 2 else batch.column(i).to_numpy(zero_copy_only=False)
                              for i in range(3))
        values = np.asarray(batch.column(3)).view(np.uint64)
        changes = (file[1:] != file[:-1]) | (number[1:] != number[:-1]) | (asks[1:] != asks[:-1])
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(values)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            here = (int(file[low]), int(number[low]))
            if here != at:
                if tree is None:
                    plant()
                at, own, tree = here, [], None
            if not asks[low]:
                own.append(values[low:high])
                continue
            tree = tree or plant()
            if tree:
                found.append(tree.link(values[low:high]))
        yield _links(found)
    found = []
    if tree is None:
        plant()
    yield _links(found)


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sides = [np.concatenate([np.empty(0, np.uint64), *(f[k] for f in found)]).view(np.int64) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(side) for side in sides], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest id that a document reaches over links, its
    own included. Documents without a word have fingerprint 0 and are linked
    like any other. Repeated rows give repeated results; null ids take part,
    but never name a group unless all its ids are null.
    """
    marked = checkpoint(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
                        "distinct_fingerprints")
    joined = smallest_reachable(near_links(groups.select("fingerprint"), radius))
    linked = joined.join(groups, joined["node"] == groups["fingerprint"])
    named = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    of_linked = linked.select("component", "fingerprint").join(named, "component").select("fingerprint", "component_id")
    of_copies = (groups.where("n > 1").join(of_linked, "fingerprint", "left_anti")
                 .select("fingerprint", F.col("first").alias("component_id")))
    names = checkpoint(of_linked.unionByName(of_copies), "group_names")
    return (lookup_join(marked, names, "fingerprint", "left", measure(names))
            .select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))
