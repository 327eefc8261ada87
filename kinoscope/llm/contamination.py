"""Benchmark passages in training documents, found by greedy string tiling.

A test item leaks when a document covers most of its words with matching
passages, in whatever order they stand. Seeds, the hashes of every run of
``least_match`` words, pick the documents and items that share a passage.
For each such pair the longest common passages are marked one after the other,
never overlapping, until no common run of ``least_match`` words is left. The
share of the item's words that is marked is its coverage.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from functools import partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import map_texts

_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_MARKS = frozenset(c for c in map(chr, range(0x80, 0x20000)) if unicodedata.category(c)[0] in "PZ")
#: Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, Tai, Balinese, Javanese, Japanese and Chinese.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u312f"
    "\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f"
    "\U0001b000-\U0001b16f\U00020000-\U0003ffff]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 16 * 1024 * 1024


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; punctuation, white space and ASCII symbols separate them.

    In scripts without spaces each character is a word.
    """
    text = text or ""
    if not text.isascii():
        signs = set(text)
        for mark in signs & _MARKS:
            text = text.replace(mark, " ")
        if _UNSPACED.search("".join(signs)):
            text = _UNSPACED.sub(lambda run: f" {' '.join(run[0])} ", text)
    return text.lower().encode("utf-8", "replace").translate(_WORDS).split()


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of every run of ``length`` words, each word being a number."""
    n = len(words) - length + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        hashes = hashes * BASE + words[k:k + n]
    return hashes


def tile(item: np.ndarray, text: np.ndarray, least_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in text, length) of the marked passages.

    In each round the longest matches of unmarked words are marked, first by
    start in the item, then in the text. Rolling hashes propose the matches and
    the words themselves confirm them. A seed whose words before it match too
    is part of a longer match and waits until that one is marked. Once a round
    finds no match, the seeds still waiting belong to runs that are too short.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    starts = defaultdict(list)
    for i, h in enumerate(rolling_hashes(item, least_match).tolist()):
        starts[h].append(i)
    seeds = [(i, j) for j, h in enumerate(rolling_hashes(text, least_match).tolist()) for i in starts.get(h, ())]
    tiles = []
    while seeds:
        matches, left = [], []
        for i, j in seeds:
            if not (free_item[i] and free_text[j]):
                continue
            if i and j and item[i - 1] == text[j - 1] and free_item[i - 1] and free_text[j - 1]:
                left.append((i, j))
                continue
            size = 0
            while (i + size < len(item) and j + size < len(text) and item[i + size] == text[j + size]
                   and free_item[i + size] and free_text[j + size]):
                size += 1
            if size >= least_match:
                left.append((i, j))
                matches.append((-size, i, j))
        if not matches:
            break
        matches.sort()
        for size, i, j in matches:
            if size != matches[0][0]:
                break
            if free_item[i:i - size].all() and free_text[j:j - size].all():
                free_item[i:i - size] = free_text[j:j - size] = False
                tiles.append((i, j, -size))
        seeds = left
    return tiles


class ItemIndex:
    """Test items by their seeds, small enough to be sent to every task."""

    def __init__(self, items: list[tuple], least_match: int):
        self.codes: dict[bytes, int] = {}
        self.items = []
        self.seeds: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        random = np.random.default_rng(0)
        for name, text in items:
            words = words_of(text)
            if not words:
                continue
            for word in words:
                if word not in self.codes:
                    self.codes[word] = int(random.integers(1, 1 << 63))
            codes = np.array([self.codes[w] for w in words], np.uint64)
            length = min(least_match, len(words))
            for place, h in enumerate(rolling_hashes(codes, length).tolist()):
                self.seeds[length][h].append((len(self.items), place))
            self.items.append((name, codes, length))
        self.seeds = {length: dict(seeds) for length, seeds in self.seeds.items()}
        self.sorted = {length: np.sort(np.fromiter(seeds, np.uint64)) for length, seeds in self.seeds.items()}

    def covered(self, text: str | None, threshold: float) -> list[tuple]:
        """(item, coverage) of every item that ``text`` covers to at least ``threshold``, best first."""
        words = words_of(text)
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        known = np.concatenate([[0], np.cumsum(codes != 0)])
        possible: dict[int, set[int]] = defaultdict(set)
        for length, seeds in self.seeds.items():
            whole = np.flatnonzero(known[length:] - known[:-length] == length) if len(words) >= length else []
            if not len(whole):
                continue
            hashes = rolling_hashes(codes, length)[whole]
            at = np.searchsorted(self.sorted[length], hashes) % len(self.sorted[length])
            for h in set(hashes[self.sorted[length][at] == hashes].tolist()):
                for item, place in seeds[h]:
                    possible[item].update(range(place, place + length))
        found = []
        for item, places in possible.items():
            name, own, length = self.items[item]
            if len(places) >= threshold * len(own):
                coverage = sum(size for *_, size in tile(own, codes, length)) / len(own)
                if coverage >= threshold:
                    found.append((name, coverage))
        return sorted(found, key=lambda f: (-f[1], f[0] is None, f[0]))


def leaks(docs: DataFrame, items: DataFrame, least_match: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
          text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Test items found in documents: (doc_id, item_id, coverage), one row per pair that reaches ``threshold``.

    The items are sent to all tasks. A test set of more than ``block_bytes``
    is searched in as many blocks of about that size, each in a pass of its own
    over the documents. Items of fewer words than ``least_match`` must occur
    whole. Null and empty texts match nothing. Repeated documents and items
    give repeated rows.
    """
    rows = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("words")).where("words is not null")
    size = rows.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    types = docs.select(id_col).dtypes[0][1], rows.dtypes[0][1]
    schema = f"doc_id {types[0]}, item_id {types[1]}, coverage double"
    found = []
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        index = ItemIndex([tuple(r) for r in own], least_match)
        found.append(map_texts(docs, id_col, text_col, schema, partial(_search, index=index, threshold=threshold)))
    return reduce(DataFrame.unionByName, found)


def _search(ids: list, texts: list, index: ItemIndex, threshold: float) -> dict[str, list]:
    rows = [(doc, *pair) for doc, text in zip(ids, texts) for pair in index.covered(text, threshold)]
    return dict(zip(("doc_id", "item_id", "coverage"), map(list, zip(*rows)) if rows else ([], [], [])))
