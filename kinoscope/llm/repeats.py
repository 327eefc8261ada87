"""Removal of long strings that repeat across documents, byte by byte, with suffix arrays.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier in the collection: in a document with a smaller id, or earlier in the
same one. The result is exact, yet no array spans the whole collection.

1. Anchors. In every string of ``length`` bytes, the short grams with the
   smallest hash are its anchors. Equal strings have equal anchors, wherever
   they stand. An anchor's context is all that such strings around it cover.
2. Contexts meet by the hash of their anchor. A context that occurred before
   as a whole is a repeat as a whole. One that is alone with its anchor holds
   no repeat. Most text is settled here.
3. Suffix arrays. What is left shares an anchor with other contexts but
   differs from them somewhere. These contexts are joined up into shards, and
   the suffix array of each shard, with the common prefixes of neighbours,
   shows every string of ``length`` bytes that occurs twice, and where first.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.llm.suffixes import common_prefixes, suffix_array
from kinoscope.session import checkpoint

GRAM = 24
#: Bytes of contexts per suffix array; contexts of one anchor stay together.
SHARD_BYTES = 1536 * 1024
#: Does not occur in UTF-8.
SEPARATOR = 0xFF
_MULTIPLIER = 0xD6E8FEB86659FD93
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20
_EMPTY = np.empty(0, np.uint8)
_NO_ANCHORS = (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class StringHasher:
    """Hashes of any stretch of a text from running sums, in numbers modulo 2 ** 64."""

    def __init__(self, room: int = _PIECE + 4096):
        self.up, self.down = _powers(_MULTIPLIER, room), _powers(_INVERSE, room)
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256).astype(np.uint64)

    def sums(self, text: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[text] * self.up[:len(text)])])

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(29)
        mixed *= _SPREAD
        return mixed ^ (mixed >> np.uint64(32)) ^ (ends - starts).astype(np.uint64)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


def anchors(text: np.ndarray, length: int, hasher: StringHasher) -> tuple[np.ndarray, ...]:
    """(gram hash, context hash, context start, context end) of all anchors of a text.

    A gram is an anchor if it has the smallest hash in some string of
    ``length`` bytes; with equal hashes all of them are. Long texts are read in
    overlapping pieces, which changes nothing but the memory needed.
    """
    found, step, margin = [], _PIECE, 2 * length
    for low in range(0, len(text), step):
        shift = max(0, low - margin)
        piece = text[shift:low + step + margin]
        if len(piece) < length:
            continue
        sums, starts = hasher.sums(piece), np.arange(len(piece) - GRAM + 1)
        grams = hasher.between(sums, starts, starts + GRAM)
        short, width = (grams >> np.uint64(32)).astype(np.uint32), length - GRAM + 1
        smallest = np.pad(_sliding(short, width, np.minimum), width - 1)
        places = np.flatnonzero(_sliding(smallest, width, np.maximum) == short)
        places = places[(places + shift >= low) & (places + shift < low + step)]
        begin, end = np.maximum(places + GRAM - length, 0), np.minimum(places + length, len(piece))
        found.append((grams[places], hasher.between(sums, begin, end), begin + shift, end + shift))
    return tuple(map(np.concatenate, zip(*found))) if found else _NO_ANCHORS


def _merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins touching spans of one owner; spans come in order of owner and start, with rising ends."""
    opens = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1]))[:len(owner)]
    closes = np.append(opens[1:], True)[:len(owner)]
    return owner[opens], start[opens], end[closes]


def _mark(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors of all texts, and spans already known to repeat an earlier text of the same batch.

    A context that many texts share leaves each batch once, so that common
    passages do not gather in one task.
    """
    hasher = StringHasher(_PIECE + 5 * length)
    for batch in batches:
        ranks = np.asarray(pc.rank(batch.column(0), null_placement="at_start", tiebreaker="dense")).astype(np.int64)
        order = np.argsort(ranks, kind="stable")
        raw = batch.column(1)
        each = [anchors(np.frombuffer(raw[i].as_buffer(), np.uint8) if raw[i].is_valid else _EMPTY, length, hasher)
                for i in order.tolist()]
        row = np.repeat(order, [len(e[0]) for e in each])
        gram, context, start, end = map(np.concatenate, zip(*each)) if each else _NO_ANCHORS
        key = gram ^ (context * _SPREAD)
        by_key = np.argsort(key, kind="stable")
        opens = np.append(True, key[by_key][1:] != key[by_key][:-1])[:len(key)]
        first = np.empty(len(key), np.int64)
        first[by_key] = by_key[opens][np.cumsum(opens) - 1] if len(key) else by_key
        again = (ranks[row] != ranks[row[first]]) | (start != start[first])
        known = _merged(row[again], start[again], end[again])
        left = np.flatnonzero((first == np.arange(len(key))) | ~again)
        spread = np.arange(len(known[0]), dtype=np.int64) * 0x9E3779B97F4A7 + len(key)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(np.concatenate([known[0], row[left]]))),
            pa.array(np.concatenate([known[1], start[left]])), pa.array(np.concatenate([known[2], end[left]])),
            pa.array(np.concatenate([spread, gram[left].view(np.int64)])),
            pa.array(np.concatenate([np.zeros_like(spread), context[left].view(np.int64)])),
            pa.array(np.arange(len(spread) + len(left)) < len(spread))], ["doc_id", "start", "end", "gram", "context", "known"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts listed with each text."""
    for batch in batches:
        lists = batch.column(2)
        parts = lists.flatten()
        row = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(lists)))
        start, end = np.asarray(parts.field("start")), np.asarray(parts.field("end"))
        texts = batch.column(1).to_pylist()
        yield pa.RecordBatch.from_arrays([
            parts.field("gram"), batch.column(0).take(pa.array(row)), parts.field("start"),
            pa.array([texts[r][a:b] for r, a, b in zip(row.tolist(), start.tolist(), end.tolist())], pa.binary())],
            ["gram", "doc_id", "start", "bytes"])


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of contexts that come sorted by gram, one shard after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        grams = np.asarray(batch.column(0))
        if sum(b.column(3).nbytes for b in held) >= SHARD_BYTES:
            same = int(np.searchsorted(grams != np.asarray(held[-1].column(0))[-1], True))
            held.append(batch.slice(0, same))
            if same < len(batch):
                yield repeated_spans(pa.Table.from_batches(held).combine_chunks(), length)
                held = [batch.slice(same)]
        else:
            held.append(batch)
    if held:
        yield repeated_spans(pa.Table.from_batches(held).combine_chunks(), length)


def repeated_spans(contexts: pa.Table, length: int) -> pa.RecordBatch:
    """Spans (doc_id, start, end) of contexts covered by strings of ``length`` bytes that start earlier in others."""
    ids = contexts.column("doc_id").combine_chunks()
    blobs = contexts.column("bytes").to_pylist()
    sizes = np.fromiter(map(len, blobs), np.int64, len(blobs)) + 1
    text = np.frombuffer(bytes([SEPARATOR]).join(blobs) + bytes([SEPARATOR]), np.uint8)
    of = np.repeat(np.arange(len(blobs)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.asarray(contexts.column("start")).astype(np.int64)[of] + offset
    rank = np.asarray(pc.rank(ids, null_placement="at_start", tiebreaker="dense")).astype(np.int64)
    key = (rank[of] << 32) + place
    order = suffix_array(text)
    opens = np.flatnonzero(common_prefixes(text, order)[order] < length)
    earliest = np.empty(len(text), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(key[order], opens), np.diff(opens, append=len(order)))
    repeated = np.flatnonzero((earliest < key) & (offset + length < sizes[of]))
    owner, start, end = _merged(of[repeated], place[repeated], place[repeated] + length)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(start), pa.array(end)],
                                      ["doc_id", "start", "end"])


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the spans listed with it, and the spans after joining touching ones."""
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text, joined, parts, after = text or b"", [], [], 0
            for span in sorted((s["start"], s["end"]) for s in found or ()):
                if joined and span[0] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span[1])
                else:
                    joined.append({"start": span[0], "end": span[1]})
            for span in joined:
                parts.append(text[after:span["start"]])
                after = span["end"]
            kept.append(b"".join(parts) + text[after:])
            spans.append(joined)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, _SPANS)],
                                         ["doc_id", "kept", "removed"])


def release_shuffles(spark: SparkSession) -> None:
    """Frees the shuffle files of finished steps, which Spark deletes only once the driver's JVM collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated bytes: (doc_id, kept, removed).

    ``kept`` holds the UTF-8 bytes that stay, ``removed`` the spans that went,
    in bytes of the whole text. Null texts count as empty. Ids tell documents
    apart: rows that repeat an id count as the same place and share their
    spans, and a null id comes before all others.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_col).dtypes[0][1]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    spans = f"doc_id {id_type}, start bigint, end bigint"
    marks = (texts.mapInArrow(partial(_mark, length=length), spans + ", gram bigint, context bigint, known boolean")
             .repartition("gram").sortWithinPartitions("gram", "context", "doc_id", "start"))
    alike = Window.partitionBy("gram")
    found = checkpoint(marks.select(
        "doc_id", "start", "end", "gram",
        (F.col("known") | (F.rank().over(Window.partitionBy("gram", "context").orderBy("doc_id", "start")) > 1)).alias("repeated"),
        (F.min("context").over(alike) != F.max("context").over(alike)).alias("mixed")).where("repeated or mixed"), "repeats")
    del marks
    release_shuffles(spark)
    mixed = found.where("not repeated").groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("gram", "start", "end")).alias("contexts"))
    searched = checkpoint(
        texts.join(mixed, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", "text", "contexts")
        .mapInArrow(_cut, f"gram bigint, doc_id {id_type}, start bigint, bytes binary")
        .repartition("gram").sortWithinPartitions("gram").mapInArrow(partial(_search, length=length), spans), "repeats")
    release_shuffles(spark)
    every = found.where("repeated").select("doc_id", "start", "end").unionByName(searched)
    lists = every.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (texts.join(lists, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "spans")
            .mapInArrow(_drop, f"doc_id {id_type}, kept binary, removed array<struct<start: bigint, end: bigint>>"))
