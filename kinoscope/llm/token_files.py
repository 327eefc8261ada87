"""Token ids of a corpus in compact binary files, written and read by Spark.

The files hold documents in ascending order of their ids. Ids are packed in
blocks by patched frame-of-reference: each block stores its smallest id, and of
every id the distance to it in a fixed number of bits. That number is the width
which ``PACKED_SHARE`` of the block's distances fit in; the few wider ones keep
their low bits in place and add the rest in an exception list.

A file is a sequence of records, each ended by a line feed. All numbers are
little-endian. A record holds

* the header: ``MAGIC``, then the number of the file's part, of the record in it, of its documents, ids and blocks
  (u32, u32, u32, u64, u32);
* per document: whether it has an id (u8), the id (i64) and the number of its token ids (u64);
* per block: where it starts among the blocks' bytes (u64), its smallest id (u32), width (u8) and exceptions (u16);
* the blocks: packed distances, then places (u16) and high bits (u32) of the exceptions.

Blocks have ``BLOCK`` ids, the last one of a record fewer, so the block of any
id is known and can be read alone. Spark writes the records as rows of a text
source. They therefore reach any file system that Spark reaches, and a task that
is run again leaves no half-written file behind.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint

MAGIC = b"TOKENS01"
_HEADER = np.dtype([("magic", "S8"), ("part", "<u4"), ("record", "<u4"), ("docs", "<u4"), ("ids", "<u8"), ("blocks", "<u4")])
_DOC = np.dtype([("known", "u1"), ("id", "<i8"), ("size", "<u8")])
_BLOCK = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
BLOCK = 1024
PACKED_SHARE = 0.95
#: A record ends with the document that takes it to so many ids, a file with so many records.
RECORD_IDS, FILE_RECORDS = 1 << 18, 32
#: Text that is encoded at once.
STEP_BYTES = 4 * 1024 * 1024
#: Words that a task remembers before it starts anew.
REMEMBERED = 1 << 20
#: Letters, then an ASCII sign that starts something else; an apostrophe may belong to the letters.
LETTERS_FIRST = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~].*)", re.DOTALL)


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The block index and the packed blocks of a sequence of unsigned 32-bit ids."""
    index = np.zeros(-(-len(ids) // BLOCK), _BLOCK)
    parts = [b""] * len(index)
    whole = len(ids) // BLOCK
    _pack_equal(ids[:whole * BLOCK].reshape(whole, BLOCK), index[:whole], parts, 0)
    if whole < len(index):
        _pack_equal(ids[whole * BLOCK:].reshape(1, -1), index[whole:], parts, whole)
    index["start"][1:] = np.cumsum([len(p) for p in parts])[:-1]
    return index, b"".join(parts)


def _pack_equal(blocks: np.ndarray, index: np.ndarray, parts: list[bytes], first: int) -> None:
    """Packs blocks of equal length; those of equal width are packed at once."""
    if not blocks.size:
        return
    least = blocks.min(axis=1)
    distance = blocks - least[:, None]
    bits = np.frexp(distance.astype(np.float64))[1]
    at = min(int(PACKED_SHARE * blocks.shape[1]), blocks.shape[1] - 1)
    width = np.partition(bits, at, axis=1)[:, at]
    wide = bits > width[:, None]
    index["least"], index["width"], index["exceptions"] = least, width, wide.sum(axis=1)
    for w in np.unique(width).tolist():
        chosen = np.flatnonzero(width == w)
        every = np.unpackbits(distance[chosen].astype("<u4").view(np.uint8).reshape(len(chosen), -1, 4), axis=2, bitorder="little")
        packed = np.packbits(every[:, :, :w].reshape(len(chosen), -1), axis=1, bitorder="little")
        for row, i in enumerate(chosen.tolist()):
            places = np.flatnonzero(wide[i])
            high = (distance[i, places].astype(np.uint64) >> np.uint64(w)).astype("<u4")
            parts[first + i] = packed[row].tobytes() + places.astype("<u2").tobytes() + high.tobytes()


def unpack(index: np.ndarray, packed: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    ids = np.zeros(n_ids, np.uint32)
    data = np.frombuffer(packed, np.uint8)
    sizes = np.full(len(index), BLOCK)
    sizes[-1:] = n_ids - BLOCK * (len(index) - 1)
    for w, size in sorted(set(zip(index["width"].tolist(), sizes.tolist()))):
        chosen = np.flatnonzero((index["width"] == w) & (sizes == size))
        length = -(-w * size // 8)
        rows = data[index["start"][chosen].astype(np.int64)[:, None] + np.arange(length)]
        every = np.zeros((len(chosen), size, 32), np.uint8)
        every[:, :, :w] = np.unpackbits(rows, axis=1, count=w * size, bitorder="little").reshape(len(chosen), size, w)
        distance = np.packbits(every, axis=2, bitorder="little").view("<u4")[:, :, 0]
        ids[chosen[:, None] * BLOCK + np.arange(size)] = distance
        for i in chosen[index["exceptions"][chosen] > 0].tolist():
            start, n = int(index["start"][i]) + length, int(index["exceptions"][i])
            places = np.frombuffer(packed, "<u2", n, start).astype(np.int64)
            high = np.frombuffer(packed, "<u4", n, start + 2 * n)
            ids[i * BLOCK + places] |= (high.astype(np.uint64) << np.uint64(w)).astype(np.uint32)
    return ids + np.repeat(index["least"], sizes)


def _record(part: int, number: int, docs: list[tuple], ids: np.ndarray) -> pa.RecordBatch:
    index, packed = pack(ids)
    table = np.array([(doc is not None, doc or 0, size) for doc, size in docs], _DOC)
    record = b"".join((np.array((MAGIC, part, number, len(docs), len(ids), len(index)), _HEADER).tobytes(),
                       table.tobytes(), index.tobytes(), packed))
    return pa.RecordBatch.from_arrays([pa.array([record])], names=["record"])


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``STEP_BYTES`` of text, so that a task's memory does not depend on their length."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0))
    step = np.cumsum(sizes, dtype=np.int64) // STEP_BYTES
    starts = np.flatnonzero(np.diff(step, prepend=-1)).tolist()
    for start, end in zip(starts, starts[1:] + [batch.num_rows]):
        yield batch.slice(start, end - start)


def _records(content: bytes) -> Iterator[tuple[int, int, int, Callable[[], tuple[np.ndarray, np.ndarray]]]]:
    """(part, record, number of ids, function that reads its documents and ids) of every record of a file."""
    at = 0
    while at < len(content):
        magic, part, number, n_docs, n_ids, n_blocks = np.frombuffer(content, _HEADER, 1, at)[0].tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        docs = np.frombuffer(content, _DOC, n_docs, at + _HEADER.itemsize)
        index = np.frombuffer(content, _BLOCK, n_blocks, at + _HEADER.itemsize + docs.nbytes)
        start = at + _HEADER.itemsize + docs.nbytes + index.nbytes
        last = 0
        if n_blocks:
            size = n_ids - BLOCK * (n_blocks - 1)
            last = int(index["start"][-1]) - (-int(index["width"][-1]) * size // 8) + 6 * int(index["exceptions"][-1])
        packed = content[start:start + last]
        yield part, number, n_ids, lambda d=docs, i=index, p=packed, n=n_ids: (d, unpack(i, p, n))
        at = start + last + 1


class _Lists:
    """Lists of ids, stored one after the other; fewer than 2^31 ids."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes.astype(np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

    @classmethod
    def joined(cls, parts: list[_Lists]) -> _Lists:
        return cls(np.concatenate([p.values for p in parts]), np.concatenate([p.sizes for p in parts]))

    def take(self, places: np.ndarray) -> _Lists:
        sizes = self.sizes[places]
        ends = np.cumsum(sizes, dtype=np.int32)
        at = np.repeat(self.starts[places] - ends + sizes, sizes)
        at += np.arange(len(at), dtype=np.int32)
        return _Lists(self.values[at], sizes)


class Encoder:
    """Texts to ids with a tokenizer of the tokenizers library, given as its JSON text.

    With ``separate_words`` texts are cut at spaces and line feeds, and every
    different word is encoded once and remembered. That is right for tokenizers that
    drop white space, cut between letters and punctuation, and never look further.
    """

    def __init__(self, definition: str, separate_words: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.separate_words = separate_words
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size() if suffix else 0, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)] if suffix else []] = True
        self._forget()

    @classmethod
    def of_worker(cls, definition: str, separate_words: bool) -> Encoder:
        """The encoder of this Python process. Spark gives a process many tasks, so words are seldom new to it."""
        import tokenizers

        kept, wanted = getattr(tokenizers, "kept_encoder", (None, None)), (definition, separate_words)
        if kept[0] != wanted:
            kept = tokenizers.kept_encoder = wanted, cls(definition, separate_words)
        return kept[1]

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = _Lists(np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _each(self, texts: list[str]) -> _Lists:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return _Lists(np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes)

    def _pure(self, words: list[str]) -> Iterator[_Lists]:
        """Ids of words of letters alone, encoded in one go: an id that ends a word shows where to cut."""
        for start in range(0, len(words), 10_000):
            part = words[start:start + 10_000]
            ids = self._each([" ".join(part)]).values
            ends = np.flatnonzero(self.last[ids]) + 1 if len(self.last) else ()
            # Some letters turn into a letter and a sign when lower-cased, so that a word ends early.
            yield _Lists(ids, np.diff(ends, prepend=0)) if len(ends) == len(part) else self._each(part)

    def _learn(self, new: pa.Array) -> None:
        """Remembers new words. What follows the letters at their start is encoded apart."""
        cut = []
        for word in new.to_pylist():
            parts = None if word.isalpha() else LETTERS_FIRST.fullmatch(word)
            cut += parts.groups() if parts and parts[1].lower().isalpha() else (word, "")
        pieces = set(cut)
        pure = [w for w in pieces if w.isalpha()]
        other = [w for w in pieces if not w.isalpha()]
        found = _Lists.joined([*self._pure(pure), self._each(other)])
        place = {piece: i for i, piece in enumerate(chain(pure, other))}
        ids = found.take(np.fromiter(map(place.__getitem__, cut), np.int64, len(cut)))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = _Lists.joined([self.ids, _Lists(ids.values, ids.sizes.reshape(-1, 2).sum(axis=1))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if not self.separate_words:
            ids = self._each(texts.to_pylist())
            return ids.values, ids.sizes
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        if len(self.words) > REMEMBERED:
            self._forget()
        places = pc.index_in(words.dictionary, self.words)
        if places.null_count:
            known = len(self.words)
            self._learn(words.dictionary.filter(places.is_null()))
            places = np.asarray(places.fill_null(-1)).copy()
            places[places < 0] = np.arange(known, len(self.words))
        ids = self.ids.take(np.asarray(places)[np.asarray(words.indices)])
        ends = np.concatenate([[0], np.cumsum(ids.sizes)])
        return ids.values, np.diff(ends[np.concatenate([[0], np.cumsum(np.asarray(cut.value_lengths()))])])


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, separate_words: bool = False,
          id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text, ends it with ``end_id`` and writes the ids to new files in folder ``path``.

    Document ids are whole numbers; a null id comes first. Rows that repeat an id
    stay apart, in an order that depends on their texts alone. A null text is empty.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = Encoder.of_worker(definition, separate_words), TaskContext.get().partitionId(), 0
        docs, ids, n = [], [], 0
        for batch in chain.from_iterable(map(_small, batches)):
            found, sizes = encoder.encode(batch.column(1).fill_null(""))
            ends = np.cumsum(sizes)
            found = np.insert(found, ends, end_id)
            docs += zip(batch.column(0).to_pylist(), (sizes + 1).tolist())
            ids.append(found)
            n += len(found)
            if n >= RECORD_IDS:
                yield _record(part, number, docs, np.concatenate(ids))
                docs, ids, n, number = [], [], 0, number + 1
        if docs:
            yield _record(part, number, docs, np.concatenate(ids))
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = F.col("doc_id"), F.xxhash64("text")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "record binary")
     .select(F.col("record").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path``: (doc_id, start, ids).

    ``start`` counts the ids of all documents before this one. ``ids`` holds the
    document's ids, its end id included, as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    sizes = files.mapInArrow(_sizes, "part int, record int, n long")
    # Two running sums, so that no task orders the records of the whole corpus.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("record")
    starts = checkpoint(sizes.join(parts, "part").select(
        "part", "record", (F.col("before") + F.sum("n").over(inside) - F.col("n")).alias("before")), "record_starts")
    docs = files.mapInArrow(_documents, "part int, record int, doc_id long, place long, ids binary")
    return lookup_join(docs, starts, ["part", "record"], "inner", measure(starts)).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = [(part, number, n) for part, number, n, _ in _records(content.as_py())]
            if rows:
                part, number, n = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(number, pa.int32()), pa.array(n)],
                                                 names=["part", "record", "n"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            for part, number, _, load in _records(content.as_py()):
                docs, ids = load()
                ends = np.cumsum(docs["size"].astype(np.int64))
                starts = ends - docs["size"].astype(np.int64)
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), part, np.int32)), pa.array(np.full(len(docs), number, np.int32)),
                     pa.array(docs["id"], mask=docs["known"] == 0), pa.array(starts),
                     pa.array([bytes(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["part", "record", "doc_id", "place", "ids"])
