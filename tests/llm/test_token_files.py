"""Packed token ids: exact round trips of blocks, and of documents through files."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from samples import ODD_TEXTS, documents, prose

from kinoscope.llm import token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")


@pytest.mark.parametrize("highest", [1, 2, 300, 2**32 - 1])
def test_packed_blocks_read_back(highest):
    draw = np.random.default_rng(highest)
    for n in (0, 1, 1023, 1024, 1025, 80_000):
        ids = draw.integers(0, highest, n, np.uint32)
        ids[draw.integers(0, n, n // 50)] = 2**32 - 1
        index, packed = token_files.pack(ids)
        assert (token_files.unpack(index, packed, n) == ids).all()
        if highest == 300 and n > 10_000:
            assert len(packed) < 1.5 * n


@needs_tokenizer
def test_words_encoded_apart_equal_whole_texts():
    definition = open(TOKENIZER, encoding="utf-8").read()
    whole, apart = token_files.Encoder(definition, False), token_files.Encoder(definition, True)
    pieces = ["a", "É", "é", "́", "'s", "'ll", "\x1f", "\x85", " ", " ", "\t", "\r", "　", "\n", "<|endoftext|>", "<|",
              "|>", "12", "世", "İ", "ß", "ﬁ", "x̂", "ᄀ", "ᅡ", "!!", "\0", ",", ".", "B", "word", "ª", "Ω", "-", "_"]
    draw = random.Random(0)
    for _ in range(300):
        texts = pa.array(["".join(draw.choices(pieces, k=draw.randrange(14))) for _ in range(12)])
        for expected, found in zip(whole.encode(texts), apart.encode(texts)):
            assert found.tolist() == expected.tolist()


@needs_tokenizer
def test_documents_read_back_from_files(spark, scratch_dir, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "RECORD_IDS", 500)
    monkeypatch.setattr(token_files, "FILE_RECORDS", 2)
    texts = ODD_TEXTS + [prose(i, 40) for i in range(200)]
    docs = documents(spark, texts, first_id=-3).unionByName(documents(spark, [None, "again"], first_id=4))
    docs = docs.unionByName(docs.where("doc_id = 7").selectExpr("cast(null as long) as doc_id", *docs.columns[1:]))
    path = f"{scratch_dir}/ids"
    token_files.write(docs.repartition(5), path, TOKENIZER, end_id=1, separate_words=True)
    found = sorted(token_files.read(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(
        (r.doc_id is not None, r.doc_id or 0, ids(r.text)) for r in docs.collect())
    order = [r.doc_id for r in found]
    assert order[0] is None and order[1:] == sorted(order[1:])
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()


@needs_tokenizer
def test_empty_table_gives_no_documents(spark, scratch_dir):
    token_files.write(documents(spark, ["a"]).limit(0), f"{scratch_dir}/none", TOKENIZER, end_id=1)
    assert token_files.read(spark, f"{scratch_dir}/none").count() == 0
