"""Removal of repeated strings, suffix arrays and common prefixes against plain versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import samples

from kinoscope.llm import queries, repeats, suffixes


@pytest.mark.parametrize("seed", range(40))
def test_suffix_arrays_equal_plain_sorting(seed):
    draw = np.random.default_rng(seed)
    text = draw.integers(0, draw.integers(1, 5), draw.integers(1, 80)).astype(np.uint8)
    if seed % 4 == 0:
        text = np.tile(text[:3], 25)
    order = suffixes.suffix_array(text)
    raw = text.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = suffixes.common_prefixes(text, order)
    for before, place in zip(order.tolist(), order[1:].tolist()):
        size = 0
        while max(before, place) + size < len(raw) and raw[before + size] == raw[place + size]:
            size += 1
        assert shared[place] == size


def plain_rows(texts: dict[int, str | None], length: int = 100) -> dict[int, tuple]:
    seen, rows = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        rows[doc_id] = (len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return rows


def odd_copies() -> list[str | None]:
    """Texts that share passages in many ways: whole, cut, edited, overlapping, periodic and across pieces."""
    base = [samples.prose(i, 120, 300) for i in range(6)]
    texts = [*base, *base[:3], base[0][50:400], base[1][:99], base[1][:100], base[1][7:107], base[2] + base[3],
             base[3][:300] + "x" + base[3][300:], base[4].replace("w1", "v1"), base[5][200:] + base[5][:250], None, "",
             "a" * 350, "b" + "a" * 99, "ab" * 200, "é" * 120 + base[0][:150], base[0][:150] + "é" * 120]
    edited = [base[2][:i] + "#" + base[2][i + 1:] for i in range(0, 600, 45)]
    return [*texts, *edited, samples.prose(77, 400, 60), samples.prose(77, 400, 60)[30:-40]]


@pytest.mark.parametrize("piece", [1 << 20, 512])
def test_repeats_equal_a_plain_search(spark, tmp_path, monkeypatch, piece):
    monkeypatch.setattr(repeats, "_PIECE", piece)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20000)
    texts = odd_copies()
    samples.documents(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.remove_repeats(spark, str(tmp_path)).collect()}
    assert found == plain_rows(dict(enumerate(texts)))
