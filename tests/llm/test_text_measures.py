"""Per-document results against plain Python versions, on odd texts."""

from __future__ import annotations

import hashlib
import re
import sys
from collections import Counter

import pytest
import samples
import xxhash

from kinoscope.llm import licenses, personal_data, queries

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("texts"))
    texts = [*samples.ODD_TEXTS, *(samples.prose(i, 30 * i) for i in range(1, 12))]
    samples.documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(3)] + [(400, 1, 1), (None, 0, None), (9, None, None)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(spark, folder, job) -> dict[int, dict]:
    rows = [r.asDict() for r in job(spark, folder).collect()]
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def texts_of(spark, folder) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    sys.set_int_max_str_digits(0)
    return sorted((m.start(), i, kind, m.end()) for i, (kind, (pattern, ok)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, text) if ok(m.group()))


def test_personal_data_equals_the_plain_patterns(spark, folder):
    found, texts = rows_of(spark, folder, queries.find_personal_data), texts_of(spark, folder)
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = plain_spans(text or "")
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        got, count = found[doc_id], Counter(s[2] for s in spans)
        assert got["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), (doc_id, joined, got["spans"])
        assert [got[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            count[k] for k in ("email", "ip", "card", "phone")]
        assert set(joined.split(",")) - {""} <= set(got["spans"].split(","))
    every = ",".join(r["spans"] for r in found.values())
    assert "iban:5:" in every and "ssn:4:15" in every


@pytest.mark.parametrize("text, accounts", [
    # Invented bank details around the specimen numbers of the standard.
    ("IBAN DE89 3704 0044 0532 0130 00 BIC: COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("to DE89370400440532013000 2027 EUR", ["DE89370400440532013000"]),
    ("DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 OR", ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]),
    ("REF AB12 3456 7890 123 DE89 3704 0044 0532 0130 00", ["DE89 3704 0044 0532 0130 00"]),
    ("DE88 3704 0044 0532 0130 00 BIC", []),
])
def test_account_numbers_end_before_the_next_word(text, accounts):
    spans = [s for s in personal_data.find_spans(text) if s["kind"] == "iban"]
    assert [text[s["start"]:s["end"]] for s in spans] == accounts


def test_text_statistics_equal_plain_counts(spark, folder):
    found, texts = rows_of(spark, folder, queries.apply_quality_rules), texts_of(spark, folder)
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
                "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words)}
        got = found[doc_id]
        assert {k: got[k] for k in want} == want, doc_id
        assert not (got["base_failed"] and got["kept"])


def test_license_phrases_equal_a_plain_search(spark, folder):
    found, texts = rows_of(spark, folder, queries.scan_licenses), texts_of(spark, folder)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        got = found[doc_id]
        assert (got["n_words"], got["n_base"]) == (len(words), len(places)), doc_id
        assert got["first_word"] == min((p[0] for p in places), default=None)
        assert got["last_word"] == max((p[0] for p in places), default=None)
        assert got["base_labels"] == ",".join(sorted({p[1] for p in places}))
        assert set(got["base_labels"].split(",")) <= set(got["labels"].split(",")) | {""}
        assert 0 <= got["score"] <= 1
    creative = samples.ODD_TEXTS.index("Licensed under CC BY-NC 4.0.")
    assert found[creative]["labels"] == "cc-by-nc"


def license_labels(spark, texts: list[str]) -> list[list[str]]:
    rows = licenses.scan(samples.documents(spark, texts)).orderBy("doc_id").collect()
    return [[m["label"] for m in r["matches"]] for r in rows]


def test_wrapped_license_notices_are_found(spark):
    header = ("# Redistribution and use in source and binary forms, with or without\n"
              "# modification, are permitted provided that the following conditions are met:")
    far = samples.prose(3, 500)
    assert license_labels(spark, [header, f"{far}\n{header}\n{far}", header.replace(" ", "\n"), far]) == [
        ["bsd"], ["bsd"], ["bsd"], []]


def test_similar_licenses_are_told_apart(spark):
    far = " ".join(["4"] + ["x"] * 29)
    texts = {"Licensed under CC BY 4.0": ["cc-by"], "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
             f"{far} licensed under 4.0: CC BY-NC": ["cc-by-nc"], "Licensed under 4.0: CC BY": ["cc-by"],
             "Texts: licensed under CC BY 4.0\nImages: licensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
             "Released under the Apache License": [], "Released under the Apache License. Mit Dank": [],
             "Released under the MIT License": ["mit"], "Released under the MIT": ["mit"],
             "The MIT team released a study of rocks under the sea": [],
             "Licensed under the MIT License or the Apache License, Version 2.0": ["apache", "mit"]}
    assert dict(zip(texts, license_labels(spark, list(texts)))) == texts


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_all_pairs(spark, folder):
    found, texts = rows_of(spark, folder, queries.near_duplicates), texts_of(spark, folder)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    smallest = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            smallest[i] = min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == smallest


def test_language_of_odd_texts(spark, folder):
    found, texts = rows_of(spark, folder, queries.identify_language), texts_of(spark, folder)
    for doc_id, text in texts.items():
        letters = any(c.isalpha() for c in text or "")
        assert found[doc_id]["lang_pred"] == ("en" if letters else "und"), doc_id
        assert 0 <= found[doc_id]["score"] <= 1


@pytest.mark.parametrize("job", [queries.grade_quality, queries.mix_sources])
def test_every_document_comes_back(spark, folder, job):
    assert {r["doc_id"] for r in job(spark, folder).collect()} == set(texts_of(spark, folder))


@pytest.mark.parametrize("name", ["identify_language", "find_personal_data", "grade_quality", "apply_quality_rules",
                                  "scan_licenses", "near_duplicates", "mix_sources", "remove_repeats"])
def test_empty_tables_give_empty_results(spark, folder, tmp_path, name):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
