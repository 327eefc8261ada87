"""Licence notices in texts: exact phrases, and an exact set-similarity join against notice templates.

A block of text matches a template when it holds at least ``threshold`` of the
template's distinct words. The join is exact without comparing every block
with every template. Words are ordered by how many documents hold them, rarest
first. A block that reaches the threshold must share one of a template's first
words in that order (prefix filter), must have enough distinct words (length
filter), and must have enough of the template left after the shared word
(positional filter). Only blocks that pass are compared in full. Short notices
of different licences share most words, so a block must also hold what tells
the template from the others, such as "mit" or "nc".

Notices are often wrapped, so blocks do not end with a line. They are the
surroundings of each such first word, twice as far as the longest template.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.session import checkpoint

SIGN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = f"{SIGN}+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PLACES = "array<struct<start:bigint,label:string>>"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

GPL = r" (gnu|general) (\S+ ){0,2}public | gpl "

#: Sentences by which texts commonly state their licence: the licence's label, the sentence, and a pattern of what
#: tells it from similar sentences of other licences. The pattern is searched in the block's words, one space around each.
#: An empty word ends the text, so "$" is where a block was cut.
TEMPLATES = (
    ("mit", "Released under the MIT License", r" under the (terms of the )?mit | mit (\S+ ){0,2}licen[cs]e "),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", r" apache (\S+ ){0,2}(licen[cs]e|2) "),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", GPL),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License", GPL),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", r" mozilla | mpl "),
    ("cc-by", "Licensed under CC BY 4.0", r" cc (\d \d )?by (?!nc |$)"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", r" cc (\d \d )?by nc "),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN), "")


def _place(words: Column, parts: list[str], label: str) -> Column:
    """Every start at which ``parts`` stand consecutively in ``words``, with the label."""
    def stands(i: Column) -> Column:
        return reduce(and_, (F.get(words, i + k) == part for k, part in enumerate(parts)))

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands)
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """(start, label) of every phrase occurrence; only texts with a phrase's last word are searched in full."""
    none = F.array().cast(PLACES)
    found = [F.when(F.array_contains(words, phrase.split()[-1]), _place(words, phrase.split(), label)).otherwise(none)
             for phrase, label in phrases.items()]
    return F.concat(none, *found)


@dataclass(frozen=True)
class _Template:
    label: str
    words: frozenset[str]
    mark: str
    need: int
    length: int


def _read(templates, threshold: float) -> list[_Template]:
    lists = [(label, re.findall(WORD, notice.lower()), mark) for label, notice, mark in templates]
    return [_Template(label, frozenset(words), mark, math.ceil(threshold * len(set(words)) - 1e-9), len(words))
            for label, words, mark in lists]


def _strings(words) -> Column:
    return F.array(*map(F.lit, sorted(words)))


def _word_table(docs: DataFrame, phrases: dict[str, str], templates: list[_Template]) -> DataFrame:
    """What one pass over the texts tells: (doc_id, n_words, places, held, words).

    ``held`` are the template words in the text. Only where they are enough for some
    template can a block match it, so only there ``words``, all words of the text, is kept.
    """
    enough = reduce(or_, (F.size(F.array_intersect("held", _strings(t.words))) >= t.need for t in templates))
    found = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), phrase_places(F.col("words"), phrases).alias("places"),
        F.array_intersect("words", _strings(frozenset().union(*(t.words for t in templates)))).alias("held"), "words")
    return checkpoint(found.withColumn("words", F.when(enough, F.col("words"))), "license_words")


def _ordered_templates(table: DataFrame, templates: list[_Template]):
    """All template words, rarest first by document count, and the prefix postings as a small table."""
    vocabulary = frozenset().union(*(t.words for t in templates))
    counts = dict(table.select(F.explode("held").alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    postings = []
    for t in templates:
        ranked = sorted(t.words, key=order.index)
        postings += [F.struct(F.lit(word).alias("word"), F.lit(t.label).alias("label"), F.lit(t.need).alias("need"),
                              F.array(*map(F.lit, ranked)).alias("template"), F.lit(t.mark).alias("mark"))
                     for word in ranked[:len(ranked) - t.need + 1]]
    return order, table.sparkSession.range(1).select(F.inline(F.array(*postings)))


def _around(words: Column, i: Column, reach: int) -> Column:
    """The words up to ``reach`` places around place ``i``, across line breaks."""
    return F.slice(words, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1)


def _template_matches(table: DataFrame, templates: list[_Template], threshold: float) -> DataFrame:
    """(doc_id, label, score) of the best block per document and label that reaches ``threshold``.

    Templates are parameters, so their postings are small enough to broadcast.
    """
    order, postings = _ordered_templates(table, templates)
    firsts = sorted({r["word"] for r in postings.select("word").collect()})
    reach = 2 * max(t.length for t in templates)
    places = F.filter(F.sequence(F.lit(0), F.size("all") - 1), lambda i: F.get("all", i).isin(firsts))
    # Blocks are cut one by one from the places, so a text that repeats such a word never holds all of them at once.
    blocks = (table.where("words is not null").select("doc_id", F.concat("words", F.array(F.lit(""))).alias("all"))
              .select("doc_id", "all", F.explode(places).alias("place"))
              .select("doc_id", _around(F.col("all"), F.col("place"), reach).alias("block"))
              .select("doc_id", "block", F.array_intersect(F.array(*map(F.lit, order)), "block").alias("words")))
    shared = blocks.select("doc_id", "block", "words", F.posexplode("words").alias("position", "word"))
    pairs = (shared.join(F.broadcast(postings), "word")
             .where(F.size("words") - F.col("position") >= F.col("need"))
             .withColumn("score", F.size(F.array_intersect("words", "template")) / F.size("template")))
    marked = F.rlike(F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" ")), F.col("mark"))
    return (pairs.where((F.col("score") >= threshold - 1e-9) & marked)
            .groupBy("doc_id", "label").agg(F.max("score").alias("score")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
         templates=TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence statements of every document: (doc_id, n_words, places, matches).

    ``places`` holds (start, label) of each phrase occurrence, start counted in
    words from 0. ``matches`` holds (label, score) of each label with a block
    that contains at least ``threshold`` of a template's words. Words are runs
    of digits, letters and non-ASCII signs after lower-casing A to Z. A null
    text has no words. Rows that repeat an id keep their own counts and places
    and share the matches of all of them.
    """
    low = docs.select(F.col(id_col).alias("doc_id"),
                      F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER).alias("text"))
    sets = _read(templates, threshold)
    table = _word_table(low, phrases, sets)
    matches = (_template_matches(table, sets, threshold).groupBy("doc_id")
               .agg(F.array_sort(F.collect_list(F.struct("label", "score"))).alias("matches"))
               .withColumnRenamed("doc_id", "match_id"))
    return (table.join(matches, F.col("doc_id").eqNullSafe(F.col("match_id")), "left")
            .select("doc_id", "n_words", "places",
                    F.coalesce("matches", F.array().cast("array<struct<label:string,score:double>>")).alias("matches")))
