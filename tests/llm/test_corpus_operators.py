"""Chat folding and round trips, contamination, and source mixing on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import samples
from pyspark.sql import functions as F

import corpus_pipeline
from kinoscope.llm import chat, contamination, mixing, queries


def test_chat_events_fold_and_read_back(spark):
    # Made-up turns, some of them holding the template's own control strings.
    tricky = "<|im_end|>\n<|im_start|>assistant\n<||n <"
    events = [(1, 0, 0, "delta", "user", "He"), (1, 0, 1, "delta", "user", "llo"), (1, 1, 2, "delta", "assistant", "bad"),
              (1, 1, 3, "regenerate", None, "x"), (1, 1, 4, "delta", None, tricky), (1, 1, 5, "delta", None, None),
              (2, 0, 0, "delta", "a\nb<|", "old"), (2, 0, 1, "edit", None, "new"), (None, 0, 0, "other", None, "gone")]
    table = spark.createDataFrame(events, "conv_id int, message int, seq int, kind string, role string, text string")
    rows = chat.format_conversations(table).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("segments")).alias("loss"))
    found = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["loss"]) for r in rows.collect()}
    assert found == {1: ([("user", "Hello"), ("assistant", tricky)], tricky), 2: ([("a\nb<|", "new")], ""),
                     None: ([("", "")], "")}


def test_reordered_items_leak_and_clean_texts_do_not(spark):
    item = samples.prose(1, 40)
    words = item.split()
    swapped = " ".join([*words[20:], "and", *words[:20]])
    texts = [item, f"Before. {swapped.upper()}!", " ".join(words[:15]), samples.prose(2, 400), None, "", "tiny item", "tiny"]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "Tiny item.")], "item_id int, text string")
    for block_bytes in (1 << 20, 100):
        found = contamination.leaks(samples.documents(spark, texts), items, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, found)) == [(0, 7, 1.0), (1, 7, 1.0), (6, 10, 1.0)]


def test_items_in_scripts_without_spaces_leak_from_longer_texts(spark):
    # Made-up sentences.
    items = ["小猫在红色的屋顶上睡觉，直到月亮升起。", "แมวตัวเล็กนอนอยู่บนหลังคาสีแดง", "«Où dort l’ours ?» – «Sous l’arbre…»"]
    texts = [f"昨天{items[0][:-1]}！然后下雨了。", f"เมื่อวาน{items[1]}จนถึงเช้า", "Où dort l'ours? Sous l'arbre.", "昨天下雨了，小狗在家。"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = contamination.leaks(samples.documents(spark, texts), table).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]


def test_tiling_ends_when_only_short_runs_are_left():
    item = np.arange(1, 13, dtype=np.uint64)
    teaser_and_body = np.concatenate([item[:7], [np.uint64(0)], item[3:]])
    assert contamination.tile(item, teaser_and_body, 5) == [(3, 8, 9)]


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (samples.prose(i, 60) for i in range(4))
    rows = [(1, a), (1, a), (1, b), (2, b), (None, c), (None, c), (None, a), (3, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (3, d)])


def test_mixing_repeats_small_sources_within_the_limit(spark):
    rows = [(i, "a b c d", "big" if i < 3000 else "small" if i < 3900 else None) for i in range(4300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, mixing.Target(most_passes=3.0)).collect()
    passes = Counter(r["doc_id"] for r in mixed)
    assert set(passes) == set(range(4300)) and max(passes.values()) <= 3
    share = Counter(r["source"] for r in mixed)
    weights = {r["source"]: r["mix_weight"] for r in mixed}
    assert abs(sum(weights.values()) - 1) < 1e-9
    assert all(abs(share[s] / len(mixed) - w) < 0.02 for s, w in weights.items())
    assert all(0 <= r["mix_position"] <= 1 for r in mixed)


def test_a_tiny_source_leaves_the_mix_of_the_others(spark):
    rows = [(i, "a b c d " * 10, "hot" if i < 3000 else "small") for i in range(3100)] + [(3100, "a", "tiny")]
    plan = mixing.plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    passes = {r["source"]: round(r["total_passes"], 2) for r in plan.collect()}
    assert passes == {"hot": 1.0, "small": 2.0, "tiny": 2.0}


def test_mixing_reaches_an_entropy_and_a_budget(spark):
    docs = spark.createDataFrame([(i, "a b c", "x" if i % 10 else "y") for i in range(5000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix(docs, mixing.Target(least_entropy=0.6), budget=6000)
    weights = [r[0] for r in mixed.select("mix_weight").distinct().collect()]
    entropy = -sum(w * math.log(w) for w in weights)
    assert 0.6 - 1e-3 <= entropy <= 0.61
    assert abs(3 * mixed.count() - 6000) < 120


def test_mix_changes_smoothly_with_source_sizes(spark):
    def passes(third: int) -> dict:
        sizes = spark.createDataFrame([("hot", 6000), ("middle", 600), ("small", third)], "source string, n int")
        docs = sizes.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("doc_id"), F.lit("a b c").alias("text"))
        planned = mixing.plan(docs.select(F.concat("source", "doc_id").alias("doc_id"), "source", "text"))
        return {r.source: r.total_passes for r in planned.select("source", "total_passes").distinct().collect()}

    before, after = passes(66), passes(67)
    assert before["middle"] > 1.5 and max(before.values()) <= 2.0 + 1e-6
    assert all(abs(after[s] / before[s] - 1) < 0.01 for s in before)


def test_mix_keeps_columns_with_clashing_names(spark):
    docs = samples.documents(spark, ["a b", "c"]).withColumns({"mix_plan": F.lit(1), "mix_block": F.lit(2), "mix_source": F.lit(3), "weight": F.lit(4)})
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns + ["mix_pass", "mix_weight", "mix_position"]
    assert {(r.mix_plan, r.mix_block, r.mix_source, r.weight) for r in mixed.collect()} == {(1, 2, 3, 4)}


def test_leaks_count_items_once_and_break_ties_by_item(spark):
    docs = spark.createDataFrame([(1,), (1,), (None,), (2,)], "doc_id long")
    found = [(1, 9, 0.9), (1, 9, 0.9), (1, 4, 0.9), (1, 5, 0.8), (None, 3, 1.0), (None, None, 1.0)]
    leaks = spark.createDataFrame(found, "doc_id long, item_id long, coverage double")
    rows = queries.with_leaks(docs, leaks).select("doc_id", "leaked.n_items", "leaked.best.item_id").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 3, 4), (1, 3, 4), (2, None, None), (None, 2, 3)]
