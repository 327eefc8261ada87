"""The prefix trie against one built in memory; all turns are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinoscope.llm import prefixes, queries


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children, nodes = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in sorted(members, key=len, reverse=True):
        own = children[path]
        saved = sum(nodes[c][6] for c in own) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        parent = min(members[path[:-1]]) if path else None
        nodes[path] = (min(members[path]), len(path), parent, len(members[path]), len(own), sum(nodes[c][5] for c in own) or 1,
                       saved, sorted(c for c in members[path] if len(conversations[c]) == len(path)))
        if path:
            children[path[:-1]].append(path)
    return sorted(nodes.values(), key=str)


def found_trie(trie: prefixes.Trie) -> list[tuple]:
    ends = defaultdict(list)
    for row in trie.ends.orderBy("conv_id", "depth", "part").collect():
        ends[row.conv_id, row.depth] += row.ends
    return sorted(((*row, ends[row.conv_id, row.depth]) for row in trie.nodes.collect()), key=str)


@pytest.mark.parametrize("partitions", [1, 13])
def test_trie_equals_one_built_in_memory(spark, partitions):
    draw = random.Random(partitions)
    texts = ["", "ja", "nein", "é" * 9, "hm"]
    conversations = {c: [(draw.choice("ua"), draw.choice(texts)) for _ in range(draw.randrange(7))] for c in range(-20, 300)}
    # A group of copies and a common opening that many tasks share, and one long conversation.
    conversations |= {c: [("u", "same"), ("a", "answer")] + [("u", "more")] * (c % 5 == 0) for c in range(1000, 1400)}
    conversations[2000] = [("u", "same")] * 900
    rows = [(c, t if t else None, r, x or None, "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").orderBy(F.rand(1))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found_trie(prefixes.build(turns, ids)) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_queue_keeps_its_order_when_it_spills():
    draw = random.Random(1)
    queue = prefixes.SpillingQueue(limit=10)
    messages = [(draw.randrange(9), b"%d" % draw.randrange(3), i, ("row",)) for i in range(500)]
    for message in messages:
        queue.push(message)
    assert [m for a in range(9) for b in (b"0", b"1", b"2") for m in queue.take((a, b))] == sorted(messages)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "a"), (None, 0, "u", "b")], schema)
    assert found_trie(prefixes.build(rows)) == plain_trie({1: [("u", "a")] * 2})
    assert queries.describe_trie(prefixes.build(rows.limit(0))).collect() == []
