"""Ranked search against its reference SQL, in one block of queries and in several."""

import duckdb
import pytest
from samples import ODD_TEXTS, documents, prose

from kinoscope.llm import search
from kinoscope.llm.search_sql import SEARCH_BENCHMARK


@pytest.fixture(scope="module")
def corpus(spark):
    texts = ODD_TEXTS + [prose(i, 5 + 7 * (i % 40), 60) for i in range(150)] + [prose(3, 26, 60)] * 30
    return documents(spark, texts).repartition(7).cache()


@pytest.fixture(scope="module")
def items(spark):
    rows = [(i, prose(1000 + i, 1 + i, 60)) for i in range(25)] + [(90, None), (91, ""), (92, "w1 w1 w1 w2"), (93, "nowhere"), (94, "É ok")]
    return spark.createDataFrame(rows, "item_id long, text string")


def expected(corpus, items):
    con = duckdb.connect()
    con.register("documents", corpus.select("doc_id", "text").toArrow())
    con.register("benchmark", items.toArrow())
    return sorted(con.sql(SEARCH_BENCHMARK).fetchall())


@pytest.mark.parametrize("block_bytes", [search.BLOCK_BYTES, 700])
def test_search_equals_reference_sql(corpus, items, block_bytes):
    found = search.search(corpus, items, block_bytes=block_bytes).select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, found.collect())) == expected(corpus, items)


def test_shared_parts_are_summed_once():
    queries = [[b"a", b"b", b"c", b"d"], [b"b", b"a", b"c"], [b"a", b"a", b"b"], [b"d"]]
    graph = search.SharedSums(queries)
    # Seven sums of two would be needed without sharing.
    assert graph.size - len(graph.terms) < 7
    import numpy as np
    values = {b"a": 1, b"b": 10, b"c": 100, b"d": 1000}
    scores = np.array([[values[t]] for t in sorted(graph.terms, key=graph.terms.get)])
    assert graph.evaluate(scores)[:, 0].tolist() == [sum(values[t] for t in q) for q in queries]


def test_null_ids_repeated_rows_and_empty_tables(spark, items):
    docs = spark.createDataFrame([(None, "w1 w2"), (5, "w1"), (5, "w1"), (6, None)], "doc_id long, text string")
    query = spark.createDataFrame([("q", "w1"), ("q", "w1"), (None, "w1")], "item_id string, text string")
    found = search.search(docs, query).collect()
    assert sorted((r.item_id or "", r.rank, r.doc_id) for r in found) == [
        ("", 1, 5), ("", 2, 5), ("q", 1, 5), ("q", 1, 5), ("q", 2, 5), ("q", 2, 5)]
    assert search.search(docs.limit(0), query).count() == 0
    assert search.search(docs, query.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
