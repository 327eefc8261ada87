"""Ranked lexical search: the best documents for every query of a stated set.

Queries share words, and often whole sets of words. Their common parts are
mined once: each query is the list of its terms, the commonest first, and
neighbours that occur side by side in several lists become one node, again and
again, until every query is a single node. The nodes form a graph in which each
is the sum of two others. For a batch of documents, the score of every term and
of every shared part is computed once, and all queries that need it build on it.

A first pass over the documents keeps only how often each holds the queries'
terms. Corpus statistics and scores both come from that small table. Every task
passes on its own best documents per query, so little is left to rank at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.llm.batches import map_texts
from kinoscope.session import checkpoint

#: Terms are runs of ASCII digits and letters and of all non-ASCII characters; only A to Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Queries are searched in blocks of about this many bytes of text; each block takes a pass of its own.
BLOCK_BYTES = 4 * 1024 * 1024
#: Scores that a task holds at once: the documents of a step times the nodes of the graph.
CELLS = 1 << 21


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


class SharedSums:
    """The graph of sums by which a block of queries is evaluated.

    Nodes 0 to ``len(terms) - 1`` are the terms. ``steps`` holds the others by
    rising level as (first new node, left parts, right parts). ``answers`` names
    the node of each query.
    """

    def __init__(self, queries: list[list[bytes]]):
        held = Counter(term for query in queries for term in set(query))
        self.terms = {term: i for i, term in enumerate(sorted(held, key=lambda t: (-held[t], t)))}
        self.size = len(self.terms)
        self.steps: list[tuple[int, np.ndarray, np.ndarray]] = []
        lists = [sorted(map(self.terms.get, query)) for query in queries]
        while any(len(nodes) > 1 for nodes in lists):
            lists = self._merged(lists)
        self.answers = np.array([nodes[0] for nodes in lists], np.int64)

    def _merged(self, lists: list[list[int]]) -> list[list[int]]:
        """One level more: neighbours shared by several lists become nodes, and once there are none, all neighbours."""
        uses = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:]))
        least = 2 if max(uses.values()) > 1 else 1
        made: dict[tuple[int, int], int] = {}
        merged = []
        for nodes in lists:
            out, i = [], 0
            while i < len(nodes):
                pair = tuple(nodes[i:i + 2])
                if uses[pair] >= least and uses[pair] >= uses[tuple(nodes[i + 1:i + 3])]:
                    out.append(made.setdefault(pair, self.size + len(made)))
                    i += 2
                else:
                    out.append(nodes[i])
                    i += 1
            merged.append(out)
        left, right = np.array(list(made), np.int64).T
        self.steps.append((self.size, left, right))
        self.size += len(made)
        return merged

    def evaluate(self, term_scores: np.ndarray) -> np.ndarray:
        """Scores per query and document from scores per term and document; every shared part is summed once."""
        sums = np.empty((self.size, term_scores.shape[1]), np.int64)
        sums[:len(self.terms)] = term_scores
        for first, left, right in self.steps:
            np.add(sums[left], sums[right], out=sums[first:first + len(left)])
        return sums[self.answers]


def _occurrences(ids: list, texts: list, terms: dict[bytes, int]) -> dict[str, list]:
    """Per document: its number of terms, and which query terms it holds how often."""
    out = {"doc_id": ids, "n": [], "held": [], "times": []}
    for text in texts:
        words = terms_of(text)
        codes = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
        held, times = np.unique(codes[codes >= 0], return_counts=True)
        out["n"].append(len(words))
        out["held"].append(held)
        out["times"].append(times.astype(np.int32))
    return out


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best (query, score, document) rows of every query, equal scores by rising document id."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], score[place < k], doc[place < k]


def _rank(batches: Iterator[pa.RecordBatch], graph: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int,
          k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of a task for every query."""
    step = max(1, CELLS // graph.size)
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = np.zeros(len(graph.answers), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            ids, n, held, times = batch.slice(start, step).columns
            sizes = np.asarray(held.value_lengths())
            terms, tf = np.asarray(held.flatten()), np.asarray(times.flatten()).astype(np.int64)
            length = 25 + 75 * np.asarray(n) * n_docs // n_terms
            scores = np.zeros((len(graph.terms), len(ids)), np.int64)
            doc = np.repeat(np.arange(len(ids)), sizes)
            scores[terms, doc] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            totals = graph.evaluate(scores)
            query, doc = np.nonzero((totals > 0) & (totals >= least[:, None]))
            new = query, totals[query, doc], np.asarray(ids)[doc]
            found = _best(*(np.concatenate(pair) for pair in zip(found, new)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(least)) == k)
            least[full] = found[1][np.searchsorted(found[0], full, "right") - 1]
    yield pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[2]), pa.array(found[1])],
                                     names=["query", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: (query_id_col, rank, doc_id, score).

    A term weighs more the fewer documents hold it, counts less with every
    repetition in a document, and less in long documents; a query that repeats a
    term counts it as often. Scores are whole numbers, so they are the same in any
    partitioning, and equal ones rank by rising id.

    Document ids are whole numbers. Documents with a null id count in the
    statistics but are never found; repeated rows are documents of their own.
    Repeated queries each get their own answer, in repeated rows. Null and empty
    texts have no terms, so they find nothing and are never found.
    """
    stated = queries.select(F.col(query_id_col).alias("name"), F.col(query_text_col).alias("words")).where("words is not null")
    size = stated.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    answers = []
    for block in range(blocks):
        own = [(name, terms) for name, text in stated.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == block).collect()
               if (terms := terms_of(text))]
        if own:
            answers.append(_search_block(docs, own, stated.schema["name"].dataType.simpleString(), k, id_col, text_col))
    out = (reduce(DataFrame.unionByName, answers) if answers else
           stated.limit(0).selectExpr("name", "0 as rank", "0L as doc_id", "0L as score"))
    return out.withColumnRenamed("name", query_id_col)


def _search_block(docs: DataFrame, queries: list[tuple], name_type: str, k: int, id_col: str, text_col: str) -> DataFrame:
    graph = SharedSums([terms for _, terms in queries])
    counted = checkpoint(map_texts(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text",
        "doc_id long, n long, held array<int>, times array<int>", partial(_occurrences, terms=graph.terms)), "term_counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = dict(counted.select(F.explode("held").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1)))
                        for i in range(len(graph.terms))], np.int64)
    rank = partial(_rank, graph=graph, weights=weights, n_docs=n_docs, n_terms=n_terms or 1, k=k)
    found = counted.where("doc_id is not null and size(held) > 0").mapInArrow(rank, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(queries)], f"query int, name {name_type}")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # The names belong to one block of queries, whose size is bounded.
    return checkpoint(best.join(F.broadcast(names), "query").select("name", "rank", "doc_id", "score"), "found")
