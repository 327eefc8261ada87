"""The text jobs as queries of (spark, folder): each applies one operator to a whole table.

``folder`` holds documents.parquet and, where a job learns or compares,
labels.parquet or benchmark.parquet.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.llm import (chat, contamination, grading, language, licenses, mixing, personal_data, prefixes, repeats, rules, search,
                           simhash, token_files)
from kinoscope.session import checkpoint, fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that language models never learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    found = language.identify(docs, model)
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "rejected")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and all spans."""
    found = personal_data.scan(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS),
                        F.sha2(_joined_spans(base), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"),
                        F.array_min(F.transform("spans", lambda s: s["score"])).alias("least_score"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with a grade: 0 for low quality, 1 for toxic but well written, 2 for neither."""
    grade = (F.when(F.col("quality") == 0, 0).when(F.col("quality").isNull(), None)
             .when(F.col("toxic") == 1, 1).otherwise(2))
    graded = labels.select(F.col("doc_id"), grade.alias("grade")).where("grade is not null")
    return docs.select("doc_id", "text").join(graded, "doc_id")


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is likely enough of the best grade to keep."""
    return grade_documents(spark, _table(spark, folder, "documents"), folder)


def grade_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Grades ``docs`` by a model learned from the labels and documents of ``folder``."""
    model = grading.fit(graded_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
    return grading.grade(docs, model).withColumn("kept", F.col("top_probability") >= 0.4)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of fixed limits and learned rules."""
    found = checkpoint(rules.text_statistics(_table(spark, folder, "documents")), "text_statistics")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    learned = rules.rejected_by(rules.learn(found.join(labels, "doc_id")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & learned.isNull()).alias("kept"), learned.alias("rule"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document: phrase places, labels and how well the best one fits."""
    found = licenses.scan(_table(spark, folder, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    base = F.transform("places", lambda p: p["label"])
    label = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), label(base).alias("base_labels"),
        label(F.concat(base, F.transform("matches", lambda m: m["label"]))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0))).alias("score"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document covers, and whether it can stay."""
    docs = _table(spark, folder, "documents")
    found = contamination.leaks(docs, _table(spark, folder, "benchmark"))
    return with_leaks(docs.select("doc_id"), found).select(
        "doc_id", F.col("leaked").isNull().alias("kept"), F.coalesce("leaked.n_items", F.lit(0)).alias("n_items"),
        F.col("leaked.best.item_id").alias("item_id"), F.coalesce("leaked.best.coverage", F.lit(0.0)).alias("coverage"))


def with_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` with a struct ``leaked``: the number of different leaked items and the best covered one, or null.

    Of equally covered items the smallest id is named. Repeated rows count once.
    """
    best = F.max_by(F.struct("item_id", "coverage"), F.struct("coverage", F.col("item_id").isNotNull(), -F.col("place")))
    ranked = leaks.distinct().withColumn("place", F.row_number().over(Window.partitionBy("doc_id").orderBy("item_id")))
    best = ranked.groupBy(F.col("doc_id").alias("leaked_id")).agg(F.struct(
        F.count("*").alias("n_items"), best.alias("best")).alias("leaked"))
    return docs.join(best, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left").drop("leaked_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: one row per pass over a document, with its place in the reading order."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs).select("doc_id", "source", "mix_pass", "mix_weight", "mix_position")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def write_token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Writes the token ids of all documents to binary files; tells of each document what reads back from them.

    ``tokenizer_file`` is by default the lower-casing tokenizer of the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = fresh_dir(spark, "token_ids")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(_table(spark, folder, "documents"), path, tokenizer_file, end_id, separate_words=True)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def describe_transcripts(transcripts: DataFrame) -> DataFrame:
    """What reads back from formatted conversations: turns, loss text and length per conversation."""
    read = transcripts.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                              chat.read_loss_text(F.col("segments")).alias("loss"),
                              F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")


def describe_trie(trie: prefixes.Trie) -> DataFrame:
    """Nodes of a prefix trie, each with a digest of the comma-joined ids of the conversations that end there."""
    schema = "end_conv_id long, end_depth int, ends_sha256 string"
    ends = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    digests = ends.select("conv_id", "depth", F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids")).mapInArrow(_digests, schema)
    joined = trie.nodes.join(digests, (F.col("conv_id") == F.col("end_conv_id")) & (F.col("depth") == F.col("end_depth")), "left")
    return joined.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest per node; its rows follow each other, and only the state of the digest is kept between them."""
    node, digest, found = None, None, []
    for batch in chain(batches, [None]):
        rows = zip(*(c.to_pylist() for c in batch.columns)) if batch is not None else [(None, None, "")]
        for *own, ids in rows:
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                found.append((*node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), (pa.int64(), pa.int32(), pa.string()))),
                                             names=["end_conv_id", "end_depth", "ends_sha256"])
            found = []
