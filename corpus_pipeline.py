"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a DataFrame. ``run`` writes each stage's result as
Parquet in the shared folder and reads it back for the next one, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm import contamination, mixing, personal_data, queries, simhash
from kinoscope.session import checkpoint

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are unlikely to have the best quality grade."""
    bad = queries.grade_documents(spark, docs, folder).where(~F.col("kept")).select("doc_id").distinct()
    return _documents(_without(docs, bad))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest id; null ids come last.

    Ids can be missing or repeated, so rows are told apart by a number of their own.
    """
    rows = checkpoint(_documents(docs).withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), shingle=3, radius=3, id_col="place")
    copies = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select("doc_id.row")
    return _documents(rows.join(copies, "row", "left_anti"))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _documents(_without(docs, contamination.leaks(docs, items).select("doc_id").distinct()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the kind of personal data, such as [EMAIL], in the place of the data itself."""
    clean = personal_data.redact_texts(docs)
    return _documents(clean.withColumn("n_chars", F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources, so that the hot source weighs less; keeps every document."""
    return mixing.mix(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmarks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those in ``ids``. Documents with a null id always stay."""
    return docs.join(ids, "doc_id", "left_anti")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder`` and returns the training mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder), f"corpus_{name}")
    return docs
