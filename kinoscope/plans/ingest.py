"""Ingestion of raw delivered lines: parsing, validation, quarantine, catalogue.

The daily rating job takes the pending delivery batches in order, in groups of
bounded size, and records each finished group. A rerun goes on after the last
recorded group; batches that were being written when a run stopped are
overwritten as a whole (dynamic partition overwrite), so no batch is lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.sources import lines, tables
from kinoscope.session import fresh_dir, reuse

# Ratings timed before 1995-01-01 00:00 UTC are clock errors.
EARLIEST_TS = 788918400
LATE_AFTER_SECONDS = 604800
#: Delivered lines that are handled in one go. A backlog of more is taken up in several groups of whole batches.
LINES_PER_GROUP = 100_000_000
ACCEPTED_COLUMNS = ["line_id", "batch", "user_id", "item_id", "rating", "ts", "arrived_at"]


def replace_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    return lines.tab_delimited(tables.rating_lines(spark, folder))


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    cast = lines.cast_rating_fields(tables.rating_lines(spark, folder))
    return cast.select("line_id", "user_id", "item_id", "rating", "ts", "n_fields")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return lines.parse_rating_lines(tables.rating_lines(spark, folder))


def split_fixed(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return lines.split_fixed_parts(tables.movie_lines(spark, folder), n)


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    return lines.split_catalogue_lines(tables.movie_lines(spark, folder))


def validate_rating_lines(raw: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a rejection reason ('parse' or 'range') or null."""
    cast = lines.cast_rating_fields(raw)
    in_range = (fn.is_half_star("rating") & (F.col("ts") >= F.lit(EARLIEST_TS))
                & (F.col("ts") <= F.unix_seconds(F.col("arrived_at").cast("timestamp"))))
    reason = F.when(~lines.parses(cast), F.lit("parse")).when(~in_range, F.lit("range"))
    return cast.withColumn("reason", reason)


def first_copies(valid: DataFrame, earlier_texts: DataFrame | None) -> DataFrame:
    """Marks the first (smallest line_id) copy of each text, unless an earlier run kept it.

    A text holds its rating time, so copies agree in ``ts``: earlier texts outside the times of ``valid``
    are not read. The rest are matched where they lie; only those that come again are kept.
    """
    by_text = Window.partitionBy("text_key").orderBy("line_id")
    ranked = valid.withColumn("_copy", F.row_number().over(by_text))
    if earlier_texts is not None:
        first, last = valid.agg(F.min("ts"), F.max("ts")).first()
        again = earlier_texts.where(F.col("ts").between(first, last)).select("text_key") \
            .join(valid.select("text_key"), "text_key", "left_semi")
        seen = again.distinct().withColumn("_seen", F.lit(True))
        ranked = ranked.join(seen, "text_key", "left")
    else:
        ranked = ranked.withColumn("_seen", F.lit(None).cast("boolean"))
    return ranked.withColumn("is_first", (F.col("_copy") == 1) & F.col("_seen").isNull()).drop("_copy", "_seen")


def pending_groups(lines: DataFrame, done: set[int], max_batches: int | None = None, most_batches: int | None = None,
                   most_lines: int = LINES_PER_GROUP) -> list[list[int]]:
    """The batches of ``lines`` that are not ``done``, in order, in groups of at most ``most_batches``.

    A group ends before it would exceed ``most_lines``, unless it is a single batch.
    """
    sizes = sorted((batch, n) for batch, n in lines.groupBy("batch").count().collect() if batch not in done)
    groups, held = [], 0
    for batch, n in sizes[:max_batches]:
        if not groups or held + n > most_lines or len(groups[-1]) == most_batches:
            groups.append([])
            held = 0
        groups[-1].append(batch)
        held += n
    return groups


def write_by_batch(df: DataFrame, path: str) -> None:
    """Overwrites the batch partitions present in ``df`` under ``path``, leaving the others.

    Rows are rebalanced by batch first, so each batch is written by one
    task (or, for a large batch, by as many as adaptive execution splits
    it into) instead of every task writing a small file for every batch.
    """
    df.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(path)


def ingest_rating_batches(spark: SparkSession, raw: DataFrame, out_dir: str, max_batches: int | None = None,
                          batches_per_group: int | None = None) -> DataFrame:
    """Runs the daily job over the pending batches of ``raw`` (in batch order).

    Writes accepted rows (``accepted``), rejected lines with their reason
    (``quarantine``) and line counts per batch and reason (``counts``), then
    records the group of batches as done (``progress``). ``max_batches`` stops
    after that many pending batches, as a run that ends early would.
    Returns all accepted rows written so far.
    """
    progress = tables.read_if_written(spark, f"{out_dir}/progress")
    done = {r["batch"] for r in progress.select("batch").distinct().collect()} if progress is not None else set()
    for group in pending_groups(raw, done, max_batches, batches_per_group):
        _ingest_group(spark, raw.where(F.col("batch").isin(group)), out_dir, done)
        done.update(group)
    if not done:
        return validate_rating_lines(raw).select(*ACCEPTED_COLUMNS).limit(0)
    return spark.read.parquet(f"{out_dir}/accepted").select(*ACCEPTED_COLUMNS)


def _ingest_group(spark: SparkSession, lines_of_group: DataFrame, out_dir: str, done: set[int]) -> None:
    checked = validate_rating_lines(lines_of_group).withColumn("text_key", F.sha2(F.col("line"), 256))
    earlier = spark.read.parquet(f"{out_dir}/accepted").where(F.col("batch").isin(list(done))) if done else None
    marked = first_copies(checked.where(F.col("reason").isNull()), earlier)
    outcome = checked.where(F.col("reason").isNotNull()).withColumn("is_first", F.lit(False)) \
        .unionByName(marked.withColumn("reason", F.when(~F.col("is_first"), F.lit("duplicate"))))
    outcome = outcome.persist()
    write_by_batch(outcome.where(F.col("is_first")).select(*ACCEPTED_COLUMNS, "text_key"), f"{out_dir}/accepted")
    write_by_batch(outcome.where(F.col("reason").isNotNull()).select("line_id", "batch", "reason"),
                   f"{out_dir}/quarantine")
    write_by_batch(outcome.groupBy("batch", F.coalesce("reason", F.lit("accepted")).alias("outcome"))
                   .agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/counts")
    outcome.select("batch").distinct().write.mode("append").parquet(f"{out_dir}/progress")
    outcome.unpersist()


def ingest_rating_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily job over every delivered batch; returns the accepted rows."""
    out_dir = out_dir or fresh_dir(spark, "rating_ingest")
    return ingest_rating_batches(spark, tables.rating_lines(spark, folder), out_dir)


def accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted rows, ingested once per application for all jobs that start from them."""
    return reuse(spark, "accepted_lines", folder, lambda: ingest_rating_lines(spark, folder), ("rating_lines",))


def late_lines_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: accepted lines, lines rated more than a week before arrival, worst lag."""
    accepted = accepted_lines(spark, folder)
    lag = F.unix_seconds(F.col("arrived_at").cast("timestamp")) - F.col("ts")
    return accepted.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("n_late"),
        (F.max(lag) / F.lit(86400)).alias("max_lag_days"))


def _check_catalogue_lines(raw: DataFrame) -> DataFrame:
    reason = F.when(F.col("item_id").isNull(), F.lit("id")).when(F.col("title") == "", F.lit("title"))
    return lines.split_catalogue_lines(raw).withColumn("reason", reason)


def build_catalogue(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue, quarantine) from raw catalogue lines.

    A line needs a numeric id and a non-empty title; per id the smallest
    line_id wins. Rejected lines carry reason 'id' or 'title'.
    """
    checked = _check_catalogue_lines(raw)
    accepted = checked.where(F.col("reason").isNull())
    first = F.min(F.struct("line_id", "title", "genres"))
    catalogue = accepted.groupBy("item_id").agg(first.alias("_f")).select(
        "item_id", F.col("_f.title").alias("title"), F.col("_f.genres").alias("genres"),
        fn.release_year(F.col("_f.title")).alias("year"))
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return catalogue, quarantine


def ingest_catalogue_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "catalogue_ingest")
    catalogue, quarantine = build_catalogue(tables.movie_lines(spark, folder))
    catalogue.write.parquet(f"{out_dir}/catalogue")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/catalogue")


def catalogue_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every catalogue line: accepted, without an id or title, or repeating an accepted id."""
    checked = _check_catalogue_lines(tables.movie_lines(spark, folder))
    per_item = checked.groupBy("reason", F.when(F.col("reason").isNull(), F.col("item_id")).alias("item_id")) \
        .agg(F.count(F.lit(1)).alias("n"))
    usable = F.col("reason").isNull()
    total = lambda rows, n: F.coalesce(F.sum(F.when(rows, n)), F.lit(0)).cast("bigint")
    outcomes = {"accepted": total(usable, 1), "id": total(F.col("reason") == "id", F.col("n")),
                "title": total(F.col("reason") == "title", F.col("n")), "repeated": total(usable, F.col("n") - 1)}
    counts = per_item.agg(*[n.alias(outcome) for outcome, n in outcomes.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(outcome).alias("outcome"), F.col(outcome).alias("n")) for outcome in outcomes])))


def upsert_catalogue(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The item catalogue after a delivery: delivered titles win, and delivered genres unless empty."""
    out_dir = out_dir or fresh_dir(spark, "merged_catalogue")
    old = tables.movies(spark, folder).distinct().select("item_id", F.struct("title", "genres").alias("old"))
    new = build_catalogue(tables.movie_lines(spark, folder))[0].select("item_id", F.struct("title", "genres").alias("new"))
    has_genres = F.coalesce(F.col("new.genres") != "", F.lit(False)) | F.col("old").isNull()
    merged = old.join(new, "item_id", "full").select(
        "item_id", "old", "new", F.when(F.col("new").isNull(), F.col("old.title")).otherwise(F.col("new.title")).alias("title"),
        F.when(has_genres, F.col("new.genres")).otherwise(F.col("old.genres")).alias("genres"))
    same = F.col("title").eqNullSafe(F.col("old.title")) & F.col("genres").eqNullSafe(F.col("old.genres"))
    status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "kept").when(same, "same").otherwise("changed")
    merged.select("item_id", "title", "genres", fn.release_year("title").alias("year"), status.alias("status")) \
        .write.parquet(f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue")
