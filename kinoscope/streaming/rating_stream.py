"""Structured Streaming ingestion of rating lines.

Delivery files land in a folder; each micro-batch reads the files that landed
since the last one and applies the daily job's validation and
de-duplication. Each micro-batch writes its accepted rows and quarantined
lines into folders named by the micro-batch id, overwriting them when a
restarted query replays that id, so a stop at any point neither loses nor
repeats a line. A text is a duplicate when an earlier micro-batch accepted
it, or a smaller line_id carries it within the same micro-batch.

A second stream reads the accepted rows and keeps one small table of weekly
sums per ingest micro-batch. When a replayed ingest micro-batch writes its
files again, its weekly sums are replaced, so no line counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kinoscope.functions import columns as fn
from kinoscope.plans.ingest import ACCEPTED_COLUMNS, LATE_AFTER_SECONDS, first_copies, validate_rating_lines
from kinoscope.sources.tables import RATING_LINES_SCHEMA, read_if_written

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("text_key", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


WEEKLY_SCHEMA = "week date, n_lines bigint, n_late bigint, stars double, epoch bigint"


def accept_micro_batch(out_dir: str):
    """foreachBatch function: validate, de-duplicate and write one micro-batch."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checked = validate_rating_lines(batch).withColumn("text_key", F.sha2(F.col("line"), 256))
        earlier = read_if_written(spark, f"{out_dir}/accepted", ACCEPTED_SCHEMA)
        earlier = earlier.where(F.col("epoch") < F.lit(epoch_id)) if earlier is not None else None
        marked = first_copies(checked.where(F.col("reason").isNull()), earlier)
        marked = marked.persist()
        marked.where(F.col("is_first")).select(*ACCEPTED_COLUMNS, "text_key") \
            .write.mode("overwrite").parquet(f"{out_dir}/accepted/epoch={epoch_id}")
        rejected = checked.where(F.col("reason").isNotNull()).select("line_id", "batch", "reason").unionByName(
            marked.where(~F.col("is_first")).select("line_id", "batch", F.lit("duplicate").alias("reason")))
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch_id}")
        marked.unpersist()

    return run


def start_rating_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts ingesting delivery files from ``landing_dir`` into ``out_dir``.

    A limit of files per micro-batch bounds the work on a backlog, but then
    the files' times decide which copy of a redelivered line comes first.
    """
    reader = spark.readStream.schema(RATING_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    writer = source.writeStream.foreachBatch(accept_micro_batch(out_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def accepted_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every accepted line written so far."""
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{out_dir}/accepted").select(*ACCEPTED_COLUMNS)


def weekly_sums(accepted: DataFrame, *keys: str) -> DataFrame:
    """Per rating week: accepted lines, late lines (rated over a week before arrival), sum of stars."""
    lag = F.unix_seconds(F.col("arrived_at")) - F.col("ts")
    return accepted.groupBy(fn.round_to_week("ts").alias("week"), *keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(lag > LATE_AFTER_SECONDS).alias("n_late"),
        F.sum("rating").alias("stars"))


def _sum_micro_batch(accepted_dir: str, out_dir: str):
    """foreachBatch function: sums up anew every ingest micro-batch that has new files."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        epochs = [r["epoch"] for r in batch.select("epoch").distinct().collect()]
        accepted = batch.sparkSession.read.schema(ACCEPTED_SCHEMA).parquet(f"{accepted_dir}/accepted")
        weekly_sums(accepted.where(F.col("epoch").isin(epochs)), "epoch").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{out_dir}/weekly")

    return run


def start_weekly_counts(spark: SparkSession, accepted_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Streams the accepted rows of ``accepted_dir`` into weekly sums under ``out_dir``."""
    source = spark.readStream.schema(ACCEPTED_SCHEMA).option("ignoreMissingFiles", True) \
        .parquet(f"{accepted_dir}/accepted")
    query = source.writeStream.foreachBatch(_sum_micro_batch(accepted_dir, out_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return query.start()


def weekly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines, late lines and mean rating per week, over all micro-batches so far."""
    sums = read_if_written(spark, f"{out_dir}/weekly", T.StructType.fromDDL(WEEKLY_SCHEMA))
    if sums is None:
        sums = spark.createDataFrame([], WEEKLY_SCHEMA)
    return sums.groupBy("week").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_late").alias("n_late"),
                                    (F.sum("stars") / F.sum("n_lines")).alias("mean_rating"))
