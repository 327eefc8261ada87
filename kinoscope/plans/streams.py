"""The streaming jobs run over the stored delivery lines.

The lines land in delivery order, a few batches at a time, and the stream is
started again after each landing and goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.plans.ingest import pending_groups
from kinoscope.session import fresh_dir, reuse
from kinoscope.sources import tables
from kinoscope.streaming import rating_stream

BATCHES_PER_LANDING = 8


def _ingested(spark: SparkSession, folder: str) -> str:
    """Folder of the stream's results for the lines of ``folder``."""
    def run() -> str:
        root = fresh_dir(spark, "rating_stream")
        lines = tables.rating_lines(spark, folder)
        for group in pending_groups(lines, set(), None, BATCHES_PER_LANDING):
            lines.where(F.col("batch").isin(group)).write.mode("append").parquet(f"{root}/landing")
            rating_stream.start_rating_stream(spark, f"{root}/landing", f"{root}/out",
                                              f"{root}/checkpoint").awaitTermination()
        return root

    return reuse(spark, "rating_stream", folder, run, ("rating_lines",))


def stream_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rating lines, ingested as a stream."""
    return rating_stream.accepted_rows(spark, f"{_ingested(spark, folder)}/out")


def stream_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, late lines and mean rating per rating week, from the stream of accepted lines."""
    root = _ingested(spark, folder)
    rating_stream.start_weekly_counts(spark, f"{root}/out", f"{root}/weekly",
                                      f"{root}/weekly_checkpoint").awaitTermination()
    return rating_stream.weekly_counts(spark, f"{root}/weekly")
