"""The streaming ingest ends with exactly the daily job's rows, across a restart."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from kinoscope.plans import ingest
from kinoscope.streaming import rating_stream
from kinoscope.sources.tables import RATING_LINES_SCHEMA

# Made-up delivery lines for the test, including a header, bad fields and redelivered copies.
BATCHES = {
    0: ["userId::movieId::rating::timestamp", "1::10::4::1222800000", "2::10::3.5::1222800100\r",
        "3::20::four::1222800200"],
    1: ["1::10::4::1222800000", "4::30::5::1222886400", " 5 :: 30 :: 2 :: 1222886500", "6::30::9::1222886600"],
    2: ["4::30::5::1222886400", "7::40::1.5::1215000000", "8::40::3::", "9::50::2,5::1222972800"],
}


def _lines(spark):
    rows, line_id = [], 0
    for batch, texts in BATCHES.items():
        arrived = dt.datetime(2008, 10, 2 + batch, 6, 0, 0)
        for text in texts:
            line_id += 1
            rows.append((line_id, batch, arrived, text))
    return spark.createDataFrame(rows, RATING_LINES_SCHEMA)


def _land(lines, landing, batches):
    lines.where(F.col("batch").isin(batches)).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ingest.ACCEPTED_COLUMNS).collect())


def test_stream_equals_daily_job_across_restart(spark, scratch_dir):
    lines = _lines(spark)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(lines, landing, [0, 1])
    rating_stream.start_rating_stream(spark, landing, out, ckpt).awaitTermination()
    _land(lines, landing, [2])
    rating_stream.start_rating_stream(spark, landing, out, ckpt).awaitTermination()
    streamed = rating_stream.accepted_rows(spark, out)
    daily = ingest.ingest_rating_batches(spark, lines, f"{scratch_dir}/daily")
    assert _rows(streamed) == _rows(daily)
    assert sorted(r["line_id"] for r in streamed.collect()) == [2, 3, 6, 7, 10]


def _weeks(df):
    return {str(r["week"]): (r["n_lines"], r["n_late"], r["mean_rating"]) for r in df.collect()}


def test_weekly_counts_survive_a_replayed_micro_batch(spark, scratch_dir):
    landing, out, weekly = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/weekly"
    _land(_lines(spark), landing, [0, 1, 2])
    rating_stream.start_rating_stream(spark, landing, out, f"{scratch_dir}/ckpt").awaitTermination()
    rating_stream.start_weekly_counts(spark, out, weekly, f"{scratch_dir}/wckpt").awaitTermination()
    first = _weeks(rating_stream.weekly_counts(spark, weekly))
    assert sum(n for n, _, _ in first.values()) == 5
    assert sum(late for _, late, _ in first.values()) == 1
    # Without its record of the micro-batch, the restarted ingest replays it and writes new files.
    shutil.copytree(f"{scratch_dir}/ckpt", f"{scratch_dir}/ckpt2", ignore=lambda d, names: [
        n for n in names if d.endswith("commits")])
    rating_stream.start_rating_stream(spark, landing, out, f"{scratch_dir}/ckpt2").awaitTermination()
    rating_stream.start_weekly_counts(spark, out, weekly, f"{scratch_dir}/wckpt").awaitTermination()
    assert _weeks(rating_stream.weekly_counts(spark, weekly)) == first


def test_resumed_ingest_goes_on_after_the_last_group(spark, scratch_dir):
    lines = _lines(spark)
    whole = ingest.ingest_rating_batches(spark, lines, f"{scratch_dir}/whole")
    ingest.ingest_rating_batches(spark, lines, f"{scratch_dir}/parts", max_batches=1)
    parts = ingest.ingest_rating_batches(spark, lines, f"{scratch_dir}/parts", batches_per_group=1)
    assert _rows(parts) == _rows(whole)
    rejected = {(r["line_id"], r["reason"]) for r in spark.read.parquet(f"{scratch_dir}/parts/quarantine").collect()}
    assert rejected == {(1, "parse"), (4, "parse"), (5, "duplicate"), (8, "range"), (9, "duplicate"), (11, "parse"),
                        (12, "parse")}
    counts = {(r["batch"], r["outcome"]): r["n"] for r in spark.read.parquet(f"{scratch_dir}/parts/counts").collect()}
    assert counts == {(0, "parse"): 2, (0, "accepted"): 2, (1, "duplicate"): 1, (1, "accepted"): 2, (1, "range"): 1,
                      (2, "duplicate"): 1, (2, "accepted"): 1, (2, "parse"): 2}
