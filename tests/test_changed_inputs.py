"""Stages follow their input tables, and year models score every covered row."""

from __future__ import annotations

from pyspark.sql import functions as F

from kinoscope.operators import tuning
from kinoscope.plans import base, modeling


def test_appended_ratings_change_every_stage(spark, small_dir, tmp_path):
    ratings = spark.read.parquet(f"{small_dir}/ratings.parquet")
    ratings.where("user_id % 2 = 0").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.read.parquet(f"{small_dir}/movies.parquet").write.parquet(f"{tmp_path}/movies.parquet")
    sizes = lambda: (base.holdout(spark, str(tmp_path)).count(), modeling.split_rows(spark, str(tmp_path))[0].count())
    before = sizes()
    assert sizes() == before
    ratings.where("user_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/ratings.parquet")
    assert all(b > a for a, b in zip(before, sizes()))


def test_year_models_score_all_covered_rows(spark):
    # Users 1 to 30 rate dated items; user 31 and week 70 otherwise occur only with undated items.
    rows = [(u, i, float(1 + (u * i) % 5), 7 * (u % 9), 1990 + i % 6, 1 + (u + i) % 5)
            for u in range(1, 31) for i in range(1, 13)]
    rows += [(31, 20, 3.0, 70, None, f) for f in range(1, 6)] + [(31, 1, 4.0, 70, 1991, 1)]
    cv = spark.createDataFrame(rows, "user_id long, item_id long, rating double, week_day int, year int, fold int")
    cv = cv.withColumn("covered", F.col("year").isNotNull())
    errors = tuning.fold_errors(cv, [modeling.full_chain(5.0, (0.9, 1), (0.9, 1))], 5, drop_null_year=True).collect()
    assert sum(e["n"] for e in errors) == cv.where("covered").count()
    assert all(e["rmse"] is not None for e in errors)


def test_factor_model_takes_ids_beyond_32_bits(spark, small_dir, tmp_path):
    big = 1 << 40
    spark.read.parquet(f"{small_dir}/ratings.parquet").withColumns(
        {"user_id": F.col("user_id") + big, "item_id": F.col("item_id") + big}).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.read.parquet(f"{small_dir}/movies.parquet").withColumn("item_id", F.col("item_id") + big) \
        .write.parquet(f"{tmp_path}/movies.parquet")
    additive, factored = sorted(modeling.matrix_factorization(spark, str(tmp_path)).collect(), key=lambda r: r["model"])
    assert additive["n"] == factored["n"] > 0
    assert 0 < factored["rmse"] < 1.5 * additive["rmse"]
