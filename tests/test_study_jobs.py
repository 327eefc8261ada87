"""Study jobs without reference SQL, checked against brute-force versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.operators import enrich
from kinoscope.plans import preparation, tuning
from kinoscope.sources import tables


def test_recommendations_equal_scoring_every_pair(spark, small_dir, scratch_dir):
    got = tuning.top_n_recommendations(spark, small_dir, out_dir=f"{scratch_dir}/recs")
    study = tuning.Study.of(spark, small_dir)
    items = enrich.catalogue(tables.movies(spark, small_dir)).select("item_id", fn.release_year("title").alias("year"))
    items = items.join(study.effects_of("item", "item_id", "b_item"), "item_id") \
        .join(study.effects_of("year", "year", "b_year").withColumn("year", F.col("year").cast("int")), "year")
    week = study.effects_of("week", "week_day", "b_week").orderBy(F.col("week_day").desc()).limit(1)
    users = study.effects_of("user", "user_id", "b_user")
    rated = study.dev.select("user_id", "item_id")
    pairs = users.crossJoin(items).join(rated, ["user_id", "item_id"], "left_anti") \
        .crossJoin(study.mu).crossJoin(week.select("b_week"))
    scored = pairs.select("user_id", "item_id",
                          (F.col("mu") + F.col("b_week") + F.col("b_year") + F.col("b_item") + F.col("b_user"))
                          .alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    want = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 10)
    got_rows = {(r["user_id"], r["rank"]): (r["item_id"], round(r["score"], 9)) for r in got.collect()}
    want_rows = {(r["user_id"], r["rank"]): (r["item_id"], round(r["score"], 9)) for r in want.collect()}
    assert got_rows == want_rows


def test_leaderboard_has_eight_ordered_steps(spark, small_dir, scratch_dir):
    board = tuning.model_leaderboard(spark, small_dir, out_dir=f"{scratch_dir}/board").orderBy("step").collect()
    assert [r["method"] for r in board] == ["mean", "item", "item_user", "regularized", "week", "week_year",
                                            "retuned", "final"]
    assert [r["evaluated_on"] for r in board] == ["test"] * 3 + ["cv"] * 4 + ["validation"]
    assert all(r["rmse"] is not None for r in board)
    # Each tuning stage's best rmse is its curve's minimum.
    study = tuning.Study.of(spark, small_dir)
    for step, curve in zip(range(4, 8), [study.lambda_curve, study.week_curve, study.year_curve,
                                         study.final_lambda_curve]):
        best = curve.agg(F.min("rmse")).first()[0]
        assert abs(board[step - 1]["rmse"] - best) < 1e-12
        assert curve.where("is_best").count() == 1


def test_final_evaluation_scores_every_prepared_row(spark, small_dir, scratch_dir):
    row = tuning.final_evaluation(spark, small_dir, out_dir=f"{scratch_dir}/final").first()
    assert row["n_scored"] == row["n_validation"] > 0
    assert 0 < row["rmse"] < 2


def test_cleaning_accounts_for_every_row(spark, odd_dir, scratch_dir):
    kept = preparation.clean_ratings(spark, odd_dir, f"{scratch_dir}/clean").count()
    dropped = {r.reason: r.n for r in spark.read.parquet(f"{scratch_dir}/clean/dropped").collect()}
    assert set(dropped) == {"null key", "null ts", "bad rating", "superseded"}
    assert kept + sum(dropped.values()) == spark.read.parquet(f"{odd_dir}/ratings.parquet").count()
