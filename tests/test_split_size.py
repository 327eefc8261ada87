"""Splits of large tables: what they shuffle and store per rating stays small, and the draw stays exact."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from kinoscope.operators import cleaning, splits, tuning
from kinoscope.plans import base, modeling


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _ratings(spark):
    return spark.range(20_000).select((F.col("id") % 997).alias("user_id"), F.col("id").alias("item_id"),
                                      (1 + F.col("id") % 7 / 2).cast("double").alias("rating"))


def test_draw_equals_the_ranked_split(spark):
    ratings = _ratings(spark)
    for p in (0.0, 0.1, 0.25, 1.0):
        ranked = splits.stratified_split(ratings, p, 7).where("drawn").select("user_id", "item_id")
        drawn = splits.draw(ratings, p, 7).where("drawn").select("user_id", "item_id")
        assert sorted(drawn.collect()) == sorted(ranked.collect())
    assert splits.draw(ratings, 0.1, 7).count() == 20_000


def test_no_hash_is_shuffled(spark):
    """Below every shuffle of ratings, hashes serve only to find the row's bucket."""
    plan = _plan(splits.stratified_folds(_ratings(spark), 5, 7))
    below = plan[plan.index("REPARTITION_BY_COL"):]
    assert "md5" in plan and not any("md5" in line and "conv(" not in line for line in below.splitlines())


def test_stored_holdout_has_no_texts(spark, small_dir):
    assert not {"title", "genres"} & set(base.split_ratings(spark, small_dir).columns)
    assert {"title", "genres"} <= set(base.holdout(spark, small_dir).columns)


def test_candidates_share_one_shuffle_by_user(spark, small_dir):
    cv = base.cv_table(base.model_rows(spark, small_dir))
    assert "Exchange" not in _plan(cv.groupBy("user_id").count())
    lazily = splits.fold_coverage(cv.drop("covered"), base.COVERAGE_KEYS, base.N_FOLDS)
    assert sorted(cv.collect(), key=str) == sorted(lazily.select(cv.columns).collect(), key=str)
    chain = [modeling.week_chain(4.0, 0.9, 1)]
    errors = [{r["f"]: (r["n"], round(r["rmse"], 9)) for r in tuning.fold_errors(cv, chain, base.N_FOLDS, cells=cells).collect()}
              for cells in (None, tuning.rating_cells(cv))]
    assert errors[0] == errors[1]


def test_only_drawn_ratings_are_written_twice(spark, monkeypatch):
    written = []
    monkeypatch.setattr(splits, "checkpoint", lambda df, name, store=splits.checkpoint: written.append(stored := store(df, name)) or stored)
    split = splits.holdout_with_return(_ratings(spark), 0.1, 1)
    assert split.count() == 20_000 and "Exchange" not in _plan(split.select("user_id", "split"))
    assert 20_000 < sum(df.count() for df in written) < 23_000


def test_clean_ratings_of_a_user_stay_together(spark):
    rows = _ratings(spark).withColumn("ts", F.lit(1_000_000_000).cast("long"))
    clean = cleaning.clean_ratings(rows).ratings.select("user_id", F.spark_partition_id().alias("part"))
    assert clean.distinct().count() == 997


def test_rating_cells_take_one_shuffle(spark, monkeypatch):
    cv = _ratings(spark).withColumns({"week_day": F.lit(7), "year": F.lit(1990), "fold": F.lit(1)})
    plans = []
    monkeypatch.setattr(tuning, "checkpoint_by", lambda df, *_: plans.append(_plan(df)) or df)
    assert tuning.rating_cells(cv).count() == 20_000 and plans[0].count("Exchange") == 1
