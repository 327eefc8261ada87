"""Genre and rating-count effects on top of the final model, against plain means over single ratings."""

from collections import defaultdict
from math import floor, log2, sqrt

import pytest
from pyspark.sql import functions as F

from kinoscope.operators import models
from kinoscope.operators.models import GROUP
from kinoscope.plans import modeling, tuning
from kinoscope.sources import tables


def group_means(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row["left"])
    return {g: sum(v) / len(v) for g, v in groups.items() if g}


def test_added_effects_equal_means_over_ratings(spark, small_dir):
    found = {(r.model, r.fold): r for r in tuning.next_effects_study(spark, small_dir).collect()}
    assert len(found) == 20
    study = tuning.Study.of(spark, small_dir)
    best = study.final_lambda_curve.where("is_best").first()["rmse"]
    assert found["final", 1].cv_rmse == pytest.approx(best, abs=1e-12)
    genres = {r.item_id: r.genres for r in tables.movies(spark, small_dir).collect()}
    fold = 2
    chain = modeling.full_chain(study.final_lambda, study.best_week, study.best_year)
    rows = study.cv.withColumn(GROUP, F.lit(0))
    train, others = rows.where(f"fold <> {fold} and year is not null"), rows.where(f"fold <> {fold}")
    fit = models.fit_chain(train, [chain], lambda key: others.where(F.col(key).isNotNull()).select(GROUP, key).distinct())
    left = lambda df: [{"item": r.item_id, "left": r.rating - r.pred0} for r in models.predict_chain(fit, df).collect()]
    fitted, scored = left(train), left(rows.where(f"fold = {fold} and covered"))
    counts = defaultdict(int)
    for row in fitted:
        counts[row["item"]] += 1
    genre, band = lambda row: genres.get(row["item"]), lambda row: 1 + floor(log2(counts[row["item"]]))
    by_genre, by_band = group_means(fitted, genre), group_means(fitted, band)
    rest = group_means([{**row, "left": row["left"] - by_genre.get(genre(row), 0)} for row in fitted], band)
    added = {"final": lambda r: 0, "genre": lambda r: by_genre.get(genre(r), 0), "count": lambda r: by_band[band(r)],
             "genre_count": lambda r: by_genre.get(genre(r), 0) + rest[band(r)]}
    for name, effect in added.items():
        error = sqrt(sum((r["left"] - effect(r)) ** 2 for r in scored) / len(scored))
        assert (found[name, fold].n_scored, found[name, fold].rmse) == (len(scored), pytest.approx(error, abs=1e-9))
