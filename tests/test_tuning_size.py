"""Tuning on large tables: what it stores does not grow with users times candidates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinoscope.operators import models, tuning
from kinoscope.plans import modeling
from kinoscope.session import BROADCAST_BYTES_CONF


@pytest.fixture()
def cv(spark):
    rows = [(u, i, float(1 + (u * i) % 5), 7 * (u % 9), 1990 + i % 6, 1 + (u + i) % 5) for u in range(1, 31) for i in range(1, 13)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, week_day int, year int, fold int") \
        .withColumn("covered", F.lit(True))


def _errors(cv, lambdas):
    errors = tuning.fold_errors(cv, [modeling.week_chain(lam, 0.9, 1) for lam in lambdas], 5)
    return {(r["f"], r["k"]): r["rmse"] for r in errors.collect()}


def test_no_effects_per_user_are_written(spark, cv, monkeypatch):
    written = []
    for module in (models, tuning):
        monkeypatch.setattr(module, "checkpoint", lambda df, name="stage", store=module.checkpoint: written.append(df.columns) or store(df, name))
    assert len(_errors(cv, [3.0, 4.0])) == 10
    assert written and not any("user_id" in columns for columns in written)


def test_many_passes_find_the_same_errors(spark, cv, monkeypatch):
    lambdas = [3.0, 3.5, 4.0]
    whole = _errors(cv, lambdas)
    single = {(f, i): rmse for i, lam in enumerate(lambdas) for (f, _), rmse in _errors(cv, [lam]).items()}
    monkeypatch.setattr(tuning, "CANDIDATES_PER_PASS", 1)
    spark.conf.set(BROADCAST_BYTES_CONF, "600")   # item effects of one fold fit, those of all do not
    try:
        passes = _errors(cv, lambdas)
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
    assert whole == pytest.approx(single, abs=1e-9) and whole == pytest.approx(passes, abs=1e-9)


def test_added_item_effects_need_no_stored_predictions_per_user(spark, cv, monkeypatch):
    cells, written = tuning.rating_cells(cv), []
    for module in (models, tuning):
        monkeypatch.setattr(module, "checkpoint", lambda df, name="stage", store=module.checkpoint: written.append(df.columns) or store(df, name))
    genres = spark.createDataFrame([(i, "Drama" if i % 2 else "") for i in range(1, 13)], "item_id long, genres string")
    errors = tuning.errors_with_item_groups(cv, modeling.full_chain(5.0, (0.9, 1), (0.9, 1)), genres, 5, cells)
    assert errors.where("rmse is not null").count() == 20
    assert written and not any("user_id" in columns for columns in written)
