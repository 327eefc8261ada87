"""Small hand-checked cases for the column functions, effects and LOESS."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.operators import models, smoothing
from kinoscope.operators.models import GROUP, Shrink
from kinoscope.sources import lines

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 1.0)]
TEST = [(1, 30, 3.0), (3, 10, 4.0)]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double").withColumn(GROUP, F.lit(0))


def _rmse(spark, chain, extra_test=()):
    fit = models.fit_chain(_rows(spark, TRAIN), [chain])
    pred = models.predict_chain(fit, _rows(spark, TEST + list(extra_test)))
    row = pred.agg(F.when(F.count_if(F.col("pred0").isNull()) == 0,
                          F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred0"), 2)))).alias("r")).first()
    return row["r"], fit


@pytest.mark.parametrize("chain,expected", [
    ([], 0.707107),
    ([Shrink("item_id", 0.0)], 0.790569),
    ([Shrink("item_id", 0.0), Shrink("user_id", 0.0)], 0.395285),
    ([Shrink("item_id", 1.0), Shrink("user_id", 1.0)], 0.473039),
])
def test_effect_chain_rmse(spark, chain, expected):
    rmse, _ = _rmse(spark, chain)
    assert rmse == pytest.approx(expected, abs=1e-6)


def test_shrunk_effects_values(spark):
    _, fit = _rmse(spark, [Shrink("item_id", 1.0), Shrink("user_id", 1.0)])
    items = {r["item_id"]: r["effect"] for r in models.effect_values(fit, 0).collect()}
    users = {r["user_id"]: r["effect"] for r in models.effect_values(fit, 1).collect()}
    assert items == pytest.approx({10: 1.0, 20: -2 / 3, 30: -0.5})
    assert users == pytest.approx({1: 5 / 9, 2: -1 / 6, 3: -2 / 3})


def test_unseen_key_gives_null_prediction(spark):
    rmse, _ = _rmse(spark, [Shrink("item_id", 0.0), Shrink("user_id", 0.0)], extra_test=[(9, 10, 4.0)])
    assert rmse is None


def test_zero_lambda_equals_plain_means(spark):
    _, plain = _rmse(spark, [Shrink("item_id", 0.0), Shrink("user_id", 0.0)])
    items = {r["item_id"]: r["effect"] for r in models.effect_values(plain, 0).collect()}
    assert items == pytest.approx({10: 1.5, 20: -1.0, 30: -1.0})
    users = {r["user_id"]: r["effect"] for r in models.effect_values(plain, 1).collect()}
    assert users == pytest.approx({1: 0.75, 2: -0.25, 3: -1.0})


LOESS_Y = [1, 3, 2, 5, 4, 7, 5, 8, 9, 7]
LOESS_CASES = {
    (0.6, 1): [1.268202, 2.182412, 3.125596, 3.974458, 4.925488, 5.618018, 6.582090, 7.287121, 7.670436, 8.049581],
    (0.6, 2): [1.224190, 2.215836, 3.160161, 3.762495, 5.314849, 5.530463, 6.314849, 7.535936, 8.138077, 7.360212],
    (2.0, 1): [1.430118, 2.262320, 3.099314, 3.941456, 4.792821, 5.588889, 6.314828, 7.046386, 7.787340, 8.532162],
}


def _loess(spark, xs, ys, settings):
    points = spark.createDataFrame([(0, 0, x, float(y)) for x, y in zip(xs, ys)],
                                   "s int, curve int, x int, y double")
    table = spark.createDataFrame([(0, i, 0, float(s), int(d)) for i, (s, d) in enumerate(settings)],
                                  "s int, setting int, curve int, span double, degree int")
    out = smoothing.loess(points, table, ["s"]).collect()
    fitted = {}
    for r in out:
        fitted.setdefault(r["setting"], {})[r["x0"]] = r["fitted"]
    return [[fitted[i][x] for x in xs] for i in range(len(settings))]


def test_loess_matches_worked_values(spark):
    settings = list(LOESS_CASES)
    got = _loess(spark, list(range(1, 11)), LOESS_Y, settings)
    for values, key in zip(got, settings):
        assert values == pytest.approx(LOESS_CASES[key], abs=1e-6)


def _numpy_loess(xs, ys, span, degree):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    m = len(xs)
    q = min(m, math.floor(m * span + 1e-5))
    out = []
    for x0 in xs:
        d = np.abs(xs - x0)
        h = np.sort(d)[q - 1] * math.sqrt(max(1.0, span))
        keep = d < h
        u = (xs[keep] - x0) / h
        w = (1 - np.abs(u) ** 3) ** 3
        pos = w > 0
        if pos.sum() < degree + 1:
            out.append(None)
            continue
        coef = np.polyfit(u[pos], ys[keep][pos], degree, w=np.sqrt(w[pos]))
        out.append(float(coef[-1]))
    return out


@pytest.mark.parametrize("span,degree", [(0.3, 1), (0.3, 2), (0.7, 2), (5.0, 1)])
def test_loess_matches_numpy_on_irregular_series(spark, span, degree):
    rng = np.random.default_rng(11)
    xs = sorted(set(int(v) for v in rng.integers(-500, 500, 60)))
    ys = list(rng.normal(size=len(xs)))
    got = _loess(spark, xs, ys, [(span, degree)])[0]
    want = _numpy_loess(xs, ys, span, degree)
    for a, b in zip(got, want):
        assert (a is None and b is None) or a == pytest.approx(b, abs=1e-8)


@pytest.mark.parametrize("degree", [1, 2])
def test_loess_reproduces_polynomials(spark, degree):
    xs = list(range(0, 40, 3))
    ys = [2.0 - 0.5 * x + (0.01 * x * x if degree == 2 else 0.0) for x in xs]
    got = _loess(spark, xs, ys, [(0.4, degree)])[0]
    assert got == pytest.approx(ys, abs=1e-9)


def test_too_few_neighbours_gives_null(spark):
    got = _loess(spark, list(range(10)), LOESS_Y, [(0.1, 2)])[0]
    assert all(v is None for v in got)


@pytest.mark.parametrize("ts,week", [
    (-43201, "1969-12-28"), (0, "1970-01-04"), (561599, "1970-01-04"),
    (561600, "1970-01-11"), (946684800, "2000-01-02"),
])
def test_round_to_week(spark, ts, week):
    row = spark.range(1).select(fn.round_to_week(F.lit(ts).cast("bigint")).alias("w"),
                                fn.week_day_number(F.lit(ts).cast("bigint")).alias("d")).first()
    assert str(row["w"]) == week
    assert row["d"] % 7 == 3


@pytest.mark.parametrize("title,year", [
    ("Alpha (1995)", 1995), ("2001: Beta (1968)", 1968), ("Gamma (1900) redux (1984)", 1984),
    ("Delta(1995)", None), ("Zeta", None), ("Eta (95)", None), ("Eps (1995) ", None),
    ("Ümlaut Фильм (2004)", 2004), ("Line end (1999)\n", None),
])
def test_release_year(spark, title, year):
    row = spark.createDataFrame([(title,)], "t string").select(fn.release_year("t").alias("y")).first()
    assert row["y"] == year


@pytest.mark.parametrize("line,title,genres", [
    ('2::"Q" x: y (1968)::A', '"Q" x: y (1968)', "A"),
    ("3::Only (2000)", "Only (2000)", ""),
    ("4::T (2001)::A::B", "T (2001)", "A::B"),
    ("5::CR (2002)::Drama\r", "CR (2002)", "Drama"),
])
def test_catalogue_lines(spark, line, title, genres):
    df = spark.createDataFrame([(1, line)], "line_id bigint, line string")
    row = lines.split_catalogue_lines(df).first()
    assert (row["title"], row["genres"]) == (title, genres)


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("-3", -3), (" 7", None), ("1.5", None), ("", None), ("99999999999999999999", None), ("12\n", None),
])
def test_parse_integer(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(fn.parse_integer("t").alias("v")).first()
    assert row["v"] == value


@pytest.mark.parametrize("text,value", [
    ("4", 4.0), ("3.5", 3.5), ("-1", -1.0), ("NaN", None), ("3,5", None), ("3.5.", None), ("four", None), ("", None),
])
def test_parse_decimal(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(fn.parse_decimal("t").alias("v")).first()
    assert row["v"] == value


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(3.125,), (3.135,), (2.675,), (1.004,)], "x double")
    got = [r["r"] for r in df.select(fn.round_half_even("x", 2).alias("r")).collect()]
    assert got == [3.12, 3.14, 2.68, 1.0]
