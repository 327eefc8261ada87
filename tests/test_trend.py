"""The trend curve's fit equals a direct local fit at each target, inside its band."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kinoscope.operators import smoothing


def _direct_fit(xs, ys, x0, span, degree):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    d = np.abs(xs - x0)
    q = min(len(xs), math.floor(len(xs) * span + 1e-5))
    h = np.sort(d)[q - 1] * math.sqrt(max(1.0, span))
    keep = d < h
    u = (xs[keep] - x0) / h
    w = (1 - np.abs(u) ** 3) ** 3
    coef = np.polyfit(u, ys[keep], degree, w=np.sqrt(w))
    return float(coef[-1])


def test_trend_band_fit_and_order(spark):
    rng = np.random.default_rng(5)
    xs = list(range(0, 300, 7))
    ys = [0.01 * x + math.sin(x / 20) + float(e) for x, e in zip(xs, rng.normal(scale=0.2, size=len(xs)))]
    targets = [float(t) for t in np.linspace(min(xs), max(xs), 12)]
    points = spark.createDataFrame([(0, float(x), y) for x, y in zip(xs, ys)], "s int, x double, y double")
    settings = spark.createDataFrame([(0, 0, 0.3, 2)], "s int, setting int, span double, degree int")
    goals = spark.createDataFrame([(0, t) for t in targets], "s int, x0 double")
    band = {r["x0"]: r for r in smoothing.trend_band(points, settings, ["s"], goals).collect()}
    assert len(band) == len(targets)
    for t in targets:
        row = band[t]
        assert row["fit"] == pytest.approx(_direct_fit(xs, ys, t, 0.3, 2), abs=1e-8)
        assert row["lower"] < row["fit"] < row["upper"]
        assert row["se"] > 0


def test_student_t_quantile_close_to_tables(spark):
    # 0.975 quantiles of Student's t for 10, 30 and 120 degrees of freedom.
    table = {10.0: 2.228139, 30.0: 2.042272, 120.0: 1.979930}
    df = spark.createDataFrame([(k,) for k in table], "dof double")
    got = {r["dof"]: r["t"] for r in df.select("dof", smoothing.student_t_975(df["dof"]).alias("t")).collect()}
    for dof, want in table.items():
        assert got[dof] == pytest.approx(want, abs=2e-3)
