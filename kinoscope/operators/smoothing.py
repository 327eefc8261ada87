"""Local regression (LOESS) of many small series in one Spark job.

Definition, per series of m equally weighted points (x, y), span s, degree d
and a target x0:

* q = min(m, floor(m * s + 1e-5));
* h = q-th smallest |x - x0| (x0 itself counts) times sqrt(max(1, s));
* points with |x - x0| < h get u = (x - x0) / h and w = (1 - |u|^3)^3;
* the fit is the value at u = 0 of the weighted least-squares polynomial of
  degree d in u, in closed form from the moments S_k = sum(w u^k) and
  T_k = sum(w u^k y); fewer than d + 1 positive weights give null.

Series are keyed by arbitrary columns (fold, tuning candidate, ...). The
distance ranking depends only on the x values, so it is computed once per
series geometry and shared by every setting and curve. The work is quadratic
in the points of one series (weeks or years) and independent of how many
ratings fed them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 0.975 quantile of the standard normal distribution.
Z_975 = 1.959963984540054


def _moments_fit(degree: Column) -> tuple[Column, Column]:
    """Numerator and denominator of the local fit at u = 0, by degree."""
    s0, s1, s2, s3, s4 = (F.col(f"_S{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"_T{k}") for k in range(3))
    a = s2 * s4 - s3 * s3
    b = s2 * s3 - s1 * s4
    c = s1 * s3 - s2 * s2
    num = (F.when(degree == 0, t0)
           .when(degree == 1, s2 * t0 - s1 * t1)
           .otherwise(a * t0 + b * t1 + c * t2))
    den = (F.when(degree == 0, s0)
           .when(degree == 1, s0 * s2 - s1 * s1)
           .otherwise(a * s0 + b * s1 + c * s2))
    return num, den


def _kernel_coefficients(degree: Column) -> tuple[Column, Column, Column]:
    """c0, c1, c2 with l_j = w_j (c0 + c1 u_j + c2 u_j^2) / den."""
    s1, s2, s3, s4 = (F.col(f"_S{k}") for k in range(1, 5))
    a = s2 * s4 - s3 * s3
    b = s2 * s3 - s1 * s4
    c = s1 * s3 - s2 * s2
    c0 = F.when(degree == 0, F.lit(1.0)).when(degree == 1, s2).otherwise(a)
    c1 = F.when(degree == 0, F.lit(0.0)).when(degree == 1, -s1).otherwise(b)
    c2 = F.when(degree <= 1, F.lit(0.0)).otherwise(c)
    return c0, c1, c2


def local_weights(points: DataFrame, bands: DataFrame, series: list[str],
                  targets: DataFrame | None = None) -> DataFrame:
    """Tricube weights of every point near every target, per span.

    points:  series + [x]         (distinct x values of each series)
    bands:   series + [span]      (the spans wanted for each series)
    targets: series + [x0]        (defaults to the points themselves)
    Returns series + [span, x0, x, u, w] for points with w > 0, and one row
    with null x for targets whose neighbourhood is empty. Weights depend on
    the span alone, so every degree and curve of a span shares them.
    """
    xs = points.select(*series, "x").distinct()
    m = xs.groupBy(*series).agg(F.count(F.lit(1)).alias("_m"))
    goals = (targets if targets is not None else xs.withColumnRenamed("x", "x0")).select(*series, "x0").distinct()
    # Few bytes in, many rows out: an explicit partitioning by target keeps adaptive
    # execution from folding this CPU-bound work into one or two tasks. The window,
    # the bandwidth join and the moment sums all reuse it.
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = goals.join(xs, list(series)).withColumn("_d", F.abs(F.col("x") - F.col("x0"))) \
        .repartition(partitions, *series, "x0")
    by_target = Window.partitionBy(*series, "x0").orderBy("_d", "x")
    ranked = pairs.withColumn("_r", F.row_number().over(by_target))
    q = bands.select(*series, "span").distinct().join(m, list(series)).select(
        *series, "span",
        F.least(F.col("_m"), F.floor(F.col("_m") * F.col("span") + F.lit(1e-5))).cast("bigint").alias("_q"))
    kth = ranked.select(*series, "x0", F.col("_r").alias("_q"), F.col("_d").alias("_hq"))
    bandwidth = q.join(kth, list(series) + ["_q"], "inner").select(
        *series, "span", "x0", (F.col("_hq") * F.sqrt(F.greatest(F.lit(1.0), F.col("span")))).alias("_h"))
    near = bandwidth.join(pairs, list(series) + ["x0"], "inner").where(F.col("_d") < F.col("_h"))
    u = (F.col("x") - F.col("x0")) / F.col("_h")
    weighted = near.select(*series, "span", "x0", "x", u.alias("u")) \
        .withColumn("w", F.pow(1 - F.pow(F.abs(F.col("u")), 3), 3)).where(F.col("w") > 0)
    # Targets with no positive weight still get a (null) row, so callers see them.
    every = q.select(*series, "span").join(goals, list(series))
    empty = every.join(weighted.select(*series, "span", "x0").distinct(), list(series) + ["span", "x0"],
                       "left_anti")
    return weighted.unionByName(
        empty.select(*series, "span", "x0", F.lit(None).cast("double").alias("x"),
                     F.lit(None).cast("double").alias("u"), F.lit(None).cast("double").alias("w")))


def bandwidths(xs: DataFrame, bands: DataFrame, series: list[str], goals: DataFrame) -> DataFrame:
    """series + [span, x0, _h]: the neighbourhood radius of every target, per span.

    The radius is the q-th smallest |x - x0| times sqrt(max(1, span)); a
    target with radius 0 (or q = 0) has no positively weighted point.
    """
    partitions = int(xs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    m = xs.groupBy(*series).agg(F.count(F.lit(1)).alias("_m"))
    # Few bytes in, many rows out: an explicit partitioning by target keeps adaptive
    # execution from folding this CPU-bound ranking into one or two tasks.
    pairs = goals.join(xs, list(series)).withColumn("_d", F.abs(F.col("x") - F.col("x0"))) \
        .repartition(partitions, *series, "x0")
    ranked = pairs.withColumn("_r", F.row_number().over(Window.partitionBy(*series, "x0").orderBy("_d", "x")))
    q = bands.select(*series, "span").distinct().join(m, list(series)).select(
        *series, "span",
        F.least(F.col("_m"), F.floor(F.col("_m") * F.col("span") + F.lit(1e-5))).cast("bigint").alias("_q"))
    kth = ranked.select(*series, "x0", F.col("_r").alias("_q"), F.col("_d").alias("_hq"))
    return q.join(kth, list(series) + ["_q"], "inner").select(
        *series, "span", "x0", (F.col("_hq") * F.sqrt(F.greatest(F.lit(1.0), F.col("span")))).alias("_h"))


def loess(points: DataFrame, settings: DataFrame, series: list[str],
          targets: DataFrame | None = None) -> DataFrame:
    """Fitted values of many series and settings at once.

    points:   series + [curve, x, y]   (one y per x and curve; every curve of a
              series shares the series' x values)
    settings: series + [setting, curve, span, degree]
    targets:  series + [x0], default every x of the series
    Returns series + [setting, x0, fitted, n_pos]; fitted is null when fewer
    than degree + 1 points weigh anything or the system is singular.

    Weighted moments are summed once per (span, curve); the degrees of a span
    differ only in the closed-form solve. The (target, point) pairs carry y and
    are partitioned by (series, target, curve), so the neighbourhood join and
    the moment sums run where the pairs already are, without another shuffle
    of the largest intermediate.
    """
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    xs = points.select(*series, "x").distinct()
    goals = (targets if targets is not None else xs.withColumnRenamed("x", "x0")).select(*series, "x0").distinct()
    radius = bandwidths(xs, settings.select(*series, "span"), series, goals).where(F.col("_h") > 0)
    curves = settings.select(*series, "span", "curve").distinct()
    reach = radius.join(curves, list(series) + ["span"])
    pairs = goals.join(points.select(*series, "curve", "x", "y"), list(series)) \
        .withColumn("_d", F.abs(F.col("x") - F.col("x0"))) \
        .repartition(partitions, *series, "x0", "curve")
    near = pairs.join(reach, list(series) + ["x0", "curve"]).where(F.col("_d") < F.col("_h"))
    u = ((F.col("x") - F.col("x0")) / F.col("_h")).alias("u")
    weighted = near.select(*series, "span", "curve", "x0", "y", u) \
        .withColumn("w", F.pow(1 - F.pow(F.abs(F.col("u")), 3), 3)).where(F.col("w") > 0)
    w = F.col("w")
    u = F.col("u")
    moments = weighted.groupBy(*series, "span", "curve", "x0").agg(
        *[F.sum(w * F.pow(u, k)).alias(f"_S{k}") for k in range(5)],
        *[F.sum(w * F.pow(u, k) * F.col("y")).alias(f"_T{k}") for k in range(3)],
        F.count(w).alias("n_pos"),
    )
    # Every setting and target gets a row; an empty neighbourhood leaves its moments null.
    solved = settings.select(*series, "setting", "curve", "span", "degree").join(goals, list(series)) \
        .join(moments, list(series) + ["span", "curve", "x0"], "left")
    num, den = _moments_fit(F.col("degree"))
    fitted = F.when(F.col("n_pos") >= F.col("degree") + 1, F.try_divide(num, den))
    fitted = F.when(F.isnan(fitted), F.lit(None).cast("double")).otherwise(fitted)
    return solved.select(*series, "setting", "x0", fitted.alias("fitted"),
                         F.coalesce(F.col("n_pos"), F.lit(0)).alias("n_pos"))


def smoother_matrix(points: DataFrame, settings: DataFrame, series: list[str],
                    targets: DataFrame | None = None) -> DataFrame:
    """Equivalent-kernel weights l_j(x0): the fit at x0 is sum_j l_j(x0) * y_j.

    settings: series + [setting, span, degree]. Returns series + [setting, x0, x, l].
    """
    weights = local_weights(points.select(*series, "x"), settings.select(*series, "span"), series, targets) \
        .where(F.col("w").isNotNull())
    weights = weights.join(settings.select(*series, "setting", "span", "degree"), list(series) + ["span"])
    w = F.col("w")
    u = F.col("u")
    moments = weights.groupBy(*series, "setting", "x0").agg(
        *[F.sum(w * F.pow(u, k)).alias(f"_S{k}") for k in range(5)],
        F.count(w).alias("n_pos"), F.first("degree").alias("degree"))
    num, den = _moments_fit(F.col("degree"))
    c0, c1, c2 = _kernel_coefficients(F.col("degree"))
    kernel = moments.select(*series, "setting", "x0", "n_pos", "degree", c0.alias("_c0"), c1.alias("_c1"),
                            c2.alias("_c2"), F.when(F.col("n_pos") >= F.col("degree") + 1, den).alias("_den"))
    joined = weights.join(kernel.drop("degree"), list(series) + ["setting", "x0"])
    ell = F.try_divide(w * (F.col("_c0") + F.col("_c1") * u + F.col("_c2") * u * u), F.col("_den"))
    return joined.select(*series, "setting", "x0", "x", ell.alias("l"))


def student_t_975(df: Column) -> Column:
    """0.975 quantile of Student's t with ``df`` degrees of freedom.

    Cornish-Fisher expansion in 1/df around the normal quantile
    (Abramowitz and Stegun 26.7.5); accurate for the tens to hundreds of
    degrees of freedom a smoother of a long series has.
    """
    x = F.lit(Z_975)
    g1 = (x ** 3 + x) / 4
    g2 = (5 * x ** 5 + 16 * x ** 3 + 3 * x) / 96
    g3 = (3 * x ** 7 + 19 * x ** 5 + 17 * x ** 3 - 15 * x) / 384
    g4 = (79 * x ** 9 + 776 * x ** 7 + 1482 * x ** 5 - 1920 * x ** 3 - 945 * x) / 92160
    return x + g1 / df + g2 / df ** 2 + g3 / df ** 3 + g4 / df ** 4


def _traces_function():
    """The per-series NumPy step, defined in a closure so tasks receive it by value."""

    def residual_traces(pdf: pd.DataFrame) -> pd.DataFrame:
        """tr(M) and tr(M M) for M = (I - L)'(I - L), from the rows of one series' L."""
        xs = np.sort(pdf["x"].unique())
        index = {v: i for i, v in enumerate(xs)}
        m = len(xs)
        big_l = np.zeros((m, m))
        big_l[pdf["x0"].map(index).to_numpy(), pdf["x"].map(index).to_numpy()] = pdf["l"].to_numpy()
        resid = np.eye(m) - big_l
        gram = resid.T @ resid
        out = pdf.iloc[:1][[c for c in pdf.columns if c not in ("x0", "x", "l")]].copy()
        out["trace_m"] = float(np.trace(gram))
        out["trace_mm"] = float(np.sum(gram * gram))
        return out

    return residual_traces


def trend_band(points: DataFrame, settings: DataFrame, series: list[str], targets: DataFrame) -> DataFrame:
    """Local fit at ``targets`` with a 95% pointwise confidence band.

    points: series + [x, y]; settings: series + [setting, span, degree];
    targets: series + [x0]. Returns series + [setting, x0, fit, se, lower, upper].
    The traces of M = (I - L)'(I - L) need one m-by-m product per series,
    which runs in NumPy inside the task that holds that series' L.
    """
    at_inputs = smoother_matrix(points, settings, series)
    values = points.select(*series, "x", "y")
    fit_in = at_inputs.join(values, list(series) + ["x"]).groupBy(*series, "setting", "x0") \
        .agg(F.sum(F.col("l") * F.col("y")).alias("_fit"))
    rss = fit_in.join(values.withColumnRenamed("x", "x0"), list(series) + ["x0"]) \
        .groupBy(*series, "setting").agg(F.sum(F.pow(F.col("y") - F.col("_fit"), 2)).alias("_rss"))
    key_schema = [f for f in at_inputs.schema.fields if f.name in list(series) + ["setting"]]
    residual_traces = _traces_function()
    out_schema = T.StructType(key_schema + [T.StructField("trace_m", T.DoubleType()),
                                            T.StructField("trace_mm", T.DoubleType())])
    traces = at_inputs.select(*series, "setting", F.col("x0").cast("double").alias("x0"),
                              F.col("x").cast("double").alias("x"), "l") \
        .groupBy(*series, "setting").applyInPandas(residual_traces, out_schema)
    at_targets = smoother_matrix(points, settings, series, targets)
    fit = at_targets.join(values, list(series) + ["x"]).groupBy(*series, "setting", "x0").agg(
        F.sum(F.col("l") * F.col("y")).alias("fit"), F.sum(F.col("l") * F.col("l")).alias("_ll"))
    stats = rss.join(traces, list(series) + ["setting"])
    band = fit.join(stats, list(series) + ["setting"])
    se = F.sqrt(F.col("_rss") / F.col("trace_m") * F.col("_ll"))
    dof = F.col("trace_m") * F.col("trace_m") / F.col("trace_mm")
    t = student_t_975(dof)
    return band.select(*series, "setting", "x0", "fit", se.alias("se"),
                       (F.col("fit") - t * se).alias("lower"), (F.col("fit") + t * se).alias("upper"))
