"""Effect estimation, single-split models and their errors on the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.operators import enrich, joint, models, smoothing
from kinoscope.operators.models import GROUP, Shrink, Smooth
from kinoscope.plans import base
from kinoscope.session import checkpoint, reuse

LAMBDA = 5.0
WEEK_SPAN, WEEK_DEGREE = 0.5, 1
YEAR_SPAN, YEAR_DEGREE = 0.9, 2
SERIES_SPAN, SERIES_DEGREE = 0.3, 2
TREND_POINTS = 80
LEAST_ERROR = 1e-9   # a smaller standard error is rounding

BASELINES = {
    "mean": [],
    "item": [Shrink("item_id", 0.0)],
    "item_user": [Shrink("item_id", 0.0), Shrink("user_id", 0.0)],
    "regularized": [Shrink("item_id", LAMBDA), Shrink("user_id", LAMBDA)],
}


def split_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the 80/20 split of dev, as model input with group column f = 0."""
    def build() -> DataFrame:
        return base.train_test(base.model_rows(spark, folder)).withColumn(GROUP, F.lit(0))

    narrow = reuse(spark, "train_test", folder, build)
    train = narrow.where(F.col("split") == "train").drop("split")
    test = narrow.where(F.col("split") == "test").drop("split")
    return train, test


def dev_rows(spark: SparkSession, folder: str) -> DataFrame:
    dev = base.dev(spark, folder)
    return enrich.model_columns(dev, keep=("genres",)).withColumn(GROUP, F.lit(0))


def _effect(train: DataFrame, steps: list, j: int, name: str, key: str) -> DataFrame:
    fit = models.fit_chain(train, [steps])
    return models.effect_values(fit, j).select(key, "n", F.col("effect").alias(name))


def item_effect(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = split_rows(spark, folder)
    return _effect(train, [Shrink("item_id", 0.0)], 0, "b_item", "item_id")


def user_effect(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = split_rows(spark, folder)
    return _effect(train, [Shrink("item_id", 0.0), Shrink("user_id", 0.0)], 1, "b_user", "user_id")


def regularized_item_effect(spark: SparkSession, folder: str, lam: float = LAMBDA) -> DataFrame:
    train, _ = split_rows(spark, folder)
    return _effect(train, [Shrink("item_id", lam)], 0, "b_item", "item_id")


def regularized_user_effect(spark: SparkSession, folder: str, lam: float = LAMBDA) -> DataFrame:
    train, _ = split_rows(spark, folder)
    return _effect(train, [Shrink("item_id", lam), Shrink("user_id", lam)], 1, "b_user", "user_id")


def _fit(train: DataFrame, steps: list, known: DataFrame | None = None) -> models.ChainFit:
    keys = None if known is None else lambda key: known.where(F.col(key).isNotNull()).select(models.GROUP, key).distinct()
    return models.fit_chain(train, [steps], keys)


def _predict(train: DataFrame, test: DataFrame, steps: list, known: DataFrame | None = None) -> DataFrame:
    pred = models.predict_chain(_fit(train, steps, known), test)
    return pred.select("user_id", "item_id", "rating", F.col("pred0").alias("pred"))


def model_mean(spark: SparkSession, folder: str) -> DataFrame:
    train, test = split_rows(spark, folder)
    return _predict(train, test, BASELINES["mean"])


def model_item(spark: SparkSession, folder: str) -> DataFrame:
    train, test = split_rows(spark, folder)
    return _predict(train, test, BASELINES["item"])


def model_item_user(spark: SparkSession, folder: str) -> DataFrame:
    train, test = split_rows(spark, folder)
    return _predict(train, test, BASELINES["item_user"])


def model_regularized(spark: SparkSession, folder: str) -> DataFrame:
    train, test = split_rows(spark, folder)
    return _predict(train, test, BASELINES["regularized"])


def week_chain(lam: float = LAMBDA, span: float = WEEK_SPAN, degree: int = WEEK_DEGREE) -> list:
    return [Smooth("week_day", span, degree), Shrink("item_id", lam), Shrink("user_id", lam)]


def full_chain(lam: float = LAMBDA, week: tuple = (WEEK_SPAN, WEEK_DEGREE),
               year: tuple = (YEAR_SPAN, YEAR_DEGREE)) -> list:
    return [Smooth("week_day", *week), Smooth("year", *year), Shrink("item_id", lam), Shrink("user_id", lam)]


def model_week(spark: SparkSession, folder: str) -> DataFrame:
    train, test = split_rows(spark, folder)
    return _predict(train, test, week_chain())


def model_week_year(spark: SparkSession, folder: str) -> DataFrame:
    """Full chain fitted on train rows with a release year; test rows without one get null.

    The week effect covers all weeks of the train rows; an item or user whose
    train rows all lack a year has effect 0.
    """
    train, test = split_rows(spark, folder)
    return _predict(train.where(F.col("year").isNotNull()), test, full_chain(), train)


def rmse_of(pred: DataFrame) -> DataFrame:
    """n and RMSE of (rating, pred); null when any prediction is null."""
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count_if(F.col("pred").isNull()) == 0,
               F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2)))).alias("rmse"))


def baseline_errors(spark: SparkSession, folder: str, names=("mean", "item", "item_user", "regularized")) -> DataFrame:
    train, test = split_rows(spark, folder)
    parts = [rmse_of(_predict(train, test, BASELINES[name])).select(F.lit(name).alias("model"), "n", "rmse")
             for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_errors(spark, folder)


def baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the mean, item and item-user models on the test split, and the gain over the mean."""
    errors = baseline_errors(spark, folder, ("mean", "item", "item_user"))
    steps = spark.createDataFrame([(1, "mean"), (2, "item"), (3, "item_user")], "step int, model string")
    base_rmse = errors.where(F.col("model") == "mean").select(F.col("rmse").alias("_base"))
    return steps.join(errors, "model").crossJoin(base_rmse).select(
        "step", "model", "rmse", (F.col("_base") - F.col("rmse")).alias("gain"))


def significance(predicted: DataFrame, names: list[str]) -> DataFrame:
    """Whether each model of ``names`` predicts better than the one before it, or only by chance.

    ``predicted`` has user_id, rating and one column of predictions per model; only rows that all
    models predict count. A row's gain is the drop of its squared error. Ratings of one user err
    alike, so the standard error treats users, not ratings, as independent.
    """
    spark, steps = predicted.sparkSession, range(1, len(names))
    squares = [F.pow(F.col("rating") - F.col(name), 2) for name in names]
    users = checkpoint(predicted.dropna(subset=names).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(squares[k - 1] - squares[k]).alias(f"d{k}") for k in steps]), "user_gains")
    total = users.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
                      *[(F.sum(f"d{k}") / F.sum("n")).alias(f"gain{k}") for k in steps])
    spread = users.crossJoin(F.broadcast(total)).agg(                       # total: one row
        *[F.sqrt(F.sum(F.pow(F.col(f"d{k}") - F.col(f"gain{k}") * F.col("n"), 2))).alias(f"root{k}") for k in steps])
    wide = total.crossJoin(F.broadcast(spread))
    rows = wide.select("n_rows", "n_users", F.inline(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(names[k]).alias("model"), F.col(f"gain{k}").alias("gain"),
                 F.try_divide(f"root{k}", "n_rows").alias("std_error")) for k in steps])))
    z = F.when(F.col("std_error") >= LEAST_ERROR, F.col("gain") / F.col("std_error"))
    return rows.select("step", "model", "n_rows", "n_users", "gain", "std_error", z.alias("z"))


def gain_significance(spark: SparkSession, folder: str) -> DataFrame:
    """For each effect added to the model, its gain on the test ratings, the standard error and their ratio."""
    train, predicted = split_rows(spark, folder)
    fits = {name: _fit(train, steps) for name, steps in (BASELINES | {"week": week_chain()}).items()}
    fits["week_year"] = _fit(train.where(F.col("year").isNotNull()), full_chain(), train)
    for name, fit in fits.items():
        predicted = models.predict_chain(fit, predicted).withColumnRenamed("pred0", name)
    return significance(predicted, list(fits))


def joint_effects(spark: SparkSession, folder: str, lam: float = LAMBDA) -> DataFrame:
    """Item and user effects of the development set, fitted together instead of one after the other."""
    return joint.joint_effects(base.dev(spark, folder).select("user_id", "item_id", "rating"), lam)


def week_effect(spark: SparkSession, folder: str) -> DataFrame:
    fit = models.fit_chain(dev_rows(spark, folder), [[Smooth("week_day", WEEK_SPAN, WEEK_DEGREE)]])
    eff = models.effect_values(fit, 0).join(models.smoothed_input(fit, 0), [GROUP, "week_day"])
    return eff.select(enrich.week_from_days().alias("week"), "n", "y", F.col("effect").alias("b_week"))


def year_effect(spark: SparkSession, folder: str) -> DataFrame:
    steps = [Smooth("week_day", WEEK_SPAN, WEEK_DEGREE), Smooth("year", YEAR_SPAN, YEAR_DEGREE)]
    fit = models.fit_chain(dev_rows(spark, folder), [steps])
    eff = models.effect_values(fit, 1).join(models.smoothed_input(fit, 1), [GROUP, "year"])
    return eff.select("year", "n", "y", F.col("effect").alias("b_year"))


def weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """(x = week days, y = mean clean rating) with the series key s = 0."""
    clean = base.clean(spark, folder)
    return clean.groupBy(fn.week_day_number("ts").alias("x")).agg(F.avg("rating").alias("y")) \
        .withColumn("s", F.lit(0))


def _one_setting(spark: SparkSession, span: float, degree: int, with_curve: bool = True) -> DataFrame:
    if with_curve:
        return spark.createDataFrame([(0, 0, 0, float(span), int(degree))],
                                     "s int, setting int, curve int, span double, degree int")
    return spark.createDataFrame([(0, 0, float(span), int(degree))], "s int, setting int, span double, degree int")


def loess_smooth(spark: SparkSession, folder: str) -> DataFrame:
    points = checkpoint(weekly_series(spark, folder), "weekly_series")
    fitted = smoothing.loess(points.withColumn("curve", F.lit(0)), _one_setting(spark, SERIES_SPAN, SERIES_DEGREE),
                             ["s"])
    out = fitted.join(points.withColumnRenamed("x", "x0"), ["s", "x0"])
    return out.select(F.date_from_unix_date("x0").alias("week"), F.col("x0").alias("x"), "y", "fitted")


def smoothed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend of the weekly mean rating at 80 even points, with a 95% band."""
    points = checkpoint(weekly_series(spark, folder), "weekly_series")
    span = points.groupBy("s").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    grid = span.select("s", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(TREND_POINTS - 1))).alias("k"))
    grid = grid.withColumn("x0", F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(TREND_POINTS - 1))
    pts = points.select("s", F.col("x").cast("double").alias("x"), "y")
    band = smoothing.trend_band(pts, _one_setting(spark, SERIES_SPAN, SERIES_DEGREE, with_curve=False), ["s"],
                                grid.select("s", "x0"))
    return band.join(grid.select("s", "x0", "k"), ["s", "x0"]).select(
        F.col("k").cast("int").alias("k"), F.col("x0").alias("x"), "fit", "lower", "upper")


def shrunk_week_effect(spark: SparkSession, folder: str, lam: float = LAMBDA) -> DataFrame:
    """Week effect shrunk by lambda before smoothing (the variant the study rejected)."""
    dev = dev_rows(spark, folder)
    mu = dev.agg(F.avg("rating").alias("_mu"))
    weekly = dev.crossJoin(F.broadcast(mu)).groupBy("week_day").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("rating") - F.col("_mu")) / (F.count(F.lit(1)) + F.lit(lam))).alias("y"))
    weekly = checkpoint(weekly, "shrunk_week")
    points = weekly.select(F.lit(0).alias("s"), F.lit(0).alias("curve"), F.col("week_day").alias("x"), "y")
    fitted = smoothing.loess(points, _one_setting(spark, WEEK_SPAN, WEEK_DEGREE), ["s"])
    return weekly.join(fitted.select(F.col("x0").alias("week_day"), F.col("fitted").alias("b_week")), "week_day") \
        .select(enrich.week_from_days().alias("week"), "n", "y", "b_week")


def genre_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean residual per genres string after unshrunk item and user effects fitted on dev."""
    dev = checkpoint(dev_rows(spark, folder), "dev_rows")
    fit = models.fit_chain(dev, [[Shrink("item_id", 0.0), Shrink("user_id", 0.0)]])
    pred = models.predict_chain(fit, dev.where(F.col("genres").isNotNull() & (F.col("genres") != "")))
    return pred.groupBy("genres").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg(F.col("rating") - F.col("pred0")).alias("b_genre"))


def rating_count_effect(spark: SparkSession, folder: str, lam: float = LAMBDA) -> DataFrame:
    """Mean residual after shrunk item and user effects per item-popularity band floor(log2 n)."""
    dev = checkpoint(dev_rows(spark, folder), "dev_rows")
    fit = models.fit_chain(dev, [[Shrink("item_id", lam), Shrink("user_id", lam)]])
    pred = models.predict_chain(fit, dev)
    bands = models.effect_values(fit, 0).select(
        "item_id", F.floor(F.log2(F.col("n"))).cast("int").alias("band"))
    banded = pred.join(bands, "item_id")
    return banded.groupBy("band").agg(
        F.count_distinct("item_id").alias("n_items"), F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("rating") - F.col("pred0")).alias("b_count"))


FACTOR_RANK = 8
FACTOR_ITERATIONS = 10
FACTOR_REG = 0.1
FACTOR_SEED = 42


def _numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct values of ``key`` with small integers, which the factor model needs as ids.

    Counts within hash buckets and adds each bucket's offset, so no task sees all keys.
    """
    buckets = 1024
    keys = checkpoint(rows.select(key).distinct().withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets))), "ids")
    before = keys.groupBy("_b").count().withColumn(
        "_before", F.sum("count").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    inside = F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1
    return (keys.join(F.broadcast(before), "_b")
            .select(key, (F.coalesce("_before", F.lit(0)) + inside).cast("int").alias(name)))


def matrix_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Latent factors (ALS) of the residual after shrunk item and user effects.

    Fitted on the train side of the 80/20 split and scored on its test side;
    returns the RMSE of the additive model and of the model plus factors.
    ALS blocks users and items across the cluster, so neither side needs to
    fit on one machine.
    """
    from pyspark.ml.recommendation import ALS

    from kinoscope.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    train, test = split_rows(spark, folder)
    fit = models.fit_chain(train, [BASELINES["regularized"]])
    resid = models.predict_chain(fit, train).select(
        "user_id", "item_id", (F.col("rating") - F.col("pred0")).alias("residual"))
    users, items = _numbered(resid, "user_id", "user"), _numbered(resid, "item_id", "item")
    resid = resid.join(users, "user_id").join(items, "item_id").select("user", "item", "residual")
    als = ALS(rank=FACTOR_RANK, maxIter=FACTOR_ITERATIONS, regParam=FACTOR_REG, userCol="user", itemCol="item",
              ratingCol="residual", coldStartStrategy="nan", seed=FACTOR_SEED, checkpointInterval=5)
    model = als.fit(resid)
    scored = models.predict_chain(fit, test).select(
        "user_id", "item_id", "rating", F.col("pred0").alias("base_pred")).join(users, "user_id").join(items, "item_id")
    with_factors = model.transform(scored).withColumn(
        "pred", F.col("base_pred") + F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction")))
    additive = rmse_of(with_factors.select("rating", F.col("base_pred").alias("pred"))) \
        .select(F.lit("regularized").alias("model"), "n", "rmse")
    factored = rmse_of(with_factors.select("rating", "pred")) \
        .select(F.lit("regularized_factors").alias("model"), "n", "rmse")
    return additive.unionByName(factored)
