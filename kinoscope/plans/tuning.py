"""The staged parameter search, the final model and its uses.

Stages, each a batched 5-fold cross-validation on the development set:
lambda for shrunk item and user effects; the week smoother at that lambda;
the release-year smoother with both fixed; lambda again for the full model.
The full model is then refitted on all of dev and scored once on validation.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.operators import enrich, models, ranking, splits, tuning
from kinoscope.operators.models import GROUP, Shrink, Smooth
from kinoscope.plans import base
from kinoscope.plans import modeling
from kinoscope.session import checkpoint, fresh_dir, reuse
from kinoscope.sources import tables

# Search spaces of the four tuning stages.
LAMBDA_TENTHS = (30, 60)                 # 3.0 to 6.0 by 0.1
WEEK_SPANS = [s / 10 for s in range(1, 11)] + [2.0, 5.0, 10.0]
YEAR_SPANS = [s / 10 for s in range(1, 10)]
DEGREES = [1, 2]
FINAL_LAMBDA_TENTHS = (40, 60)           # 4.0 to 6.0 by 0.1
CV_LAMBDA = 5.0
TOP_N = 10


def _regularized(lam: float) -> list:
    return [Shrink("item_id", lam), Shrink("user_id", lam)]


class Study:
    """One run of the study over the tables in ``folder``; stages are computed once.

    ``Study.of`` gives every job of a Spark application the same run per
    input folder, so the staged search is done once however many jobs use
    its curves, parameters or final model.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Study":
        return reuse(spark, "study", folder, lambda: cls(spark, folder))

    @cached_property
    def holdout(self) -> DataFrame:
        return base.holdout(self.spark, self.folder)

    @cached_property
    def dev(self) -> DataFrame:
        return base.side(self.holdout, "dev")

    @cached_property
    def cv(self) -> DataFrame:
        return base.cv_table(base.model_rows(self.spark, self.folder))

    @cached_property
    def cells(self) -> DataFrame:
        return tuning.rating_cells(self.cv)

    def curve(self, grid: tuning.Grid, drop_null_year: bool) -> DataFrame:
        return checkpoint(tuning.cv_curve(self.cv, grid, base.N_FOLDS, drop_null_year, self.cells), "curve")

    @cached_property
    def lambda_curve(self) -> DataFrame:
        grid = tuning.lambda_grid(self.spark, *LAMBDA_TENTHS, _regularized)
        return self.curve(grid, drop_null_year=False)

    @cached_property
    def best_lambda(self) -> float:
        return float(tuning.best_row(self.lambda_curve)["lambda"])

    @cached_property
    def week_curve(self) -> DataFrame:
        lam = self.best_lambda
        grid = tuning.smoother_grid(self.spark, WEEK_SPANS, DEGREES, lambda s, d: modeling.week_chain(lam, s, d))
        return self.curve(grid, drop_null_year=False)

    @cached_property
    def best_week(self) -> tuple[float, int]:
        row = tuning.best_row(self.week_curve)
        return float(row["span"]), int(row["degree"])

    @cached_property
    def year_curve(self) -> DataFrame:
        lam, week = self.best_lambda, self.best_week
        grid = tuning.smoother_grid(self.spark, YEAR_SPANS, DEGREES,
                                    lambda s, d: modeling.full_chain(lam, week, (s, d)))
        return self.curve(grid, drop_null_year=True)

    @cached_property
    def best_year(self) -> tuple[float, int]:
        row = tuning.best_row(self.year_curve)
        return float(row["span"]), int(row["degree"])

    @cached_property
    def final_lambda_curve(self) -> DataFrame:
        week, year = self.best_week, self.best_year
        grid = tuning.lambda_grid(self.spark, *FINAL_LAMBDA_TENTHS,
                                  lambda lam: modeling.full_chain(lam, week, year))
        return self.curve(grid, drop_null_year=True)

    @cached_property
    def final_lambda(self) -> float:
        return float(tuning.best_row(self.final_lambda_curve)["lambda"])

    @cached_property
    def params(self) -> dict:
        return {"lambda": self.final_lambda, "week_span": self.best_week[0], "week_degree": self.best_week[1],
                "year_span": self.best_year[0], "year_degree": self.best_year[1]}

    @cached_property
    def final_fit(self) -> models.ChainFit:
        """The full chain refitted on every dev row with a release year."""
        dev = base.model_rows(self.spark, self.folder).where(F.col("year").isNotNull()).withColumn(GROUP, F.lit(0))
        chain = modeling.full_chain(self.final_lambda, self.best_week, self.best_year)
        return models.fit_chain(dev, [chain])

    @cached_property
    def final_model(self) -> DataFrame:
        """(effect, key, value): mu, then the week, year, item and user effects."""
        fit = self.final_fit
        parts = [fit.mu.select(F.lit("mu").alias("effect"), F.lit(None).cast("bigint").alias("key"),
                               F.col("_mu").alias("value"))]
        for j, name in enumerate(["week", "year", "item", "user"]):
            eff = models.effect_values(fit, j)
            parts.append(eff.select(F.lit(name).alias("effect"), F.col(eff.columns[1]).cast("bigint").alias("key"),
                                    F.col("effect").alias("value")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return checkpoint(out, "final_model")

    def effects_of(self, name: str, key_name: str, value_name: str) -> DataFrame:
        return self.final_model.where(F.col("effect") == name).select(
            F.col("key").alias(key_name), F.col("value").alias(value_name))

    @cached_property
    def mu(self) -> DataFrame:
        return self.final_model.where(F.col("effect") == "mu").select(F.col("value").alias("mu"))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left lookups of the four effects for rows with week_day, year, item_id, user_id."""
        out = rows
        for name, key, value in [("week", "week_day", "b_week"), ("year", "year", "b_year"),
                                 ("item", "item_id", "b_item"), ("user", "user_id", "b_user")]:
            table = self.effects_of(name, key, value)
            if key in ("week_day", "year"):
                table = table.withColumn(key, F.col(key).cast("int"))
            out = out.join(table, key, "left")
        return out

    def predict(self, rows: DataFrame) -> DataFrame:
        pred = F.col("mu") + F.col("b_week") + F.col("b_year") + F.col("b_item") + F.col("b_user")
        return self.attach(rows).crossJoin(F.broadcast(self.mu)).withColumn("pred", pred)   # mu: one row

    @cached_property
    def validation_features(self) -> DataFrame:
        """Validation rows whose week and year both occur in dev."""
        dev = base.model_rows(self.spark, self.folder)
        validation = base.model_rows(self.spark, self.folder, "validation")
        return splits.coverage_filter(validation, dev, ["week_day", "year"])

    @cached_property
    def validation_predictions(self) -> DataFrame:
        pred = self.predict(self.validation_features)
        return checkpoint(pred.select("user_id", "item_id", "rating", "pred"), "validation_predictions")

    def final_evaluation(self) -> DataFrame:
        pred = self.validation_predictions
        return pred.agg(
            F.count(F.lit(1)).alias("n_validation"), F.count("pred").alias("n_scored"),
            F.when(F.count("pred") == F.count(F.lit(1)),
                   F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2)))).alias("rmse"))


def cross_validate(spark: SparkSession, folder: str, lam: float = CV_LAMBDA) -> DataFrame:
    """Fold RMSEs of the shrunk item-user model and their plain mean."""
    study = Study.of(spark, folder)
    errors = tuning.fold_errors(study.cv, [_regularized(lam)], base.N_FOLDS, cells=study.cells)
    folds = spark.createDataFrame([(f,) for f in range(1, base.N_FOLDS + 1)], "fold int")
    per_fold = folds.join(errors.select(F.col(GROUP).alias("fold"), F.col("n").alias("n_scored"), "rmse"),
                          "fold", "left")
    per_fold = checkpoint(per_fold, "cv_folds")
    cv = per_fold.agg(F.when(F.count("rmse") == base.N_FOLDS, F.avg("rmse")).alias("cv_rmse"))
    return per_fold.crossJoin(cv).select(
        "fold", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"), "rmse", "cv_rmse")


def next_effects_study(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated errors of the final model, and of it with genre and rating-count effects added."""
    study = Study.of(spark, folder)
    genres = enrich.catalogue(tables.movies(spark, folder)).select("item_id", "genres")
    chain = modeling.full_chain(study.final_lambda, study.best_week, study.best_year)
    errors = tuning.errors_with_item_groups(study.cv, chain, genres, base.N_FOLDS, study.cells).withColumnRenamed(GROUP, "fold")
    every = spark.createDataFrame([(m, f) for m in ("final", "genre", "count", "genre_count") for f in range(1, base.N_FOLDS + 1)],
                                  "model string, fold int")
    per_fold = checkpoint(every.join(errors, ["model", "fold"], "left").fillna(0, ["n_scored"]), "next_effects")
    cv = per_fold.groupBy("model").agg(F.when(F.count("rmse") == base.N_FOLDS, F.avg("rmse")).alias("cv_rmse"))
    return per_fold.join(cv, "model").select("model", "fold", "n_scored", "rmse", "cv_rmse")


def tune_lambda(spark: SparkSession, folder: str) -> DataFrame:
    return Study.of(spark, folder).lambda_curve


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    curve = Study.of(spark, folder).lambda_curve
    return curve.where(F.col("rmse").isNotNull()).orderBy("rmse", "grid_idx").limit(1) \
        .select("grid_idx", "lambda", "rmse")


def tune_week_smoother(spark: SparkSession, folder: str) -> DataFrame:
    return Study.of(spark, folder).week_curve


def tune_year_smoother(spark: SparkSession, folder: str) -> DataFrame:
    return Study.of(spark, folder).year_curve


def retune_lambda(spark: SparkSession, folder: str) -> DataFrame:
    return Study.of(spark, folder).final_lambda_curve


def tuning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The error curves of all four tuning stages in one long table."""
    study = Study.of(spark, folder)
    stages = {"tune_lambda": study.lambda_curve, "tune_week_smoother": study.week_curve,
              "tune_year_smoother": study.year_curve, "retune_lambda": study.final_lambda_curve}
    params = {"lambda": "double", "span": "double", "degree": "int"}
    parts = [curve.select(
        F.lit(stage).alias("stage"), "grid_idx",
        *[(F.col(name) if name in curve.columns else F.lit(None)).cast(kind).alias(name) for name, kind in params.items()],
        "rmse", "is_best") for stage, curve in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def _write_model(study: Study, out_dir: str) -> None:
    study.final_model.write.parquet(f"{out_dir}/model")
    p = study.params
    study.spark.createDataFrame([(p["lambda"], p["week_span"], p["week_degree"], p["year_span"], p["year_degree"])],
                                "lambda double, week_span double, week_degree int, year_span double, "
                                "year_degree int").write.parquet(f"{out_dir}/params")


def fit_final_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Tunes, refits the full model on dev, and writes it with the parameters used."""
    out_dir = out_dir or fresh_dir(spark, "final_model")
    study = Study.of(spark, folder)
    _write_model(study, out_dir)
    return spark.read.parquet(f"{out_dir}/model")


def attach_effects(spark: SparkSession, folder: str) -> DataFrame:
    study = Study.of(spark, folder)
    rows = base.model_rows(spark, folder, "validation")
    return study.attach(rows).select("user_id", "item_id", "b_week", "b_year", "b_item", "b_user")


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    study = Study.of(spark, folder)
    rows = base.model_rows(spark, folder, "validation")
    return study.predict(rows).select("user_id", "item_id", "rating", "pred")


def final_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scores validation once, after all tuning, and writes the predictions."""
    out_dir = out_dir or fresh_dir(spark, "final_evaluation")
    study = Study.of(spark, folder)
    study.validation_predictions.write.parquet(f"{out_dir}/predictions")
    return study.final_evaluation()


def final_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error and bias of the final model by star value, item popularity and user activity.

    Items and users are grouped by the power of two that their number of
    development rows reaches.
    """
    dev = Study.of(spark, folder).dev
    rows = predict_ratings(spark, folder)
    for key in ("item", "user"):
        counts = dev.groupBy(f"{key}_id").agg((F.length(F.bin(F.count(F.lit(1)))) - 1).cast("double").alias(key))
        rows = rows.join(counts, f"{key}_id", "left")
    segments = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("segment"))
                         for name in ("rating", "item", "user")])
    error = F.col("error")
    return rows.select((F.col("rating") - F.col("pred")).alias("error"), F.inline(segments)) \
        .groupBy("dimension", "segment").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(error).alias("n_scored"), F.avg(error).alias("bias"),
            F.sqrt(F.avg(error * error)).alias("rmse"))


def model_leaderboard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole study: baselines, four tuning stages and the validation score.

    Writes the leaderboard, every tuning curve and the final model.
    """
    out_dir = out_dir or fresh_dir(spark, "leaderboard")
    study = Study.of(spark, folder)
    baselines = modeling.baseline_errors(spark, folder, ("mean", "item", "item_user"))
    rows = [(1, "mean"), (2, "item"), (3, "item_user")]
    steps = spark.createDataFrame(rows, "step int, method string")
    part1 = steps.join(baselines.withColumnRenamed("model", "method"), "method").select(
        "step", "method", F.lit("test").alias("evaluated_on"), "rmse", F.lit(None).cast("string").alias("params"))
    curves = [
        (4, "regularized", study.lambda_curve, lambda r: f"lambda={r['lambda']:.1f}"),
        (5, "week", study.week_curve, lambda r: f"week span={r['span']:g} degree={r['degree']}"),
        (6, "week_year", study.year_curve, lambda r: f"year span={r['span']:g} degree={r['degree']}"),
        (7, "retuned", study.final_lambda_curve, lambda r: f"lambda={r['lambda']:.1f}"),
    ]
    for name, (_, _, curve, _) in zip(["lambda", "week", "year", "final_lambda"], curves):
        curve.write.parquet(f"{out_dir}/curves/{name}")
    tuned = []
    for step, method, curve, describe in curves:
        row = tuning.best_row(curve)
        tuned.append((step, method, "cv", row["rmse"] if row else None, describe(row) if row else None))
    part2 = spark.createDataFrame(tuned, "step int, method string, evaluated_on string, rmse double, params string")
    _write_model(study, out_dir)
    p = study.params
    final = study.final_evaluation().select(
        F.lit(8).alias("step"), F.lit("final").alias("method"), F.lit("validation").alias("evaluated_on"), "rmse",
        F.lit(f"lambda={p['lambda']:.1f} week span={p['week_span']:g} degree={p['week_degree']} "
              f"year span={p['year_span']:g} degree={p['year_degree']}").alias("params"))
    board = part1.unionByName(part2).unionByName(final)
    board.write.parquet(f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard")


def item_scores(study: Study) -> DataFrame:
    """(item_id, item_score): b_year + b_item of every catalogue item that has both effects."""
    items = enrich.catalogue(tables.movies(study.spark, study.folder)).select("item_id", fn.release_year("title").alias("year"))
    items = items.join(study.effects_of("item", "item_id", "b_item"), "item_id") \
        .join(study.effects_of("year", "year", "b_year").withColumn("year", F.col("year").cast("int")), "year")
    return items.select("item_id", (F.col("b_item") + F.col("b_year")).alias("item_score")).where("item_score is not null")


def top_n_recommendations(spark: SparkSession, folder: str, n: int = TOP_N,
                          out_dir: str | None = None) -> DataFrame:
    """Each dev user's n best unrated catalogue items under the final model.

    The score is mu + b_week(latest week) + b_year + b_item + b_user, and
    only b_year + b_item varies between items, so one global item order
    serves every user: a user's answer is the first n items of that order
    the user has not rated.
    """
    out_dir = out_dir or fresh_dir(spark, "recommendations")
    study = Study.of(spark, folder)
    scores = checkpoint(item_scores(study), "item_scores")
    rated = study.dev.select("user_id", "item_id").join(scores, "item_id", "left_semi")
    top = ranking.first_unrated(study.effects_of("user", "user_id", "b_user"), rated,
                                ranking.positions(scores, F.col("item_score").desc(), F.col("item_id").asc()), n)
    latest_week = study.effects_of("week", "week_day", "b_week").orderBy(F.col("week_day").desc()).limit(1)
    scored = top.crossJoin(F.broadcast(study.mu)).crossJoin(F.broadcast(latest_week.select("b_week")))
    out = scored.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id",
                        (F.col("mu") + F.col("b_week") + F.col("item_score") + F.col("b_user")).alias("score"))
    out.write.parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")
