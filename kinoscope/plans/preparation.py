"""Jobs that turn stored ratings into the study's development and validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.operators import cleaning, enrich, splits
from kinoscope.plans import base
from kinoscope.session import fresh_dir
from kinoscope.sources import tables

KEY = ["user_id", "item_id"]


def clean_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One current, valid rating per (user, item); writes how many rows were dropped for each reason."""
    out_dir = out_dir or fresh_dir(spark, "clean_ratings")
    cleaned = cleaning.clean_ratings(tables.ratings(spark, folder))
    cleaned.dropped.write.parquet(f"{out_dir}/dropped")
    return cleaned.ratings


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped in cleaning, per reason: null key, null ts, bad rating, superseded."""
    return cleaning.clean_ratings(tables.ratings(spark, folder)).dropped


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return base.enriched(spark, folder)


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    clean = base.clean(spark, folder)
    return clean.select("user_id", "item_id", "ts", fn.epoch_to_timestamp("ts").alias("rated_at"))


def round_to_week(spark: SparkSession, folder: str) -> DataFrame:
    """Rating week of every clean rating."""
    clean = base.clean(spark, folder)
    return clean.select("user_id", "item_id", "ts", fn.round_to_week("ts").alias("week"))


def date_to_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating week and its days since 1970-01-01."""
    clean = base.clean(spark, folder)
    weeks = clean.select(fn.week_day_number("ts").alias("days")).distinct()
    return weeks.select(F.date_from_unix_date("days").alias("week"), "days")


def release_year(spark: SparkSession, folder: str) -> DataFrame:
    items = enrich.catalogue(tables.movies(spark, folder))
    return items.select("item_id", "title", fn.release_year("title").alias("year"))


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.derive_features(base.enriched(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    features = enrich.derive_features(base.enriched(spark, folder))
    return features.select("user_id", "item_id", "week", "year", "rating")


def quantile_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Rating strata at the quartile breaks: range and size of each."""
    strata, _ = splits.assign_strata(base.enriched(spark, folder))
    return strata.groupBy("stratum").agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"),
                                         F.count(F.lit(1)).alias("n"))


def stratified_split(spark: SparkSession, folder: str, p: float = 0.25, seed: int = 7) -> DataFrame:
    drawn = splits.stratified_split(base.enriched(spark, folder), p, seed)
    return drawn.select("user_id", "item_id", "stratum", "rank", "drawn")


def holdout_with_return(spark: SparkSession, folder: str) -> DataFrame:
    return base.holdout(spark, folder)


def uncovered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows drawn for validation that went back to the development set."""
    return base.side(base.holdout(spark, folder).where("drawn"), "dev")


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Development set: the undrawn rows and the returned ones, marked as such."""
    dev = base.holdout(spark, folder).where(F.col("split") == "dev")
    return dev.select(*enrich.ENRICHED_COLUMNS, F.col("drawn").alias("returned"))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    split = base.holdout(spark, folder)
    sides = spark.createDataFrame([("dev",), ("validation",)], "split string")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return sides.join(counts, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(enrich.ENRICHED_COLUMNS)).cast("int").alias("n_columns"))


def preview(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """The first rows of the development set in key order."""
    return base.dev(spark, folder).orderBy(*KEY).limit(n)


def holdout_with_drop(spark: SparkSession, folder: str) -> DataFrame:
    return base.train_test(base.dev(spark, folder).select("user_id", "item_id", "rating", "ts"))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return base.folds(base.dev(spark, folder)).select("user_id", "item_id", "rating", "fold")


def covered_folds(spark: SparkSession, folder: str) -> DataFrame:
    narrow = base.folds(base.model_rows(spark, folder)).select(*base.MODEL_COLUMNS, "fold")
    covered = splits.fold_coverage(narrow, base.COVERAGE_KEYS, base.N_FOLDS)
    return covered.select("user_id", "item_id", "fold", enrich.week_from_days().alias("week"), "year", "covered")


def fold_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating stratum and fold, and how many of them a model of the other folds can score."""
    narrow = base.folds(base.model_rows(spark, folder)).select(*base.MODEL_COLUMNS, "fold", "stratum")
    sizes = splits.fold_coverage(narrow, base.COVERAGE_KEYS, base.N_FOLDS).groupBy("stratum").agg(
        *[F.struct(F.lit(f).alias("fold"), F.count_if(F.col("fold") == f).alias("n_rows"),
                   F.count_if((F.col("fold") == f) & F.col("covered")).alias("n_covered")).alias(f"fold{f}")
          for f in range(1, base.N_FOLDS + 1)])
    return sizes.select("stratum", F.inline(F.array(*[f"fold{f}" for f in range(1, base.N_FOLDS + 1)])))


def select_partition(spark: SparkSession, folder: str, fold: int = 3) -> DataFrame:
    folded = base.folds(base.dev(spark, folder))
    side = F.when(F.col("fold") == fold, F.lit("test")).otherwise(F.lit("train"))
    return folded.select("user_id", "item_id", "rating", side.alias("side"))


def coverage_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn test rows whose item, user, week and year each occur among train rows."""
    dev = base.dev(spark, folder)
    drawn = splits.stratified_split(dev, base.TEST_SHARE, base.SPLIT_SEED)
    features = enrich.derive_features(drawn.select(*enrich.ENRICHED_COLUMNS, "drawn"), keep=("drawn",))
    train = features.where(~F.col("drawn"))
    test = features.where(F.col("drawn")).select("user_id", "item_id", "rating", "week", "year")
    return splits.coverage_filter(test, train, ["item_id", "user_id", "week", "year"])


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows with week and year, kept when both occur among dev rows."""
    split = base.holdout(spark, folder)
    dev = enrich.derive_features(base.side(split, "dev"))
    validation = enrich.derive_features(base.side(split, "validation"))
    kept = splits.coverage_filter(validation, dev, ["week", "year"])
    return kept.select("user_id", "item_id", "rating", "week", "year")


def build_dev_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole first job: clean, enrich and split, writing the dev and validation tables
    and a report of dropped and returned rows. Returns one summary row per side."""
    out_dir = out_dir or fresh_dir(spark, "dev_validation")
    cleaned = cleaning.clean_ratings(tables.ratings(spark, folder))
    base.draw_holdout(cleaned.ratings).write.parquet(f"{out_dir}/draw")
    stored = spark.read.parquet(f"{out_dir}/draw")
    for name in ("dev", "validation"):
        enrich.enrich_ratings(stored.where(F.col("split") == name), tables.movies(spark, folder)).write.parquet(f"{out_dir}/{name}")
    returned = stored.where(F.col("drawn") & (F.col("split") == "dev")).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("returned to dev").alias("reason"), "n")
    cleaned.dropped.unionByName(returned).write.parquet(f"{out_dir}/report")
    sides = spark.createDataFrame([("dev",), ("validation",)], "split string")
    summary = stored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"), F.avg("rating").alias("mean_rating"))
    return sides.join(summary, "split", "left").select(
        "split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_users", "n_items")],
        "mean_rating")
