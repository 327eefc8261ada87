"""Profiling jobs over the clean ratings and the development set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.operators import enrich, profile
from kinoscope.plans import base
from kinoscope.session import fresh_dir
from kinoscope.sources import tables

ACTIVITY_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and distinct items of the stored ratings; a null id counts once."""
    ratings = tables.ratings(spark, folder)
    null_item = F.max(F.col("item_id").isNull().cast("int"))
    null_user = F.max(F.col("user_id").isNull().cast("int"))
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("user_id") + null_user).cast("bigint").alias("n_users"),
        (F.count_distinct("item_id") + null_item).cast("bigint").alias("n_items"))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rating_distribution(base.clean(spark, folder))


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    stats = profile.overall(base.clean(spark, folder))
    return stats.select("n", "mu", fn.round_half_even("mu", 2).alias("mu_2dp"))


def item_means(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_means(base.clean(spark, folder), "item_id")


def user_means(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_means(base.clean(spark, folder), "user_id")


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    means = profile.group_means(base.clean(spark, folder), "item_id")
    return means.select("item_id", "mean_rating", fn.round_half_even("mean_rating", 2).alias("mean_2dp"))


def mean_of_means(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mean_of_means(base.clean(spark, folder))


def mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mean_histograms(base.clean(spark, folder))


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    clean = base.clean(spark, folder)
    return clean.select("user_id", "rating", fn.round_to_week("ts").alias("week"))


def weekly_mean(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_mean(_weekly(spark, folder), "week").select("week", "n", "mean_rating", "mu")


def weekly_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_count(_weekly(spark, folder), "week")


def _yearly(spark: SparkSession, folder: str) -> DataFrame:
    enriched = base.enriched(spark, folder)
    return enriched.select("rating", fn.release_year("title").alias("year"))


def yearly_mean(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_mean(_yearly(spark, folder), "year").select("year", "n", "mean_rating", "mu")


def yearly_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_count(_yearly(spark, folder), "year")


def top_items_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_by_count(base.clean(spark, folder), enrich.catalogue(tables.movies(spark, folder)), 20)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and HyperLogLog++ distinct users per week (1% relative standard error)."""
    weekly = _weekly(spark, folder)
    return weekly.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("user_id", rsd=0.01).cast("bigint").alias("approx_users"))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of ratings per user (rank error at most 1e-4 of the users)."""
    activity = profile.group_means(base.clean(spark, folder), "user_id")
    q = activity.agg(F.percentile_approx("n", ACTIVITY_QUANTILES, 10000).alias("_v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in ACTIVITY_QUANTILES]).alias("q"),
                                           F.col("_v").alias("value"))).alias("_z")) \
        .select(F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value"))


def residual_math(spark: SparkSession, folder: str) -> DataFrame:
    return profile.residuals(base.clean(spark, folder))


def profile_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole profiling job over the development set: writes the distribution, the
    mean histograms and the weekly and yearly series, and returns one summary row."""
    out_dir = out_dir or fresh_dir(spark, "profile")
    dev = base.dev(spark, folder)
    dev = dev.select("user_id", "item_id", "rating", fn.round_to_week("ts").alias("week"),
                     fn.release_year("title").alias("year"))
    dev.write.parquet(f"{out_dir}/dev_features")
    dev = spark.read.parquet(f"{out_dir}/dev_features")
    profile.rating_distribution(dev).write.parquet(f"{out_dir}/rating_distribution")
    profile.mean_histograms(dev).write.parquet(f"{out_dir}/mean_histogram")
    profile.series_mean(dev, "week").write.parquet(f"{out_dir}/weekly_mean")
    profile.series_count(dev, "week").write.parquet(f"{out_dir}/weekly_count")
    profile.series_mean(dev, "year").write.parquet(f"{out_dir}/yearly_mean")
    profile.series_count(dev, "year").write.parquet(f"{out_dir}/yearly_count")
    item_mm = profile.group_means(dev, "item_id").agg(F.avg("mean_rating").alias("item_mean_of_means"))
    user_mm = profile.group_means(dev, "user_id").agg(F.avg("mean_rating").alias("user_mean_of_means"))
    summary = dev.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"), F.avg("rating").alias("mu"),
        F.count_distinct("week").alias("n_weeks"), F.count_distinct("year").alias("n_years"),
        F.count_if(F.col("year").isNull()).alias("n_null_year"))
    return summary.crossJoin(item_mm).crossJoin(user_mm).select(
        "n_rows", "n_users", "n_items", "mu", "item_mean_of_means", "user_mean_of_means",
        "n_weeks", "n_years", "n_null_year")
