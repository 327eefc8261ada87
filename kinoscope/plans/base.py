"""Shared stages of the study: clean, enrich, hold out, split, fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions.columns import release_year, week_day_number
from kinoscope.operators import cleaning, enrich, splits, tuning
from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint, checkpoint_by, reuse
from kinoscope.sources import tables

VALIDATION_SHARE = 0.1
VALIDATION_SEED = 1
TEST_SHARE = 0.2
SPLIT_SEED = 1994
N_FOLDS = 5
MODEL_COLUMNS = ["user_id", "item_id", "rating", "week_day", "year"]
COVERAGE_KEYS = ["item_id", "user_id", "week_day", "year"]


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_ratings(tables.ratings(spark, folder)).ratings


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_ratings(clean(spark, folder), tables.movies(spark, folder))


def draw_holdout(ratings: DataFrame) -> DataFrame:
    return splits.holdout_with_return(checkpoint(ratings, "clean"), VALIDATION_SHARE, VALIDATION_SEED)


def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean rating with its release year, split 'dev' or 'validation' and whether it was drawn.

    Read from stored tables: the hold-out feeds every later stage, so
    computing it once keeps plans small and work single.
    """
    def build() -> DataFrame:
        years = enrich.catalogue(tables.movies(spark, folder)).select("item_id", release_year("title").alias("year"))
        return draw_holdout(lookup_join(clean(spark, folder), years, "item_id", "left", measure(years)))

    return reuse(spark, "holdout", folder, build)


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched rating with split and drawn. Titles and genres are looked up as they are read, not stored per rating."""
    return enrich.enrich_ratings(split_ratings(spark, folder), tables.movies(spark, folder), keep=("split", "drawn"))


def model_rows(spark: SparkSession, folder: str, name: str = "dev") -> DataFrame:
    """The narrow model input of one side of the hold-out."""
    return split_ratings(spark, folder).where(F.col("split") == name) \
        .select("user_id", "item_id", "rating", week_day_number("ts").alias("week_day"), "year")


def side(split_df: DataFrame, name: str) -> DataFrame:
    return split_df.where(F.col("split") == name).select(*enrich.ENRICHED_COLUMNS)


def dev(spark: SparkSession, folder: str) -> DataFrame:
    return side(holdout(spark, folder), "dev")


def train_test(dev_rows: DataFrame) -> DataFrame:
    return splits.holdout_with_drop(dev_rows, TEST_SHARE, SPLIT_SEED)


def folds(dev_rows: DataFrame) -> DataFrame:
    return splits.stratified_folds(dev_rows, N_FOLDS, SPLIT_SEED)


def cv_table(model_rows: DataFrame) -> DataFrame:
    """Narrow CV input, stored by user: keys, rating, week_day, year, fold and whether the row is
    ``covered``: its item, user, week and year each occur among the other folds."""
    narrow = checkpoint(folds(model_rows).select(*MODEL_COLUMNS, "fold"), "folds")
    parts = tuning.user_partitions(narrow)
    covered = splits.fold_coverage(narrow, COVERAGE_KEYS, N_FOLDS, together=(parts, "user_id"))
    return checkpoint_by(covered, "user_id", parts, "cv_table")
