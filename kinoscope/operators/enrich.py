"""Catalogue lookup and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.functions.columns import release_year, round_to_week, week_day_number
from kinoscope.operators.joins import lookup_join, measure

ENRICHED_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres"]
FEATURE_COLUMNS = ["user_id", "item_id", "rating", "genres", "week", "year"]


def catalogue(movies: DataFrame) -> DataFrame:
    """One row per item_id; the catalogue repeats an id only as an identical row."""
    return movies.select("item_id", "title", "genres").dropDuplicates(["item_id"])


def enrich_ratings(ratings: DataFrame, movies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left lookup of title and genres; ratings of uncatalogued items get nulls. Also returns the columns ``keep``."""
    items = catalogue(movies)
    return lookup_join(ratings, items, "item_id", "left", measure(items)).select(*ENRICHED_COLUMNS, *keep)


def derive_features(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replaces ts by the rating week and title by the release year."""
    return enriched.select(
        "user_id", "item_id", "rating", "genres",
        round_to_week("ts").alias("week"),
        release_year("title").alias("year"),
        *keep,
    )


def model_columns(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow model input: keys, rating, week as days since the epoch, release year."""
    return enriched.select(
        "user_id", "item_id", "rating",
        week_day_number("ts").alias("week_day"),
        release_year("title").alias("year"),
        *keep,
    )


def week_from_days(col: str = "week_day"):
    return F.date_from_unix_date(F.col(col))
