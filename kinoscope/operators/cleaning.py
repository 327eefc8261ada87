"""Validation of stored ratings: one current, well-formed rating per user and item."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.functions.columns import is_half_star

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def drop_reason():
    """Why a stored rating row is unusable, or null when it is valid."""
    return (F.when(F.col("user_id").isNull() | F.col("item_id").isNull(), F.lit("null key"))
            .when(F.col("ts").isNull(), F.lit("null ts"))
            .when(F.col("rating").isNull() | ~is_half_star("rating"), F.lit("bad rating")))


@dataclass
class CleanResult:
    ratings: DataFrame
    dropped: DataFrame


def latest_per_pair(valid: DataFrame, order_cols: list[str], keys=("user_id", "item_id")) -> DataFrame:
    """Keeps, per key, the row with the greatest ``order_cols`` (compared in order).

    A max over a struct is an ordinary aggregate, so it combines map-side and
    a hot item costs no more than any other.
    """
    other = [c for c in valid.columns if c not in keys]
    latest = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias("_" + c) for c in other]))
    best = valid.groupBy(*keys).agg(latest.alias("_best"))
    return best.select(*keys, *[F.col("_best._" + c).alias(c) for c in other])


def clean_ratings(ratings: DataFrame) -> CleanResult:
    """Drops rows with a null key, ts or rating, or a rating off the half stars; keeps
    the greatest ts per (user, item), the greatest rating on equal ts.

    One shuffle brings the rows of a user together, and a sort lines them up. A sort holds only the
    plain rows and goes to disk when they are too many; hash tables took several times that memory.
    Once stored, the ratings of a user stay in one file, so later sums per user shuffle little.
    """
    filled = [F.col(c).isNotNull() for c in ("user_id", "item_id", "ts")]
    valid = ratings.select(*RATING_COLUMNS).where(reduce(and_, filled, is_half_star("rating")))
    latest = valid.repartition("user_id").groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating")).alias("latest"))
    clean = latest.select("user_id", "item_id", "latest.rating", "latest.ts")
    reason = drop_reason()
    invalid = ratings.where(reason.isNotNull()).groupBy(reason.alias("reason")).count()
    superseded = valid.agg(F.count(F.lit(1)).alias("n_valid"),
                           F.count_distinct("user_id", "item_id").alias("n_kept"))
    superseded = superseded.select(F.lit("superseded").alias("reason"),
                                   (F.col("n_valid") - F.col("n_kept")).alias("count"))
    dropped = invalid.unionByName(superseded).withColumnRenamed("count", "n")
    return CleanResult(clean, dropped)
