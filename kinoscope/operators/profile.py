"""Profiles of a ratings DataFrame: counts, means, distributions and series.

Every profile is one grouped aggregate (partial aggregation absorbs hot
items) plus, where a reference value is needed, a one-row aggregate joined
by broadcast; a one-row table has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.functions.columns import round_half_even
from kinoscope.operators.joins import lookup_join

HISTOGRAM_BINS = 30


def group_means(ratings: DataFrame, key: str) -> DataFrame:
    """(key, n, mean_rating) for every key with a rating."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def overall(ratings: DataFrame) -> DataFrame:
    """One row: n and mu."""
    return ratings.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and their share; the total comes from the counts, not a second pass."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))   # one row
    return counts.crossJoin(F.broadcast(total)).select(
        "rating", "n", (F.col("n") / F.col("_total")).alias("share"))


def mean_of_means(ratings: DataFrame) -> DataFrame:
    """Unweighted mean of the per-item and of the per-user means."""
    parts = []
    for level, key in (("item", "item_id"), ("user", "user_id")):
        parts.append(group_means(ratings, key).agg(
            F.count(F.lit(1)).alias("n_groups"), F.avg("mean_rating").alias("mean_of_means"))
            .select(F.lit(level).alias("level"), "n_groups", "mean_of_means"))
    both = parts[0].unionByName(parts[1])
    return both.withColumn("mean_2dp", round_half_even("mean_of_means", 2))


def histogram(values: DataFrame, level_col: str = "level", x: str = "x", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bins centred on multiples of (max - min) / (bins - 1), closed on the right.

    A value falls in bin ceil(x / width - 0.5). Every bin from the one of the
    minimum to the one of the maximum is returned, empty ones with n 0; a
    constant series is one bin 0 centred on its value.
    """
    stats = values.groupBy(level_col).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    stats = stats.withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(bins - 1))
    bin_of = lambda v: F.when(F.col("_width") > 0, F.ceil(v / F.col("_width") - F.lit(0.5))).otherwise(F.lit(0))
    # One row per level: a fixed, tiny broadcast side.
    binned = values.join(F.broadcast(stats), level_col).select(level_col, bin_of(F.col(x)).cast("bigint").alias("bin"))
    counts = binned.groupBy(level_col, "bin").agg(F.count(F.lit(1)).alias("n"))
    frame = stats.select(level_col, "_lo", "_width",
                         F.explode(F.sequence(bin_of(F.col("_lo")).cast("bigint"),
                                              bin_of(F.col("_hi")).cast("bigint"))).alias("bin"))
    center = F.when(F.col("_width") > 0, F.col("bin") * F.col("_width")).otherwise(F.col("_lo"))
    return frame.join(counts, [level_col, "bin"], "left").select(
        level_col, "bin", center.alias("center"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def mean_histograms(ratings: DataFrame) -> DataFrame:
    items = group_means(ratings, "item_id").select(F.lit("item").alias("level"), F.col("mean_rating").alias("x"))
    users = group_means(ratings, "user_id").select(F.lit("user").alias("level"), F.col("mean_rating").alias("x"))
    return histogram(items.unionByName(users))


def series_mean(ratings: DataFrame, key: str) -> DataFrame:
    """(key, n, mean_rating, mu): the chart data of a time or release-year effect.

    Rows with a null key are left out of the groups but not of mu. mu is
    summed from the per-key sums, so the ratings are read once; both uses
    of the grouped aggregate share its shuffle.
    """
    grouped = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_sum"))
    mu = grouped.agg((F.sum("_sum") / F.sum("n")).alias("mu"))   # one row
    return grouped.where(F.col(key).isNotNull()).crossJoin(F.broadcast(mu)).select(
        key, "n", (F.col("_sum") / F.col("n")).alias("mean_rating"), "mu")


def series_count(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_by_count(ratings: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k most-rated items, ties by item_id, with mean rating and the title from ``items``."""
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    top = per_item.orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("item_id").asc())   # over at most k rows
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.join(items, "item_id", "left").select("rank", "item_id", "n", "mean_rating", "title")


def residuals(ratings: DataFrame) -> DataFrame:
    """Residual of each rating after its item mean, and its distance from the global mean."""
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    item_mean = per_item.select("item_id", (F.col("_sum") / F.col("_n")).alias("_item_mean"))
    mu = per_item.agg((F.sum("_sum") / F.sum("_n")).alias("_mu"))   # one row, from the item sums
    joined = lookup_join(ratings, item_mean, "item_id", "inner").crossJoin(F.broadcast(mu))
    residual = F.col("rating") - F.col("_item_mean")
    return joined.select("user_id", "item_id", residual.alias("residual"),
                         F.pow(residual, 2).alias("squared"),
                         F.sqrt(F.pow(F.col("rating") - F.col("_mu"), 2)).alias("abs_dev"))
