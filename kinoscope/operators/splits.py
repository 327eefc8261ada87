"""Repeatable stratified splits, hold-outs and cross-validation folds.

Rows are binned into at most four strata at the quartile breaks of the
rating. Within a stratum every row gets a rank from the MD5 of
``seed:user_id:item_id``; the first ``ceil(n * p)`` ranks are drawn and folds
deal ranks out in turn. The rank is computed without a window over a whole
stratum: rows are bucketed by a hash prefix, bucket sizes give running
offsets, and ``row_number`` runs inside each (stratum, bucket), so the sort
spreads over as many tasks as there are buckets. Hashes are computed where
they are used, since they would take more room in a shuffle than the rows. A
draw ranks only the bucket where it ends. The result does not depend on row
order or partitioning.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.functions.columns import hash_key
from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint

KEYS = ("user_id", "item_id")
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKET_DIGITS, MAX_BUCKET_DIGITS = 3, 5


def quantile_breaks(df: DataFrame, col: str = "rating") -> tuple[list[float], int]:
    """Distinct linearly interpolated quartiles of ``col`` and the row count.

    Values are first counted per distinct rating, so the exact percentile
    runs over a handful of rows whatever the table size.
    """
    freq = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    row = freq.agg(F.percentile(F.col(col), QUARTILES, F.col("_n")).alias("q"),
                   F.sum("_n").alias("n")).first()
    n = int(row["n"] or 0)
    if not n or row["q"] is None:
        return [], 0
    return sorted(set(float(v) for v in row["q"])), n


def stratum_of(breaks: list[float], col: str = "rating") -> Column:
    """Number of interior breaks strictly below the value; constant data is stratum 0."""
    interior = breaks[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + F.when(F.col(col) > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def assign_strata(df: DataFrame, col: str = "rating") -> tuple[DataFrame, int]:
    breaks, n = quantile_breaks(df, col)
    return df.withColumn("stratum", stratum_of(breaks, col)), n


def bucket_digits(n_rows: int) -> int:
    """Hex digits of the hash prefix: few enough buckets to send their sizes to every task."""
    if n_rows <= 0:
        return 1
    digits = math.ceil(math.log(max(n_rows / ROWS_PER_BUCKET, 1.0), 16)) + 1
    return max(MIN_BUCKET_DIGITS, min(MAX_BUCKET_DIGITS, digits))


def _bucketed(df: DataFrame, seed: int, n_rows: int, keys) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_bucket``, and per (stratum, bucket) its size, the rows before it and those of the stratum."""
    rows = df.withColumn("_bucket", F.conv(F.substring(hash_key(seed, *keys), 1, bucket_digits(n_rows)), 16, 10).cast("int"))
    sizes = rows.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stratum")
    return rows, sizes.select(
        "stratum", "_bucket", "_size",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(whole).alias("n_stratum"),
    )


def hash_rank(df: DataFrame, seed: int, n_rows: int, keys=KEYS) -> DataFrame:
    """Adds ``h``, ``rank`` (1-based within stratum, by h then keys) and ``n_stratum``."""
    rows, buckets = _bucketed(df, seed, n_rows, keys)
    hashed = rows.repartition("stratum", "_bucket").withColumn("h", hash_key(seed, *keys))
    within = Window.partitionBy("stratum", "_bucket").orderBy("h", *keys)
    placed = hashed.join(F.broadcast(buckets.drop("_size")), ["stratum", "_bucket"])   # thousands of buckets
    return placed.withColumn("rank", (F.col("_offset") + F.row_number().over(within)).cast("bigint")) \
        .drop("_offset", "_bucket")


def draw_limit(p: float) -> Column:
    """ceil(n_stratum * p) in exact decimal arithmetic."""
    share = F.lit(Decimal(str(p)))
    return F.ceil(F.col("n_stratum").cast("decimal(20,0)") * share)


def stratified_split(df: DataFrame, p: float, seed: int, col: str = "rating", keys=KEYS) -> DataFrame:
    """Adds stratum, rank, n_stratum and ``drawn`` (rank within the first ceil(n * p))."""
    strata, n = assign_strata(df, col)
    ranked = hash_rank(strata, seed, n, keys)
    return ranked.withColumn("drawn", F.col("rank") <= draw_limit(p))


def draw(df: DataFrame, p: float, seed: int, col: str = "rating", keys=KEYS) -> DataFrame:
    """Adds only ``drawn``, the same as in ``stratified_split``.

    The sizes of the buckets settle all rows but those of the one bucket per stratum where the draw
    ends. ``df`` is read several times.
    """
    strata, n = assign_strata(df, col)
    rows, buckets = _bucketed(strata, seed, n, keys)
    room = buckets.select("stratum", "_bucket", "_size", (draw_limit(p) - F.col("_offset")).alias("_room"))
    placed = rows.join(F.broadcast(room), ["stratum", "_bucket"])   # thousands of buckets
    ends_here = (F.col("_room") > 0) & (F.col("_room") < F.col("_size"))
    within = Window.partitionBy("stratum", "_bucket").orderBy(hash_key(seed, *keys), *keys)
    settled = placed.where(~ends_here).select(*df.columns, (F.col("_room") > 0).alias("drawn"))
    return settled.unionByName(placed.where(ends_here).select(*df.columns, (F.row_number().over(within) <= F.col("_room")).alias("drawn")))


def stratified_folds(df: DataFrame, k: int, seed: int, col: str = "rating", keys=KEYS) -> DataFrame:
    """Adds ``fold`` 1..k dealt out by rank, so spare rows go to the lowest folds."""
    strata, n = assign_strata(df, col)
    ranked = hash_rank(strata, seed, n, keys)
    return ranked.withColumn("fold", (F.pmod(F.col("rank") - 1, F.lit(k)) + 1).cast("int"))


def seen_flags(rows: DataFrame, reference: DataFrame, keys: list[str], prefix: str = "_seen_") -> DataFrame:
    """Adds one boolean per key: does the key occur among ``reference`` rows?

    Each key is tested on its own, never as a composite; a null key is unseen.
    """
    out = rows
    for key in keys:
        seen = reference.where(F.col(key).isNotNull()).select(key).distinct() \
            .withColumn(prefix + key, F.lit(True))
        out = lookup_join(out, seen, key, "left") \
            .withColumn(prefix + key, F.coalesce(F.col(prefix + key), F.lit(False)))
    return out


def all_seen(keys: list[str], prefix: str = "_seen_") -> Column:
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(prefix + key)
    return cond


def _drawn_and_tested(rows: DataFrame, p: float, seed: int, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """The undrawn rows, and the drawn ones with ``covered``: each of their keys occurs among the undrawn.

    Both are stored. The draw is written first, so that rows are hashed once. Only drawn rows are looked
    up and written again.
    """
    split = checkpoint(draw(rows, p, seed), "draw")
    undrawn, drawn = split.where(~F.col("drawn")), split.where("drawn")
    tested = seen_flags(drawn, undrawn, list(keys)).select(*split.columns, all_seen(list(keys)).alias("covered"))
    return undrawn, checkpoint(tested, "tested")


def holdout_with_return(ratings: DataFrame, p: float = 0.1, seed: int = 1,
                        keys: tuple[str, ...] = ("item_id", "user_id")) -> DataFrame:
    """Draws a validation share; a drawn row whose item or user is not among the
    undrawn rows returns to 'dev', so no row is lost."""
    undrawn, tested = _drawn_and_tested(ratings, p, seed, keys)
    side = F.when(F.col("covered"), F.lit("validation")).otherwise(F.lit("dev"))
    return undrawn.select(*ratings.columns, F.lit("dev").alias("split"), "drawn") \
        .unionByName(tested.select(*ratings.columns, side.alias("split"), "drawn"))


def holdout_with_drop(dev: DataFrame, p: float = 0.2, seed: int = 1994,
                      keys: tuple[str, ...] = ("item_id", "user_id")) -> DataFrame:
    """Splits into 'train' and 'test'; test rows with an unseen key are discarded."""
    train, tested = _drawn_and_tested(dev, p, seed, keys)
    return train.select(*dev.columns, F.lit("train").alias("split")) \
        .unionByName(tested.where("covered").select(*dev.columns, F.lit("test").alias("split")))


def coverage_filter(test: DataFrame, train: DataFrame, keys: list[str]) -> DataFrame:
    """Test rows whose keys each occur among train rows; a null key never matches."""
    cols = test.columns
    return seen_flags(test, train, keys).where(all_seen(keys)).select(*cols)


def fold_coverage(rows: DataFrame, keys: list[str], k: int = 5, fold: str = "fold",
                  name: str = "covered", among: Column | None = None, together: tuple[int, str] | None = None) -> DataFrame:
    """Adds ``name``: every key of the row occurs in some other fold.

    Only rows matching ``among`` (default all) count as occurrences. Per key
    one aggregate gathers the folds as the bits of a number; another fold than
    the row's own must be among them. With ``together``, a number of partitions
    and a key, the result comes partitioned so: a window gathers the folds of that
    key, and the small tables of the other keys are written and sent to the rows,
    which must be stored.
    """
    out = rows if together is None else rows.repartition(*together)
    covered = F.lit(True)
    reference = rows.where(among) if among is not None else rows
    bit = F.call_function("shiftleft", F.lit(1), F.col(fold))
    for key in keys:
        if together is not None and key == together[1]:
            occurs = F.col(key).isNotNull() if among is None else F.col(key).isNotNull() & among
            out = out.withColumn("_in_" + key, F.bit_or(F.when(occurs, bit)).over(Window.partitionBy(key)))
        else:
            held = reference.where(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or(bit).alias("_in_" + key))
            held = held if together is None else checkpoint(held, "held")
            out = lookup_join(out, held, key, "left", None if together is None else measure(held))
        covered = covered & F.coalesce(F.col("_in_" + key).bitwiseAND(F.bitwise_not(bit)) != 0, F.lit(False))
    return out.select(*rows.columns, covered.alias(name))
