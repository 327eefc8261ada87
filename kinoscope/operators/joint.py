"""Item and user effects fitted together, as one ridge regression.

The users are eliminated from the normal equations: given the item effects, a
user's effect is the shrunk mean of what they leave. The remaining system in the
items alone is solved by conjugate gradients. A step sends one value per item through
the ratings to the users and back, and keeps one row per item; no matrix is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint

MOST_STEPS = 500


def joint_effects(ratings: DataFrame, lam: float, tolerance: float = 1e-7) -> DataFrame:
    """(kind, id, n, effect) for every item and user of ``ratings`` (user_id, item_id, rating).

    The effects minimise the squared errors of mean + item + user effect plus ``lam``
    (above 0) times all squared effects. The smallest eigenvalue of the item system is at
    least ``lam``, so the length of the residual divided by ``lam`` bounds the error of every
    effect; the search ends once that is at most ``tolerance``. An empty table has no effects.
    """
    if lam <= 0:
        raise ValueError("lam must be above 0, or the effects are not unique")
    mean = F.broadcast(ratings.agg(F.avg("rating").alias("_mu")))   # one row
    rows = checkpoint(ratings.crossJoin(mean).select("user_id", "item_id", (F.col("rating") - F.col("_mu")).alias("y")), "joint_rows")
    sums = lambda key: checkpoint(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s")), f"joint_{key}")
    items, users = sums("item_id"), sums("user_id")
    item_size, user_size = measure(items), measure(users)
    weight = F.col("n") + F.lit(lam)

    def per_user(values: DataFrame) -> DataFrame:
        """(user_id, total) of ``values`` (item_id, v) over the items that each user rated."""
        return lookup_join(rows, values, "item_id", "inner", item_size).groupBy("user_id").agg(F.sum("v").alias("total"))

    def per_item(values: DataFrame) -> DataFrame:
        """(item_id, total) of ``values`` (user_id, v) over the users who rated each item."""
        return lookup_join(rows, values, "user_id", "inner", user_size).groupBy("item_id").agg(F.sum("v").alias("total"))

    def numbers(table: DataFrame, *sums_of: Column) -> tuple:
        return tuple(v or 0.0 for v in table.agg(*[F.sum(c) for c in sums_of]).first())

    # x: effects so far, r: what they leave of the right-hand side, p: direction of the next step.
    right = items.join(per_item(users.select("user_id", (F.col("s") / weight).alias("v"))), "item_id")
    r = F.col("s") - F.col("total")
    state = checkpoint(right.select("item_id", "n", F.lit(0.0).alias("x"), r.alias("r"), (r / weight).alias("p")), "joint_step")
    scaled, length = numbers(state, F.col("r") ** 2 / weight, F.col("r") ** 2)
    for _ in range(MOST_STEPS):
        if length ** 0.5 <= lam * tolerance:
            break
        through = per_user(state.select("item_id", F.col("p").alias("v"))).join(users, "user_id") \
            .select("user_id", (F.col("total") / weight).alias("v"))
        moved = checkpoint(state.join(per_item(through), "item_id")
                           .withColumn("q", weight * F.col("p") - F.col("total")).drop("total"), "joint_step")
        step = scaled / numbers(moved, F.col("p") * F.col("q"))[0]
        state = moved.select("item_id", "n", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"), "p")
        before = scaled
        scaled, length = numbers(state, F.col("r") ** 2 / weight, F.col("r") ** 2)
        state = state.withColumn("p", F.col("r") / weight + scaled / before * F.col("p"))
    else:
        raise RuntimeError(f"no solution within {tolerance} after {MOST_STEPS} steps")
    left = users.join(per_user(state.select("item_id", F.col("x").alias("v"))), "user_id")
    return state.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "n", F.col("x").alias("effect")).unionByName(
        left.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", ((F.col("s") - F.col("total")) / weight).alias("effect")))
