"""Month-by-month backtest of the shrunk item and user effects, without refitting in a loop.

A model of all ratings before a month needs counts and sums per item and per user up to
that month, and for every user the item effects, as of that month, of all items rated before.
Running sums give the first. For the second each rating looks up its item in the months
in which its user is scored later, so the work grows with the ratings and the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint


def _before(column: str, *keys: str) -> Column:
    """Sum of ``column`` over the earlier months ``m`` of the same keys."""
    return F.sum(column).over(Window.partitionBy(*keys).orderBy("m").rowsBetween(Window.unboundedPreceding, -1))


def monthly_backtest(ratings: DataFrame, lam: float) -> DataFrame:
    """(month, n_rows, n_scored, rmse, rmse_mean), one row per UTC calendar month with ratings.

    ``ratings`` has user_id, item_id, rating and ts. A month's rows are predicted from the ratings
    of all earlier months: mean, shrunk item effect and shrunk user effect. Rows whose user or item
    is new are not scored. ``rmse_mean`` is the error of the mean alone on the scored rows.
    """
    dated = ratings.select("user_id", "item_id", "rating",
                           F.trunc(F.timestamp_seconds("ts").cast("date"), "month").alias("month"))
    per_month = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    # A calendar: a few hundred rows, numbered from 1 without gaps.
    calendar = checkpoint(per_month.withColumn("m", F.row_number().over(Window.orderBy("month")))
                          .withColumn("mu", _before("s") / _before("n")), "months")
    last = calendar.count()
    rows = checkpoint(dated.join(F.broadcast(calendar.select("month", "m")), "month").drop("month"), "dated")

    # Every item's count and sum before each month since its first rating, as one list that starts at month ``since``.
    per_item = rows.groupBy("item_id", "m").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    until = F.lead("m", 1, last).over(Window.partitionBy("item_id").orderBy("m"))
    running = Window.partitionBy("item_id").orderBy("m")
    states = per_item.select("item_id", "m", until.alias("until"), F.sum("n").over(running).alias("n"), F.sum("s").over(running).alias("s"))
    states = states.where(F.col("m") < F.col("until")).select(
        "item_id", F.explode(F.sequence(F.col("m") + 1, F.col("until"))).alias("m"), "n", "s")
    items = checkpoint(states.groupBy("item_id").agg(
        F.min("m").alias("since"), F.sort_array(F.collect_list(F.struct("m", "n", "s"))).alias("states")), "item_states")
    size = measure(items)
    size = type(size)(size.rows, size.bytes + 24 * size.rows * last)   # lists have an entry of 24 bytes a month at most

    users = rows.groupBy("user_id", "m").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")) \
        .select("user_id", "m", _before("n", "user_id").alias("n"), _before("s", "user_id").alias("s")).where("n is not null")
    later = users.groupBy("user_id").agg(F.collect_list("m").alias("scored"))
    seen = lookup_join(rows.select("user_id", "item_id", "m").join(later, "user_id"), items, "item_id", "inner", size)
    state = F.get("states", F.col("at") - F.col("since"))
    # The item effect is (s - mu * n) / (n + lam); mu belongs to the month, so both parts are summed without it.
    history = seen.withColumn("at", F.explode(F.filter("scored", lambda m: m > F.col("m")))) \
        .select("user_id", F.col("at").alias("m"), state.alias("item")).groupBy("user_id", "m").agg(
            F.sum(F.col("item.s") / (F.col("item.n") + lam)).alias("item_s"),
            F.sum(F.col("item.n") / (F.col("item.n") + lam)).alias("item_n"))
    users = users.join(history, ["user_id", "m"]).select(
        "user_id", "m", F.struct("n", (F.col("s") - F.col("item_s")).alias("s"), (F.col("n") - F.col("item_n")).alias("weight")).alias("user"))

    found = lookup_join(rows, items, "item_id", "left", size).withColumn("item", F.when(
        F.col("m") >= F.col("since"), F.get("states", F.greatest(F.col("m") - F.col("since"), F.lit(0))))).drop("states")
    found = found.join(users, ["user_id", "m"], "left").join(F.broadcast(calendar.select("m", "month", "mu")), "m")
    b_item = (F.col("item.s") - F.col("mu") * F.col("item.n")) / (F.col("item.n") + lam)
    b_user = (F.col("user.s") - F.col("mu") * F.col("user.weight")) / (F.col("user.n") + lam)
    error = F.col("rating") - F.col("mu") - b_item - b_user
    plain = F.when(error.isNotNull(), F.col("rating") - F.col("mu"))
    return found.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(error).alias("n_scored"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(plain * plain)).alias("rmse_mean"))
