"""Batched k-fold cross-validation of effect chains over a parameter grid.

All effects but the last are fitted for every candidate at once (see
``models.fit_chain``) on ratings summed up per item, week and year. The
last effect, one per user, is fitted and scored where the user's ratings
lie: the ratings are shuffled by user once, and neither effects per user
nor copies of ratings are ever shuffled or written. Only
the winning parameter row is brought to the driver, to build the next
stage's grid.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kinoscope.operators import models
from kinoscope.operators.joins import Size, lookup_join
from kinoscope.operators.models import GROUP, WEIGHT
from kinoscope.session import broadcast_limit_bytes, checkpoint, checkpoint_by

RATINGS_PER_TASK = 100_000
CELL_TASK_SHARE = 4        # tasks over ratings for each task over their cells
CANDIDATES_PER_PASS = 10   # Spark compiles plans of up to 100 columns; a candidate has three sums


@dataclass
class Grid:
    """Candidates and a description table (grid_idx, parameter columns...) in the same order."""
    candidates: list[list]
    table: DataFrame


def training_copies(cv: DataFrame, k: int, drop_null_year: bool = False) -> DataFrame:
    """Each row once per fold whose training set holds it, that fold in column f."""
    folds = F.filter(F.array(*[F.lit(f) for f in range(1, k + 1)]), lambda x: x != F.col("fold"))
    rows = cv.where(F.col("year").isNotNull()) if drop_null_year else cv
    return rows.withColumn(GROUP, F.explode(folds)).drop("fold", "covered")


def known_keys(cv: DataFrame, k: int, key: str) -> DataFrame:
    """(f, key) for every fold f whose training set holds the key, from the folds that each key occurs in."""
    folds = F.array(*[F.lit(f) for f in range(1, k + 1)])
    seen = cv.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("fold").alias("in"))
    trained = F.filter(folds, lambda f: (F.size("in") > 1) | ~F.array_contains("in", f))
    return seen.select(F.explode(trained).alias(GROUP), key)


def user_partitions(ratings: DataFrame) -> int:
    return max(1, ratings.count() // RATINGS_PER_TASK)


def rating_cells(cv: DataFrame) -> DataFrame:
    """Number and sum of the ratings per item, week, year and fold, stored by item."""
    keys, parts = ["item_id", "week_day", "year", "fold"], -(-user_partitions(cv) // CELL_TASK_SHARE)
    cells = cv.select(*keys, "rating").repartition(parts, "item_id").groupBy(*keys).agg(   # one shuffle for the sums and the storage
        F.count(F.lit(1)).alias(WEIGHT), F.sum("rating").alias("rating"))
    return checkpoint_by(cells, "item_id", parts, "cells")


def fold_errors(cv: DataFrame, candidates: list[list], k: int, drop_null_year: bool = False, cells: DataFrame | None = None) -> DataFrame:
    """Per fold f and candidate k: the number n of scored rows and the fold RMSE (null if any prediction is).

    Candidates end with shrunk effects per item and per user. A caller with several sets of candidates
    stores ``cv`` by user and passes its ``rating_cells``, so that the ratings are not shuffled for each set.
    """
    stored = cells is not None
    cells = cells if stored else rating_cells(cv)
    # Candidates that differ only in their lambdas share one fit: n and one item effect give the effect at any lambda.
    heads: dict[tuple, list] = {}
    for c in candidates:
        heads.setdefault(tuple(s.params() for s in c[:-2]), c[:-1])
    order = list(heads)
    fit = _fit_heads(cv, cells, list(heads.values()), k, drop_null_year)
    fitted_at = [head[-1].lam for head in heads.values()]
    by_user = cv if stored else cv.repartition(user_partitions(cv), "user_id").persist(StorageLevel.DISK_ONLY)
    numbered = [(i, order.index(tuple(s.params() for s in c[:-2])), c) for i, c in enumerate(candidates)]
    parts = [checkpoint(_user_errors(by_user, fit, folds, part, k, fitted_at, drop_null_year).coalesce(1), "fold_errors")
             for folds, part in _passes(fit, numbered, k)]
    if not stored:
        by_user.unpersist()
    return reduce(DataFrame.unionByName, parts)


def _fit_heads(cv: DataFrame, cells: DataFrame, heads: list[list], k: int, drop_null_year: bool) -> models.ChainFit:
    """Fits the effects before the last one for every fold, from the ``cells`` of ``cv``."""
    known = partial(known_keys, cv, k) if drop_null_year else None
    return models.fit_chain(training_copies(cells, k, drop_null_year), heads, known,
                            lambda key: training_copies(cells if key == "item_id" else cells.repartition(key), k, drop_null_year))


def _passes(fit: models.ChainFit, numbered: list[tuple], k: int) -> list[tuple]:
    """(folds, candidates) of each pass over the ratings, so that the pass's item effects can be broadcast."""
    rows = max(fit.tables[-1].size.rows, 1)
    room = lambda n: int((broadcast_limit_bytes(fit.mu.sparkSession) / n - 40) // 8)   # effects beside f, item and n
    every = list(range(1, k + 1))
    together = room(rows) >= min(fit.n_candidates, 4)
    heads = max(1, room(rows) if together else room(rows / k))
    passes = []
    for folds in [every] if together else [[f] for f in every]:
        for first in range(0, fit.n_candidates, heads):
            part = [c for c in numbered if first <= c[1] < first + heads]
            passes += [(folds, part[i:i + CANDIDATES_PER_PASS]) for i in range(0, len(part), CANDIDATES_PER_PASS)]
    return passes


def _with_effects(by_user: DataFrame, fit: models.ChainFit, folds: list[int], heads: list[int], k: int) -> DataFrame:
    """The ratings that each of ``folds`` is fitted to or scores, that fold in column f, with the effects of the fits ``heads``."""
    last = len(fit.tables) - 1
    rows = by_user.withColumn(GROUP, F.explode(F.array(*map(F.lit, folds)))).where((F.col(GROUP) != F.col("fold")) | F.col("covered")) \
        .join(F.broadcast(fit.mu.select(GROUP, "_mu")), GROUP)                # one row per fold
    for j, t in enumerate(fit.tables):
        effects = sorted({fit.effect_column(j, head) for head in heads})
        table = t.df.where(F.col(GROUP).isin(folds)).select(GROUP, t.key, *([F.col("n").alias("_n_item")] if j == last else []), *effects)
        n = t.size.rows * len(folds) // k
        rows = lookup_join(rows, table, [GROUP, t.key], "left", Size(n, n * (8 * len(table.columns) + 16)))
    return rows


def _user_errors(by_user: DataFrame, fit: models.ChainFit, folds: list[int], part: list[tuple], k: int,
                 fitted_at: list[float], drop_null_year: bool) -> DataFrame:
    """Errors of the candidates ``part``, (k, number of its fit, steps), in ``folds``.

    With b the user effect and r what the effects before it leave of a rating, the squared errors of a
    user's scored ratings sum up to sum(r^2) - 2 b sum(r) + n b^2. So one aggregate per user and fold both
    fits and scores. A missing prediction makes the sum NaN.
    """
    last = len(fit.tables) - 1
    rows = _with_effects(by_user, fit, folds, sorted({head for _, head, _ in part}), k)
    rest = []
    for i, head, steps in part:
        item, fitted = F.col(fit.effect_column(last, head)), fitted_at[head]
        if steps[-2].lam != fitted:
            item = F.when(F.col("_n_item") > 0, item * (F.col("_n_item") + fitted) / (F.col("_n_item") + steps[-2].lam)).otherwise(item)
        before = [F.col(fit.effect_column(j, head)) for j in range(last)]
        rest.append((reduce(lambda a, b: a - b, before, F.col("rating") - F.col("_mu")) - item).alias(f"_r{i}"))
    other = F.col(GROUP) != F.col("fold")
    trained = other & F.col("year").isNotNull() if drop_null_year else other
    rows = rows.select("user_id", GROUP, other.alias("_other"), trained.alias("_trained"), *rest)
    scored, nan = ~F.col("_other"), F.lit(float("nan"))
    sums = [s for i, _, _ in part for r in [F.col(f"_r{i}")] for s in (
        F.sum(F.when(F.col("_trained"), r)).alias(f"_t{i}"), F.sum(F.when(scored, r)).alias(f"_s{i}"),
        F.sum(F.when(scored, F.coalesce(r * r, nan))).alias(f"_q{i}"))]
    users = rows.groupBy("user_id", GROUP).agg(
        F.count_if("_other").alias("_known"), F.count_if("_trained").alias("_n"), F.count_if(scored).alias("n"), *sums).where("n > 0")
    squares = []
    for i, _, steps in part:
        # A user whose rows were all left out of fitting has effect 0; a user without any is unknown.
        b = F.when(F.col("_n") > 0, F.col(f"_t{i}") / (F.col("_n") + steps[-1].lam)).when(F.col("_known") > 0, 0.0)
        squares.append(F.sum(F.coalesce(F.col(f"_q{i}") - 2 * b * F.col(f"_s{i}") + F.col("n") * b * b, nan)).alias(f"_q{i}"))
    errors = users.groupBy(GROUP).agg(F.sum("n").alias("n"), *squares).select(GROUP, "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("k"), F.lit(head).alias("_head"), F.col(f"_q{i}").alias("_sse")) for i, head, _ in part])))
    usable = ~F.isnan("_sse")
    if fit.invalid is not None:
        errors = errors.join(fit.invalid.withColumnRenamed("k", "_head"), [GROUP, "_head"], "left")
        usable = usable & (F.coalesce("_bad", F.lit(0)) == 0)
    return errors.select(GROUP, "k", "n", F.when(usable, F.sqrt(F.greatest("_sse", F.lit(0.0)) / F.col("n"))).alias("rmse"))


def _item_rests(by_user: DataFrame, fit: models.ChainFit, fold: int, lam: float, k: int) -> DataFrame:
    """What all effects leave of the ratings of each item in ``fold``.

    n and left: number and sum over the fitted ratings; n_scored, n_pred, sum and squares: over the scored
    ones. The effect of a user is found where the user's ratings lie, so only sums per item are shuffled.
    """
    rows = _with_effects(by_user, fit, [fold], [0], k)
    other, user = F.col("fold") != fold, Window.partitionBy("user_id")
    before = reduce(lambda a, b: a - b, [F.col(fit.effect_column(j, 0)) for j in range(len(fit.tables))], F.col("rating") - F.col("_mu"))
    rows = rows.select("user_id", "item_id", GROUP, other.alias("_other"), (other & F.col("year").isNotNull()).alias("_trained"), before.alias("_r"))
    n = F.count_if("_trained").over(user)
    # A user whose rows were all left out of fitting has effect 0; a user without any is unknown.
    effect = F.when(n > 0, F.sum(F.when(F.col("_trained"), F.col("_r"))).over(user) / (n + lam)) \
        .when(F.count_if("_other").over(user) > 0, 0.0)
    rows = rows.select("item_id", GROUP, "_trained", (~F.col("_other")).alias("_scored"), (F.col("_r") - effect).alias("_r"))
    scored = F.when(F.col("_scored"), F.col("_r"))
    return rows.groupBy(GROUP, "item_id").agg(
        F.count_if("_trained").alias("n"), F.sum(F.when(F.col("_trained"), F.col("_r"))).alias("left"), F.count_if("_scored").alias("n_scored"),
        F.count(scored).alias("n_pred"), F.sum(scored).alias("sum"), F.sum(scored * scored).alias("squares"))


def errors_with_item_groups(cv: DataFrame, chain: list, genres: DataFrame, k: int, cells: DataFrame) -> DataFrame:
    """Fold errors of ``chain`` alone and with effects per genres string and per item popularity added.

    ``cv`` is stored by user, ``cells`` are its ``rating_cells``, and ``genres`` has one row (item_id, genres)
    per item. An added effect is the mean of what the fitted rows leave after all effects before it. Both
    depend on the item alone, so sums per fold and item both fit and score them. Items without genres have
    genre effect 0. Popularity is the power of two below an item's number of fitted ratings. Returns
    (f, model, n_scored, rmse), the error null if any prediction is.
    """
    fit = _fit_heads(cv, cells, [chain[:-1]], k, drop_null_year=True)
    rests = reduce(DataFrame.unionByName, [
        checkpoint(_item_rests(cv, fit, fold, chain[-1].lam, k), "item_rests") for fold in range(1, k + 1)])
    items = checkpoint(rests.join(genres, "item_id", "left").withColumns({
        "genres": F.nullif("genres", F.lit("")), "band": F.when(F.col("n") > 0, F.floor(F.log2("n")))}), "item_rests")

    def means(rows: DataFrame, key: str, name: str) -> DataFrame:
        found = rows.where((F.col("n") > 0) & F.col(key).isNotNull()).groupBy(GROUP, key).agg((F.sum("left") / F.sum("n")).alias(name))
        return rows.join(found, [GROUP, key], "left").fillna(0.0, [name])

    with_both = means(means(items, "band", "count"), "genres", "genre")
    after_genre = with_both.withColumn("left", F.col("left") - F.col("n") * F.col("genre"))
    added = {"final": F.lit(0.0), "genre": F.col("genre"), "count": F.col("count"), "genre_count": F.col("genre") + F.col("rest")}
    # With a the added effect and r what the model leaves, the squared errors of an item sum up to sum(r^2) - 2 a sum(r) + n a^2.
    square = lambda a: F.sum(F.when(F.col("n") > 0, F.col("squares") - 2 * a * F.col("sum") + F.col("n_pred") * a * a))
    errors = means(after_genre, "band", "rest").groupBy(GROUP).agg(
        F.sum("n_scored").alias("n_scored"), F.sum(F.when(F.col("n") > 0, F.col("n_pred"))).alias("n_pred"),
        *[square(a).alias(name) for name, a in added.items()]).where("n_scored > 0")
    usable = (F.col("n_pred") == F.col("n_scored")) & (F.col("_bad") == 0)
    return errors.join(fit.invalid.select(GROUP, "_bad"), GROUP, "left").select(GROUP, "n_scored", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.when(usable, F.sqrt(F.greatest(F.col(name), F.lit(0.0)) / F.col("n_scored"))).alias("rmse"))
        for name in added])))


def cv_curve(cv: DataFrame, grid: Grid, k: int, drop_null_year: bool = False, cells: DataFrame | None = None) -> DataFrame:
    """grid columns + rmse (plain mean of the k fold RMSEs; null if any is) + is_best."""
    errors = fold_errors(cv, grid.candidates, k, drop_null_year, cells)
    per_candidate = errors.groupBy("k").agg(
        F.when((F.count(F.lit(1)) == k) & (F.count("rmse") == k), F.avg("rmse")).alias("rmse"))
    curve = grid.table.join(per_candidate, F.col("grid_idx") == F.col("k") + 1, "left").drop("k")
    return mark_best(curve)


def mark_best(curve: DataFrame) -> DataFrame:
    """is_best on the lowest non-null rmse, ties to the lowest grid_idx (the grid is small)."""
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("grid_idx").asc())
    best = curve.withColumn("is_best", (F.row_number().over(order) == 1) & F.col("rmse").isNotNull())
    return best.orderBy("grid_idx")


def best_row(curve: DataFrame):
    """The winning grid row; the first one when every rmse is null, so that later stages can go on."""
    return curve.orderBy(F.col("rmse").asc_nulls_last(), "grid_idx").limit(1).first()


def lambda_grid(spark: SparkSession, start_tenths: int, stop_tenths: int, chain) -> Grid:
    """Lambdas start/10 .. stop/10 by 0.1, computed from integers to avoid drift."""
    lams = [t / 10 for t in range(start_tenths, stop_tenths + 1)]
    table = spark.createDataFrame([(i + 1, lam) for i, lam in enumerate(lams)], "grid_idx int, lambda double")
    return Grid([chain(lam) for lam in lams], table)


def smoother_grid(spark: SparkSession, spans: list[float], degrees: list[int], chain) -> Grid:
    """Span varies fastest within each degree; grid_idx counts from 1."""
    pairs = [(s, d) for d in degrees for s in spans]
    table = spark.createDataFrame([(i + 1, s, d) for i, (s, d) in enumerate(pairs)],
                                  "grid_idx int, span double, degree int")
    return Grid([chain(s, d) for s, d in pairs], table)
