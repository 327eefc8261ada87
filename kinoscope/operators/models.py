"""Additive rating models: a global mean plus a chain of effects.

A model is an ordered list of effects, each fitted once to the residual of
the mean and the effects before it:

* ``Shrink(key, lam)``: per key, sum(residual) / (n + lam); lam = 0 is the
  plain mean residual.
* ``Smooth(key, span, degree)``: per key, the mean residual, then a LOESS
  fit over the key values with every key weighing the same.

Fitting is batched. Training rows carry a group column (a fold's training
copy, or 0 for a single split) and any number of candidate parameter sets
are fitted in the same pass: effect tables hold one column per distinct
version of an effect, where a version is a distinct prefix of candidate
parameters. Work that does not depend on a parameter is done once, and the
number of Spark jobs does not grow with the number of candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.operators.joins import lookup_join, measure, Size
from kinoscope.operators.smoothing import loess
from kinoscope.session import checkpoint

GROUP = "f"
WEIGHT = "n_ratings"   # optional column: the row sums up this many ratings, and its rating is their sum


@dataclass(frozen=True)
class Shrink:
    key: str
    lam: float = 0.0

    def params(self) -> tuple:
        return ("shrink", self.key, float(self.lam))


@dataclass(frozen=True)
class Smooth:
    key: str
    span: float
    degree: int

    def params(self) -> tuple:
        return ("smooth", self.key, float(self.span), int(self.degree))


Step = Shrink | Smooth


@dataclass
class EffectTable:
    key: str
    df: DataFrame          # (f, key, e0..e{V-1})
    size: Size
    n_versions: int


@dataclass
class ChainFit:
    """Fitted effects for K candidates; ``version[j][k]`` picks candidate k's column at step j."""
    keys: list[str]
    mu: DataFrame
    tables: list[EffectTable]
    version: list[list[int]]
    invalid: DataFrame | None = None   # (f, k) candidates whose smoother gave a null anywhere
    n_candidates: int = 0
    _extra: dict = field(default_factory=dict)

    def effect_column(self, j: int, k: int) -> str:
        return f"_e{j}_{self.version[j][k]}"


def _versions(candidates: list[list[Step]]) -> list[list[int]]:
    """version[j][k]: index of candidate k's parameter prefix 0..j among distinct prefixes."""
    steps = len(candidates[0])
    out = []
    for j in range(steps):
        seen: dict[tuple, int] = {}
        row = []
        for cand in candidates:
            sig = tuple(s.params() for s in cand[: j + 1])
            row.append(seen.setdefault(sig, len(seen)))
        out.append(row)
    return out


def _parent_map(version: list[list[int]], j: int) -> dict[int, int]:
    """For each version at step j, the version at step j - 1 it builds on (0 at the root)."""
    parents = {}
    for k, v in enumerate(version[j]):
        parents[v] = version[j - 1][k] if j > 0 else 0
    return parents


def _ancestor(version: list[list[int]], j: int, v: int, i: int) -> int:
    for k, vv in enumerate(version[j]):
        if vv == v:
            return version[i][k]
    raise KeyError(v)


def _residual(version, j: int, parent: int, weighted: bool = False) -> Column:
    """rating - mu - the effects of steps before j, for version ``parent`` of step j - 1; of all ratings of a summed row."""
    times = (lambda effect: F.col(WEIGHT) * effect) if weighted else (lambda effect: effect)
    expr = F.col("rating") - times(F.col("_mu"))
    for i in range(j):
        vi = _ancestor(version, j - 1, parent, i)
        expr = expr - times(F.col(f"_e{i}_{vi}"))
    return expr


def _attach(rows: DataFrame, mu: DataFrame, tables: list[EffectTable], how: str = "inner") -> DataFrame:
    out = rows.join(F.broadcast(mu.select(GROUP, "_mu")), GROUP, "inner")   # one row per group (fold)
    for t in tables:
        effects = [c for c in t.df.columns if c.startswith("_e")]
        out = lookup_join(out, t.df.select(GROUP, t.key, *effects), [GROUP, t.key], how, t.size)
    return out


def _stored(df: DataFrame, key: str, n_versions: int) -> EffectTable:
    df = checkpoint(df)
    return EffectTable(key, df, measure(df), n_versions)


def fit_chain(train: DataFrame, candidates: list[list[Step]], known: Callable[[str], DataFrame] | None = None,
              gathered: Callable[[str], DataFrame] | None = None) -> ChainFit:
    """Fits every candidate chain on ``train`` (columns f, rating and the effect keys).

    ``known(key)`` gives the distinct (f, key) that the model is to have an effect for, at least those of
    ``train``; by default these are all. ``gathered(key)`` gives the rows of ``train`` with those of a key
    in one partition, which keeps the sums of many candidates from being shuffled.
    """
    weighted = WEIGHT in train.columns
    count = F.sum(WEIGHT) if weighted else F.count(F.lit(1))
    mean_of = (lambda c: F.sum(c) / F.sum(WEIGHT)) if weighted else F.avg
    version = _versions(candidates)
    keys = [s.key for s in candidates[0]]
    mu = checkpoint(train.groupBy(GROUP).agg(mean_of("rating").alias("_mu"), count.alias("_n_train")))
    tables: list[EffectTable] = []
    invalid_parts = []
    for j, key in enumerate(keys):
        parents = _parent_map(version, j)
        distinct_parents = sorted(set(parents.values()))
        steps_j = {v: candidates[version[j].index(v)][j] for v in parents}
        kind = type(steps_j[0])
        source = gathered(key) if gathered is not None and kind is Shrink else train
        rows = _attach(source.where(F.col(key).isNotNull()), mu, tables)
        if kind is Shrink:
            agg = rows.groupBy(GROUP, key).agg(
                count.alias("_n"), *[F.sum(_residual(version, j, p, weighted)).alias(f"_s{p}") for p in distinct_parents])
            if known is not None:
                # A key whose rows were all left out of fitting has the shrunk mean of no residuals, 0.
                agg = agg.join(known(key), [GROUP, key], "full")
            mean = lambda v: F.col(f"_s{parents[v]}") / (F.col("_n") + F.lit(float(steps_j[v].lam)))
            effects = [(mean(v) if known is None else F.coalesce(mean(v), F.lit(0.0))).alias(f"_e{j}_{v}") for v in sorted(parents)]
            tables.append(_stored(agg.select(GROUP, key, F.col("_n").alias("n"), *effects), key, len(parents)))
        else:
            means = rows.groupBy(GROUP, key).agg(
                count.alias("n"), *[mean_of(_residual(version, j, p, weighted)).alias(f"_y{p}") for p in distinct_parents])
            means = checkpoint(means)
            points = means.select(
                GROUP, F.col(key).alias("x"),
                F.explode(F.array(*[F.struct(F.lit(p).alias("curve"), F.col(f"_y{p}").alias("y"))
                                    for p in distinct_parents])).alias("_c")) \
                .select(GROUP, "_c.curve", "x", "_c.y")
            spark = train.sparkSession
            settings_local = spark.createDataFrame(
                [(int(v), int(parents[v]), float(steps_j[v].span), int(steps_j[v].degree)) for v in sorted(parents)],
                "setting int, curve int, span double, degree int")
            groups = mu.select(GROUP)
            settings = groups.crossJoin(F.broadcast(settings_local))   # folds x settings, both tiny
            targets = None if known is None else known(key).withColumnRenamed(key, "x0")
            fitted = loess(points, settings, [GROUP], targets)
            fitted = checkpoint(fitted)
            invalid_parts.append((j, fitted.groupBy(GROUP, "setting").agg(
                F.max(F.col("fitted").isNull().cast("int")).alias("_bad"))))
            wide = fitted.groupBy(GROUP, F.col("x0").alias(key)).pivot("setting", sorted(parents)) \
                .agg(F.first("fitted"))
            wide = wide.select(GROUP, key, *[F.col(str(v)).alias(f"_e{j}_{v}") for v in sorted(parents)])
            # Every key of the series keeps a row, with its count and mean residuals.
            wide = means.join(wide, [GROUP, key], "left" if known is None else "full")
            tables.append(_stored(wide, key, len(parents)))
    invalid = None
    if invalid_parts:
        spark = train.sparkSession
        k_rows = []
        for j, _ in invalid_parts:
            k_rows.extend((j, k, version[j][k]) for k in range(len(candidates)))
        kmap = spark.createDataFrame(k_rows, "step int, k int, setting int")
        parts = [bad.withColumn("step", F.lit(j)) for j, bad in invalid_parts]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        invalid = union.join(F.broadcast(kmap), ["step", "setting"]).groupBy(GROUP, "k") \
            .agg(F.max("_bad").alias("_bad"))
    return ChainFit(keys, mu, tables, version, invalid, len(candidates))


def predict_chain(fit: ChainFit, rows: DataFrame) -> DataFrame:
    """Adds pred0..pred{K-1}; a prediction is null when the model does not know one of the row's keys."""
    out = _attach(rows, fit.mu, fit.tables, how="left")
    preds = []
    for k in range(fit.n_candidates):
        expr = F.col("_mu")
        for j in range(len(fit.tables)):
            expr = expr + F.col(fit.effect_column(j, k))
        preds.append(expr.alias(f"pred{k}"))
    keep = [c for c in rows.columns]
    return out.select(*keep, *preds)


def effect_values(fit: ChainFit, j: int, k: int = 0) -> DataFrame:
    """Long form of step j's effect for candidate k: (f, key, n, effect)."""
    t = fit.tables[j]
    return t.df.select(GROUP, t.key, "n", F.col(fit.effect_column(j, k)).alias("effect"))


def smoothed_input(fit: ChainFit, j: int, k: int = 0) -> DataFrame:
    """The mean residuals a smoothed step j was fitted to, for candidate k: (f, key, y)."""
    t = fit.tables[j]
    parent = fit.version[j - 1][k] if j > 0 else 0
    return t.df.select(GROUP, t.key, F.col(f"_y{parent}").alias("y"))
