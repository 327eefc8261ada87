"""Mixing of text sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent and normalised: 1
keeps the natural mix, 0 makes all sources equal. The exponent is found by
bisection, so that no source is repeated too often or the mix reaches an
entropy. The weights and a token budget say how often each source is passed
over. Every pass visits a source in blocks, in a new random order; a last,
partial pass takes blocks until the budget is met.

No source is repeated more often than the limit allows, whatever the exponent. The
exponent is the smallest at which these caps take next to nothing from the mix. So a
tiny source, from which a cap takes little, cannot hold all others near their natural
weight, and the mix changes smoothly with the sizes of its sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.llm.batches import hash_fraction
from kinoscope.operators.joins import lookup_join, measure
from kinoscope.session import checkpoint

#: A source's documents fall into this many blocks, whatever its size, so a budget is met to about 0.1% of a source.
BLOCKS = 1024
#: What the caps on single sources may take from the mix, as a share of all tokens.
CUT = 0.01
TOKEN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Target:
    """What the mix must meet: at most ``most_passes`` over a source for each pass over the largest one, or at least
    ``least_entropy`` (in nats)."""

    most_passes: float = 2.0
    least_entropy: float | None = None


def _blocks_of(docs: DataFrame, id_col: str, source_col: str) -> tuple[Column, Column]:
    return F.col(source_col), F.floor(hash_fraction(F.lit("block"), F.col(id_col)) * BLOCKS).cast("int")


def exponent(totals: DataFrame, target: Target, rounds: int = 4, cuts: int = 16) -> float:
    """The exponent in [0, 1] closest to an equal mix at which the cap of ``most_passes`` cuts off no more than ``CUT``,
    or closest to the natural mix with ``least_entropy``. Each round narrows the interval ``cuts``-fold with one aggregate."""
    tokens = totals.where("tokens > 0")
    total, largest = tokens.agg(F.sum("tokens"), F.max("tokens")).first()
    if total is None:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tries = [low + (high - low) * i / cuts for i in range(cuts + 1)]
        if target.least_entropy is None:
            above = lambda a: F.greatest(F.pow(largest / F.col("tokens"), F.lit(1 - a)) - target.most_passes, F.lit(0.0))
            cut = tokens.agg(*(F.sum(F.col("tokens") * above(a)) for a in tries)).first()
            first = next((i for i, c in enumerate(cut) if c <= CUT * total), cuts)
            low, high = tries[max(first - 1, 0)], tries[first]
        else:
            share = F.col("tokens") / float(total)
            sums = tokens.agg(*(f(F.pow(share, F.lit(a))).alias(f"{n}{i}") for i, a in enumerate(tries)
                                for n, f in (("z", F.sum), ("s", lambda p: F.sum(p * F.log(share)))))).first()
            entropy = [float(math.log(sums[f"z{i}"]) - a * sums[f"s{i}"] / sums[f"z{i}"]) for i, a in enumerate(tries)]
            last = max((i for i, e in enumerate(entropy) if e >= target.least_entropy), default=0)
            low, high = tries[last], tries[min(last + 1, cuts)]
    return high if target.least_entropy is None else low


def plan(docs: DataFrame, target: Target = Target(), budget: int | None = None, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often each block of each source is read: (source, block, weight, passes, total_passes).

    Tokens are words between white space, counted over all documents. Without
    a ``budget`` the mix is just large enough that every source is passed over
    at least once, so no document is lost. A null source is a source of its
    own. Sources without any token are passed over once.
    """
    source, block = _blocks_of(docs, id_col, source_col)
    blocks = checkpoint(
        docs.select(source.alias("source"), block.alias("block"),
                    F.coalesce(F.regexp_count(F.col(text_col), F.lit(TOKEN)), F.lit(0)).alias("tokens"))
        .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mix_blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    a = exponent(totals, target)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(a))).otherwise(0.0)
    if target.least_entropy is None:
        largest = totals.agg(F.max("tokens")).first()[0] or 1
        raised = F.least(raised, F.col("tokens") * (target.most_passes * float(largest) ** (a - 1)))
    sums = totals.agg(F.sum(raised).alias("all"), F.max(F.when(raised > 0, F.col("tokens") / raised)).alias("once")).first()
    all_weights = sums["all"] or 1.0
    size = float(budget) if budget is not None else (sums["once"] or 0.0) * all_weights
    weights = totals.select(
        F.col("source").alias("of"), (raised / all_weights).alias("weight"), F.col("tokens").alias("source_tokens"),
        F.when(F.col("tokens") > 0, F.round(size * raised / all_weights / F.col("tokens"), 9)).otherwise(1.0)
        .alias("total_passes"))
    whole = F.floor("total_passes")
    order = Window.partitionBy("source").orderBy(_place(F.col("source"), F.col("block"), whole, seed), "block")
    taken = F.sum("tokens").over(order) - F.col("tokens") / 2 <= (F.col("total_passes") - whole) * F.col("source_tokens")
    return (blocks.join(weights, F.col("source").eqNullSafe(F.col("of")))
            .select("source", "block", "weight", (whole + taken.cast("int")).cast("int").alias("passes"), "total_passes"))


def _place(source: Column, block: Column, number: Column, seed: int) -> Column:
    """Where a block comes in pass ``number`` over its source, in [0, 1): a new random order in each pass."""
    return hash_fraction(F.lit(seed), number.cast("long"), source, block)


def mix(docs: DataFrame, target: Target = Target(), budget: int | None = None, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with one row per pass over each document, and columns mix_pass, mix_weight and mix_position.

    Read by rising ``mix_position`` (0 to 1), the sources alternate block by
    block in proportion to their weights. Columns of ``docs`` with these names
    are replaced. Repeated rows count as documents of their own.
    """
    planned = checkpoint(plan(docs, target, budget, id_col, text_col, source_col, seed)
                         .select(F.struct("*").alias("mix_plan")), "mix_plan")
    source, block = _blocks_of(docs, id_col, source_col)
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_weight", "mix_position")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("mix_row"), source.alias("mix_source"), block.alias("mix_block"))
    joined = lookup_join(rows, planned, F.col("mix_source").eqNullSafe(F.col("mix_plan.source"))
                         & (F.col("mix_block") == F.col("mix_plan.block")), "inner", measure(planned))
    passes = F.filter(F.sequence(F.lit(0), F.col("mix_plan.passes")), lambda i: i < F.col("mix_plan.passes"))
    place = _place(F.col("mix_source"), F.col("mix_block"), F.col("mix_pass"), seed)
    return joined.withColumn("mix_pass", F.explode(passes)).select(
        "mix_row.*", "mix_pass", F.col("mix_plan.weight").alias("mix_weight"),
        F.least((F.col("mix_pass") + place) / F.col("mix_plan.total_passes"), F.lit(1.0)).alias("mix_position"))
