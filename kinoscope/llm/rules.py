"""Quality rules learned as decision lists over text statistics.

Statistics of every text are column expressions. From labelled texts,
sequential covering learns one rule after another: a conjunction of thresholds
grows by the condition with the highest information gain, is pruned back on
held-out rows, and the rows it covers leave the data before the next rule. The
list becomes one conditional expression: the first rule that holds rejects the
text. Only counts per statistic and threshold reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import hash_fraction

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Learned rules are thresholds on these; each is a share of the text's words or characters.
STATISTICS = ("symbol_share", "capital_share", "duplicate_line_share", "repeat_share", "stutter_share", "bang_share")


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        column = F.col(self.statistic)
        return column > self.threshold if self.above else column <= self.threshold


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_in_repeats(words: Column, window: int = WINDOW) -> Column:
    """Words inside ``window``-word windows that occur twice or more, by 64-bit hashes of the windows."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(h: Column) -> Column:
        order = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = let(order, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"])))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, x: total + x))

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= window, 0).otherwise(counted).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and shares of every whole text, one row per document.

    Words are runs of anything but ASCII white space. A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    arrays = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counts = arrays.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        words_in_repeats(F.col("words")).alias("n_repeat_words"),
        _removed(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])(" + WORD + r"+) \1(?![^\x20\x09-\x0D])"))
        .cast("long").alias("n_stutters"),
        F.regexp_count("text", F.lit("!!")).cast("long").alias("n_bangs"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words"),
        "stutter_share": share("n_stutters", "n_words"), "bang_share": share("n_bangs", "n_words")})


def _thresholds(rows: DataFrame, bins: int) -> dict[str, list[float]]:
    shares = [i / bins for i in range(1, bins)]
    found = rows.agg(*(F.percentile_approx(F.when(F.col(s) > 0, F.col(s)), shares, 10000).alias(s)
                       for s in STATISTICS)).first()
    return {s: [0.0, *sorted(set(found[s] or []))] for s in STATISTICS}


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained on the bad rows that stay covered."""
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _all(conditions: list[Condition]) -> Column:
    held = F.lit(True)
    for condition in conditions:
        held = held & condition.holds()
    return held


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> list[Condition]:
    """Adds the best condition until the rule covers only bad rows, gains nothing or has ``most`` conditions."""
    rule: list[Condition] = []
    binned = F.explode(F.array(*(
        F.struct(F.lit(s).alias("statistic"),
                 reduce(add, ((F.col(s) > cut).cast("int") for cut in cuts[s])).alias("bin"))
        for s in STATISTICS)))
    while len(rule) < most:
        counts = (rows.where(_all(rule)).select("bad", binned.alias("b")).groupBy("b.statistic", "b.bin")
                  .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
        by = {(r["statistic"], r["bin"]): (r["bad"], r["good"]) for r in counts}
        total = [sum(by.get((STATISTICS[0], b), (0, 0))[k] for b in range(len(cuts[STATISTICS[0]]) + 1)) for k in (0, 1)]
        if not total[0] or not total[1]:
            break
        options = []
        for s in STATISTICS:
            bad = good = 0
            for b, cut in enumerate(cuts[s]):
                bad, good = bad + by.get((s, b), (0, 0))[0], good + by.get((s, b), (0, 0))[1]
                options.append((_gain(total[0] - bad, total[1] - good, *total), s, True, cut))
                options.append((_gain(bad, good, *total), s, False, cut))
        gain, statistic, above, cut = max(options)
        if gain <= 0.01 * total[0]:
            break
        rule.append(Condition(statistic, above, cut))
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The leading conditions that separate held-out rows best, with the bad and good rows they cover."""
    found = rows.agg(*(F.coalesce(F.sum(F.when(_all(rule[:k]), side)), F.lit(0)).alias(f"{name}{k}")
                       for k in range(1, len(rule) + 1)
                       for name, side in (("bad", F.col("bad")), ("good", 1 - F.col("bad"))))).first()
    worth = lambda k: (found[f"bad{k}"] - found[f"good{k}"]) / max(found[f"bad{k}"] + found[f"good{k}"], 1)
    best = max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))
    return rule[:best], found[f"bad{best}"], found[f"good{best}"]


def learn(labelled: DataFrame, id_col: str = "doc_id", bad_col: str = "bad", bins: int = 24, most_rules: int = 8,
          most_conditions: int = 3, least_precision: float = 0.9) -> list[list[Condition]]:
    """An ordered list of rules that tell bad texts (``bad_col`` 1) from good ones (0).

    Uses all labelled rows of statistics; two thirds grow the rules, the rest
    prunes them. A rule that is right on less than ``least_precision`` of the
    held-out rows ends the list, and so does one that covers no bad row. Rows
    with a null label are not used; without bad and good rows the list is empty.
    """
    rows = labelled.where(F.col(bad_col).isNotNull()).select(
        F.col(bad_col).cast("int").alias("bad"), *STATISTICS,
        (hash_fraction(F.lit("rules"), F.col(id_col)) < 2 / 3).alias("grows"))
    cuts = _thresholds(rows, bins)
    rules: list[list[Condition]] = []
    while len(rules) < most_rules:
        left = rows.where(~F.coalesce(rejected_by(rules) > 0, F.lit(False)))
        rule = _grow(left.where("grows"), cuts, most_conditions)
        if not rule:
            break
        rule, bad, good = _prune(left.where(~F.col("grows")), rule)
        if not bad or bad < least_precision * (bad + good):
            break
        rules.append(rule)
    return rules


def rejected_by(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that holds, from 1; null if none does."""
    chain = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chain = F.when(_all(rule), number).otherwise(chain)
    return chain
