"""Parsing of raw '::'-delimited delivery lines.

Rating lines are ``user_id::item_id::rating::ts``; catalogue lines are
``item_id::title::genres`` where the title may itself contain ':' and the
genres field may carry further '::'. All parsing is column expressions, so
it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.functions.columns import parse_decimal, parse_integer, strip_one_cr

DELIMITER = "::"


def tab_delimited(lines: DataFrame) -> DataFrame:
    """Each non-overlapping '::' becomes one tab, scanning left to right."""
    return lines.select("line_id", F.replace(F.col("line"), F.lit(DELIMITER), F.lit("\t")).alias("tabbed"))


def _rating_fields(line: Column) -> Column:
    return F.transform(F.split(strip_one_cr(line), DELIMITER, -1), lambda f: F.trim(f))


def cast_rating_fields(lines: DataFrame) -> DataFrame:
    """Names and types the fields of every line; missing or bad fields are null."""
    fields = _rating_fields(F.col("line"))
    parsed = lines.select("line_id", "batch", "arrived_at", "line", fields.alias("_f"))
    return parsed.select(
        "line_id", "batch", "arrived_at", "line",
        parse_integer(F.get(F.col("_f"), 0)).alias("user_id"),
        parse_integer(F.get(F.col("_f"), 1)).alias("item_id"),
        parse_decimal(F.get(F.col("_f"), 2)).alias("rating"),
        parse_integer(F.get(F.col("_f"), 3)).alias("ts"),
        F.size("_f").cast("int").alias("n_fields"),
    )


def parses(fields: DataFrame) -> Column:
    """A rating line parses when it has exactly four well-formed fields."""
    return ((F.col("n_fields") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
            & F.col("rating").isNotNull() & F.col("ts").isNotNull())


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that parse; values are not range-checked."""
    cast = cast_rating_fields(lines)
    return cast.where(parses(cast)).select("line_id", "batch", "user_id", "item_id", "rating", "ts")


def split_fixed(text: Column, n: int) -> Column:
    """Splits at the first ``n - 1`` delimiters into exactly ``n`` strings, padding with ''."""
    parts = F.split(text, DELIMITER, n)
    return F.array(*[F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)])


def split_fixed_parts(lines: DataFrame, n: int = 3) -> DataFrame:
    """One row per line and field position 1..n, the line split as by ``split_fixed``."""
    parts = F.posexplode(split_fixed(F.col("line"), n))
    return lines.select("line_id", parts.alias("pos", "value")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("part"), "value")


def split_catalogue_lines(lines: DataFrame) -> DataFrame:
    """id, title and genres of every catalogue line, empty and header lines included."""
    parts = split_fixed(strip_one_cr(F.col("line")), 3)
    return lines.select("line_id", parts.alias("_p")).select(
        "line_id",
        parse_integer(F.get(F.col("_p"), 0)).alias("item_id"),
        F.get(F.col("_p"), 1).alias("title"),
        F.get(F.col("_p"), 2).alias("genres"),
    )
