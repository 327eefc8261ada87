"""Scalar column expressions: parsing, dates, release years, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 604800
# 1970-01-01 is a Thursday; the Sunday after it is day 3 of the epoch.
FIRST_SUNDAY_DAY = 3

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A release year closes the title: whitespace, "(", four ASCII digits, ")".
RELEASE_YEAR_PATTERN = r"\s\(([0-9]{4})\)\z"
# The ten valid star values, 0.5 to 5.0 in half steps.
HALF_STARS = [x / 2 for x in range(1, 11)]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(text: Column | str) -> Column:
    """BIGINT from an optional '-' and decimal digits; anything else is null."""
    text = _c(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """DOUBLE from '-'?digits('.'digits)?; words, 'NaN', commas and blanks are null."""
    text = _c(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strip_one_cr(text: Column | str) -> Column:
    """Removes a single trailing carriage return."""
    return F.regexp_replace(_c(text), "\r\\z", "")


def is_half_star(rating: Column | str) -> Column:
    return _c(rating).isin(HALF_STARS)


def release_year(title: Column | str) -> Column:
    """Four-digit year in the parentheses that end the title, else null."""
    digits = F.regexp_extract(_c(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def week_day_number(ts: Column | str) -> Column:
    """INT days since the epoch of the Sunday 00:00 UTC nearest to ``ts`` seconds.

    Computed in whole seconds: exact half-weeks (Wednesday noon) round up to
    the later Sunday, and the session time zone plays no part.
    """
    # Sunday k of the epoch starts at FIRST_SUNDAY_DAY days + k weeks; the
    # nearest one to ts is k = floor((ts - first Sunday + half a week) / week).
    shifted = _c(ts) + F.lit(SECONDS_PER_WEEK // 2 - FIRST_SUNDAY_DAY * SECONDS_PER_DAY)
    week_start = shifted - F.pmod(shifted, F.lit(SECONDS_PER_WEEK))
    week_index = (week_start / F.lit(SECONDS_PER_WEEK)).cast("bigint")
    return (F.lit(FIRST_SUNDAY_DAY) + F.lit(7) * week_index).cast("int")


def round_to_week(ts: Column | str) -> Column:
    """Date of the Sunday 00:00 UTC nearest to ``ts`` epoch seconds."""
    return F.date_from_unix_date(week_day_number(ts))


def date_to_days(date: Column | str) -> Column:
    """Days from 1970-01-01 to a DATE, negative before it."""
    return F.unix_date(_c(date))


def epoch_to_timestamp(ts: Column | str) -> Column:
    """The UTC instant ``ts`` seconds after the epoch, independent of session time zone."""
    return F.timestamp_seconds(_c(ts))


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Rounds on the decimal form of the value; exact ties go to the even digit."""
    return F.bround(_c(x), digits)


def hash_key(seed: int, *cols: str) -> Column:
    """Lower-case hex MD5 of 'seed:col1:col2...' with decimal numbers."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))
