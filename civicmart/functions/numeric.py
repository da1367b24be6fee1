"""Guarded arithmetic shared by the fiscal and social models.

Every quotient is computed as a double and rounded half away from zero with
``round_half``, which scales, rounds to an integer and unscales.  Rounding the
scaled value (instead of the decimal text of the quotient) keeps a quotient
such as 1.005, stored in binary as 1.00499..., at 1.00, so results do not
depend on how the double happens to print.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half(x: Column, places: int = 2) -> Column:
    """Round a numeric column half away from zero to ``places`` decimals, as double."""
    scale = float(10**places)
    return F.round(x.cast("double") * F.lit(scale)) / F.lit(scale)


def round_decimal(x: Column, precision: int, scale: int) -> Column:
    """Round a double half away from zero and store it as ``decimal(precision, scale)``."""
    return round_half(x, scale).cast(f"decimal({precision},{scale})")


def per_capita(value: Column, population: Column, places: int = 2) -> Column:
    """``value / population`` rounded; null unless the population is positive."""
    return F.when(population > 0, round_half(value.cast("double") / population.cast("double"), places))


def safe_percentage(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den * 100`` rounded; null unless the denominator is positive."""
    return F.when(den > 0, round_half(num.cast("double") / den.cast("double") * F.lit(100.0), places))


def relative_index(value: Column, median: Column, places: int = 3) -> Column:
    """A value over its benchmark median, rounded; null unless the median is positive."""
    return F.when(median > 0, round_half(value.cast("double") / median.cast("double"), places))


def dec(text: str) -> Column:
    """An exact decimal literal (``lit(0.4)`` would be a double)."""
    return F.lit(Decimal(text))


def finite_or_null(x: Column) -> Column:
    """Null out NaN and infinite doubles, so that they count as missing."""
    d = x.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def smallest_text(x: Column) -> Column:
    """Smallest non-null text of a group, as an aggregate.

    ``min`` over strings cannot use the hash aggregate's fixed-width buffer
    and falls back to sorting every row; the distinct values of a group (a
    state code per municipality) form a tiny set, so collecting the set and
    taking its minimum keeps the aggregation hash-based, up to a hundred groups
    or so in a task. Tables of many lines are best totalled by the text first.
    """
    return F.array_min(F.collect_set(x))
