"""Null-safe numeric expressions.

Spark runs in ANSI mode, where a bad cast or a zero divisor raises.  These helpers
turn such cases into SQL nulls, and map NaN to null on ingestion so that a NaN never
compares as larger than every number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.regions import strip_space

#: A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_plain_decimal(text: Column) -> Column:
    """True when the text, stripped, is a plain decimal number; false for null."""
    return F.coalesce(strip_space(text).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """Text to double when it is a plain decimal number, else null (``-``, ``N``, ``(X)``, empty)."""
    return F.when(is_plain_decimal(text), strip_space(text).cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when either is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def growth(current: Column, earlier: Column) -> Column:
    """``current / earlier - 1``, null when either is null or the earlier value is 0."""
    return F.try_divide(current, earlier) - F.lit(1.0)


def add_strict(*cols: Column) -> Column:
    """Sum where any null term makes the result null."""
    return reduce(lambda a, b: a + b, cols)


def add_skipping_nulls(*cols: Column) -> Column:
    """Sum where null terms count as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])


def exact_sum(amount: Column) -> Column:
    """Sum of amounts of money that is the same in whatever order they are added.

    Each amount is rounded to eight decimals and added as a decimal number.  Sums that hold an infinite or NaN amount, or one of 10^20 and
    more, are ordinary sums of doubles.
    """
    fixed = amount.try_cast("decimal(28,8)")
    return F.when(F.count(fixed) == F.count(amount), F.sum(fixed).cast("double")).otherwise(F.sum(amount))
