"""Column expressions shared by the KPI operators and the validators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Money is kept as decimals end to end; ``round`` on decimals rounds half up, which is
the rule the served figures follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.contracts import NULL_TOKENS, RETURNED_STATUS

MONEY = "decimal(28,2)"


def round_money(c: Column) -> Column:
    """Round half up to two places and fix the served type decimal(28,2)."""
    return F.round(c, 2).cast(MONEY)


def ratio_money(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to two places; null when the denominator is 0
    or the numerator is null."""
    return round_money(F.try_divide(numerator, denominator.cast("decimal(20,0)")))


def percent_of(count: Column, denominator: Column) -> Column:
    """100 x count / denominator, rounded half up to two places; null when the denominator is 0."""
    return ratio_money(count.cast("decimal(20,0)") * F.lit(100), denominator)


def is_returned(status: Column, returned: str = RETURNED_STATUS) -> Column:
    """True only for the exact return status; other spellings and nulls are not returns."""
    return F.coalesce(status == F.lit(returned), F.lit(False))


def calendar_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def is_missing(c: Column, text: bool = True) -> Column:
    """A null, or (for text columns) one of the tokens a pandas reader turns into a null."""
    if not text:
        return c.isNull()
    return c.isNull() | c.isin(*NULL_TOKENS)


def base_name(path: Column) -> Column:
    """Text after the last '/' of an object path."""
    return F.substring_index(path, "/", -1)
