"""Exact arithmetic on monetary amounts, which use decimal types throughout the pipeline."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillbook.schemas import MONEY


def as_money(amount: Column) -> Column:
    return amount.cast(MONEY.simpleString())


def money_or_zero(amount: Column | str) -> Column:
    return as_money(coalesce(amount, lit(0)))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return as_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return money_or_zero(F.sum(amount))


def whole_units(amount: Column) -> Column:
    """Truncate the amount toward zero (-10.9 becomes -10) without an integer cast, which could overflow."""
    return as_money(amount - amount % 1)


def percent_of(amount: Column, percent: int) -> Column:
    """Return a percentage of the amount, rounded half away from zero to two decimal places.

    Rounds before dividing by 100 to avoid double rounding, since Spark would round a wider quotient first.
    """
    return as_money(F.round(amount * percent, 0) * Decimal("0.01"))
