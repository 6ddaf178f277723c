"""Exact decimal arithmetic for amounts, totals and rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def round_to_cents(amount: Column) -> Column:
    """Round the amount to the nearest cent, with ties away from zero (HALF_UP)."""
    return amount.cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group, or zero if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def ratio(
    numerator: Column, denominator: Column, precision: int = 18, scale: int = 2
) -> Column:
    """Divide and round HALF_UP to ``scale`` decimal places (at most 4). Return null if the denominator is zero.

    Decimal division already rounds, and double rounding can be off by one in the last place.
    Subtracting the remainder first makes the division exact at ``scale + 1`` places.
    """
    dividend = numerator.cast("decimal(32,4)")
    divisor = denominator.cast("decimal(28,2)")
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal(1).scaleb(-scale - 1)))
    return F.try_divide(dividend - remainder, divisor).cast(
        f"decimal({precision},{scale})"
    )


def percentage(
    part: Column, whole: Column, precision: int = 8, scale: int = 2
) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``whole``, or null if ``whole`` is zero."""
    return ratio(part * 100, whole, precision, scale)


def percentage_of_rows(
    part: Column, row_count: Column, precision: int = 8, scale: int = 2
) -> Column:
    """Return ``part`` as a percentage of ``row_count``, treating a count of zero as one."""
    return percentage(part, F.greatest(row_count, F.lit(1)), precision, scale)
