"""Strict parsers for dates, line numbers and amounts. Invalid input returns null and never raises an error.

Spark's casts accept more than the source format allows (padding, partial dates, exponents), so a
regex validates each value and the cast only converts it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright.functions.money import MONEY_TYPE

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_NAMED_MONTH_DATE_PATTERN = r"^\d\d-[A-Za-z]{3}-(?!0000)\d{4}\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_EXACT_AMOUNT_PATTERN = r"^[+-]?\d+(?:\.\d\d?)?\z"
_MANTISSA_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)?\z"
_CASTABLE_NUMBER_PATTERN = rf"^[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\z"
_NEAR_ZERO_PATTERN = (
    rf"^[+-]?(?=[0.]+[eE]|.*[eE]-0*[1-9]\d{{4}}){_MANTISSA_PATTERN}[eE][+-]?\d+\z"
)
_NEGATIVE_PATTERN = r"^-[0.]*[1-9]"


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``dd-MMM-yyyy`` (English, case-insensitive) or ``yyyy-MM-dd`` format."""
    # Reordering and casting is faster than parsing with a date format. An unknown month maps to 0, which fails the cast.
    month = F.find_in_set(F.upper(F.substring(text, 4, 3)), F.lit(_MONTHS)).cast(
        "string"
    )
    reordered = F.concat_ws(
        "-", F.substring(text, 8, 4), month, F.substring(text, 1, 2)
    )
    return (
        F.when(text.rlike(_NAMED_MONTH_DATE_PATTERN), reordered)
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse an amount with at most two decimal places. Amounts with more return null to avoid silent rounding."""
    return F.when(text.rlike(_EXACT_AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def coerce_money(text: Column) -> Column:
    """Parse any ASCII decimal number, such as ``-.5`` or ``1e3``, rounding to the nearest cent."""
    # The cast overflows or runs for minutes on extreme exponents, even when the value rounds to zero.
    converted = F.when(text.rlike(_CASTABLE_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))
    return F.coalesce(converted, F.when(text.rlike(_NEAR_ZERO_PATTERN), 0))


def is_negative_number(text: Column) -> Column:
    """Return whether the text is a negative decimal number of any magnitude."""
    return text.rlike(_NEGATIVE_PATTERN) & text.rlike(_NUMBER_PATTERN)
