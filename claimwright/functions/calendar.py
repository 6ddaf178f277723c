"""Column expressions for calendar fields and date ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def year_month(date_col: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the date's month."""
    return F.date_format(date_col, "MMMM")


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end``, or no rows if either is null or the range is reversed."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
