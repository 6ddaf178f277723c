"""Helpers for building expressions over columns that are only known at run time."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote a string literal for use in a SQL expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def coalesce_existing(columns: Iterable[str], candidates: Iterable[str]) -> Column:
    """Coalesce the ``candidates`` that exist in ``columns``, or return a string-typed null if none do."""
    existing_cols = set(columns)
    names = [name for name in candidates if name in existing_cols]
    return F.coalesce(*names) if names else F.lit(None).cast("string")


def decode(name: str, mapping: Mapping[str, object]) -> Column:
    """Map a column's codes to values with CASE WHEN. Unmapped codes return null unless ``otherwise`` is chained."""
    code_col = F.col(name)
    (first_code, value), *remaining = mapping.items()
    case_expr = F.when(code_col == first_code, value)
    for code, value in remaining:
        case_expr = case_expr.when(code_col == code, value)
    return case_expr
