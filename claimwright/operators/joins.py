"""Helpers for many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key, using null-safe equality so that skewed keys can be split.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle. A lookup that was just grouped by the join keys does not, so a plain join would leave the
    key in one task. Null-safe keys hash differently, which forces a separate shuffle of the lookup. Spark
    still broadcasts the lookup instead if its runtime size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a stored table for broadcast if its total ``row_bytes`` is within the limit. Larger tables are shuffled."""
    total_bytes = table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table
