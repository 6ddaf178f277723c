"""Deduplication of wide records without shuffling all their columns."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.expressions import sql_name
from claimwright.operators import joins
from claimwright.operators.frames import compact_partitions
from claimwright.sources.scratch import materialize

_DIGEST_SEEDS = {"_digest_1": 1, "_digest_2": 2}


def with_digest(
    df: DataFrame, fields: Iterable[str], normalize: Callable[[str], str] = str
) -> DataFrame:
    """Add a 128-bit digest of the given string fields, treating nulls and empty strings as equal.

    ``normalize`` maps each field's SQL expression to the expression that is hashed.
    """
    digests = {
        name: F.xxhash64(F.lit(seed), "_values") for name, seed in _DIGEST_SEEDS.items()
    }
    return (
        df.withColumn("_values", _concat_fields(fields, normalize))
        .withColumns(digests)
        .drop("_values")
    )


def digest_bytes(fields: Iterable[str]) -> Column:
    """Return a 128-bit digest of the fields as one binary column, treating nulls as ``with_digest`` does."""
    return F.unhex(F.substring(F.sha2(_concat_fields(fields), 256), 1, 32))


def deduplicate_by_digest(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per digest and ``keys``, using ``aggregates`` to merge columns that differ across duplicates.

    Unlike ``distinct``, this lets Spark prune columns that are unused downstream before any shuffle.
    """
    excluded = {*keys, *_DIGEST_SEEDS, *aggregates}
    first_exprs = (
        F.expr(f"first({sql_name(name)}) as {sql_name(name)}")
        for name in df.columns
        if name not in excluded
    )
    merge_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    # Group by the digest first, because sorting is fast only when the sort key's prefix distinguishes rows.
    return (
        df.groupBy(*_DIGEST_SEEDS, *keys)
        .agg(*first_exprs, *merge_exprs)
        .drop(*_DIGEST_SEEDS)
    )


def repeating_groups(
    df: DataFrame, key: Column, seq_number: Column
) -> DataFrame | None:
    """Return hashed keys of groups that may repeat a ``seq_number``, or None if there are too many to broadcast.

    Duplicates share a key and sequence number, so no other group can contain any. Each group is tracked in a
    64-bit bitmap indexed by sequence number modulo 64. Bit or hash collisions can cause false positives, but
    never false negatives.
    """
    bits = df.select(
        F.xxhash64(key).alias("_group"),
        F.pmod(F.zeroifnull(seq_number), F.lit(64)).alias("bit"),
    )
    groups = bits.groupBy("_group").agg(
        F.expr("count(*) > bit_count(bit_or(shiftleft(1L, bit))) as repeats")
    )
    candidate_keys = materialize(
        compact_partitions(groups.filter("repeats").select("_group")),
        "repeating-groups",
    )
    return (
        candidate_keys
        if 8 * candidate_keys.count() <= joins.MAX_BROADCAST_BYTES
        else None
    )


def split_duplicate_candidates(
    df: DataFrame, key: Column, candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into unique rows and possible duplicates without a shuffle, using the keys from ``repeating_groups``."""
    broadcast_keys = F.broadcast(candidate_keys)
    join_condition = F.xxhash64(key) == F.col("_group")
    return df.join(broadcast_keys, join_condition, "left_anti"), df.join(
        broadcast_keys, join_condition, "left_semi"
    )


def _concat_fields(
    fields: Iterable[str], normalize: Callable[[str], str] = str
) -> Column:
    # 0xFF is a safe separator because it never occurs in valid UTF-8.
    return F.expr(
        f"array_join(array({', '.join(map(normalize, map(sql_name, fields)))}), string(x'FF'), '')"
    )
