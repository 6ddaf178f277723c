"""Contiguous, deterministic row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.frames import union_by_name
from claimwright.operators.groups import SizedGroups
from claimwright.sources.scratch import materialize


def salt_skewed_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Replace ids (including null) that have too many rows for one task with a generated id per row.

    These rows may be otherwise identical, so they are materialized to keep the new ids stable across reads.
    """
    id_groups = SizedGroups.split(df, id_column)
    if id_groups.oversized is None:
        return df
    salted_df = id_groups.oversized.withColumn(
        id_column, F.monotonically_increasing_id()
    )
    return union_by_name([id_groups.ordinary, materialize(salted_df, "hot-ids")])


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_column: str,
    key_columns: Sequence[str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group, ordered by a hash of ``key_columns``.

    Each group is bucketed by the leading bits of the hash. Buckets are sorted independently, and only their
    totals are combined. ``df`` is read twice, so it should be materialized.
    """
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    key_hash = F.xxhash64(*key_columns)
    bucketed_df = df.withColumn("_lane", F.shiftright(key_hash, 64 - bucket_bits))
    bucket_totals = bucketed_df.groupBy(group_column, "_lane").agg(
        F.sum(weight).alias("_total")
    )
    bucket_offset = F.sum("_total").over(
        Window.partitionBy(group_column).orderBy("_lane")
    ) - F.col("_total")
    offsets_df = bucket_totals.select(
        group_column, "_lane", bucket_offset.alias("_start")
    )
    bucket_window = (
        Window.partitionBy(group_column, "_lane")
        .orderBy(key_hash, *key_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_start") + F.sum(weight).over(bucket_window) - weight
    return (
        bucketed_df.join(offsets_df, [group_column, "_lane"])
        .withColumn(output_column, prefix_sum)
        .drop("_lane", "_start")
    )
