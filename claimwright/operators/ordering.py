"""Skew-tolerant row numbering and lag within groups.

A window sorts each group in a single task. When a group is too large for that, these operators
range-partition the rows into balanced slices, run the window per slice, and carry over the one value that
the next slice needs at each boundary.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimwright.sources.scratch import materialize

# A group below this size sorts in milliseconds, regardless of its share of the table.
MIN_HOT_ROWS = 10_000

_BUCKETS = 1024
_GROUP = "_group"
_SLICE = "_slice"
_CARRIED = "_carried"


def top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows with a leading 1-based ``position``. Each task emits at most ``count`` rows."""
    top_df = rows.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row in each group according to ``order_by``. Each task emits one candidate per group."""
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(non_key_struct, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or across the whole table if ``keys`` is empty."""
    if keys and not has_skewed_group(rows, keys):
        return rows.withColumn(
            name, F.row_number().over(_window(keys, order_by)).cast("long")
        )
    sliced = _slice(
        rows,
        keys,
        order_by,
        F.count("*"),
        lambda size, window: F.sum(size).over(window) - size,
    )
    slice_row_number = F.row_number().over(_window([_GROUP, _SLICE], order_by))
    return sliced.withColumn(
        name, F.coalesce(_CARRIED, F.lit(0)) + slice_row_number
    ).select(*rows.columns, name)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row.

    ``order_by`` must be unique within each group.
    """
    row_struct = F.struct(*columns)
    if not has_skewed_group(rows, keys):
        return rows.withColumn(
            "previous", F.lag(row_struct).over(_window(keys, order_by))
        )
    last_row = F.max_by(row_struct, F.struct(*order_by))
    sliced = _slice(
        rows, keys, order_by, last_row, lambda last, window: F.lag(last).over(window)
    )
    slice_lag = F.lag(row_struct).over(_window([_GROUP, _SLICE], order_by))
    return sliced.withColumn("previous", F.coalesce(slice_lag, _CARRIED)).select(
        *rows.columns, "previous"
    )


def has_skewed_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group may exceed the average number of rows per task.

    Such a group raises its hash bucket's count above the average by about its own size, so each task
    only needs to read the keys and emit a fixed number of counters.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))).count()
    max_bucket_size, total = (
        bucket_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return max_bucket_size - total / _BUCKETS > max(
        MIN_HOT_ROWS, total / num_partitions
    )


def _slice(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summary: Column,
    carry_fn: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    """Range-partition the rows and, where a group spans slices, add ``carry_fn`` applied to its slice summaries."""
    # Range boundaries are sampled, so materialize the slices to give both sides of the join the same ones.
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = rows.repartitionByRange(*keys, *order_by)
    sliced = materialize(
        partitioned.withColumns({_GROUP: group_key, _SLICE: F.spark_partition_id()}),
        "slices",
    )

    window = _window([_GROUP], [_SLICE])
    carryovers = (
        sliced.groupBy(_GROUP, _SLICE)
        .agg(summary.alias("summary"))
        .withColumns(
            {
                _CARRIED: carry_fn(F.col("summary"), window),
                "nth": F.row_number().over(window),
            }
        )
        .filter("nth > 1")
        .select(_GROUP, _SLICE, _CARRIED)
    )
    # At most one group spans each boundary, so the broadcast has fewer rows than there are shuffle partitions.
    return sliced.join(F.broadcast(carryovers), [_GROUP, _SLICE], "left")


def _window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)
