"""Exact and approximate quantiles of amounts per group, without collecting a group's values in one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.money import MONEY_TYPE
from claimwright.operators.frames import alias_columns
from claimwright.operators.joins import join_lookup

# Each bin is 0.2% wider than the previous one. All possible amounts fit in 38,000 bins, and the bin
# around one million holds at most 200,000 distinct amounts.
_BINS_PER_LOG_UNIT = 512

# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
_SKETCH_SIZE = 8192


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    probability: Decimal,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``quantile`` at position ``probability * (n - 1)``, using exact decimal interpolation.

    A log-scale histogram locates the one or two bins containing that position, and only their distinct
    amounts are sorted. Null amounts are ignored. ``weight`` names an optional frequency weight column.
    """
    value = F.col(amount_col)
    size = F.col("size")
    position = F.col("position")
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, amount_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("size"))
        .withColumn("band", bin_index)
    )

    group_window = Window.partitionBy(*keys)
    histogram = value_counts.groupBy(*keys, "band").agg(F.sum(size).alias("size"))
    cumulative = histogram.withColumns(
        {
            "below": F.sum(size).over(group_window.orderBy("band")) - size,
            "position": (F.sum(size).over(group_window) - 1) * F.lit(probability),
        }
    )
    target_bins = cumulative.filter(
        "below <= ceil(position) and below + size > floor(position)"
    ).drop("size")

    first_rank = (
        F.col("below")
        + F.sum(size).over(Window.partitionBy(*keys, "band").orderBy(amount_col))
        - size
    )
    ranked = join_lookup(
        value_counts, target_bins, [*keys, "band"], "inner"
    ).withColumn("first_rank", first_rank)
    lower = F.max(F.when(F.col("first_rank") <= F.floor(position), value))
    upper = F.max(F.when(F.col("first_rank") <= F.ceil(position), value))
    quantile = lower + (upper - lower) * (position % 1)
    return (
        ranked.groupBy(*keys, "position")
        .agg(quantile.alias("quantile"))
        .drop("position")
    )


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], amount_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` and the exact count of non-null ``rows`` for each group and ``percentile``.

    Uses a single pass with a mergeable sketch over integer cents, so each estimate is one of the group's
    amounts and even the largest amounts lose no precision.
    """
    cents = (F.col(amount_col) * 100).cast("long")
    probabilities = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(cents, _SKETCH_SIZE), probabilities
    )
    aggregated = (
        df.filter(cents.isNotNull())
        .groupBy(*keys)
        .agg(*alias_columns(rows=F.count("*"), estimates=estimates))
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return aggregated.select(
        *keys, "rows", by_percentile.alias("percentile", "cents")
    ).select(
        *keys,
        "percentile",
        "rows",
        (F.col("cents") * F.lit(Decimal("0.01"))).cast(MONEY_TYPE).alias("estimate")
    )
