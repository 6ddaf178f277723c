"""Deterministic stratified sampling with proportional allocation and an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.money import percentage_of_rows
from claimwright.operators.frames import alias_columns, union_by_name
from claimwright.operators.joins import join_lookup
from claimwright.operators.ordering import top_rows
from claimwright.sources.scratch import materialize

# The number of leading bits used to group row hashes into ranges.
_RANGE_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows (or all, if there are fewer), allocated proportionally across strata.

    Each row's unique ``key`` is hashed with the seed, and the lowest hashes in each stratum are selected.
    A histogram identifies the hash ranges that can contain selected rows, so only those ranges are
    sorted, each separately. The result is independent of row order and partitioning.
    """
    row_hash = F.xxhash64(F.lit(seed), key)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_range": F.shiftright(row_hash, 64 - _RANGE_BITS)}
    )
    histogram = materialize(
        hashed.groupBy(*strata, "_range").agg(F.count("*").alias("_rows")), "tickets"
    )

    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*strata).orderBy("_range")
    ) - F.col("_rows")
    selected_ranges = (
        join_lookup(histogram, _allocate_quotas(histogram, strata, sample_size), strata)
        .select(*strata, "_range", (F.col("_quota") - preceding_count).alias("_places"))
        .filter("_places > 0")
    )
    candidates = join_lookup(
        hashed,
        materialize(selected_ranges, "winning-ranges"),
        [*strata, "_range"],
        "inner",
    )
    rank = F.row_number().over(
        Window.partitionBy(*strata, "_range").orderBy("_ticket", key)
    )
    return (
        candidates.withColumn("_place", rank)
        .filter("_place <= _places")
        .select(*df.columns)
    )


def distribution_audit(
    full_df: DataFrame, sample_df: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Compare each stratum's row count and percentage between the full table and the sample."""
    tagged = union_by_name(
        df.select(*strata, F.lit(sampled).alias("_sampled"))
        for df, sampled in ((full_df, False), (sample_df, True))
    )
    sampled = F.col("_sampled")
    counts = tagged.groupBy(*strata).agg(
        *alias_columns(full_rows=F.count_if(~sampled), sample_rows=F.count_if(sampled))
    )
    counts = materialize(counts, "strata")
    return counts.withColumns(
        {
            f"{side}_percentage": percentage_of_rows(
                F.col(f"{side}_rows"), counts.agg(F.sum(f"{side}_rows")).scalar()
            )
            for side in ("full", "sample")
        }
    )


def _allocate_quotas(
    histogram: DataFrame, strata: Sequence[str], sample_size: int
) -> DataFrame:
    """Allocate ``sample_size`` across strata: round shares down, then add one to those with the largest remainders."""
    population = histogram.agg(F.sum("_rows")).scalar()
    scaled_count = F.sum("_rows").cast("decimal(19,0)") * sample_size
    shares = (
        histogram.groupBy(*strata)
        .agg(scaled_count.alias("_scaled"))
        .withColumn("_population", population)
        .selectExpr(
            *strata,
            "_scaled div _population as _whole",
            "_scaled % _population as _remainder",
        )
    )
    unallocated = sample_size - shares.agg(F.sum("_whole")).scalar()
    rounded_up = top_rows(shares, [F.desc("_remainder"), *strata], sample_size).filter(
        F.col("position") <= unallocated
    )
    quotas = union_by_name(
        [
            shares.select(*strata, "_whole"),
            rounded_up.select(*strata, F.lit(1).alias("_whole")),
        ]
    )
    return quotas.groupBy(*strata).agg(F.sum("_whole").alias("_quota"))
