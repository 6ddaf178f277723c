"""Skew-tolerant tiling for all-pairs comparison within buckets.

A bucket with more than ``max_rows`` rows is split into slices of about that size, and each pair of slices is
assigned its own tile. A task therefore holds two slices at a time, and each pair of rows in a bucket is
compared in one tile.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.frames import alias_columns
from claimwright.operators.joins import broadcast_if_small, join_lookup
from claimwright.sources.scratch import materialize


def assign_tiles(
    df: DataFrame, bucket_keys: Sequence[str], max_rows: int, clique: str | None = None
) -> DataFrame:
    """Add ``tile`` and ``side`` to a DataFrame with a ``node`` column, replicating the rows of skewed buckets.

    Within a tile, callers should compare side 0 rows with each other, and side -1 rows with side 1 rows. Rows
    that share a non-null ``clique`` value need no comparison, so they are not paired in skewed buckets.
    """
    with_part = df.withColumn(
        "part", F.col(clique) if clique else F.lit(None).cast("int")
    )
    slice_plan = materialize(
        _plan_skewed_bucket_slices(
            with_part, bucket_keys, max_rows, clique is not None
        ),
        "crowded",
    )
    with_plan = join_lookup(
        with_part,
        broadcast_if_small(slice_plan, 48 + 8 * len(bucket_keys)),
        [*bucket_keys, "part"],
    )

    n_slices = F.col("slices")
    first_slice = F.col("first")
    n_part_slices = F.col("own_slices")
    other_part_slices = F.concat(
        _range_array(F.lit(0), first_slice),
        _range_array(first_slice + n_part_slices, n_slices),
    )
    slices_to_compare = F.when(
        F.isnull("part") | F.isnull("rows"), _range_array(F.lit(0), n_slices)
    ).otherwise(other_part_slices)
    replicated = with_plan.fillna(
        {"slices": 1, "own_slices": 1, "first": 0}
    ).withColumns(
        {
            "own": first_slice + F.pmod(F.xxhash64("node"), n_part_slices),
            "other": F.explode(slices_to_compare),
        }
    )
    return replicated.select(
        *df.columns,
        (F.least("own", "other") * n_slices + F.greatest("own", "other")).alias("tile"),
        F.signum(F.col("own") - F.col("other")).cast("byte").alias("side"),
    )


def repartition_by_tile(df: DataFrame, tile_keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each tile's rows are contiguous, as ``iter_tile_batches`` requires."""
    return df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition sorted by tile so that no tile is split, yielding each batch with its tile offsets."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(combined[key].to_numpy()) != 0 for key in tile_keys], axis=0
        )
        tile_offsets = np.concatenate(([0], np.flatnonzero(key_changed) + 1))
        pending = combined[tile_offsets[-1] :]
        if len(tile_offsets) > 1:
            yield combined[: tile_offsets[-1]], tile_offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _plan_skewed_bucket_slices(
    df: DataFrame, bucket_keys: Sequence[str], max_rows: int, has_cliques: bool
) -> DataFrame:
    """Return the slice layout for each ``part`` of a skewed bucket.

    A part has ``own_slices`` slices starting at index ``first``. ``rows`` and ``slices`` are bucket totals.
    """
    part_sizes = df.groupBy(*bucket_keys, "part").agg(
        *alias_columns(rows=F.count("*"), own_slices=F.ceil(F.count("*") / max_rows))
    )
    layout = {"slices": F.col("own_slices"), "first": F.lit(0)}
    if has_cliques:
        bucket_window = Window.partitionBy(*bucket_keys)
        first_slice = F.sum("own_slices").over(bucket_window.orderBy("part")) - F.col(
            "own_slices"
        )
        layout = {
            "rows": F.sum("rows").over(bucket_window),
            "slices": F.sum("own_slices").over(bucket_window),
            "first": first_slice,
        }
    return part_sizes.withColumns(layout).filter(F.col("rows") > max_rows)


def _range_array(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
