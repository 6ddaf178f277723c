"""Partition documents into size-balanced shards with similar metadata using a k-d tree.

The tree is built level by level, and each leaf is a shard. Each cell is split at the byte-weighted median of
its widest dimension, relative to the whole table; a cell with an odd shard count is split proportionally.
The medians of all cells in a level are computed together by iterative histogram refinement. This does not
sort or collect any input rows, and the texts are shuffled once, at the end.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from claimwright.llm.documents import DOCUMENT_KEY, key_columns
from claimwright.llm.numbering import salt_skewed_ids, with_exclusive_prefix_sum
from claimwright.operators.frames import alias_columns, create_small_df
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import materialize

RECORD_OVERHEAD = 8
# Limits the size of the tree, which has one split per shard and is collected and broadcast.
MAX_SHARDS = 1 << 19
# Allowed deviation of a split from the exact median, as a fraction of one shard's bytes.
BALANCE_TOLERANCE = 0.001

_HISTOGRAM_BINS = 1024
_COORDINATE_BITS = 20
_TEXT_BITS = 22
_ID_BITS = 20
_MAX_POSITION = (1 << _COORDINATE_BITS + _TEXT_BITS + _ID_BITS) - 1
_SPLIT_AXIS_SCHEMA = (
    "shard int, axis int, origin double, width double, lower_shards int"
)


def record_size(text: Column) -> Column:
    """Return a document's size in bytes, including the per-record overhead."""
    return (
        F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long")
        + RECORD_OVERHEAD
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign documents to size-balanced shards, given a shard count (``shards``) or size (``target_bytes``).

    Returns one row per input row with its zero-based ``shard``, its ``slot`` in that shard (contiguous from 0,
    in a deterministic pseudorandom order), its ``size``, and the original row as ``document``.

    Numeric, date and timestamp ``dimensions`` keep their order; other types are hashed. Null and non-finite
    values sort first. Identical texts map to a single point at their minimum coordinates, and share a shard
    unless a split has to separate them. Ties are broken by text and then by id, so a skewed source or text
    is spread over as many shards as it fills. A null text has the same size as an empty one. Documents are
    never split, so one that exceeds the shard size leaves other shards undersized or empty.

    Rows with the same id and text, including nulls, get adjacent slots unless the id is skewed, in which
    case they are treated as distinct documents and placed by input order. Other columns are only passed
    through in ``document``. Empty input produces an empty result.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Give one dimension at least, and either shards or target_bytes"
        )
    axes = {f"x{axis}": _coordinate(docs, name) for axis, name in enumerate(dimensions)}
    derived_columns = alias_columns(
        size=record_size(F.col("text")), document=F.struct("*"), **axes
    )
    salted_df = salt_skewed_ids(
        docs.select(*key_columns(), *derived_columns), "id_rank"
    )
    # Materialize the root cell; otherwise Spark would plan each join on the constant key as a nested loop join.
    points = materialize(
        _build_points(salted_df, list(axes)).withColumn("shard", F.lit(0)), "points"
    )
    if shards is None:
        shards = max(
            1, math.ceil((points.agg(F.sum("bytes")).first()[0] or 0) / target_bytes)
        )
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")

    leaves = _build_kd_tree(points, len(dimensions), shards).select(
        *DOCUMENT_KEY, "shard", "copies"
    )
    slots = with_exclusive_prefix_sum(
        leaves, "shard", DOCUMENT_KEY, F.col("copies"), "first_slot"
    )
    copy_index = (
        F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY))
        - 1
    )
    return salted_df.join(slots, DOCUMENT_KEY).select(
        "shard", (F.col("first_slot") + copy_index).alias("slot"), "size", "document"
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, as one Parquet file per shard sorted by slot."""
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _build_points(df: DataFrame, axes: list[str]) -> DataFrame:
    """Return each distinct document's ``copies``, total ``bytes``, and text coordinates (``x0``, ``x1``, etc.)."""
    min_coords = [F.min(axis).alias(axis) for axis in axes]
    doc_stats = materialize(
        df.groupBy(*DOCUMENT_KEY).agg(
            *alias_columns(copies=F.count("*"), bytes=F.sum("size")), *min_coords
        ),
        "sizes",
    )
    return join_lookup(
        doc_stats.drop(*axes),
        doc_stats.groupBy("text_hash").agg(*min_coords),
        ["text_hash"],
    )


def _coordinate(docs: DataFrame, name: str) -> Column:
    data_type = docs.select(name).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return F.col(name).cast("timestamp").cast("double")
    if isinstance(data_type, NumericType | BooleanType):
        # Halve the values so that the difference between any two cannot overflow.
        value = F.col(name).cast("double") / 2
        return F.when(F.abs(value) < math.inf, value)
    return F.when(F.col(name).isNotNull(), F.xxhash64(name).cast("double"))


@dataclass(frozen=True)
class _SplitAxis:
    """Split parameters for a cell, which is identified by the index of its first shard."""

    shard: int
    axis: int
    origin: float
    width: float
    lower_shards: int


def _build_kd_tree(points: DataFrame, num_dimensions: int, shards: int) -> DataFrame:
    """Split cells level by level until each point's ``shard`` identifies its leaf."""
    shard_counts, root = {0: shards}, None
    for _ in range((shards - 1).bit_length()):
        cells = [
            cell
            for cell in _collect_cell_stats(points, num_dimensions)
            if shard_counts[cell.shard] > 1
        ]
        if not cells:
            break
        root = root or cells[0]
        axes = [
            _choose_split_axis(cell, root, shard_counts[cell.shard] // 2)
            for cell in cells
        ]
        byte_targets = {
            cell.shard: cell.bytes
            * (shard_counts[cell.shard] // 2)
            / shard_counts[cell.shard]
            for cell in cells
        }
        medians = _find_weighted_medians(
            points, axes, byte_targets, BALANCE_TOLERANCE * root.bytes / shards
        )

        splits = [(*astuple(axis), medians[axis.shard]) for axis in axes]
        splits_df = create_small_df(
            points.sparkSession, splits, f"{_SPLIT_AXIS_SCHEMA}, cut long"
        )
        child_shard = F.col("shard") + F.when(
            _axis_position(points) >= F.col("cut"), F.col("lower_shards")
        ).otherwise(0)
        points = (
            points.join(F.broadcast(splits_df), "shard", "left")
            .withColumn("shard", child_shard)
            .select(points.columns)
        )
        for axis in axes:
            shard_counts[axis.shard + axis.lower_shards] = (
                shard_counts[axis.shard] - axis.lower_shards
            )
            shard_counts[axis.shard] = axis.lower_shards
    return points


def _collect_cell_stats(points: DataFrame, num_dimensions: int) -> list[Row]:
    axes = [f"x{axis}" for axis in range(num_dimensions)]
    origins = F.array(*(F.coalesce(F.min(axis), F.lit(0.0)) for axis in axes))
    widths = F.array(
        *(F.coalesce(F.max(axis) - F.min(axis), F.lit(0.0)) for axis in axes)
    )
    return (
        points.groupBy("shard")
        .agg(*alias_columns(bytes=F.sum("bytes"), origins=origins, widths=widths))
        .collect()
    )


def _choose_split_axis(cell: Row, root: Row, lower_shards: int) -> _SplitAxis:
    relative_widths = [
        width / root_width if root_width else 0
        for width, root_width in zip(cell.widths, root.widths, strict=True)
    ]
    axis = relative_widths.index(max(relative_widths))
    return _SplitAxis(
        cell.shard, axis, cell.origins[axis], cell.widths[axis], lower_shards
    )


def _axis_position(points: DataFrame) -> Column:
    """Pack a point's quantized split-axis coordinate, text hash and id hash into one integer sort key."""
    coordinate = F.array(*(name for name in points.columns if name.startswith("x")))[
        F.col("axis")
    ]
    normalized = F.coalesce(
        F.try_divide(coordinate - F.col("origin"), F.col("width")), F.lit(0.0)
    )
    quantized = F.when(coordinate.isNull(), 0).otherwise(
        F.floor(normalized * ((1 << _COORDINATE_BITS) - 2)) + 1
    )
    text_hash = F.shiftrightunsigned("text_hash", 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64("text_hash", "id_rank"), 64 - _ID_BITS)
    return (
        F.shiftleft(quantized, _TEXT_BITS + _ID_BITS)
        + F.shiftleft(text_hash, _ID_BITS)
        + id_hash
    )


def _find_weighted_medians(
    points: DataFrame,
    axes: list[_SplitAxis],
    byte_targets: dict[int, float],
    tolerance: float,
) -> dict[int, int]:
    """Find the position in each cell with the target bytes below it, to within ``tolerance`` bytes or one document."""
    axis_by_cell = {axis.shard: astuple(axis) for axis in axes}
    medians = {}
    search_ranges = [
        (*axis_by_cell[cell], 0, _MAX_POSITION, target)
        for cell, target in byte_targets.items()
    ]
    while search_ranges:
        median_bins = _find_median_bins(points, search_ranges)
        search_ranges = []
        for cell, first, last, bin_bytes, remaining_bytes in median_bins:
            if bin_bytes <= tolerance or first == last:
                medians[cell] = first if remaining_bytes < bin_bytes / 2 else last + 1
            else:
                search_ranges.append(
                    (*axis_by_cell[cell], first, last, remaining_bytes)
                )
    return medians


def _find_median_bins(points: DataFrame, search_ranges: list[tuple]) -> list[Row]:
    """Return each searched cell's median bin: first and last position, size, and bytes left to reach the target."""
    ranges_df = create_small_df(
        points.sparkSession,
        search_ranges,
        f"{_SPLIT_AXIS_SCHEMA}, low long, high long, wanted double",
    )
    positions_df = points.join(F.broadcast(ranges_df), "shard").withColumn(
        "position", _axis_position(points)
    )
    histograms = (
        positions_df.filter("position between low and high")
        .groupBy(
            "shard",
            "wanted",
            F.expr(
                f"(position - low) div ((high - low) div {_HISTOGRAM_BINS} + 1)"
            ).alias("bin"),
        )
        .agg(
            *alias_columns(
                first=F.min("position"), last=F.max("position"), size=F.sum("bytes")
            )
        )
    )
    remaining_bytes = F.col("wanted") - (
        F.sum("size").over(Window.partitionBy("shard").orderBy("bin")) - F.col("size")
    )
    bins = histograms.select(
        "shard", "first", "last", "size", remaining_bytes.alias("missing")
    )
    return bins.filter("missing > 0 and missing <= size").collect()
