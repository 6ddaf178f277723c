"""Skew-aware group operations: ordinary groups share one shuffle, while rare oversized groups stay distributed."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimwright.operators.frames import union_by_name
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import materialize

MAX_ORDINARY_ROWS = 10_000
# The number of claim lines a task can sort without spilling.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class DistinctCount:
    """A count of a column's distinct non-null values, computed with a strategy chosen by group size."""

    column: str


type Figure = Column | DistinctCount
type Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SizedGroups:
    """Rows split by group size.

    Groups in ``ordinary`` have at most ``MAX_ORDINARY_ROWS`` rows, so each fits in one task and
    deduplication, windows and distinct counts can share a single shuffle. Groups in ``oversized``
    (usually None) only use partial aggregation, which is several times more expensive per row but never
    moves a whole group into one partition. ``size`` is the approximate total row count, or 0 if unknown.
    """

    key: str
    ordinary: DataFrame
    oversized: DataFrame | None = None
    size: int = 0

    @classmethod
    def split(cls, rows: DataFrame, key: str) -> Self:
        """Split rows by group size, reading only the key to count them. Null is treated as a regular key value."""
        key_hash = F.xxhash64(key)
        group_sizes = rows.groupBy(key_hash.alias("_digest")).count()
        total, max_group_size = group_sizes.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        if max_group_size <= MAX_ORDINARY_ROWS:
            return cls(key, rows, size=total)
        hot_keys = group_sizes.filter(F.col("count") > MAX_ORDINARY_ROWS).drop("count")
        hot_keys = materialize(hot_keys, "oversized-groups")
        condition = key_hash == F.col("_digest")
        return cls(
            key,
            rows.join(hot_keys, condition, "left_anti"),
            rows.join(hot_keys, condition, "left_semi"),
            total,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and oversized rows."""
        return (
            self.ordinary
            if self.oversized is None
            else union_by_name([self.ordinary, self.oversized])
        )

    def gathered(self) -> Self:
        """Repartition the ordinary groups by key so that later steps share one shuffle.

        Uses more than ``spark.sql.shuffle.partitions`` if partitions would otherwise exceed ``ROWS_PER_TASK`` rows.
        """
        num_partitions = ceil(self.size / ROWS_PER_TASK)
        if num_partitions > int(
            self.ordinary.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return replace(
                self, ordinary=self.ordinary.repartition(num_partitions, self.key)
            )
        return replace(self, ordinary=self.ordinary.repartition(self.key))

    def transform(self, step: Step) -> Self:
        """Apply ``step`` to both parts. It must not combine rows from different groups."""
        return self._each(step, step)

    def aggregate(self, *by: str, **aggregates: Figure) -> DataFrame:
        """Group by the key and any ``by`` columns, and compute the named aggregates."""
        # Spark uses sort-based aggregation here, which is slow on keys with a common prefix unless a hash comes first.
        sort_prefix = F.hash(self.key).alias("_lead")
        return self._each(
            lambda rows: rows.groupBy(sort_prefix, self.key, *by)
            .agg(*_whole(aggregates))
            .drop("_lead"),
            lambda rows: rows.groupBy(self.key, *by).agg(
                *_partial_aggregates(aggregates)
            ),
        ).rows

    def annotate(self, *by: str, **aggregates: Figure) -> DataFrame:
        """Add the named aggregates to every row, computed per key and any ``by`` columns."""
        keys = [self.key, *by]
        return self._each(
            lambda rows: rows.select(
                "*", *_whole(aggregates, Window.partitionBy(*keys))
            ),
            lambda rows: join_lookup(
                rows, rows.groupBy(*keys).agg(*_partial_aggregates(aggregates)), keys
            ),
        ).rows

    def _each(self, ordinary: Step, oversized: Step) -> Self:
        oversized_df = None if self.oversized is None else oversized(self.oversized)
        return replace(self, ordinary=ordinary(self.ordinary), oversized=oversized_df)


def _whole(
    aggregates: Mapping[str, Figure], window: WindowSpec | None = None
) -> Iterator[Column]:
    """Yield aggregate expressions for groups small enough to count distinct values with ``collect_set``."""
    for name, aggregate in aggregates.items():
        is_distinct_count = isinstance(aggregate, DistinctCount)
        expr = F.collect_set(aggregate.column) if is_distinct_count else aggregate
        if window is not None:
            expr = expr.over(window)
        yield (F.size(expr).cast("long") if is_distinct_count else expr).alias(name)


def _partial_aggregates(aggregates: Mapping[str, Figure]) -> Iterator[Column]:
    """Yield aggregate expressions for groups of any size, distributing distinct counts across tasks by value."""
    for name, aggregate in aggregates.items():
        yield (
            F.countDistinct(aggregate.column)
            if isinstance(aggregate, DistinctCount)
            else aggregate
        ).alias(name)
