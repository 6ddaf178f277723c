"""Per-key aggregation and deduplication in Spark's state store, so a micro-batch's cost scales with its size.

A stream cannot aggregate before a stateful operator, so each task first pre-aggregates by key within its own
Arrow batches. A hot key then shuffles only one row per Arrow batch. All Python processing is vectorised, since
a call per key would cost about a millisecond.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.frames import alias_columns
from claimwright.sources.shipping import distribute_library

SIGN = "sign"


class StateAggregator(ABC):
    """Defines how a key's rows merge into a compact summary and what its summaries contribute to totals.

    A summary is a partial aggregate: a row with ``key`` and value columns. Each input row is itself a summary.
    """

    @abstractmethod
    def merge(self, summaries: pa.Table) -> pa.Table:
        """Merge the summaries into one per key. The result must not depend on input order."""

    @abstractmethod
    def entry(self, summaries: Column) -> Column:
        """Compute a key's contribution from its array of summaries, as a struct, or null if it has none."""


def build_changelog(summaries_df: DataFrame, ledger: StateAggregator) -> DataFrame:
    """Convert a stream of summaries to a changelog of retractions and additions. Requires update output mode.

    A key's previous entry is emitted with ``sign`` -1 and its new entry with +1. Unchanged entries emit no
    rows. The state holds one summary per key for each micro-batch containing that key, regardless of row
    count. Summaries are distinguished by ``current_timestamp``, which is the batch timestamp, even on replay.
    """
    distribute_library(summaries_df.sparkSession)
    preaggregated_df = summaries_df.mapInArrow(
        partial(_merge_within_batches, ledger), summaries_df.schema
    )
    merged_df = preaggregated_df.repartition("key").mapInArrow(
        partial(_merge_partition, ledger), summaries_df.schema
    )
    summary = F.struct(
        *summaries_df.drop("key").columns, F.current_timestamp().alias("arrived_at")
    )
    state_df = (
        merged_df.select("key", summary.alias("summary"))
        .groupBy("key")
        .agg(F.collect_list("summary").alias("after"))
    )
    previous_summaries = F.filter(
        "after", lambda summary: summary["arrived_at"] != F.col("now")
    )
    before_after_df = state_df.withColumn("now", F.current_timestamp()).withColumn(
        "before", previous_summaries
    )

    before, after = F.col("before"), F.col("after")
    entries_df = before_after_df.select(
        *alias_columns(before=ledger.entry(before), after=ledger.entry(after))
    )
    changes = F.when(
        ~before.eqNullSafe(after), F.create_map(F.lit(-1), before, F.lit(1), after)
    )
    return (
        entries_df.select(F.explode(changes).alias(SIGN, "entry"))
        .filter("entry is not null")
        .select(SIGN, "entry.*")
    )


def first_per_key(summaries: pa.Table) -> pa.Table:
    """Return the first summary for each key."""
    return summaries.filter(_mark_first_occurrences(summaries["key"].combine_chunks()))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first row regardless of how late duplicates arrive."""
    distribute_library(stream_df.sparkSession)
    is_first_in_arrow_batch = F.arrow_udf(
        _mark_first_occurrences, "boolean"
    ).asNondeterministic()
    return stream_df.filter(is_first_in_arrow_batch(key)).dropDuplicates([key])


def _mark_first_occurrences(keys: pa.Array) -> pa.Array:
    # Dictionary indices are assigned in order of appearance, so the running maximum rises at each first occurrence.
    indices = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return pa.array(np.diff(np.maximum.accumulate(indices), prepend=-1) > 0)


def _merge_within_batches(
    ledger: StateAggregator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_batches(ledger, [batch])


def _merge_partition(
    ledger: StateAggregator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's batches whenever the buffer doubles, so memory scales with distinct keys, not rows."""
    buffer, key_count = [], 0
    for batch in batches:
        if sum(map(len, buffer)) > 2 * key_count:
            buffer = _merge_batches(ledger, buffer)
            key_count = sum(map(len, buffer))
        buffer.append(batch)
    if buffer:
        yield from _merge_batches(ledger, buffer)


def _merge_batches(
    ledger: StateAggregator, batches: list[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    summaries = pa.Table.from_batches(batches)
    return (
        ledger.merge(summaries)
        .select(summaries.column_names)
        .cast(summaries.schema)
        .to_batches()
    )
