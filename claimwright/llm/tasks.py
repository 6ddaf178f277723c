"""Helpers for running Arrow code inside Spark tasks."""

import gc
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright.sources.shipping import distribute_library

# Intermediate arrays are a small multiple of the input text size, so this bounds task memory.
SLICE_BYTES = 2 << 20
# Both the executor and its Python worker hold a few batches in off-heap memory.
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_kept: dict[tuple, object] = {}


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches. It must yield lists of columns in ``schema`` order."""
    _configure_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession, work: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``work`` to slices of its input columns. The first column must be text."""
    _configure_session(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            work(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results) if results else work(*columns)

    return F.arrow_udf(process_batch, result_type)


def get_worker_cached[K: Hashable, T](factory: Callable[[K], T], source: K) -> T:
    """Return ``factory(source)``, cached on the Python worker for reuse across tasks.

    Workers are reused by many operators, so only the most recent entry is cached.
    """
    if (factory, source) not in _kept:
        _kept.clear()
        gc.collect()
        _kept[factory, source] = factory(source)
    return _kept[factory, source]


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``text`` each. Longer texts are kept intact."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def group_batches_by(
    batches: Iterator[pa.RecordBatch], column_name: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group each batch by a low-cardinality column, yielding each value with its rows."""
    for batch in batches:
        values = batch[column_name].to_numpy()
        for value in np.unique(values).tolist():
            yield value, batch.filter(values == value)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total weight exceeds ``limit`` by at most their last element's weight."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(weights)]
    return list(map(slice, offsets, offsets[1:]))


def _configure_session(spark: SparkSession) -> None:
    """Distribute the library to workers and set the Arrow batch size limit unless it is already configured."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
