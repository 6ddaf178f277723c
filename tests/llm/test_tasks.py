"""Test the helpers that bound per-task memory usage."""

import numpy as np

from claimwright.llm.tasks import (
    BATCH_BYTES,
    get_worker_cached,
    map_batches,
    slices_by_weight,
)


def test_map_batches_limits_batch_size(spark):
    texts_df = spark.range(0, 300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) as text"
    )
    sizes = map_batches(
        texts_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    ).collect()
    assert len(sizes) > 2 and max(row.size for row in sizes) < 1.1 * BATCH_BYTES


def test_slice_exceeds_weight_limit_by_at_most_one_item():
    assert slices_by_weight(np.array([0, 4, 5, 30, 0, 1]), 10) == [
        slice(0, 4),
        slice(4, 6),
    ]
    assert slices_by_weight(np.array([], int), 10) == []


def test_worker_cache_keeps_only_latest_entry():
    first = get_worker_cached(list, "a")
    assert get_worker_cached(list, "a") is first
    assert (
        get_worker_cached(list, "b") == ["b"]
        and get_worker_cached(list, "a") is not first
    )
