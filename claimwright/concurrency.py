"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def map_concurrently[K, V](
    spark: SparkSession, items: Iterable[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run ``action`` on the items concurrently, so one job's straggler tasks don't leave the cluster idle.

    The jobs inherit the caller's job group, scheduler pool and scratch scope. All finish before any error is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(copy_context().run, inherit_properties(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently[V](spark: SparkSession, *steps: Callable[[], V]) -> list[V]:
    """Run independent steps concurrently and return their results in order."""
    return list(map_concurrently(spark, steps, lambda step: step()).values())
