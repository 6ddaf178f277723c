"""Spark session creation and tuned job configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings that claim line jobs require, even in an externally created session.
JOB_SETTINGS = {
    # The JVM does not JIT-compile methods over 8000 bytes, which codegen can produce for wide claim files.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Hashes and codes use few distinct characters, and Snappy compresses such strings poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Claim lines are 10x larger in memory than in Parquet. A partition this size sorts in seconds without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Streaming queries keep state for every line processed, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for jobs that rewrite every line or claim. Aggregations over a few large groups perform better without them.
BULK_SETTINGS = {
    **JOB_SETTINGS,
    # Dictionary encoding every ID and amount doubles the write cost. Zstandard compresses repeated values anyway.
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
    # With one group per claim, ObjectHashAggregate falls back after 128 groups to a sort slower than SortAggregate's.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **JOB_SETTINGS,
    # Recording a call site per expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    # Every AQE plan update is rendered for listeners, and the default format is slow on wide plans.
    "spark.sql.ui.explainMode": "simple",
    # Jobs repeat the same stages for every source and far exceed the default 100 cache entries. Generated
    # code is cached per class loader, so a streaming session must share the class loader to reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("claimwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def bulk_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a ``job_settings`` context tuned for jobs that rewrite every line or claim."""
    return job_settings(spark, BULK_SETTINGS)
