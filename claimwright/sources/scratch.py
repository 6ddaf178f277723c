"""Intermediate tables stored in the cluster's shared checkpoint directory to survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimwright.errors import ClaimwrightError
from claimwright.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new directory shared by all executors, deleted when the enclosing scope or application exits."""
    if _scope.get() is None:
        return str(create_application_dir(spark, label))
    return str(_make_unique_location(spark, _scope.get(), label))


def create_application_dir(spark: SparkSession, label: str) -> Location:
    """Create a directory shared by all executors, deleted when the application exits."""
    app_dir = _make_unique_location(spark, _get_checkpoint_dir(spark), label)
    app_dir.make_temporary_folder()
    return app_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits."""
    scope_dir = _make_unique_location(
        spark, _scope.get() or _get_checkpoint_dir(spark), "job"
    )
    token = _scope.set(str(scope_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, by default in the same session.

    This truncates lineage, enables column pruning downstream and gives the planner accurate size statistics:
    in a join, the table is broadcast if it is under the session's threshold and shuffled otherwise.
    """
    spark = reader or rows.sparkSession
    return _write_and_read(rows, create_scratch_dir(spark, label), spark)


class IterationCheckpoint:
    """A rolling checkpoint for loops in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Location(spark, create_scratch_dir(spark, label))
        self._passes = 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint."""
        checkpoint_df = _write_and_read(
            rows, f"{self._folder}/{self._passes + 1}", rows.sparkSession
        )
        (self._folder / str(self._passes)).remove()
        self._passes += 1
        return checkpoint_df


def _write_and_read(rows: DataFrame, directory: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return reader.read.schema(rows.schema).parquet(f"{directory}/rows")


def _make_unique_location(spark: SparkSession, parent: str, label: str) -> Location:
    return Location(spark, f"{parent.rstrip('/')}/claimwright-{label}-{uuid4().hex}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ClaimwrightError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
