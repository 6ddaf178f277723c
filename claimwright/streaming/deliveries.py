"""Maintain each sender's current snapshot from a stream of delivered files.

Spark's state store tracks the latest valid file per series. Each micro-batch appends the superseding files and
their lines without reading any stored table. A file's lines are logically deleted once a later file in its
series is recorded; ``compact_snapshots`` rewrites the tables without them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwright.claims.deliveries import (
    SERIES_KEY,
    SERIES_ORDER,
    filter_valid_files,
    inspect_files,
    parse_lines,
)
from claimwright.concurrency import run_concurrently
from claimwright.operators.frames import compact_partitions, union_by_name
from claimwright.operators.ordering import latest_rows
from claimwright.sources.scratch import materialize
from claimwright.sources.store import Draft, Release, TableStore
from claimwright.streaming.sink import AVAILABLE_NOW_TRIGGER, start_store_sink

SNAPSHOT_FILES = "snapshot_files"
SNAPSHOT_LINES = "snapshot_lines"
REFUSED_FILES = "refused_files"

_FILE = [*SERIES_KEY, *SERIES_ORDER]


def track_snapshots(
    files: DataFrame,
    store_dir: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Store each series' latest valid file for ``read_current_lines`` and log rejections to ``refused_files``."""
    inspected_df = inspect_files(files)
    return start_store_sink(
        union_by_name([inspected_df, _select_superseding_files(inspected_df)]),
        store_dir,
        _store_batch,
        trigger,
        "update",
    )


def read_current_lines(release: Release) -> DataFrame:
    """Read the lines of the current file in each series."""
    return release.read(SNAPSHOT_LINES).join(
        _read_current_files(release).select("file_id"), "file_id", "left_semi"
    )


def compact_snapshots(spark: SparkSession, store_dir: str) -> None:
    """Rewrite the snapshot tables without superseded files and lines. ``read_current_lines`` is unaffected."""
    with TableStore(spark, store_dir).draft() as store:
        store.write(SNAPSHOT_LINES, compact_partitions(read_current_lines(store)))
        store.write(SNAPSHOT_FILES, _read_current_files(store))
        store.commit()


def _read_current_files(release: Release) -> DataFrame:
    return latest_rows(release.read(SNAPSHOT_FILES), SERIES_KEY, SERIES_ORDER)


def _select_superseding_files(inspected_df: DataFrame) -> DataFrame:
    """Return the files that become the latest in their series in this micro-batch, without verdict or content.

    In a stream, ``current_timestamp`` is the batch timestamp, even on replay. If a file is delivered more
    than once, only its earliest delivery is selected.
    """
    negated_batch_time = -F.unix_micros(F.current_timestamp())
    sort_key = F.struct(*SERIES_ORDER, negated_batch_time.alias("earliness"))
    valid_df = filter_valid_files(inspected_df).select(
        *SERIES_KEY, sort_key.alias("stamp")
    )
    latest_df = (
        valid_df.groupBy(*SERIES_KEY)
        .agg(F.max("stamp").alias("stamp"))
        .select(*SERIES_KEY, "stamp.*")
    )
    return latest_df.filter(F.col("earliness") == negated_batch_time).select(*_FILE)


def _store_batch(store: Draft, batch: DataFrame) -> None:
    deliveries_df = materialize(
        batch.withColumn("delivery", F.monotonically_increasing_id()),
        "batch",
        store.spark,
    )
    valid_df = deliveries_df.filter("verdict = 'OK'")
    superseding_df = deliveries_df.filter("verdict is null").select("file_id")
    latest_df = (
        valid_df.join(superseding_df, "file_id")
        .groupBy(*_FILE)
        .agg(F.min("delivery").alias("delivery"))
    )

    def append_snapshots() -> None:
        new_files_df = materialize(latest_df, "winners")
        if SNAPSHOT_FILES not in store.tables or not new_files_df.isEmpty():
            store.append(SNAPSHOT_FILES, new_files_df.select(*_FILE))
            contents_df = valid_df.join(
                new_files_df.select("delivery"), "delivery", "left_semi"
            )
            store.append(
                SNAPSHOT_LINES, parse_lines(contents_df, [*_FILE, "claim_type"])
            )

    rejected_df = deliveries_df.filter("verdict != 'OK'").select(*_FILE, "verdict")
    run_concurrently(
        store.spark, lambda: store.append(REFUSED_FILES, rejected_df), append_snapshots
    )
