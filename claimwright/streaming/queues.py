"""Maintain live work queue totals from a stream of operations revisions."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwright.claims.book import init_revision_columns
from claimwright.claims.vocabulary import UNKNOWN
from claimwright.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from claimwright.operators.frames import alias_columns
from claimwright.sources.store import Draft, TableStore
from claimwright.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    adjust_totals,
    start_store_sink,
)
from claimwright.streaming.state import (
    SIGN,
    StateAggregator,
    first_per_key,
    build_changelog,
)

INITIAL_CLAIMS = "opening_claims"
QUEUE_BOARD = "queue_board"

_GROUP_KEYS = ["queue_name", "claim_status"]
_ENTRY_COLUMNS = [*_GROUP_KEYS, "fraud_alert", "billed"]
_VERSION_COLUMNS = ["revised_at", "revision_id"]


class _LatestVersionAggregator(StateAggregator):
    """Select each claim's latest version by ``_VERSION_COLUMNS``, which are null for the initial claims."""

    def merge(self, summaries: pa.Table) -> pa.Table:
        return first_per_key(
            summaries.sort_by([(name, "descending") for name in _VERSION_COLUMNS])
        )

    def entry(self, summaries: Column) -> Column:
        latest = F.array_max(summaries)
        return F.when(
            latest.isNotNull(),
            F.struct(*(latest[name].alias(name) for name in _ENTRY_COLUMNS)),
        )


def track_queues(
    initial_claims_df: DataFrame,
    revisions_df: DataFrame,
    store_dir: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``queue_board`` from each claim's latest revision, regardless of arrival order.

    A new store is seeded from ``initial_claims_df``, which is included in the first micro-batch. The state store
    holds a claim's latest version from each batch. A batch moves only the claims it contains from their old
    queue and status group to their new one.
    """
    spark = revisions_df.sparkSession
    store = TableStore(spark, store_dir)
    if INITIAL_CLAIMS not in store.release().tables:
        store.write(
            INITIAL_CLAIMS,
            _to_version_summaries(init_revision_columns(initial_claims_df)),
        )
    release = store.release()
    initial_stream_df = spark.readStream.schema(release.schema(INITIAL_CLAIMS)).parquet(
        *release.paths(INITIAL_CLAIMS)
    )
    changelog_df = build_changelog(
        initial_stream_df.union(_to_version_summaries(revisions_df)),
        _LatestVersionAggregator(),
    )
    return start_store_sink(
        changelog_df, store_dir, _apply_queue_deltas, trigger, "update"
    )


def _to_version_summaries(df: DataFrame) -> DataFrame:
    """Convert claim records to summaries. Version columns precede entry columns, as structs compare field by field."""
    summary_columns = alias_columns(
        key=F.col("claim_key"),
        revised_at=F.unix_micros(F.col("revised_at").cast("timestamp")),
        revision_id=F.col("revision_id"),
        **{name: F.coalesce(name, F.lit(UNKNOWN)) for name in _GROUP_KEYS},
        fraud_alert=F.col("fraud_alert_flag"),
        billed=F.zeroifnull("billed_amount").cast(MONEY_TYPE),
    )
    return df.filter("claim_key is not null").select(*summary_columns)


def _apply_queue_deltas(store: Draft, moves: DataFrame) -> None:
    """Add claims with a positive sign to the queue totals and subtract those with a negative sign."""
    sign = F.col(SIGN).cast("long")
    delta_columns = alias_columns(
        claims=sign,
        fraud_alerts=F.when(F.col("fraud_alert"), sign).otherwise(0),
        billed_amount=(F.col(SIGN) * F.col("billed")).cast(MONEY_TOTAL_TYPE),
    )
    adjust_totals(
        store, QUEUE_BOARD, _GROUP_KEYS, moves.select(*_GROUP_KEYS, *delta_columns)
    )
