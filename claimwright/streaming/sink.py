"""An idempotent ``foreachBatch`` sink that applies each micro-batch to a table store exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwright.errors import SourceError
from claimwright.operators.frames import union_by_name
from claimwright.session import job_settings
from claimwright.sources.scratch import scratch_scope
from claimwright.sources.store import Draft, TableStore

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def start_store_sink(
    stream_df: DataFrame,
    store_dir: str,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch to update the store's tables.

    Table changes are committed atomically with the batch ID, so a batch replayed after a restart is either
    applied from scratch or skipped as already committed. The checkpoint is kept inside the store, so
    starting the query on the same directory resumes it.
    """
    store = TableStore(stream_df.sparkSession, store_dir)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.draft() as draft, scratch_scope(store.spark):
            last_batch_id = draft.state.get("last_batch", -1)
            if batch_id > last_batch_id:
                process_batch(draft, batch_df)
                draft.commit(last_batch=batch_id)
            elif batch_id == last_batch_id:
                # Upstream stateful operators only commit their state when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise SourceError(
                    f"The checkpoint in {store.root} is older than its tables"
                )

    writer = stream_df.writeStream.foreachBatch(apply_batch_once).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    # A query retains the session configuration it was started with.
    with job_settings(store.spark):
        return writer.outputMode(output_mode).trigger(**trigger).start()


def adjust_totals(
    draft: Draft, name: str, group_keys: Sequence[str], deltas_df: DataFrame
) -> None:
    """Apply signed deltas to a stored aggregate table.

    The first non-key column must be the count; groups whose count reaches zero are dropped.
    """
    measures = [field for field in deltas_df.schema if field.name not in group_keys]
    combined_df = (
        union_by_name([deltas_df, draft.read(name)])
        if name in draft.tables
        else deltas_df
    )
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    draft.write(
        name,
        combined_df.groupBy(*group_keys)
        .agg(*sums)
        .filter(F.col(measures[0].name) != 0),
    )
