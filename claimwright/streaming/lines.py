"""Streaming jobs that quarantine invalid claim lines and maintain deduplicated monthly claim totals."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwright.claims import lines
from claimwright.functions.calendar import year_month
from claimwright.functions.money import MONEY_TOTAL_TYPE
from claimwright.operators.copies import digest_bytes
from claimwright.operators.frames import alias_columns, union_by_name
from claimwright.sources.store import Draft
from claimwright.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    adjust_totals,
    start_store_sink,
)
from claimwright.streaming.state import (
    SIGN,
    StateAggregator,
    build_changelog,
    deduplicate_stream,
)

VALID_LINES = "valid_lines"
INVALID_LINES = "invalid_lines"
ERROR_COUNTS = "error_counts"
MONTHLY_CLAIMS = "monthly_claims"

_COUNT_COLUMNS = ("lines", "numbers")


class _ClaimSummaryAggregator(StateAggregator):
    """Aggregate a claim's header fields and its counts of distinct ``lines`` and line ``numbers``.

    ``held`` is true if the summarised lines include an invalid line or conflicting header values.
    """

    def merge(self, summaries: pa.Table) -> pa.Table:
        min_max_aggs = [
            (field, agg) for field in lines.CLAIM_FIELDS for agg in ("min", "max")
        ]
        sum_aggs = [(name, "sum") for name in _COUNT_COLUMNS]
        claims = summaries.group_by("key", use_threads=False).aggregate(
            [*min_max_aggs, *sum_aggs, ("held", "any")]
        )
        conflicts = (
            pc.not_equal(claims[f"{field}_min"], claims[f"{field}_max"])
            for field in lines.CLAIM_FIELDS
        )
        return pa.table(
            {
                "key": claims["key"],
                **{field: claims[f"{field}_min"] for field in lines.CLAIM_FIELDS},
                **{name: claims[f"{name}_sum"] for name in _COUNT_COLUMNS},
                "held": reduce(pc.or_kleene, conflicts, claims["held_any"]).fill_null(
                    False
                ),
            }
        )

    def entry(self, summaries: Column) -> Column:
        header = {field: F.array_min(summaries[field]) for field in lines.CLAIM_FIELDS}
        conflicts = (
            min_value != F.array_max(summaries[field])
            for field, min_value in header.items()
        )
        line_count, line_number_count = (
            F.aggregate(summaries[name], F.expr("0L"), lambda acc, x: acc + x)
            for name in _COUNT_COLUMNS
        )
        is_held = F.greatest(
            F.array_max(summaries["held"]), line_count > line_number_count, *conflicts
        )
        entry = alias_columns(
            day=header["claim_from_date"],
            payment=header["claim_payment_amount"],
            lines=line_count,
        )
        return F.when((F.size(summaries) > 0) & ~is_held, F.struct(*entry))


def clean_line_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Return deduplicated, typed claim lines from raw record streams keyed by claim type.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state store holds only a hash per line.
    Derived columns are added after the shuffle.
    """
    deduped_df = deduplicate_stream(
        _normalise_and_hash_records(streams).drop("claim_key"), "_line"
    ).drop("_line")
    derived = {
        "claim_key": lines.claim_key(F.col("claim_type"), F.col("clm_id")),
        "row_hash": lines.row_hash(streams),
    }
    return lines.type_lines(deduped_df.withColumns(derived))


def quarantine_lines(
    streams: Mapping[str, DataFrame],
    store_dir: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each deduplicated line to ``valid_lines`` or ``invalid_lines`` and update ``error_counts``."""

    def process_batch(store: Draft, batch_df: DataFrame) -> None:
        target_table = F.when(lines.is_invalid(), INVALID_LINES).otherwise(VALID_LINES)
        appended_df = union_by_name(
            store.append_routed(batch_df, target_table, [VALID_LINES, INVALID_LINES])
        )
        error_codes = F.split(
            F.when(lines.is_invalid(), F.col("errors")).otherwise("valid"), ","
        )
        counts_df = appended_df.select(
            "claim_type",
            *alias_columns(error_code=F.explode(error_codes), line_count=F.expr("1L")),
        )
        adjust_totals(store, ERROR_COUNTS, ["claim_type", "error_code"], counts_df)

    return start_store_sink(
        clean_line_stream(streams), store_dir, process_batch, trigger
    )


def track_monthly_claims(
    streams: Mapping[str, DataFrame],
    store_dir: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``monthly_claims``, retracting a counted claim if a later line puts it on hold.

    The state store deduplicates lines and line numbers, and holds one fixed-size summary per claim for each
    micro-batch that added a line to it. Totals are updated incrementally from changes to those summaries.
    """
    contributions_df = lines.type_lines(_normalise_and_hash_records(streams)).select(
        "claim_key", F.inline(_line_contributions())
    )
    summaries_df = (
        deduplicate_stream(contributions_df, "sighted")
        .drop("sighted")
        .withColumnRenamed("claim_key", "key")
    )

    def process_batch(store: Draft, batch_df: DataFrame) -> None:
        sign = F.col(SIGN)
        delta_columns = alias_columns(
            claim_month=year_month("day"),
            claim_count=sign.cast("long"),
            line_count=sign * F.col("lines"),
            claim_payment_amount=(sign * F.col("payment")).cast(MONEY_TOTAL_TYPE),
        )
        adjust_totals(
            store, MONTHLY_CLAIMS, ["claim_month"], batch_df.select(*delta_columns)
        )

    return start_store_sink(
        build_changelog(summaries_df, _ClaimSummaryAggregator()),
        store_dir,
        process_batch,
        trigger,
        "update",
    )


def _normalise_and_hash_records(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Normalise the records and add ``_line``, a 16-byte hash used as the deduplication key."""
    normalised_df = lines.normalize_records(lines.union_claim_sources(streams))
    return normalised_df.withColumn(
        "_line", digest_bytes(normalised_df.drop("claim_key").columns)
    )


def _line_contributions() -> Column:
    """Return a typed line's two claim summary contributions: one for a new line, one for a new line number."""

    def build_contribution(dedup_key: Column, is_line: bool) -> Column:
        header = {
            field: F.when(F.lit(is_line), F.col(field)) for field in lines.CLAIM_FIELDS
        }
        counts = {
            "lines": F.lit(is_line).cast("long"),
            "numbers": F.lit(not is_line).cast("long"),
        }
        return F.struct(
            *alias_columns(
                sighted=dedup_key, **header, **counts, held=lines.is_invalid()
            )
        )

    line_number_key = F.concat_ws(
        " ", F.lit("number"), "line_number", "claim_key"
    ).cast("binary")
    return F.array(
        build_contribution(F.col("_line"), is_line=True),
        build_contribution(line_number_key, is_line=False),
    )
