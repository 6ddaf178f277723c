"""Jobs that write the claim operations table (the book): adjudication and revision processing."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.claims import adjudication
from claimwright.claims.adjudication import FINDING_ORDER, NO_FINDING, NO_HEADER
from claimwright.claims.book import (
    apply_revisions,
    audit_operations,
    init_revision_columns,
    find_invalid_revisions,
)
from claimwright.concurrency import map_concurrently, run_concurrently
from claimwright.operators.constraints import require_columns, require_unique
from claimwright.operators.frames import compact_partitions
from claimwright.session import bulk_settings
from claimwright.sources.scratch import materialize, scratch_scope
from claimwright.sources.store import Draft, TableStore

log = logging.getLogger(__name__)

BOOK = "claim_operations"
BOOK_AUDIT = "audit/claim_operations"
FINDING_OUTCOMES = "audit/finding_outcomes"
HEADERS_WITHOUT_FINDING = "unmatched/headers"
FINDINGS_WITHOUT_HEADER = "unmatched/findings"
REVISION_QUARANTINE = "quarantine/revisions"


def run_adjudication(intake: DataFrame, plans: DataFrame, book_dir: str) -> DataFrame:
    """Adjudicate all intake claims, overwrite the operations table and its audit, and return the operations table."""
    spark = intake.sparkSession
    require_unique(intake, ["claim_key"], "The claim intake")
    with scratch_scope(spark), TableStore(spark, book_dir).draft() as store:
        operations = _write_book(store, intake, plans)
        store.commit()
        return operations


def adjudicate_headers(
    headers: DataFrame, findings: DataFrame, plans: DataFrame, book_dir: str
) -> DataFrame:
    """Join each claim header to its latest examiner finding, then adjudicate as in ``run_adjudication``.

    Unmatched records are not dropped: unmatched headers, unmatched findings, and each claim key's match
    outcome and finding ID are committed atomically with the operations table.
    """
    spark = headers.sparkSession
    require_columns(findings, ["claim_key", *FINDING_ORDER], "The table of findings")
    require_unique(headers, ["claim_key"], "The header table")
    with bulk_settings(spark), scratch_scope(spark), TableStore(
        spark, book_dir
    ).draft() as store:
        matches = materialize(adjudication.match_findings(headers, findings), "matches")
        outcome = F.col("outcome")
        audit_tables = {
            HEADERS_WITHOUT_FINDING: compact_partitions(
                matches.filter(outcome == NO_FINDING).select("header.*")
            ),
            FINDINGS_WITHOUT_HEADER: compact_partitions(
                matches.filter(outcome == NO_HEADER).select("finding.*")
            ),
            FINDING_OUTCOMES: matches.select(
                "claim_key", outcome, "finding.finding_id"
            ),
        }
        operations, outcome_counts, _ = run_concurrently(
            spark,
            lambda: _write_book(store, adjudication.get_intake_claims(matches), plans),
            lambda: dict(matches.groupBy(outcome).count().collect()),
            lambda: map_concurrently(
                spark, audit_tables, lambda name: store.write(name, audit_tables[name])
            ),
        )
        store.commit(outcomes=outcome_counts)
        log.info("Claims by outcome: %s", outcome_counts)
        return operations


def revise_book(
    revisions: DataFrame, book_dir: str, initial_df: DataFrame | None = None
) -> DataFrame:
    """Apply revisions to the operations table, quarantine invalid revisions, and return the updated table.

    ``initial_df`` seeds the operations table if it does not exist yet.
    """
    spark = revisions.sparkSession
    with scratch_scope(spark), TableStore(spark, book_dir).draft() as store:
        operations = (
            initial_df
            if initial_df is not None and BOOK not in store.tables
            else store.read(BOOK)
        )
        if "revision_id" not in operations.columns:
            operations = init_revision_columns(operations)
        rejected = find_invalid_revisions(revisions)
        if REVISION_QUARANTINE in store.tables:
            rejected = rejected.join(
                store.read(REVISION_QUARANTINE), "revision_id", "left_anti"
            )
        run_concurrently(
            spark,
            lambda: store.append(REVISION_QUARANTINE, rejected),
            lambda: store.write(BOOK, apply_revisions(operations, revisions)),
        )
        store.commit()
        return store.read(BOOK)


def _write_book(store: Draft, intake: DataFrame, plans: DataFrame) -> DataFrame:
    require_unique(plans, ["plan_id"], "The list of benefit plans")
    operations = store.write(BOOK, adjudication.adjudicate(intake, plans))
    store.write(BOOK_AUDIT, audit_operations(operations))
    return operations
