"""Queries for auditing, revising and exporting the claim operations table."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import book, extracts
from claimwright.operators.frames import union_with_label
from claimwright.operators.sampling import distribution_audit
from claimwright.plans.extracts import AUDIT, FULL, export_extracts
from claimwright.plans.operations import revise_book
from claimwright.queries.common import read_operations, revisions
from claimwright.sources.scratch import create_scratch_dir
from claimwright.sources.tables import read_table


def operations_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key, financial and workflow checks and status counts for the operations and revisions tables."""
    table_names = ("claim_operations", "operations_revisions")
    audits = {
        name: book.audit_operations(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_label(audits, "dataset_name")


def operations_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null, length and amount constraint violations for each revision."""
    return book.find_constraint_violations(revisions(spark, data_dir))


def operations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each claim's latest valid revision and return the persisted operations table."""
    upserted_df = revise_book(
        revisions(spark, data_dir),
        create_scratch_dir(spark, "book"),
        read_operations(spark, data_dir),
    )
    amount_columns = ["billed_amount", "approved_amount", "paid_amount"]
    return upserted_df.select(
        "claim_key",
        "action",
        "revision_id",
        "plan_id",
        "claim_status",
        "decision_date",
        *amount_columns
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions from valid revisions, with the changes in approved and paid amounts."""
    return book.summarize_status_transitions(
        read_operations(spark, data_dir), revisions(spark, data_dir)
    )


def reporting_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all CSV extracts and read each claim's ten reporting fields back from the full extract."""
    return _export_scratch_extracts(spark, data_dir)[FULL].select(
        "claim_key", *extracts.reporting_fields()
    )


def extract_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and repeated keys of the full and the sample extract, counted in the written files."""
    return _export_scratch_extracts(spark, data_dir)[AUDIT]


def stratified_extract_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, exact-size sample, proportionally stratified by claim type and status."""
    sample_df = extracts.extract_sample(read_operations(spark, data_dir))
    return sample_df.select(
        "claim_key", *extracts.STRATA_COLUMNS, "submission_date", "billed_amount"
    )


def sample_distribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stratum's row count and share between the operations table and the sample extract."""
    operations_df = read_operations(spark, data_dir)
    return distribution_audit(
        operations_df, extracts.extract_sample(operations_df), extracts.STRATA_COLUMNS
    )


def _export_scratch_extracts(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    plans_df, denial_reasons_df = (
        read_table(spark, data_dir, name)
        for name in ("benefit_plans", "denial_reasons")
    )
    return export_extracts(
        read_operations(spark, data_dir),
        plans_df,
        denial_reasons_df,
        create_scratch_dir(spark, "extracts"),
    )
