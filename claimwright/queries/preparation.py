"""Preparation pipeline stages run on Parquet tables, where ``record_id`` defines the source file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims.cleaning import LINEAGE_COLUMNS, clean_records, with_lineage
from claimwright.claims.gold import build_claim_facts
from claimwright.claims.headers import build_claim_headers, clean_and_group_by_claim
from claimwright.claims.lines import group_lines_by_claim
from claimwright.claims.members import enrolment_audit
from claimwright.claims.reconciliation import reconcile_headers
from claimwright.claims.vocabulary import snapshot_file_name
from claimwright.concurrency import map_concurrently, run_concurrently
from claimwright.operators.frames import union_by_name
from claimwright.operators.ordering import with_row_number
from claimwright.plans import preparation
from claimwright.queries.common import member_history, scratch_store, stored
from claimwright.sources.snapshots import ROW_NUMBER
from claimwright.sources.tables import RECORD_ID, read_line_tables


def cleaned_rows_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, keeping the first occurrence with its source file and row number."""
    sources = read_line_tables(spark, data_dir)

    def clean_with_lineage(claim_type: str) -> DataFrame:
        raw_df = sources[claim_type]
        positions_df = with_row_number(
            raw_df.select(RECORD_ID), [], [RECORD_ID], "position"
        )
        # Offset by one to account for the file's header row.
        row_numbers_df = positions_df.select(
            RECORD_ID, (F.col("position") + 1).alias(ROW_NUMBER)
        )
        cleaned_df = clean_records(raw_df, RECORD_ID).join(row_numbers_df, RECORD_ID)
        return with_lineage(
            cleaned_df, claim_type.lower(), snapshot_file_name(claim_type), ROW_NUMBER
        )

    lineage_df = union_by_name(
        map_concurrently(spark, sources, clean_with_lineage).values()
    )
    return lineage_df.select(
        *LINEAGE_COLUMNS,
        "bene_id",
        "clm_id",
        "clm_pmt_amt",
        "hcpcs_cd",
        "prncpal_dgns_cd"
    )


def beneficiary_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate member IDs per enrolment year."""
    return stored(
        preparation.ENROLMENT_AUDIT, enrolment_audit(member_history(spark, data_dir))
    )


def clean_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 25 data quality checks on cleaned claims and member history, reporting severity and status."""
    cleaned = {
        claim_type: clean_records(df, RECORD_ID)
        for claim_type, df in read_line_tables(spark, data_dir).items()
    }
    with scratch_store(spark).draft() as transaction:
        validation = preparation.commit_validation(
            transaction, cleaned, member_history(spark, data_dir)
        )
    return validation.results.select(
        "dataset_name",
        "check_name",
        "severity",
        "status",
        "failed_rows",
        "total_rows",
        "failure_percentage",
    )


def claim_header_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one header per claim from the first non-null values in file order, without quarantining."""
    cleaned = clean_and_group_by_claim(read_line_tables(spark, data_dir), RECORD_ID)
    with scratch_store(spark).draft() as transaction:
        headers_df = preparation.stage_headers(transaction, cleaned, RECORD_ID)
        transaction.commit()
    return headers_df.drop("claim_year", "data_provenance")


def header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lakehouse claim facts with the preparation pipeline's headers by claim key."""
    sources = read_line_tables(spark, data_dir)
    facts_df, headers_df = run_concurrently(
        spark,
        lambda: build_claim_facts(group_lines_by_claim(sources)),
        lambda: build_claim_headers(
            clean_and_group_by_claim(sources, RECORD_ID), RECORD_ID
        ),
    )
    return reconcile_headers(facts_df, headers_df)
