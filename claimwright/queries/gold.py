"""Queries for Gold tables and downstream analytics, computed directly from the line tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import gold, members, reconciliation
from claimwright.claims.lines import filter_accepted_lines
from claimwright.queries.common import (
    claim_facts,
    claim_lines,
    member_history,
    read_operations,
)
from claimwright.sources.tables import RECORD_ID


def gold_fact_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validated claim, counting the payment repeated across its lines only once."""
    return claim_facts(spark, data_dir)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension spanning all validated claims."""
    return gold.build_date_dimension(claim_facts(spark, data_dir))


def gold_dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension from the provider IDs and ID types on accepted lines."""
    return gold.build_provider_dimension(
        filter_accepted_lines(claim_lines(spark, data_dir))
    )


def gold_monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim and line counts, payments, charges and average payment by service month and claim type."""
    return gold.with_average_payment(gold.monthly_claims(claim_facts(spark, data_dir)))


def gold_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and payments by claim type and primary provider (from the lowest-numbered line)."""
    return gold.provider_claims(claim_facts(spark, data_dir))


def top_providers_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (provider, claim type) pairs by total payment."""
    return gold.get_top_providers(gold_provider_claims(spark, data_dir))


def claim_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard measures over year, claim type and provider ID type."""
    facts_df = claim_facts(spark, data_dir).withColumns(
        gold.parse_provider_key("primary_provider_key")
    )
    return gold.build_measures_cube(
        facts_df, ["claim_year", "claim_type", "provider_id_type"]
    )


def operations_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the operations table against validated source claims and return the mismatches."""
    return reconciliation.reconcile_book(
        read_operations(spark, data_dir), claim_facts(spark, data_dir)
    )


def unmatched_member_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member-years that have claims but no matching enrolment record."""
    return members.unenrolled_years(
        claim_facts(spark, data_dir), member_history(spark, data_dir)
    )


def member_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return utilisation and payment per covered member month (PMPM) by enrolment year and state."""
    history_df = member_history(
        spark, data_dir, RECORD_ID, "state_code", "bene_hi_cvrage_tot_mons"
    )
    return members.spend_per_member_month(
        claim_facts(spark, data_dir), history_df, RECORD_ID
    )


def member_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual payments by member cost tier and the members' tier in the following year."""
    return members.cost_concentration(claim_facts(spark, data_dir))
