"""Queries that identify leads for payment integrity investigations."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import investigations
from claimwright.claims.lines import filter_accepted_lines
from claimwright.queries.common import (
    claim_facts,
    claim_lines,
    member_history,
    read_operations,
)
from claimwright.sources.tables import read_table


def suspected_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims rebilled under a new ID: same member, provider, type and amount within three days."""
    return investigations.find_suspected_duplicates(read_operations(spark, data_dir))


def inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping inpatient claims into hospital stays, with length of stay and 30-day readmission."""
    return investigations.build_hospital_stays(
        claim_facts(spark, data_dir, ["INPATIENT"])
    )


def overpayment_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential overpayments for services after a member's death or outpatient care during a hospital stay."""
    return investigations.find_overpayments(
        claim_facts(spark, data_dir), member_history(spark, data_dir, "bene_death_dt")
    )


def provider_charge_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's professional charges with the median charges for the same procedures."""
    return investigations.benchmark_provider_charges(
        filter_accepted_lines(claim_lines(spark, data_dir, ["CARRIER"]))
    )


def provider_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group billing organisations into connected components linked by shared physicians."""
    return investigations.find_affiliation_groups(
        read_table(spark, data_dir, "carrier_lines")
    )
