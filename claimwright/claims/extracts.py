"""Reporting fields and stratified sampling for the business extract of operations records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.backlog import age_bucket, age_days, is_open
from claimwright.claims.vocabulary import FINAL_STATUSES, OPERATIONS_COLUMNS
from claimwright.functions.calendar import year_month
from claimwright.operators.sampling import stratified_sample

STRATA_COLUMNS = ["claim_type", "claim_status"]
MAX_SAMPLE_ROWS = 50_000
SAMPLE_SIZE_DIVISOR = 10
SAMPLE_SEED = 42

# Reporting fields to insert after each operations column in the extract.
_REPORTING_FIELDS_AFTER = {
    "submission_date": ("claim_year", "claim_month"),
    "claim_status": ("claim_status_group", "final_decision_flag"),
    "documents_complete_flag": ("document_status",),
    "paid_amount": ("claimed_to_approved_variance", "approved_to_paid_variance"),
    "turnaround_days": ("open_claim_age_days", "claim_age_bucket"),
    "sla_breach_flag": ("sla_status",),
}
EXTRACT_COLUMNS = [
    field
    for name in OPERATIONS_COLUMNS
    for field in (name, *_REPORTING_FIELDS_AFTER.get(name, ()))
]


def reporting_fields() -> dict[str, Column]:
    """Return expressions for the ten reporting fields precomputed for spreadsheet users."""
    return {
        "claim_year": F.year("submission_date"),
        "claim_month": year_month("submission_date"),
        "claim_status_group": F.when(is_open(), "OPEN").otherwise("FINAL"),
        "final_decision_flag": F.col("claim_status").isin(FINAL_STATUSES),
        "document_status": F.when(
            F.col("documents_complete_flag"), "COMPLETE"
        ).otherwise("INCOMPLETE"),
        "sla_status": F.when(F.col("sla_breach_flag"), "BREACHED").otherwise(
            "WITHIN_SLA"
        ),
        "open_claim_age_days": F.when(is_open(), age_days()).otherwise(0),
        "claim_age_bucket": F.when(is_open(), age_bucket(age_days())).otherwise(
            "CLOSED"
        ),
        "claimed_to_approved_variance": F.col("billed_amount")
        - F.col("approved_amount"),
        "approved_to_paid_variance": F.col("approved_amount") - F.col("paid_amount"),
    }


def with_reporting_fields(records: DataFrame) -> DataFrame:
    """Add the reporting fields and select the 54 extract columns."""
    return records.withColumns(reporting_fields()).select(*EXTRACT_COLUMNS)


def extract_sample(
    records: DataFrame, size: int | None = None, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a proportional sample stratified by type and status. Defaults to 10% of claims, capped at 50,000."""
    if size is None:
        size = min(MAX_SAMPLE_ROWS, math.ceil(records.count() / SAMPLE_SIZE_DIVISOR))
    return stratified_sample(records, STRATA_COLUMNS, "claim_key", size, seed)
