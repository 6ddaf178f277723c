"""Claim code values and the operations record schema."""

CLAIM_TYPES = ("CARRIER", "INPATIENT", "OUTPATIENT")

# Source columns required in every claim file, and the line number column for each claim type.
REQUIRED_COLUMNS = ("bene_id", "clm_id", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt")
LINE_COLUMN = {
    "CARRIER": "line_num",
    "INPATIENT": "clm_line_num",
    "OUTPATIENT": "clm_line_num",
}

OPEN_STATUSES = ["PENDING", "MANUAL_REVIEW"]
APPROVED_STATUSES = ["APPROVED", "PARTIALLY_APPROVED"]
FINAL_STATUSES = [*APPROVED_STATUSES, "REJECTED"]

UNKNOWN = "UNKNOWN"
UNKNOWN_PROVIDER = "UNKNOWN_PROVIDER"

# Provenance labels for cleaned source rows, claim headers, the Gold fact table and operations records.
SOURCE_PROVENANCE = "SOURCE_SYNTHETIC_CMS"
HEADER_PROVENANCE = "DERIVED"
GOLD_PROVENANCE = "DERIVED_FROM_SOURCE_SYNTHETIC_CMS"
OPERATIONS_PROVENANCE = "PROJECT_SYNTHETIC"

# The 44 columns of an operations record, in order, with their types.
OPERATIONS_COLUMNS = {
    "claim_key": "string",
    "claim_id": "string",
    "claim_type": "string",
    "bene_id": "string",
    "policy_id": "string",
    "plan_id": "string",
    "primary_provider_id": "string",
    "claim_from_date": "date",
    "claim_thru_date": "date",
    "submission_date": "date",
    "decision_date": "date",
    "payment_date": "date",
    "claim_status": "string",
    "denial_reason": "string",
    "payment_status": "string",
    "documents_complete_flag": "boolean",
    "policy_active_flag": "boolean",
    "treatment_covered_flag": "boolean",
    "waiting_period_flag": "boolean",
    "preauth_required_flag": "boolean",
    "preauth_status": "string",
    "billed_amount": "decimal(18,2)",
    "eligible_amount": "decimal(18,2)",
    "deductible_amount": "decimal(18,2)",
    "copay_amount": "decimal(18,2)",
    "non_payable_amount": "decimal(18,2)",
    "adjustment_amount": "decimal(18,2)",
    "approved_amount": "decimal(18,2)",
    "paid_amount": "decimal(18,2)",
    "source_cms_payment_amount": "decimal(18,2)",
    "turnaround_days": "int",
    "sla_target_days": "int",
    "sla_breach_flag": "boolean",
    "manual_review_flag": "boolean",
    "duplicate_indicator": "boolean",
    "high_cost_flag": "boolean",
    "provider_risk_score": "decimal(8,4)",
    "fraud_alert_flag": "boolean",
    "estimated_leakage_amount": "decimal(18,2)",
    "review_priority": "string",
    "queue_name": "string",
    "adjuster_id": "string",
    "analysis_date": "date",
    "data_provenance": "string",
}
OPERATIONS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in OPERATIONS_COLUMNS.items()
)
OPERATIONS_DATES = [
    name for name, data_type in OPERATIONS_COLUMNS.items() if data_type == "date"
]
OPTIONAL_OPERATIONS_COLUMNS = ("decision_date", "payment_date", "denial_reason")


def snapshot_file_name(claim_type: str) -> str:
    """Return the snapshot file name that senders use for a claim type."""
    return f"{claim_type.lower()}.csv"
