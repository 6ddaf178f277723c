"""Queries for end-to-end claim adjudication and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import adjudication
from claimwright.plans.operations import run_adjudication
from claimwright.sources.scratch import create_scratch_dir
from claimwright.sources.tables import read_table


def claim_adjudication_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate all intake claims and return the persisted operations records."""
    intake_df, plans_df = (
        read_table(spark, data_dir, name) for name in ("claim_intake", "benefit_plans")
    )
    return run_adjudication(intake_df, plans_df, create_scratch_dir(spark, "book"))


def claim_billed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed amounts, flagging claims at or above the exact 97th percentile for their claim type."""
    return _billed_claims(spark, data_dir).select(
        "claim_key",
        "claim_type",
        "billed_amount",
        "high_cost_threshold",
        "high_cost_flag",
    )


def claim_status_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's pre-authorisation status, claim status and denial reason."""
    return _decided_claims(spark, data_dir).select(
        "claim_key", "preauth_status", "claim_status", "denial_reason"
    )


def claim_payment_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's amounts from billed to paid, including member cost sharing and adjustments."""
    plans_df = read_table(spark, data_dir, "benefit_plans")
    steps = [
        "billed",
        "eligible",
        "non_payable",
        "deductible",
        "copay",
        "adjustment",
        "approved",
        "paid",
    ]
    priced_df = adjudication.with_payment_waterfall(
        _decided_claims(spark, data_dir), plans_df
    )
    return priced_df.select(
        "claim_key", *(f"{step}_amount" for step in steps), "payment_status"
    )


def claim_workflow_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's submission, decision and payment dates with turnaround and SLA metrics."""
    date_columns = ["submission_date", "decision_date", "payment_date", "analysis_date"]
    workflow_df = adjudication.with_workflow_dates(_decided_claims(spark, data_dir))
    return workflow_df.select(
        "claim_key",
        *date_columns,
        "turnaround_days",
        "sla_target_days",
        "sla_breach_flag",
    )


def claim_review_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's fraud and review flags, estimated leakage, review priority and work queue."""
    flag_columns = ["fraud_alert_flag", "manual_review_flag"]
    routed_df = adjudication.with_review_routing(_decided_claims(spark, data_dir))
    return routed_df.select(
        "claim_key",
        *flag_columns,
        "estimated_leakage_amount",
        "review_priority",
        "queue_name",
    )


def _billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjudication.with_billed_amount(read_table(spark, data_dir, "claim_intake"))


def _decided_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjudication.with_decision(_billed_claims(spark, data_dir))
