"""Adjudicate claim headers and examiner findings into operations records.

Each step adds columns to the previous step's output. All steps are deterministic, so reruns produce the
same rows and Spark can prune the steps whose columns a caller doesn't select.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import (
    OPEN_STATUSES,
    OPERATIONS_COLUMNS,
    OPERATIONS_PROVENANCE,
    UNKNOWN,
    UNKNOWN_PROVIDER,
)
from claimwright.functions.expressions import decode
from claimwright.functions.money import MONEY_TYPE, round_to_cents
from claimwright.operators.ordering import latest_rows
from claimwright.operators.quantiles import exact_quantile
from claimwright.sources.scratch import materialize

# Default charges for claims with no usable amount, and decision SLA targets in days.
DEFAULT_CHARGES_BY_TYPE = {"CARRIER": 300, "OUTPATIENT": 2000, "INPATIENT": 18000}
FALLBACK_CHARGE = 1000
SLA_DAYS = {"CARRIER": 7, "INPATIENT": 15}
FALLBACK_SLA_DAYS = 10

MIN_BILLED_AMOUNT = 1
HIGH_COST_QUANTILE = Decimal("0.97")
PROVIDER_RISK_THRESHOLD = Decimal("0.97")
PREAUTH_APPROVED_THRESHOLD = Decimal("0.86")
PREAUTH_MISSING_THRESHOLD = Decimal("0.94")
ANALYSIS_LAG_DAYS = 45

FINDING_ORDER = ["examined_at", "finding_id"]
ADJUDICATED = "ADJUDICATED"
NO_FINDING = "NO_FINDING"
NO_HEADER = "NO_HEADER"

_IS_OPEN = "payment_status = 'NOT_READY'"
_IS_PAID = "payment_status = 'PAID'"

# Order matters: each amount depends on earlier ones. A claim denied only for pre-authorisation
# keeps its eligible amount; the adjustment then writes off the remaining balance.
_WATERFALL_EXPRS = {
    "eligible_amount": "if(denial_reason != 'PREAUTH_DENIED', 0, billed_amount * eligibility_ratio)",
    "non_payable_amount": "greatest(billed_amount - eligible_amount, 0)",
    "deductible_amount": "eligible_amount * deductible_rate",
    "after_deductible": "eligible_amount - deductible_amount",
    "copay_amount": "greatest(after_deductible, 0) * copay_rate",
    "to_settle": f"if({_IS_OPEN}, 0, greatest(after_deductible - copay_amount, 0))",
    "adjustment_amount": "to_settle * if(denial_reason is null, adjustment_ratio, 1.0)",
    "approved_amount": "greatest(to_settle - adjustment_amount, 0)",
    "paid_amount": f"approved_amount * if({_IS_PAID}, least(settlement_ratio, 1.0), 0.0)",
}


def match_findings(headers: DataFrame, findings: DataFrame) -> DataFrame:
    """Full outer join each claim's ``header`` to its latest ``finding``; ``outcome`` flags a missing side."""
    latest = latest_rows(findings, ["claim_key"], FINDING_ORDER).select(
        "claim_key", F.struct("*").alias("finding")
    )
    claims = headers.select("claim_key", F.struct("*").alias("header"))
    outcome = (
        F.when(F.isnull("finding"), NO_FINDING)
        .when(F.isnull("header"), NO_HEADER)
        .otherwise(ADJUDICATED)
    )
    return claims.join(latest, "claim_key", "full").withColumn("outcome", outcome)


def get_intake_claims(matches: DataFrame) -> DataFrame:
    """Flatten the ``match_findings`` rows that have both a header and a finding."""
    header_fields, finding_fields = (
        matches.schema[side].dataType.names for side in ("header", "finding")
    )
    finding_columns = (
        F.col("finding")[name].alias(name)
        for name in finding_fields
        if name not in header_fields
    )
    return matches.filter(F.col("outcome") == ADJUDICATED).select(
        "header.*", *finding_columns
    )


def with_billed_amount(intake: DataFrame) -> DataFrame:
    """Add the best available billed amount and flag claims at or above their type's 97th percentile."""
    claim_charge = F.col("claim_total_charge_amount")
    payment = F.col("claim_payment_amount")
    # Summed line charges have a wider decimal type than MONEY_TYPE; treat overflow as missing.
    line_charge = F.col("line_submitted_charge_amount").try_cast(MONEY_TYPE)
    estimate = F.when(payment > 0, payment * F.col("payment_markup")).otherwise(
        decode("claim_type", DEFAULT_CHARGES_BY_TYPE) * F.col("default_factor")
    )
    amount = (
        F.when(claim_charge > 0, claim_charge)
        .when(line_charge > 0, line_charge)
        .otherwise(F.coalesce(round_to_cents(estimate), F.lit(FALLBACK_CHARGE)))
    )
    billed = intake.withColumn(
        "billed_amount", F.greatest(amount, F.lit(MIN_BILLED_AMOUNT))
    )
    thresholds = exact_quantile(
        billed, ["claim_type"], "billed_amount", HIGH_COST_QUANTILE
    ).select(
        "claim_type",
        F.col("quantile").cast("decimal(20,4)").alias("high_cost_threshold"),
    )
    with_thresholds = billed.join(
        materialize(thresholds, "high-cost-thresholds"), "claim_type", "left"
    )
    return with_thresholds.withColumn(
        "high_cost_flag", F.col("billed_amount") >= F.col("high_cost_threshold")
    )


def with_decision(billed: DataFrame) -> DataFrame:
    """Add pre-authorisation status, denial reason, fraud alert, claim status and payment status."""
    score = F.col("preauth_score")
    preauth = F.col("preauth_status")
    preauth_status = (
        F.when(~F.col("preauth_required_flag"), "NOT_REQUIRED")
        .when(score < PREAUTH_APPROVED_THRESHOLD, "APPROVED")
        .when(score < PREAUTH_MISSING_THRESHOLD, "MISSING")
        .otherwise("DENIED")
    )
    fraud_alert = F.col("duplicate_indicator") | (
        F.col("provider_risk_score") >= PROVIDER_RISK_THRESHOLD
    )
    denial_reason = (
        F.when(~F.col("policy_active_flag"), "POLICY_INACTIVE")
        .when(~F.col("treatment_covered_flag"), "TREATMENT_NOT_COVERED")
        .when(F.col("waiting_period_flag"), "WAITING_PERIOD")
        .when(preauth == "DENIED", "PREAUTH_DENIED")
    )
    preauth_missing = preauth == "MISSING"
    awaiting_preauth = preauth_missing & F.col("preauth_chased_flag")
    status = (
        F.when(F.isnotnull("denial_reason"), "REJECTED")
        .when(
            ~F.col("documents_complete_flag") | F.col("hold_flag") | awaiting_preauth,
            "PENDING",
        )
        .when(
            F.col("fraud_alert_flag") | F.col("high_cost_flag") | preauth_missing,
            "MANUAL_REVIEW",
        )
        .when(F.col("partial_flag"), "PARTIALLY_APPROVED")
        .otherwise("APPROVED")
    )
    payment_status = (
        F.when(F.col("claim_status").isin(OPEN_STATUSES), "NOT_READY")
        .when(F.col("claim_status") == "REJECTED", "NOT_PAYABLE")
        .when(F.col("payment_released_flag"), "PAID")
        .otherwise("PAYMENT_PENDING")
    )
    return (
        billed.withColumns(
            {"preauth_status": preauth_status, "fraud_alert_flag": fraud_alert}
        )
        .withColumn("denial_reason", denial_reason)
        .withColumn("claim_status", status)
        .withColumn("payment_status", payment_status)
    )


def with_payment_waterfall(decisions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each amount from billed to paid, rounded to cents. Unknown plans have no deductible or copay."""
    rate_columns = ["deductible_rate", "copay_rate"]
    claims = decisions.join(
        plans.select("plan_id", *rate_columns), "plan_id", "left"
    ).fillna(0, rate_columns)
    for name, formula in _WATERFALL_EXPRS.items():
        claims = claims.withColumn(name, round_to_cents(F.expr(formula)))
    return claims.drop("after_deductible", "to_settle")


def with_workflow_dates(decisions: DataFrame) -> DataFrame:
    """Add workflow dates and SLA fields. Turnaround for open claims is measured to the analysis date."""
    submission_date = F.date_add(
        F.coalesce("claim_thru_date", "claim_from_date"), "submission_delay_days"
    )
    submission_columns = {
        "submission_date": submission_date,
        "analysis_date": decisions.agg(
            F.date_add(F.max(submission_date), ANALYSIS_LAG_DAYS)
        ).scalar(),
        "sla_target_days": decode("claim_type", SLA_DAYS).otherwise(FALLBACK_SLA_DAYS),
    }
    decision_date = F.when(
        ~F.expr(_IS_OPEN), F.date_add("submission_date", "decision_delay_days")
    )
    end_date = F.greatest(
        F.coalesce("decision_date", "analysis_date"), "submission_date"
    )
    result_columns = {
        "payment_date": F.when(
            F.expr(_IS_PAID), F.date_add("decision_date", "payment_delay_days")
        ),
        "turnaround_days": F.datediff(end_date, "submission_date"),
    }
    claims = (
        decisions.withColumns(submission_columns)
        .withColumn("decision_date", decision_date)
        .withColumns(result_columns)
    )
    return claims.withColumn(
        "sla_breach_flag", F.col("turnaround_days") > F.col("sla_target_days")
    )


def with_review_routing(decisions: DataFrame) -> DataFrame:
    """Add estimated leakage, review priority and work queue. Fraud alerts go to SIU even for closed claims."""
    status = F.col("claim_status")
    fraud_alert = F.col("fraud_alert_flag")
    high_cost = F.col("high_cost_flag")
    manual_review = status == "MANUAL_REVIEW"
    leakage = F.when(
        fraud_alert | high_cost, F.col("billed_amount") * F.col("leakage_factor")
    ).otherwise(0)
    priority = (
        F.when(fraud_alert & high_cost, "CRITICAL")
        .when(manual_review, "HIGH")
        .when(status.isin("PENDING", "PARTIALLY_APPROVED"), "MEDIUM")
        .otherwise("LOW")
    )
    queue = (
        F.when(fraud_alert, "SIU_QUEUE")
        .when(manual_review, "MANUAL_REVIEW_QUEUE")
        .when(status == "PENDING", "DOCUMENTATION_QUEUE")
        .otherwise("CLOSED")
    )
    return decisions.withColumns(
        {
            "manual_review_flag": manual_review,
            "estimated_leakage_amount": round_to_cents(leakage),
            "review_priority": priority,
            "queue_name": queue,
        }
    )


def adjudicate(intake: DataFrame, plans: DataFrame) -> DataFrame:
    """Run all adjudication steps and return one 44-column operations record per intake claim."""
    decisions = with_decision(with_billed_amount(intake))
    adjudicated = with_payment_waterfall(
        with_review_routing(with_workflow_dates(decisions)), plans
    )
    derived_columns = {
        "policy_id": F.concat(F.lit("POL-"), F.coalesce("bene_id", F.lit(UNKNOWN))),
        "primary_provider_id": F.coalesce(
            "primary_provider_id", F.lit(UNKNOWN_PROVIDER)
        ),
        "source_cms_payment_amount": F.col("claim_payment_amount"),
        "data_provenance": F.lit(OPERATIONS_PROVENANCE),
    }
    return adjudicated.withColumns(derived_columns).select(*OPERATIONS_COLUMNS)
