"""SQL equivalents of the adjudication queries."""

from claimwright.claims.vocabulary import OPERATIONS_COLUMNS

_ADJUDICATION_CTES = """
WITH billed AS (
    SELECT *, round(greatest(1, CASE
        WHEN claim_total_charge_amount > 0 THEN claim_total_charge_amount
        WHEN line_submitted_charge_amount > 0 THEN line_submitted_charge_amount
        WHEN claim_payment_amount > 0 THEN claim_payment_amount::DECIMAL(24, 2) * payment_markup
        WHEN claim_type = 'CARRIER' THEN 300 * default_factor
        WHEN claim_type = 'OUTPATIENT' THEN 2000 * default_factor
        WHEN claim_type = 'INPATIENT' THEN 18000 * default_factor
        ELSE 1000 END), 2)::DECIMAL(24, 2) AS billed_amount
    FROM claim_intake),
thresholds AS (
    SELECT claim_type, amounts[place // 100 + 1] AS below,
        below + (amounts[(place + 99) // 100 + 1] - below) * (place % 100)::INT * 0.01 AS high_cost_threshold
    FROM (SELECT claim_type, list(billed_amount ORDER BY billed_amount) AS amounts,
        97 * (count(*) - 1) AS place FROM billed GROUP BY claim_type)),
decided AS MATERIALIZED (
    SELECT *, billed_amount >= high_cost_threshold AS high_cost_flag,
        duplicate_indicator OR provider_risk_score >= 0.97 AS fraud_alert_flag,
        CASE WHEN NOT preauth_required_flag THEN 'NOT_REQUIRED' WHEN preauth_score < 0.86 THEN 'APPROVED'
            WHEN preauth_score < 0.94 THEN 'MISSING' ELSE 'DENIED' END AS preauth_status,
        CASE WHEN NOT policy_active_flag THEN 'POLICY_INACTIVE'
            WHEN NOT treatment_covered_flag THEN 'TREATMENT_NOT_COVERED'
            WHEN waiting_period_flag THEN 'WAITING_PERIOD'
            WHEN preauth_status = 'DENIED' THEN 'PREAUTH_DENIED' END AS denial_reason,
        CASE WHEN denial_reason IS NOT NULL THEN 'REJECTED'
            WHEN NOT documents_complete_flag OR hold_flag
                OR preauth_status = 'MISSING' AND preauth_chased_flag THEN 'PENDING'
            WHEN fraud_alert_flag OR high_cost_flag OR preauth_status = 'MISSING' THEN 'MANUAL_REVIEW'
            WHEN partial_flag THEN 'PARTIALLY_APPROVED' ELSE 'APPROVED' END AS claim_status,
        claim_status IN ('PENDING', 'MANUAL_REVIEW') AS is_open,
        if(denial_reason != 'PREAUTH_DENIED', 0, round(billed_amount * eligibility_ratio, 2))
            AS eligible_amount
    FROM billed JOIN thresholds USING (claim_type)),
shared AS MATERIALIZED (
    SELECT *, greatest(billed_amount - eligible_amount, 0) AS non_payable_amount,
        round(eligible_amount * coalesce(deductible_rate, 0), 2) AS deductible_amount,
        round(greatest(eligible_amount - deductible_amount, 0) * coalesce(copay_rate, 0), 2) AS copay_amount,
        greatest(eligible_amount - deductible_amount - copay_amount, 0) AS remainder,
        CASE WHEN is_open THEN 'NOT_READY' WHEN claim_status = 'REJECTED' THEN 'NOT_PAYABLE'
            WHEN payment_released_flag THEN 'PAID' ELSE 'PAYMENT_PENDING' END AS payment_status,
        coalesce(claim_thru_date, claim_from_date) + submission_delay_days AS submission_date,
        max(submission_date) OVER () + 45 AS analysis_date
    FROM decided LEFT JOIN benefit_plans USING (plan_id)),
worked AS (
    SELECT * REPLACE (coalesce(primary_provider_id, 'UNKNOWN_PROVIDER') AS primary_provider_id),
        CASE WHEN claim_status = 'REJECTED' THEN remainder WHEN is_open THEN 0
            ELSE round(remainder * adjustment_ratio, 2) END AS adjustment_amount,
        if(is_open, 0, greatest(remainder - adjustment_amount, 0)) AS approved_amount,
        if(payment_status = 'PAID', least(round(approved_amount * settlement_ratio, 2), approved_amount), 0)
            AS paid_amount,
        if(is_open, NULL, submission_date + decision_delay_days) AS decision_date,
        if(payment_status = 'PAID', decision_date + payment_delay_days, NULL) AS payment_date,
        (coalesce(decision_date, analysis_date) - submission_date)::INT AS elapsed,
        if(elapsed < 0, 0, elapsed) AS turnaround_days,
        CASE claim_type WHEN 'CARRIER' THEN 7 WHEN 'INPATIENT' THEN 15 ELSE 10 END AS sla_target_days,
        turnaround_days > sla_target_days AS sla_breach_flag,
        claim_status = 'MANUAL_REVIEW' AS manual_review_flag,
        if(fraud_alert_flag OR high_cost_flag, round(billed_amount * leakage_factor, 2), 0)
            AS estimated_leakage_amount,
        CASE WHEN fraud_alert_flag AND high_cost_flag THEN 'CRITICAL' WHEN manual_review_flag THEN 'HIGH'
            WHEN claim_status IN ('PENDING', 'PARTIALLY_APPROVED') THEN 'MEDIUM' ELSE 'LOW' END
            AS review_priority,
        CASE WHEN fraud_alert_flag THEN 'SIU_QUEUE' WHEN manual_review_flag THEN 'MANUAL_REVIEW_QUEUE'
            WHEN claim_status = 'PENDING' THEN 'DOCUMENTATION_QUEUE' ELSE 'CLOSED' END AS queue_name,
        'POL-' || coalesce(bene_id, 'UNKNOWN') AS policy_id,
        claim_payment_amount AS source_cms_payment_amount, 'PROJECT_SYNTHETIC' AS data_provenance
    FROM shared)"""

CLAIM_ADJUDICATION_RUN = (
    f"{_ADJUDICATION_CTES} SELECT {', '.join(OPERATIONS_COLUMNS)} FROM worked"
)

CLAIM_BILLED_AMOUNT = f"""{_ADJUDICATION_CTES}
SELECT claim_key, claim_type, billed_amount, high_cost_threshold, high_cost_flag FROM worked"""

CLAIM_STATUS_DECISION = f"{_ADJUDICATION_CTES} SELECT claim_key, preauth_status, claim_status, denial_reason FROM worked"

CLAIM_PAYMENT_WATERFALL = f"""{_ADJUDICATION_CTES}
SELECT claim_key, billed_amount, eligible_amount, non_payable_amount, deductible_amount, copay_amount,
    adjustment_amount, approved_amount, paid_amount, payment_status
FROM worked"""

CLAIM_WORKFLOW_DATES = f"""{_ADJUDICATION_CTES}
SELECT claim_key, submission_date, decision_date, payment_date, analysis_date, turnaround_days,
    sla_target_days, sla_breach_flag
FROM worked"""

CLAIM_REVIEW_ROUTING = f"""{_ADJUDICATION_CTES}
SELECT claim_key, fraud_alert_flag, manual_review_flag, estimated_leakage_amount, review_priority, queue_name
FROM worked"""
