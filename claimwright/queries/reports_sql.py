"""SQL equivalents of the operational reports."""

from claimwright.queries.common_sql import percent, quotient, union

_TOTALS = """sum(billed_amount) AS total_billed_amount, sum(approved_amount) AS total_approved_amount,
    sum(paid_amount) AS total_paid_amount"""
_APPROVED = "count(*) FILTER (claim_status IN ('APPROVED', 'PARTIALLY_APPROVED'))"
_REJECTED = "count(*) FILTER (claim_status = 'REJECTED')"
_BREACHED = "count(*) FILTER (sla_breach_flag)"

EXECUTIVE_KPIS = f"""
SELECT count(*) AS total_claims, {_APPROVED} AS approved_claims,
    {percent(_APPROVED, "count(*)")} AS approval_rate, {percent(_REJECTED, "count(*)")} AS rejection_rate,
    {_TOTALS}, {percent("sum(paid_amount)", "sum(approved_amount)")} AS settlement_rate
FROM claim_operations"""

SUBMISSION_MONTH_TREND = f"""
SELECT strftime(submission_date, '%Y-%m') AS year_month, year(submission_date)::INT AS calendar_year,
    month(submission_date)::INT AS month_number, monthname(submission_date) AS month_name,
    count(*) AS total_claims, {_TOTALS}, {_REJECTED} AS rejected_claims, {_BREACHED} AS sla_breached_claims
FROM claim_operations GROUP BY ALL"""

SLA_PERFORMANCE = f"""
SELECT claim_type, count(*) AS total_claims, {_BREACHED} AS breached_claims,
    count(*) FILTER (NOT sla_breach_flag) AS within_sla_claims,
    {percent(_BREACHED, "count(*)")} AS sla_breach_rate,
    {quotient("sum(turnaround_days)", "count(*)")} AS average_turnaround_days
FROM claim_operations GROUP BY claim_type"""

STATUS_PERFORMANCE = """
SELECT claim_status, row_number() OVER (ORDER BY count(*) DESC, claim_status)::INT AS position,
    count(*) AS total_claims, sum(billed_amount) AS billed_amount, sum(approved_amount) AS approved_amount,
    sum(paid_amount) AS paid_amount
FROM claim_operations GROUP BY claim_status"""

PROVIDER_PERFORMANCE = f"""
SELECT primary_provider_id AS provider_id, count(*) AS total_claims, {_TOTALS},
    {_REJECTED} AS rejected_claims, {_BREACHED} AS sla_breached_claims,
    count(*) FILTER (fraud_alert_flag) AS fraud_alert_claims,
    sum(estimated_leakage_amount) AS estimated_leakage_amount,
    {quotient("sum(provider_risk_score)", "count(*)", 4)} AS average_provider_risk_score,
    {percent(_REJECTED, "count(*)")} AS rejection_rate
FROM claim_operations GROUP BY primary_provider_id"""

TOP_RISK_PROVIDERS = f"""
SELECT row_number() OVER (
        ORDER BY estimated_leakage_amount DESC, average_provider_risk_score DESC, provider_id
    )::INT AS position,
    provider_id, total_claims, rejected_claims, rejection_rate, fraud_alert_claims, estimated_leakage_amount,
    average_provider_risk_score
FROM ({PROVIDER_PERFORMANCE}) WHERE total_claims >= 10 QUALIFY position <= 20"""

REVIEW_QUEUE = """
SELECT claim_key, claim_id, claim_type, primary_provider_id AS provider_id, claim_status, review_priority,
    queue_name, adjuster_id, billed_amount, approved_amount, estimated_leakage_amount, provider_risk_score,
    fraud_alert_flag, duplicate_indicator, high_cost_flag, sla_breach_flag, turnaround_days, submission_date
FROM claim_operations WHERE manual_review_flag OR fraud_alert_flag OR duplicate_indicator"""


def _top_claims_sql(top_n: int, condition: str = "true") -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY review_priority != 'CRITICAL', review_priority != 'HIGH',
            review_priority != 'MEDIUM', estimated_leakage_amount DESC, claim_key)::INT AS position,
        * EXCLUDE (claim_id, adjuster_id, approved_amount, turnaround_days, submission_date)
    FROM ({REVIEW_QUEUE}) WHERE {condition} QUALIFY position <= {top_n}"""


TOP_REVIEW_CLAIMS = f"SELECT * EXCLUDE high_cost_flag FROM ({_top_claims_sql(50)})"

HIGH_RISK_CLAIMS = union(
    f"SELECT {call_no} AS call_no, * FROM ({_top_claims_sql(top_n, f'provider_risk_score >= {minimum_risk}')})"
    for call_no, top_n, minimum_risk in [
        (1, 50, "0.70"),
        (2, 200, "0.40"),
        (3, 50, "0.97"),
    ]
)

_FILTERS = (
    "true",
    "submission_date BETWEEN '2022-01-01' AND '2022-12-31'",
    "claim_type = 'INPATIENT' AND submission_date >= '2021-07-01'",
    "claim_type = 'CARRIER' AND claim_status = 'REJECTED' AND submission_date <= '2023-06-30'",
    "submission_date BETWEEN '2023-01-01' AND '2022-01-01'",
)
CLAIMS_SUMMARY_FILTERED = union(
    f"""SELECT {call_no} AS call_no, count(*) AS total_claims, {_TOTALS},
        {percent(_APPROVED, "count(*)")} AS approval_rate, {percent(_BREACHED, "count(*)")} AS sla_breach_rate
    FROM claim_operations WHERE {condition}"""
    for call_no, condition in enumerate(_FILTERS, 1)
)

DENIAL_ANALYSIS = f"""
WITH rejections AS (
    SELECT plan_id, coalesce(denial_reason, 'OTHER') AS denial_reason, count(*) AS rejected_claims,
        sum(billed_amount) AS billed_amount, count(DISTINCT primary_provider_id) AS providers
    FROM claim_operations WHERE claim_status = 'REJECTED' GROUP BY 1, 2),
per_plan AS (SELECT plan_id, count(*) AS claims, {_REJECTED} AS rejected FROM claim_operations GROUP BY 1)
SELECT plan_id, denial_reason, plan_name, business_owner, rejected_claims, billed_amount, providers,
    {percent("rejected_claims", "claims")} AS share_of_plan_claims,
    {percent("rejected_claims", "rejected")} AS share_of_plan_rejections
FROM rejections JOIN per_plan USING (plan_id)
LEFT JOIN benefit_plans USING (plan_id) LEFT JOIN denial_reasons USING (denial_reason)"""

AGED_CTE = """
    aged AS (
        SELECT *, claim_status IN ('PENDING', 'MANUAL_REVIEW') AS is_open,
            greatest(analysis_date - submission_date, 0)::INT AS days_old,
            CASE WHEN days_old > 60 THEN '61+ Days' WHEN days_old > 30 THEN '31-60 Days'
                WHEN days_old > 15 THEN '16-30 Days' WHEN days_old > 7 THEN '8-15 Days'
                ELSE '0-7 Days' END AS age_bucket
        FROM claim_operations)"""

OPEN_CLAIM_AGEING = f"""
WITH {AGED_CTE}
SELECT queue_name, adjuster_id, age_bucket, count(*) AS open_claims, {_BREACHED} AS breached_claims,
    sum(billed_amount) AS billed_amount, max(days_old) AS oldest_age_days,
    first(claim_key ORDER BY days_old DESC, claim_key) AS oldest_claim_key
FROM aged WHERE is_open GROUP BY 1, 2, 3"""

DAILY_OPEN_BACKLOG = """
WITH calendar AS (
    SELECT claim_type, unnest((
        SELECT generate_series(min(submission_date), max(analysis_date), INTERVAL 1 DAY) FROM claim_operations
    ))::DATE AS backlog_date
    FROM (SELECT DISTINCT claim_type FROM claim_operations)),
stays AS (
    SELECT claim_type AS kind, billed_amount, submission_date AS enters,
        greatest(coalesce(decision_date, 'infinity'), submission_date) AS leaves
    FROM claim_operations)
SELECT claim_type, backlog_date, count(*) FILTER (enters = backlog_date) AS submitted_claims,
    count(*) FILTER (leaves = backlog_date) AS decided_claims,
    count(*) FILTER (leaves > backlog_date) AS open_claims,
    coalesce(sum(billed_amount) FILTER (leaves > backlog_date), 0) AS open_billed_amount
FROM calendar LEFT JOIN stays ON kind = claim_type AND backlog_date BETWEEN enters AND leaves
GROUP BY claim_type, backlog_date"""
