"""SQL equivalents of the warehouse queries. Surrogate keys are omitted because their values are arbitrary."""

from claimwright.queries.adjudication_sql import CLAIM_ADJUDICATION_RUN
from claimwright.queries.common_sql import REVISED_BOOK_CTES, union

_DAYS = """unnest([claim_from_date, claim_thru_date, submission_date, decision_date, payment_date,
    analysis_date])"""
_NATURAL_KEYS = {
    "beneficiary": "bene_id",
    "plan": "plan_id",
    "provider": "primary_provider_id",
    "claim_status": "claim_status",
    "denial_reason": "denial_reason",
    "policy": "policy_id",
}
_LOADS_CTE = f"""{REVISED_BOOK_CTES},
    loads AS (
        SELECT *, 1 AS load_no FROM claim_operations UNION ALL BY NAME SELECT *, 2 AS load_no FROM revised),
    policies AS (
        SELECT policy_id, bene_id, plan_id FROM loads
        QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY load_no, claim_key) = 1)"""

_DIMENSION_ROW_COUNTS = union(
    f"""SELECT 'dim_{name}' AS table_name, count(DISTINCT member) AS row_count
    FROM (SELECT {member} AS member FROM claim_operations)"""
    for name, member in (_NATURAL_KEYS | {"date": _DAYS}).items()
)
WAREHOUSE_FULL_REFRESH = f"""
SELECT run_no, table_name, row_count, if(run_no = 1, row_count, 0) AS rows_added, billed_total,
    approved_total, paid_total
FROM (SELECT unnest([1, 2]) AS run_no, * FROM ({_DIMENSION_ROW_COUNTS} UNION ALL BY NAME
    SELECT unnest(['staging', 'fact_claim']) AS table_name, count(*) AS row_count,
        sum(billed_amount) AS billed_total, sum(approved_amount) AS approved_total,
        sum(paid_amount) AS paid_total
    FROM claim_operations))"""

_STAGING_ATTEMPTS = union(
    f"""SELECT {attempt} AS attempt, count(*) AS source_rows, count(DISTINCT claim_key) AS source_keys,
        count(*) - (SELECT count(*) FROM {table}
            WHERE COLUMNS(* EXCLUDE (decision_date, payment_date, denial_reason)) IS NOT NULL)
            AS incomplete_rows,
        sum(billed_amount) AS billed, sum(approved_amount) AS approved, sum(paid_amount) AS paid
    FROM {table}"""
    for attempt, table in enumerate(["claim_operations", "operations_revisions"], 1)
)
STAGING_RELOAD = f"""
SELECT attempt, source_rows, source_keys, incomplete_rows,
    source_rows > 0 AND source_rows = source_keys AND incomplete_rows = 0 AS committed,
    coalesce(arg_max(source_rows, attempt) FILTER (committed) OVER so_far, 0) AS staged_rows,
    coalesce(arg_max(billed, attempt) FILTER (committed) OVER so_far, 0) AS staged_billed,
    coalesce(arg_max(approved, attempt) FILTER (committed) OVER so_far, 0) AS staged_approved,
    coalesce(arg_max(paid, attempt) FILTER (committed) OVER so_far, 0) AS staged_paid
FROM ({_STAGING_ATTEMPTS}) WINDOW so_far AS (ORDER BY attempt)"""

_DIMENSION_MEMBERS = union(
    f"""SELECT '{name}' AS dimension, {column} AS natural_key, min(load_no) AS first_load
    FROM loads WHERE {column} IS NOT NULL GROUP BY {column}"""
    for name, column in _NATURAL_KEYS.items()
)
DIMENSION_MEMBERS_WITHOUT_KEYS = f"""
WITH {_LOADS_CTE}
SELECT dimension, natural_key, first_load, bene_id, plan_id,
    CASE WHEN dimension = 'claim_status'
        THEN if(natural_key IN ('PENDING', 'MANUAL_REVIEW'), 'OPEN', 'CLOSED') END AS status_group,
    CASE WHEN dimension = 'claim_status' THEN coalesce(list_position(
        ['APPROVED', 'PARTIALLY_APPROVED', 'PENDING', 'MANUAL_REVIEW', 'REJECTED'], natural_key), 99)
        END AS sort_order
FROM ({_DIMENSION_MEMBERS}) LEFT JOIN policies ON dimension = 'policy' AND natural_key = policy_id"""

STAR_DIM_DATE = f"""
WITH {_LOADS_CTE}
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS calendar_year,
    quarter(full_date)::INT AS calendar_quarter, month(full_date)::INT AS month_number,
    monthname(full_date) AS month_name, strftime(full_date, '%Y-%m') AS year_month,
    dayname(full_date) AS day_of_week_name, isodow(full_date) > 5 AS is_weekend, min(load_no) AS first_load
FROM (SELECT load_no, {_DAYS} AS full_date FROM loads) WHERE full_date IS NOT NULL GROUP BY full_date"""

CLAIM_FACT_WITHOUT_KEYS = r"""
SELECT claim_key, claim_type, strftime(COLUMNS('^(.*_date)$'), '%Y%m%d')::INT AS "\1_key",
    billed_amount, approved_amount, paid_amount,
    billed_amount >= eligible_amount AND eligible_amount >= approved_amount AND approved_amount >= paid_amount
        AND least(paid_amount, deductible_amount, copay_amount, non_payable_amount, adjustment_amount,
            estimated_leakage_amount) >= 0 AS amounts_ok
FROM claim_operations"""

CLAIM_OVERVIEW_WITHOUT_KEYS = """
SELECT claim_key, claim_id, claim_type, bene_id, policy_id, plan_id, primary_provider_id AS provider_id,
    claim_status, if(claim_status IN ('PENDING', 'MANUAL_REVIEW'), 'OPEN', 'CLOSED') AS status_group,
    status_group = 'OPEN' AS is_open, denial_reason, submission_date, decision_date, payment_date,
    year(submission_date)::INT AS submission_year, strftime(submission_date, '%Y-%m') AS submission_month,
    payment_status, preauth_status, review_priority, queue_name, adjuster_id, billed_amount, eligible_amount,
    approved_amount, paid_amount, estimated_leakage_amount, turnaround_days, sla_target_days, sla_breach_flag,
    manual_review_flag, duplicate_indicator, high_cost_flag, fraud_alert_flag, provider_risk_score
FROM claim_operations"""


def _star_checks_sql(state: str, staging: str, fact: str) -> str:
    return f"""
    SELECT '{state}' AS state, check_name, violations, (SELECT count(*) FROM {fact}) AS fact_rows,
        if(violations > 0 OR check_name = 'ROW_COUNT' AND NOT EXISTS (FROM {staging}), 'FAIL', 'PASS')
            AS status
    FROM (
        SELECT 'ROW_COUNT' AS check_name, abs(count(*) - (SELECT count(*) FROM {fact})) AS violations
        FROM {staging}
        UNION ALL SELECT 'DUPLICATE_KEYS', count(*) FROM (
            SELECT claim_key FROM {staging} GROUP BY claim_key HAVING count(*) > 1
            UNION SELECT claim_key FROM {fact} GROUP BY claim_key HAVING count(*) > 1)
        UNION ALL SELECT 'RECONCILIATION', count(*)
        FROM {staging} AS staged FULL JOIN {fact} AS loaded USING (claim_key)
        WHERE [staged.billed_amount, staged.approved_amount, staged.paid_amount]
            IS DISTINCT FROM [loaded.billed_amount, loaded.approved_amount, loaded.paid_amount]
        UNION ALL SELECT 'HIERARCHY', count(*) FROM {fact}
        WHERE billed_amount < eligible_amount OR eligible_amount < approved_amount
            OR approved_amount < paid_amount
        UNION ALL SELECT 'RELATIONSHIPS', count(*)
        FROM {fact} ANTI JOIN policies USING (policy_id, bene_id, plan_id))"""


STAR_SCHEMA_VALIDATION = f"WITH {_LOADS_CTE} " + union(
    [
        _star_checks_sql("LOADED", "claim_operations", "claim_operations"),
        _star_checks_sql("STALE", "revised", "claim_operations"),
        _star_checks_sql("RELOADED", "revised", "revised"),
    ]
)

INTAKE_WAREHOUSE_RUN = f"""
WITH operations_revisions AS MATERIALIZED (
        SELECT claim_key AS revision_id, NULL AS revised_at, * FROM ({CLAIM_ADJUDICATION_RUN})),
    {REVISED_BOOK_CTES},
    broken AS (
        SELECT claim_key, array_to_string(list_sort(list(rule || ':' || column_name)), ',') AS broken_rules
        FROM violations GROUP BY claim_key)
SELECT claim_key, if(broken_rules IS NULL, 'LOADED', 'QUARANTINED') AS outcome, broken_rules, claim_type, bene_id,
    policy_id, plan_id, primary_provider_id, claim_status, denial_reason, submission_date, decision_date,
    payment_date, billed_amount, approved_amount, paid_amount
FROM operations_revisions LEFT JOIN broken USING (claim_key)"""

_FLAGGED_CLAIMS = "FROM claim_operations WHERE (manual_review_flag OR fraud_alert_flag OR duplicate_indicator)"
_TOP_RISK_CLAIMS = f"""{_FLAGGED_CLAIMS} AND provider_risk_score >= 0.70
    ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM'], review_priority) NULLS LAST,
        estimated_leakage_amount DESC, claim_key
    LIMIT 500"""
# Maps each exported report to its source claims query and row count expression.
_EXPORTS = {
    "claim_overview": ("FROM claim_operations", "count(*)"),
    "submission_month_trend": (
        "FROM claim_operations",
        "count(DISTINCT date_trunc('month', submission_date))",
    ),
    "sla_performance": ("FROM claim_operations", "count(DISTINCT claim_type)"),
    "provider_performance": (
        "FROM claim_operations",
        "count(DISTINCT primary_provider_id)",
    ),
    "review_queue": (_FLAGGED_CLAIMS, "count(*)"),
    "claims_summary_filtered": ("FROM claim_operations", "1::BIGINT"),
    "high_risk_claims": (_TOP_RISK_CLAIMS, "count(*)"),
}
WAREHOUSE_REPORT_EXPORT = union(
    f"""SELECT '{name}' AS report_name, {row_count_sql} AS row_count, count(*) AS claims,
        if(report_name = 'sla_performance', NULL, coalesce(sum(billed_amount), 0)) AS billed_total,
        if(report_name = 'claims_summary_filtered', NULL, count(*) FILTER (sla_breach_flag)) AS breached_claims
    FROM ({claims_sql})"""
    for name, (claims_sql, row_count_sql) in _EXPORTS.items()
)
