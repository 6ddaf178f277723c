"""SQL equivalents of the claim operations queries."""

from claimwright.queries.common_sql import REVISED_BOOK_CTES, union
from claimwright.queries.reports_sql import AGED_CTE

# Maps each metric name to its SQL expression and pass condition.
_METRICS = {
    "total_claims": ("count(*)", "> 0"),
    "unique_claim_keys": ("count(DISTINCT claim_key)", "= count(*)"),
    "duplicate_claim_keys": ("count(*) - count(DISTINCT [claim_key])", "= 0"),
    "financial_hierarchy_violations": (
        """count(*) FILTER (billed_amount < eligible_amount OR eligible_amount < approved_amount
        OR approved_amount < paid_amount)""",
        "= 0",
    ),
    "negative_amount_rows": (
        "count(*) FILTER (least(billed_amount, eligible_amount, approved_amount, paid_amount) < 0)",
        "= 0",
    ),
    "rejected_claims_with_positive_payment": (
        "count(*) FILTER (claim_status = 'REJECTED' AND (approved_amount > 0 OR paid_amount > 0))",
        "= 0",
    ),
    "open_claims_with_decision_date": (
        "count(decision_date) FILTER (claim_status IN ('PENDING', 'MANUAL_REVIEW'))",
        "= 0",
    ),
    "final_claims_without_decision_date": (
        """count(*) FILTER (claim_status IN ('APPROVED', 'PARTIALLY_APPROVED', 'REJECTED')
        AND decision_date IS NULL)""",
        "= 0",
    ),
}


def _audit_sql(table: str) -> str:
    metric_queries = (
        f"""SELECT '{name}' AS metric, {expr} AS value, if({expr} {pass_condition}, 'PASS', 'FAIL') AS status
        FROM {table}"""
        for name, (expr, pass_condition) in _METRICS.items()
    )
    status_counts_query = f"""SELECT 'status_count_' || lower(claim_status) AS metric, count(*) AS value,
        'INFO' AS status FROM {table} WHERE claim_status IS NOT NULL GROUP BY metric"""
    return f"SELECT '{table}' AS dataset_name, * FROM ({union([*metric_queries, status_counts_query])})"


OPERATIONS_AUDIT = union(map(_audit_sql, ["claim_operations", "operations_revisions"]))

OPERATIONS_CONSTRAINT_VIOLATIONS = f"WITH {REVISED_BOOK_CTES} FROM violations"

OPERATIONS_UPSERT = f"""
WITH {REVISED_BOOK_CTES}
SELECT claim_key, action, revision_id, plan_id, claim_status, decision_date, billed_amount, approved_amount,
    paid_amount
FROM revised"""

CLAIM_STATUS_TRANSITIONS = f"""
WITH {REVISED_BOOK_CTES},
    versions AS (
        FROM claim_operations
        UNION ALL BY NAME SELECT DISTINCT * FROM operations_revisions ANTI JOIN violations USING (revision_id)),
    steps AS (
        SELECT claim_key, revision_id, lag(claim_status) OVER life AS from_status, claim_status AS to_status,
            approved_amount - lag(approved_amount, 1, 0) OVER life AS approved,
            paid_amount - lag(paid_amount, 1, 0) OVER life AS paid
        FROM versions WINDOW life AS (PARTITION BY claim_key ORDER BY revised_at NULLS FIRST, revision_id))
SELECT from_status, to_status, count(*) AS revisions, count(DISTINCT claim_key) AS claims,
    sum(approved) AS approved_change, sum(paid) AS paid_change
FROM steps WHERE revision_id IS NOT NULL GROUP BY ALL"""

EXTRACT_EXPORT_AUDIT = """
SELECT unnest(['claim_operations_full', 'claim_operations_sample']) AS export_name,
    unnest([count(*), least(50000, (count(*) + 9) // 10)]) AS row_count, 54 AS column_count,
    count(*) - count(DISTINCT claim_key) AS duplicate_claim_keys
FROM claim_operations"""

REPORTING_EXTRACT_EXPORT = f"""
WITH {AGED_CTE}
SELECT claim_key, year(submission_date)::INT AS claim_year, strftime(submission_date, '%Y-%m') AS claim_month,
    if(is_open, 'OPEN', 'FINAL') AS claim_status_group,
    claim_status IN ('APPROVED', 'PARTIALLY_APPROVED', 'REJECTED') AS final_decision_flag,
    if(documents_complete_flag, 'COMPLETE', 'INCOMPLETE') AS document_status,
    if(sla_breach_flag, 'BREACHED', 'WITHIN_SLA') AS sla_status,
    if(is_open, days_old, 0) AS open_claim_age_days, if(is_open, age_bucket, 'CLOSED') AS claim_age_bucket,
    billed_amount::DECIMAL(19, 2) - approved_amount AS claimed_to_approved_variance,
    approved_amount::DECIMAL(19, 2) - paid_amount AS approved_to_paid_variance
FROM aged"""
