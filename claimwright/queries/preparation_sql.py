"""SQL equivalents of the preparation queries."""

from claimwright.queries.common_sql import (
    HISTORY_CTES,
    LAKEHOUSE_CTES,
    LINE_TABLES,
    day,
    percent,
    standardise_columns_sql,
    union,
)

_NUMERIC_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _parse_amount_sql(expr: str) -> str:
    parsed = f"try_cast({expr} AS DECIMAL(38, 18))"
    return f"if(regexp_full_match({expr}, '{_NUMERIC_PATTERN}'), try_cast(round({parsed}, 2) AS DECIMAL(18, 2)), NULL)"


def _first(expr: str) -> str:
    return f"first({expr} ORDER BY source_row_number) FILTER ({expr} IS NOT NULL)"


_DEDUPLICATED_ROWS_SQL = union(
    f"""SELECT '{claim_type.lower()}' AS source_dataset, * EXCLUDE nth, 1 + min(nth) AS source_row_number
    FROM (SELECT row_number() OVER (ORDER BY record_id) AS nth, {standardise_columns_sql("* EXCLUDE record_id")}
        FROM {table})
    GROUP BY ALL"""
    for claim_type, table in LINE_TABLES.items()
)

# Check name -> (severity, failure condition, condition selecting the rows in scope).
_CLAIM_CHECKS = {
    "MISSING_BENE_ID": ("Critical", "bene_id IS NULL", "true"),
    "MISSING_CLM_ID": ("Critical", "clm_id IS NULL", "true"),
    "INVALID_FROM_DATE": (
        "Critical",
        "clm_from_dt IS NOT NULL AND from_date IS NULL",
        "true",
    ),
    "INVALID_THROUGH_DATE": (
        "Critical",
        "clm_thru_dt IS NOT NULL AND thru_date IS NULL",
        "true",
    ),
    "CLAIM_DATE_ORDER": ("Critical", "from_date > thru_date", "true"),
    "DUPLICATE_CLAIM_LINE_KEY": ("Critical", "same_key > 1", "true"),
    "NEGATIVE_PAYMENT_AMOUNT": (
        "Warning",
        f"regexp_full_match(clm_pmt_amt, '{_NUMERIC_PATTERN}') AND try_cast(clm_pmt_amt AS DOUBLE) < 0",
        "true",
    ),
    "UNMATCHED_BENEFICIARY_YEAR": (
        "Warning",
        "NOT enrolled",
        "bene_id NOTNULL AND from_date NOTNULL",
    ),
}
_CHECK_COUNTS = union(
    f"""SELECT source_dataset AS dataset_name, '{check_name}' AS check_name, '{severity}' AS severity,
        count(same_key) FILTER ({failure_condition} AND {scope_condition}) AS failed_rows,
        count(same_key) FILTER ({scope_condition}) AS total_rows
    FROM (VALUES ('carrier'), ('inpatient'), ('outpatient')) AS datasets(source_dataset)
    LEFT JOIN examined USING (source_dataset) GROUP BY source_dataset"""
    for check_name, (
        severity,
        failure_condition,
        scope_condition,
    ) in _CLAIM_CHECKS.items()
)

PREPARATION_CTES = f"""{HISTORY_CTES},
    cleaned AS MATERIALIZED (
        SELECT *, {day("clm_from_dt")} AS from_date, {day("clm_thru_dt")} AS thru_date,
            {_parse_amount_sql("clm_pmt_amt")} AS payment, {_parse_amount_sql("clm_tot_chrg_amt")} AS charge,
            coalesce(prvdr_num, org_npi_num, rndrng_physn_npi, at_physn_npi, op_physn_npi) AS provider,
            coalesce(hcpcs_cd, icd_prcdr_cd1) AS treatment,
            coalesce(prncpal_dgns_cd, icd_dgns_cd1, line_icd_dgns_cd) AS diagnosis
        FROM ({_DEDUPLICATED_ROWS_SQL})),
    year_audit AS (
        SELECT beneficiary_year, count(*) AS row_count, count(*) - count(bene_id) AS missing_bene_id,
            count(*) FILTER (copies > 1) AS duplicate_key_rows, count(DISTINCT bene_id) AS members
        FROM (SELECT *, count(*) OVER (PARTITION BY beneficiary_year, bene_id) AS copies FROM history)
        GROUP BY beneficiary_year),
    examined AS (
        SELECT *,
            count(*) OVER (PARTITION BY source_dataset, clm_id, coalesce(line_num, clm_line_num)) AS same_key,
            EXISTS (FROM history WHERE bene_id = cleaned.bene_id AND beneficiary_year = year(from_date))
                AS enrolled
        FROM cleaned),
    checks AS (
        SELECT dataset_name, check_name, severity,
            CASE WHEN failed_rows = 0 THEN 'PASS' WHEN severity = 'Critical' THEN 'FAIL' ELSE 'WARNING' END
                AS status,
            failed_rows, total_rows,
            {percent("failed_rows", "greatest(total_rows, 1)", 4)} AS failure_percentage
        FROM ({_CHECK_COUNTS} UNION ALL
            SELECT 'beneficiary_history', 'DUPLICATE_BENEFICIARY_YEAR_KEY', 'Critical',
                coalesce(sum(duplicate_key_rows), 0)::BIGINT, coalesce(sum(members), 0)::BIGINT
            FROM year_audit)),
    headers AS (
        SELECT upper(source_dataset) AS claim_type, clm_id AS claim_id,
            upper(source_dataset) || '-' || clm_id AS claim_key, {_first("bene_id")} AS bene_id,
            min(from_date) AS claim_from_date, max(thru_date) AS claim_thru_date,
            (claim_thru_date - claim_from_date + 1)::INT AS service_days,
            {_first("payment")} AS claim_payment_amount, {_first("charge")} AS claim_total_charge_amount,
            {_first("provider")} AS primary_provider_id, {_first("treatment")} AS primary_procedure_code,
            {_first("diagnosis")} AS primary_diagnosis_code, count(*) AS line_count,
            count(DISTINCT provider) AS unique_provider_count,
            count(DISTINCT treatment) AS unique_procedure_count,
            sum({_parse_amount_sql("coalesce(line_sbmtd_chrg_amt, rev_cntr_tot_chrg_amt)")})
                AS line_submitted_charge_amount,
            sum({_parse_amount_sql("line_alowd_chrg_amt")}) AS line_allowed_amount,
            sum({_parse_amount_sql("line_nch_pmt_amt")}) AS line_payment_amount
        FROM cleaned GROUP BY source_dataset, clm_id)"""

CLEANED_ROWS_LINEAGE = f"""
WITH {PREPARATION_CTES}
SELECT 'SOURCE_SYNTHETIC_CMS' AS data_provenance, source_dataset, source_dataset || '.csv' AS source_file,
    source_row_number, bene_id, clm_id, clm_pmt_amt, hcpcs_cd, prncpal_dgns_cd
FROM cleaned"""

BENEFICIARY_YEAR_AUDIT = f"WITH {PREPARATION_CTES} FROM year_audit"

CLEAN_DATA_VALIDATION = f"WITH {PREPARATION_CTES} FROM checks"

CLAIM_HEADER_BUILD = f"WITH {PREPARATION_CTES} FROM headers"

HEADER_RECONCILIATION = f"""
WITH {PREPARATION_CTES}, {LAKEHOUSE_CTES}
SELECT claim_key,
    CASE WHEN headers.line_count IS NULL THEN 'ONLY_GOLD' WHEN fact.line_count IS NULL THEN 'ONLY_HEADER'
        WHEN fact.line_count = headers.line_count AND fact.claim_payment_amount = headers.claim_payment_amount
            THEN 'MATCH' ELSE 'DIFFERENT' END AS outcome,
    fact.line_count AS gold_lines, headers.line_count AS header_lines,
    fact.claim_payment_amount AS gold_payment, headers.claim_payment_amount AS header_payment
FROM fact FULL JOIN headers USING (claim_key)
WHERE claim_key IS NOT NULL"""
