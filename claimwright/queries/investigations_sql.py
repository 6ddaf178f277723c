"""SQL equivalents of the payment-integrity queries."""

from claimwright.queries.common_sql import HISTORY_CTES, LAKEHOUSE_CTES, day

SUSPECTED_DUPLICATE_CLAIMS = """
SELECT claim_key, lag(claim_key) OVER alike AS earlier_claim_key,
    (claim_from_date - lag(claim_from_date) OVER alike)::INT AS days_apart,
    billed_amount, paid_amount, duplicate_indicator,
    paid_amount > 0 AND lag(paid_amount) OVER alike > 0 AS both_paid
FROM claim_operations WHERE primary_provider_id != 'UNKNOWN_PROVIDER'
WINDOW alike AS (
    PARTITION BY claim_type, bene_id, primary_provider_id, billed_amount ORDER BY claim_from_date, claim_key)
QUALIFY days_apart <= 3"""

INPATIENT_STAYS = f"""
WITH {LAKEHOUSE_CTES},
    claims AS (FROM fact WHERE claim_type = 'INPATIENT'),
    admissions AS (
        SELECT DISTINCT bene_id, claim_from_date AS admission_date FROM claims AS opening
        WHERE NOT EXISTS (FROM claims WHERE bene_id = opening.bene_id
            AND claim_from_date < opening.claim_from_date AND claim_thru_date + 1 >= opening.claim_from_date))
SELECT claims.bene_id, admission_date, max(claim_thru_date) AS discharge_date,
    (discharge_date - admission_date + 1)::INT AS stay_days, count(*) AS claim_count,
    sum(claim_payment_amount) AS claim_payment_amount,
    (lead(admission_date) OVER (PARTITION BY claims.bene_id ORDER BY admission_date) - discharge_date)::INT
        AS days_to_next_stay,
    coalesce(days_to_next_stay <= 30, false) AS readmitted
FROM claims ASOF JOIN admissions ON claims.bene_id = admissions.bene_id AND claim_from_date >= admission_date
GROUP BY claims.bene_id, admission_date"""

OVERPAYMENT_LEADS = f"""
WITH {LAKEHOUSE_CTES}, {HISTORY_CTES},
    periods AS (
        SELECT 'AFTER_DEATH' AS reason, bene_id, max({day("bene_death_dt")}) AS evidence_date, NULL AS discharge_date
        FROM history GROUP BY bene_id
        UNION ALL SELECT 'DURING_STAY', bene_id, admission_date, discharge_date FROM ({INPATIENT_STAYS}))
SELECT claim_key, reason, claim_type, bene_id, primary_provider_key, claim_from_date, evidence_date,
    claim_payment_amount
FROM fact JOIN periods USING (bene_id)
WHERE claim_payment_amount > 0 AND claim_from_date > evidence_date
    AND (reason = 'AFTER_DEATH' OR claim_type = 'OUTPATIENT' AND claim_from_date < discharge_date)"""

PROVIDER_CHARGE_BENCHMARK = f"""
WITH {LAKEHOUSE_CTES},
    charges AS (
        SELECT provider_key, procedure_code, line_submitted_charge_amount::DECIMAL(24, 2) AS charge
        FROM accepted WHERE claim_type = 'CARRIER' AND procedure_code IS NOT NULL AND charge > 0),
    medians AS (
        SELECT procedure_code, list(charge ORDER BY charge) AS sorted,
            (sorted[(count(*) + 1) // 2] + sorted[count(*) // 2 + 1]) * 0.5 AS benchmark
        FROM charges GROUP BY procedure_code)
SELECT provider_key, count(*) AS line_count, sum(charge) AS charged_amount,
    sum(benchmark) AS benchmark_amount, charged_amount::DOUBLE / benchmark_amount::DOUBLE AS charge_ratio,
    count(*) FILTER (charge > 2 * benchmark) AS lines_over_double
FROM charges JOIN medians USING (procedure_code) GROUP BY provider_key"""

PROVIDER_AFFILIATION_GROUPS = f"""
WITH RECURSIVE {LAKEHOUSE_CTES},
    staff AS (
        SELECT DISTINCT org_npi_num, prf_physn_npi FROM records
        WHERE claim_type = 'CARRIER' AND org_npi_num IS NOT NULL),
    reachable(org_npi_num, other) AS (
        SELECT org_npi_num, org_npi_num FROM staff
        UNION
        SELECT reachable.org_npi_num, partner.org_npi_num
        FROM reachable JOIN staff ON staff.org_npi_num = other
        JOIN staff AS partner ON partner.prf_physn_npi = staff.prf_physn_npi)
SELECT reachable.org_npi_num, min(other) AS group_id, count(DISTINCT other) AS group_organisations,
    count(DISTINCT prf_physn_npi) AS group_physicians
FROM reachable JOIN staff ON staff.org_npi_num = other GROUP BY reachable.org_npi_num"""
