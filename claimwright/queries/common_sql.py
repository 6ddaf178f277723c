"""Shared common table expressions (CTEs) and SQL helpers in the DuckDB dialect."""

# The source columns of each raw table.
_COMMON_LINE_COLUMNS = """bene_id clm_id nch_clm_type_cd clm_from_dt clm_thru_dt nch_wkly_proc_dt clm_pmt_amt
    org_npi_num prvdr_state_cd prncpal_dgns_cd icd_dgns_cd1 icd_dgns_cd2 hcpcs_cd rmrk_txt"""
_FACILITY_LINE_COLUMNS = f"""{_COMMON_LINE_COLUMNS} clm_tot_chrg_amt prvdr_num rndrng_physn_npi at_physn_npi op_physn_npi
    icd_prcdr_cd1 clm_line_num rev_cntr"""
SOURCE_COLUMNS = {
    "carrier_lines": f"""{_COMMON_LINE_COLUMNS} nch_carr_clm_sbmtd_chrg_amt clm_clncl_tril_num line_num prf_physn_npi
        line_srvc_cnt line_ddctbl_sw line_icd_dgns_cd line_sbmtd_chrg_amt line_alowd_chrg_amt
        line_nch_pmt_amt""".split(),
    "inpatient_lines": f"{_FACILITY_LINE_COLUMNS} clm_admsn_dt clm_drg_cd".split(),
    "outpatient_lines": f"""{_FACILITY_LINE_COLUMNS} rev_cntr_unit_cnt rev_cntr_tot_chrg_amt
        rev_cntr_pmt_amt_amt""".split(),
    "beneficiary_years": """source_file bene_id bene_birth_dt bene_death_dt sex_ident_cd state_code county_cd
        zip_cd age_at_end_ref_yr esrd_ind bene_hi_cvrage_tot_mons dual_stus_cd enrl_src""".split(),
}
LINE_TABLES = {
    "CARRIER": "carrier_lines",
    "INPATIENT": "inpatient_lines",
    "OUTPATIENT": "outpatient_lines",
}


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def day(expr: str) -> str:
    """Return SQL that parses a string as a date using the lakehouse parsing rules."""
    return rf"""CASE WHEN regexp_matches({expr}, '^0000|0000$') THEN NULL
        WHEN regexp_full_match({expr}, '\d\d-[A-Za-z]{{3}}-\d{{4}}') THEN try_strptime({expr}, '%d-%b-%Y')
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({expr}, '%Y-%m-%d') END::DATE"""


def amount(expr: str) -> str:
    """Return SQL that parses a string as a decimal amount using the lakehouse parsing rules."""
    is_valid_format = rf"regexp_full_match({expr}, '[+-]?\d+(\.\d\d?)?')"
    return f"CASE WHEN {is_valid_format} THEN try_cast({expr} AS DECIMAL(18, 2)) END"


def quotient(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL that divides using integer arithmetic, rounding half away from zero."""
    scaled_numerator, scaled_denominator = (
        f"(({expr})::DECIMAL(30, 4) * 10000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    rounded_magnitude = f"(2 * abs({scaled_numerator}) * {10**scale} + abs({scaled_denominator})) // nullif(2 * abs({scaled_denominator}), 0)"
    return f"(sign({scaled_numerator}) * sign({scaled_denominator}) * ({rounded_magnitude}))::DECIMAL(30, 0) * {10**-scale:.{scale}f}"


def percent(numerator: str, denominator: str, scale: int = 2) -> str:
    return quotient(f"100 * ({numerator})", denominator, scale)


def build_lakehouse_ctes(
    prefix: str = "", outpatient_table: str = "outpatient_lines"
) -> str:
    """Build CTEs for ``lines``, ``held``, ``accepted``, ``fact`` and the other Gold tables, prefixing each name."""
    trim_expr = "trim(COLUMNS(* EXCLUDE record_id), ' ')"
    records_query = union(
        f"""SELECT DISTINCT '{claim_type}' AS claim_type,
            CASE WHEN upper({trim_expr}) NOT IN ('', 'NULL', 'NA', 'N/A', 'NONE') THEN {trim_expr} END AS "\\0"
            FROM {table}"""
        for claim_type, table in (
            LINE_TABLES | {"OUTPATIENT": outpatient_table}
        ).items()
    )
    return rf"""
    {prefix}records AS (
        SELECT *, coalesce(line_num, clm_line_num) AS line_text,
            coalesce(clm_tot_chrg_amt, nch_carr_clm_sbmtd_chrg_amt) AS total_text,
            coalesce(line_sbmtd_chrg_amt, rev_cntr_tot_chrg_amt) AS charge_text,
            coalesce(line_nch_pmt_amt, rev_cntr_pmt_amt_amt) AS payment_text,
            coalesce(prvdr_num, org_npi_num, prf_physn_npi, rndrng_physn_npi, at_physn_npi) AS provider_id
        FROM ({records_query})),
    {prefix}typed AS (
        SELECT *, concat_ws('-', claim_type, clm_id) AS claim_key,
            CASE WHEN regexp_full_match(line_text, '[+-]?\d+') THEN try_cast(line_text AS INT) END
                AS line_number,
            {day("clm_from_dt")} AS claim_from_date, {day("clm_thru_dt")} AS claim_thru_date,
            {amount("clm_pmt_amt")} AS claim_payment_amount,
            {amount("total_text")} AS claim_total_charge_amount,
            {amount("charge_text")} AS line_submitted_charge_amount,
            {amount("line_alowd_chrg_amt")} AS line_allowed_amount,
            {amount("payment_text")} AS line_payment_amount,
            CASE WHEN prvdr_num IS NOT NULL THEN 'PRVDR_NUM' WHEN provider_id IS NOT NULL THEN 'NPI'
                ELSE 'UNKNOWN' END AS provider_id_type,
            coalesce(hcpcs_cd, icd_prcdr_cd1) AS procedure_code,
            coalesce(prncpal_dgns_cd, icd_dgns_cd1, line_icd_dgns_cd) AS diagnosis_code
        FROM {prefix}records),
    {prefix}lines AS MATERIALIZED (
        SELECT *, coalesce(provider_id_type || ':' || provider_id, 'UNKNOWN') AS provider_key,
            concat_ws(',',
                if(bene_id IS NULL, 'missing_beneficiary', NULL),
                if(clm_id IS NULL, 'missing_claim_id', NULL),
                if(coalesce(line_number, 0) <= 0, 'invalid_line_number', NULL),
                if(claim_from_date IS NULL, 'invalid_from_date', NULL),
                if(claim_thru_date IS NULL, 'invalid_thru_date', NULL),
                if(claim_from_date > claim_thru_date, 'reversed_dates', NULL),
                if(clm_pmt_amt NOTNULL AND claim_payment_amount ISNULL, 'invalid_claim_payment_amount', NULL),
                if(total_text NOTNULL AND claim_total_charge_amount ISNULL,
                    'invalid_claim_total_charge_amount', NULL),
                if(charge_text NOTNULL AND line_submitted_charge_amount ISNULL,
                    'invalid_line_submitted_charge_amount', NULL),
                if(line_alowd_chrg_amt NOTNULL AND line_allowed_amount ISNULL,
                    'invalid_line_allowed_amount', NULL),
                if(payment_text NOTNULL AND line_payment_amount ISNULL, 'invalid_line_payment_amount', NULL),
                if(claim_payment_amount IS NULL, 'missing_claim_payment', NULL)) AS errors
        FROM {prefix}typed),
    {prefix}key_conflicts AS (
        SELECT claim_key, line_number, claim_type, count(*) AS line_count
        FROM {prefix}lines GROUP BY ALL HAVING count(*) > 1),
    {prefix}header_conflicts AS (
        SELECT claim_key, claim_type, count(DISTINCT bene_id) AS bene_ids,
            count(DISTINCT claim_from_date) AS from_dates, count(DISTINCT claim_thru_date) AS thru_dates,
            count(DISTINCT claim_payment_amount) AS payments,
            count(DISTINCT claim_total_charge_amount) AS total_charges
        FROM {prefix}lines GROUP BY ALL
        HAVING greatest(bene_ids, from_dates, thru_dates, payments, total_charges) > 1),
    {prefix}held AS (
        SELECT claim_key, claim_type FROM {prefix}lines WHERE errors != ''
        UNION SELECT claim_key, claim_type FROM {prefix}key_conflicts
        UNION SELECT claim_key, claim_type FROM {prefix}header_conflicts),
    {prefix}accepted AS (FROM {prefix}lines ANTI JOIN {prefix}held USING (claim_key)),
    {prefix}fact AS (
        SELECT claim_key, claim_type, clm_id AS claim_id, bene_id, claim_from_date, claim_thru_date,
            claim_payment_amount, totals.* EXCLUDE (claim_key, line_number),
            provider_key AS primary_provider_key, provider_id AS primary_provider_id,
            procedure_code AS primary_procedure_code, diagnosis_code AS primary_diagnosis_code,
            year(claim_from_date)::INT AS claim_year, strftime(claim_from_date, '%Y-%m') AS claim_month,
            (claim_thru_date - claim_from_date + 1)::INT AS service_days,
            strftime(claim_from_date, '%Y%m%d')::INT AS date_key,
            'DERIVED_FROM_SOURCE_SYNTHETIC_CMS' AS data_provenance
        FROM {prefix}accepted JOIN (
            SELECT claim_key, min(line_number) AS line_number,
                max(claim_total_charge_amount) AS claim_total_charge_amount, count(*) AS line_count,
                count(DISTINCT provider_key) AS unique_provider_count,
                count(DISTINCT procedure_code) AS unique_procedure_count,
                sum(line_submitted_charge_amount)::DECIMAL(28, 2) AS line_submitted_charge_amount,
                sum(line_allowed_amount)::DECIMAL(28, 2) AS line_allowed_amount,
                sum(line_payment_amount)::DECIMAL(28, 2) AS line_payment_amount
            FROM {prefix}accepted GROUP BY claim_key) AS totals USING (claim_key, line_number)),
    {prefix}dim_date AS (
        SELECT unnest(generate_series(min(claim_from_date), max(claim_thru_date), INTERVAL 1 DAY))::DATE
            AS full_date
        FROM {prefix}fact),
    {prefix}dim_provider AS (
        SELECT DISTINCT provider_key, provider_id, provider_id_type FROM {prefix}accepted),
    {prefix}monthly_claims AS (
        SELECT claim_month, claim_type, count(*) AS claim_count, sum(line_count)::BIGINT AS line_count,
            sum(claim_payment_amount) AS claim_payment_amount,
            sum(claim_total_charge_amount) AS claim_total_charge_amount
        FROM {prefix}fact GROUP BY claim_month, claim_type),
    {prefix}provider_claims AS (
        SELECT primary_provider_key, claim_type, count(*) AS claim_count,
            sum(claim_payment_amount) AS claim_payment_amount
        FROM {prefix}fact GROUP BY primary_provider_key, claim_type)"""


def standardise_columns_sql(
    column_selector: str,
    null_tokens: str = "'NULL', 'null', 'NA', 'N/A', 'None', 'NONE'",
) -> str:
    """Return SQL that applies the preparation pipeline's trimming and null handling to a ``COLUMNS`` selection."""
    whitespace_pattern = r"[\pZ\t-\r\x85]+"
    trim_expr = f"nullif(regexp_replace(COLUMNS({column_selector}), '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'), '')"
    return f'CASE WHEN COLUMNS({column_selector}) NOT IN ({null_tokens}) THEN {trim_expr} END AS "\\0"'


LAKEHOUSE_CTES = build_lakehouse_ctes()
NEXT_LAKEHOUSE_CTES = build_lakehouse_ctes("next_", "outpatient_next")

HISTORY_CTES = f"""
    history AS (
        SELECT record_id, source_file, regexp_extract(source_file, '[0-9]{{4}}')::INT AS beneficiary_year,
            1 + row_number() OVER (PARTITION BY source_file ORDER BY record_id) AS source_row_number,
            {standardise_columns_sql("* EXCLUDE (record_id, source_file)", "'NULL', 'null', 'NA', 'N/A', 'None'")}
        FROM beneficiary_years WHERE regexp_matches(source_file, '[0-9]{{4}}'))"""

REVISED_BOOK_CTES = """
    revision_cells AS (
        FROM (SELECT DISTINCT revision_id, claim_key AS own_key,
                COLUMNS(* EXCLUDE (revision_id, revised_at))::VARCHAR FROM operations_revisions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (revision_id, own_key))))),
    violations AS (
        SELECT revision_id, 'NOT_NULL' AS rule, column_name, own_key AS claim_key FROM revision_cells
        WHERE cell IS NULL AND column_name NOT IN ('decision_date', 'payment_date', 'denial_reason')
        UNION SELECT revision_id, 'TOO_LONG', column_name, own_key FROM revision_cells
        WHERE length(cell) > 50 AND column_name IN ('bene_id', 'policy_id', 'primary_provider_id')
        UNION SELECT revision_id, 'NON_NEGATIVE', column_name, own_key FROM revision_cells
        WHERE cell LIKE '-%' AND suffix(column_name, '_amount') AND column_name != 'source_cms_payment_amount'
        UNION SELECT revision_id, 'HIERARCHY', 'eligible_amount', claim_key FROM operations_revisions
        WHERE eligible_amount > billed_amount
        UNION SELECT revision_id, 'HIERARCHY', 'approved_amount', claim_key FROM operations_revisions
        WHERE approved_amount > eligible_amount
        UNION SELECT revision_id, 'HIERARCHY', 'paid_amount', claim_key FROM operations_revisions
        WHERE paid_amount > approved_amount),
    winners AS (
        FROM operations_revisions ANTI JOIN violations USING (revision_id)
        QUALIFY row_number() OVER (PARTITION BY claim_key ORDER BY revised_at DESC, revision_id DESC) = 1),
    revised AS (
        SELECT *, if(claim_key IN (SELECT claim_key FROM claim_operations), 'UPDATED', 'INSERTED') AS action
        FROM winners
        UNION ALL BY NAME
        SELECT *, 'KEPT' AS action FROM claim_operations ANTI JOIN winners USING (claim_key))"""
