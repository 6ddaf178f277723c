"""SQL equivalents of the claim-line queries."""

from claimwright.queries.common_sql import (
    LAKEHOUSE_CTES,
    LINE_TABLES,
    NEXT_LAKEHOUSE_CTES,
    SOURCE_COLUMNS,
    union,
)

CLEAN_CLAIM_LINES = f"""
WITH {LAKEHOUSE_CTES}
SELECT claim_type, claim_key, bene_id, line_number, claim_from_date, claim_thru_date, claim_payment_amount,
    claim_total_charge_amount, line_submitted_charge_amount, line_allowed_amount, line_payment_amount
FROM lines"""


def _json_object(table: str) -> str:
    key_value_pairs = (
        f"'{column.upper()}', {column}"
        for column in sorted(SOURCE_COLUMNS[table], key=str.upper)
    )
    return f"json_object({', '.join(key_value_pairs)})::VARCHAR"


LINE_ROW_HASHES = f"WITH {LAKEHOUSE_CTES} " + union(
    f"""SELECT claim_type, sha256({_json_object(table)}) AS row_hash, claim_key, line_number
    FROM lines WHERE claim_type = '{claim_type}'"""
    for claim_type, table in LINE_TABLES.items()
)

INVALID_LINE_QUARANTINE = f"""
WITH {LAKEHOUSE_CTES}
SELECT claim_type, claim_key, line_number, clm_from_dt, clm_thru_dt, clm_pmt_amt, errors
FROM lines WHERE errors != ''"""

CONFLICTING_LINE_KEYS = f"WITH {LAKEHOUSE_CTES} FROM key_conflicts"

CONFLICTING_CLAIM_HEADERS = f"WITH {LAKEHOUSE_CTES} FROM header_conflicts"

HELD_CLAIM_REASONS = f"""
WITH {LAKEHOUSE_CTES}
SELECT claim_key, claim_type, count(*) AS line_count, count(*) FILTER (errors != '') AS invalid_lines,
    count(line_number) - count(DISTINCT line_number) AS resent_lines,
    nullif(concat_ws(',', if(bene_ids > 1, 'bene_id', NULL), if(from_dates > 1, 'claim_from_date', NULL),
        if(thru_dates > 1, 'claim_thru_date', NULL), if(payments > 1, 'claim_payment_amount', NULL),
        if(total_charges > 1, 'claim_total_charge_amount', NULL)), '') AS conflicting_fields,
    max(claim_payment_amount) AS payment_at_stake
FROM lines JOIN held USING (claim_key, claim_type) LEFT JOIN header_conflicts USING (claim_key, claim_type)
GROUP BY ALL"""

SILVER_CLAIM_LINES = f"""
WITH {LAKEHOUSE_CTES}
SELECT claim_key, line_number, claim_type, claim_payment_amount, provider_id, provider_id_type, provider_key,
    procedure_code, diagnosis_code, claim_payment_amount < 0 AS negative_payment_flag
FROM accepted"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(earlier.{column} IS DISTINCT FROM later.{column}, '{column}', NULL)"
    for column in sorted([*SOURCE_COLUMNS["outpatient_lines"], "clm_adjust_rsn_cd"])
)
_SNAPSHOT_CTES = f"""{LAKEHOUSE_CTES}, {NEXT_LAKEHOUSE_CTES},
    earlier AS (SELECT *, NULL::VARCHAR AS clm_adjust_rsn_cd FROM accepted WHERE claim_type = 'OUTPATIENT'),
    later AS (FROM next_accepted WHERE claim_type = 'OUTPATIENT')"""

SNAPSHOT_CHANGE_SET = f"""
WITH {_SNAPSHOT_CTES}
SELECT claim_key, line_number,
    CASE WHEN earlier.clm_id IS NULL THEN 'INSERT' WHEN later.clm_id IS NULL THEN 'DELETE'
        WHEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) != '' THEN 'UPDATE' ELSE 'UNCHANGED' END AS change,
    if(change = 'UPDATE', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
    earlier.claim_payment_amount AS old_payment, later.claim_payment_amount AS new_payment
FROM earlier FULL JOIN later USING (claim_key, line_number)"""

SILVER_SNAPSHOT_MERGE = f"WITH {_SNAPSHOT_CTES} " + union(
    f"""SELECT '{label}' AS snapshot, claim_key, line_number, claim_from_date, claim_payment_amount,
        line_payment_amount, hcpcs_cd, clm_adjust_rsn_cd FROM {table}"""
    for label, table in {"PREVIOUS": "earlier", "CURRENT": "later"}.items()
)
