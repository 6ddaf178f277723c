"""SQL equivalents of the exact profiling queries."""

from claimwright.queries.common_sql import SOURCE_COLUMNS, percent, union


def _present(value: str) -> str:
    return (
        f"CASE WHEN {value} NOT IN ('', 'NULL', 'null', 'NA', 'N/A') THEN {value} END"
    )


RAW_DATASET_PROFILE = union(
    f"""SELECT '{table}' AS dataset_name, total_rows, {len(columns)} AS column_count,
        total_rows - unique_rows AS duplicate_rows,
        {percent("duplicate_rows", "greatest(total_rows, 1)")} AS duplicate_percentage,
        {"bene_id" in columns} AS bene_id_present, {"clm_id" in columns} AS clm_id_present
    FROM (SELECT count(*) AS total_rows,
        count(DISTINCT [{", ".join(map(_present, columns))}]) AS unique_rows FROM {table})"""
    for table, columns in SOURCE_COLUMNS.items()
)

RAW_COLUMN_PROFILE = union(
    f"""SELECT '{table}' AS dataset_name, '{column}' AS column_name,
        coalesce(sum(cells), 0)::BIGINT AS row_count,
        coalesce(sum(cells) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
        {percent("missing_count", "greatest(row_count, 1)")} AS missing_percentage,
        count(cell) AS unique_count,
        coalesce(array_to_string((list(cell ORDER BY seen) FILTER (cell IS NOT NULL))[:3], ' | '), '')
            AS example_values
    FROM (SELECT {_present(column)} AS cell, count(*) AS cells, min(record_id) AS seen
        FROM {table} GROUP BY cell)"""
    for table, columns in SOURCE_COLUMNS.items()
    for column in columns
)

CLEANING_PLAN = f"""
WITH advised AS (
    SELECT dataset_name, column_name,
        CASE WHEN suffix(column_name, '_id') OR column_name = 'line_num' THEN 'identifier'
            WHEN regexp_matches(column_name, 'amt|pmt|chrg|pay') THEN 'financial'
            WHEN regexp_matches(column_name, 'date|_dt|year|month') THEN 'date'
            WHEN regexp_matches(column_name, 'dgns|diag|icd') THEN 'diagnosis'
            WHEN regexp_matches(column_name, 'hcpcs|prcdr|procedure') THEN 'procedure'
            WHEN regexp_matches(column_name, 'prvdr|npi|physn') THEN 'provider'
            WHEN regexp_matches(column_name, 'state|zip|cnty|geo') THEN 'geography'
            WHEN regexp_matches(column_name, 'ind|sw|flag') THEN 'indicator'
            ELSE 'other' END AS business_role,
        missing_percentage, unique_count,
        CASE WHEN suffix(column_name, '_id') OR column_name IN ('clm_from_dt', 'clm_thru_dt', 'clm_pmt_amt',
                'line_num', 'hcpcs_cd', 'prvdr_num', 'org_npi_num') THEN 'KEEP_CRITICAL'
            WHEN unique_count <= 1 THEN 'REVIEW_CONSTANT'
            WHEN missing_percentage >= 95 THEN 'REVIEW_HIGH_MISSING'
            WHEN missing_percentage >= 70 THEN 'REVIEW_SPARSE' ELSE 'KEEP_INITIAL' END AS recommended_action
    FROM ({RAW_COLUMN_PROFILE}))
SELECT *,
    CASE WHEN recommended_action = 'KEEP_CRITICAL' THEN 'High'
        WHEN recommended_action IN ('REVIEW_CONSTANT', 'REVIEW_HIGH_MISSING') THEN 'Medium'
        ELSE 'Low' END AS priority,
    count(*) OVER (PARTITION BY dataset_name, recommended_action) AS action_columns
FROM advised"""
