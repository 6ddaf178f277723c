"""SQL equivalents of the landing zone queries."""

PARSED_CTES = r"""
    split AS MATERIALIZED (
        SELECT * EXCLUDE content,
            [[if(regexp_full_match(field, '"[^"]*"'), field[2:-2], field)
                FOR field IN regexp_extract_all(line || '|', '("[^"]*"|[^|]*)\|', 1)]
                FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                IF line != ''] AS file_lines
        FROM delivered_files),
    headed AS MATERIALIZED (
        SELECT *, file_lines[2:] AS body, upper(file_name[:-5]) AS claim_type,
            if(file_name = 'carrier.csv', 'LINE_NUM', 'CLM_LINE_NUM') AS line_column,
            coalesce([upper(regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                FOR field IN file_lines[1]], []) AS header
        FROM split),
    checked AS MATERIALIZED (
        SELECT *, len(header)::INT AS column_count, len(body) AS data_rows,
            len([1 FOR fields IN body IF len(fields) != len(header)]) AS malformed_rows,
            CASE WHEN file_name NOT IN ('carrier.csv', 'inpatient.csv', 'outpatient.csv')
                    THEN 'UNSUPPORTED_TYPE'
                WHEN len(header) = 0 OR list_unique(header) < len(header)
                    OR len([1 FOR field IN header IF NOT regexp_full_match(field, '[A-Z][A-Z0-9_]*')]) > 0
                    THEN 'BAD_HEADER'
                WHEN NOT list_has_all(header,
                    ['BENE_ID', 'CLM_ID', 'CLM_FROM_DT', 'CLM_THRU_DT', 'CLM_PMT_AMT', line_column])
                    THEN 'MISSING_COLUMNS'
                WHEN malformed_rows > 0 THEN 'MALFORMED' WHEN data_rows = 0 THEN 'EMPTY' ELSE 'OK' END
                AS verdict
        FROM headed),
    acceptable AS (
        SELECT *, row_number() OVER series AS nth, lead(file_id) OVER series AS next_file_id
        FROM checked WHERE verdict = 'OK'
        WINDOW series AS (PARTITION BY feed_id, file_name ORDER BY modified_at, file_id)),
    parsed AS (
        SELECT file_id, source_row_number, claim_type,
            nullif(fields[list_position(header, 'BENE_ID')], '') AS bene_id,
            nullif(fields[list_position(header, 'CLM_ID')], '') AS clm_id,
            nullif(fields[list_position(header, line_column)], '') AS line_text,
            nullif(fields[list_position(header, 'CLM_FROM_DT')], '') AS clm_from_dt,
            nullif(fields[list_position(header, 'CLM_THRU_DT')], '') AS clm_thru_dt,
            nullif(fields[list_position(header, 'CLM_PMT_AMT')], '') AS clm_pmt_amt,
            nullif(fields[list_position(header, 'HCPCS_CD')], '') AS hcpcs_cd,
            nullif(fields[list_position(header, 'RMRK_TXT')], '') AS rmrk_txt,
            feed_id, nth, next_file_id
        FROM (SELECT * EXCLUDE (body, file_lines), unnest(body) AS fields,
            1 + generate_subscripts(body, 1) AS source_row_number FROM acceptable))"""

DELIVERY_FILE_CHECK = f"""
WITH {PARSED_CTES} SELECT file_id, verdict, column_count, data_rows, malformed_rows FROM checked"""

DELIVERY_PARSE = (
    f"WITH {PARSED_CTES} SELECT * EXCLUDE (feed_id, nth, next_file_id) FROM parsed"
)

DELIVERY_FINGERPRINTS = """
SELECT file_id, feed_id, file_name, modified_at, strlen(content) AS size_bytes, sha256(content) AS sha256,
    lag(file_id) OVER series AS previous_file_id,
    CASE lag(content) OVER series = content WHEN true THEN 'UNCHANGED' WHEN false THEN 'CHANGED'
        ELSE 'FIRST' END AS status
FROM delivered_files WINDOW series AS (PARTITION BY feed_id, file_name ORDER BY modified_at, file_id)"""

DELIVERY_SCHEMA_DRIFT = f"""
WITH RECURSIVE {PARSED_CTES},
    walk AS (
        SELECT feed_id, file_name, nth, file_id, header, NULL::VARCHAR[] AS before, header AS after
        FROM acceptable WHERE nth = 1
        UNION ALL
        SELECT file.feed_id, file.file_name, file.nth, file.file_id, file.header, walk.after,
            if(list_has_all(file.header, walk.after), file.header, walk.after)
        FROM walk JOIN acceptable AS file
            ON file.feed_id = walk.feed_id AND file.file_name = walk.file_name AND file.nth = walk.nth + 1)
SELECT file_id,
    CASE WHEN nth = 1 THEN 'CREATED' WHEN NOT list_has_all(header, before) THEN 'BREAKING'
        WHEN len(header) > len(before) THEN 'ADDITIVE' ELSE 'SAME' END AS outcome,
    nullif(array_to_string(list_sort([field FOR field IN header IF field NOT IN before]), ','), '')
        AS added_columns,
    nullif(array_to_string(list_sort([field FOR field IN before IF field NOT IN header]), ','), '')
        AS dropped_columns,
    len(after)::INT AS stored_columns
FROM walk"""

DELIVERY_LINE_HISTORY = f"""
WITH {PARSED_CTES},
    entries AS (
        SELECT DISTINCT feed_id, claim_type, clm_id, line_text, clm_pmt_amt, nth, file_id, next_file_id
        FROM parsed WHERE clm_id IS NOT NULL AND line_text IS NOT NULL)
SELECT feed_id, claim_type, clm_id, line_text, clm_pmt_amt, first(file_id ORDER BY nth) AS first_file_id,
    last(file_id ORDER BY nth) AS last_file_id, count(*) AS files,
    last(next_file_id ORDER BY nth) AS ended_by_file_id
FROM (SELECT *, nth - row_number() OVER (
    PARTITION BY feed_id, claim_type, clm_id, line_text, clm_pmt_amt ORDER BY nth) AS run FROM entries)
GROUP BY feed_id, claim_type, clm_id, line_text, clm_pmt_amt, run"""
