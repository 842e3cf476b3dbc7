"""DuckDB reference queries for the jobs in ``deliveries``."""

from riskweave.plans.terms_sql import (
    ROLE_COLUMNS,
    MISSING_TOKEN_LIST,
    expand_template,
    is_number,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'
# DuckDB lowercases one code point at a time, whereas Unicode case mapping preserves the dot of the dotted capital I.
_LIGHT_NAME = "replace(lower(replace(replace(header_text, ' ', '_'), 'İ', 'i' || chr(775))), '’', '')"
_SAFE_NAME = f"regexp_replace({_LIGHT_NAME}, '[^a-z0-9]', '_', 'g')"

PARSED_LINES_CTE = f"""
WITH cut AS MATERIALIZED (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN line_text <> '' AND regexp_full_match(',' || line_text, '(,({_FIELD}))*') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)
           ] END AS fields
    FROM intake_lines
), named AS (
    SELECT file_id, coalesce(fields, []) AS headers, [{_SAFE_NAME} FOR header_text IN coalesce(fields, [])] AS names
    FROM cut WHERE is_header
), files AS (
    SELECT *, len(list_distinct(names)) < len(names) AS name_collision,
           [role FOR role IN [{expand_template("'$'", sorted(ROLE_COLUMNS))}] IF NOT list_contains(names, role)] AS missing_columns
    FROM named
), header_fields AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS ordinal, unnest(headers) AS header_text,
           unnest(names) AS column_name
    FROM files
), lines AS (
    SELECT *, CASE WHEN line_text = '' THEN 'empty' WHEN fields IS NULL THEN 'badly_quoted'
                   WHEN len(fields) < len(names) THEN 'short' WHEN len(fields) > len(names) THEN 'long'
                   ELSE 'good' END AS kind
    FROM cut JOIN files USING (file_id) WHERE NOT is_header
)"""

NORMALIZE_HEADERS = f"""{PARSED_LINES_CTE}
SELECT file_id, ordinal, header_text, {_LIGHT_NAME} AS light_name, column_name,
       count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM header_fields"""

CSV_DELIVERY_AUDIT = f"""{PARSED_LINES_CTE}
SELECT f.file_id, f.missing_columns, f.name_collision, len(f.missing_columns) = 0 AND NOT f.name_collision AS loadable,
       {expand_template("count(*) FILTER (kind = '$') AS $_lines", ["empty", "badly_quoted", "short", "long", "good"])}
FROM files f LEFT JOIN lines ON f.file_id = lines.file_id
GROUP BY ALL"""

CSV_INFER_SCHEMA = f"""{PARSED_LINES_CTE}, present AS (
    SELECT * FROM (
        SELECT file_id, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS field
        FROM lines WHERE kind = 'good'
    ) WHERE field <> ''
), typed AS (
    SELECT file_id, h.ordinal, column_name, count(field) AS present,
           CASE WHEN bool_and(regexp_full_match(trim(field, ' '), '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and({is_number("field")}) THEN 'double' ELSE 'string' END AS data_type
    FROM header_fields h LEFT JOIN present USING (file_id, ordinal)
    GROUP BY ALL
)
SELECT *, CASE WHEN column_name = 'diagnosis' THEN 'target' WHEN data_type = 'string' THEN 'categorical'
               ELSE 'numeric' END AS column_role
FROM typed"""

CSV_SCAN_MISSING_TOKENS = f"""{PARSED_LINES_CTE}
SELECT file_id, line_no, [if(field IN ({MISSING_TOKEN_LIST}), NULL, field) FOR field IN lines.fields] AS fields,
       len([field FOR field IN lines.fields IF field IN ({MISSING_TOKEN_LIST})])::INT AS missing
FROM lines WHERE kind = 'good'"""
