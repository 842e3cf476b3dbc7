"""DuckDB SQL reference queries for the jobs in ``ingest``, excluding random split assignments and load timestamps."""

from riskweave.plans.deliveries_sql import PARSED_LINES_CTE
from riskweave.plans.terms_sql import (
    COMBINED_SPLITS,
    CLEANED_COLUMNS,
    FEATURE_LIST,
    FEATURES,
    LATEST_ROWS,
    NUMERICS,
    ROLE_COLUMNS,
    MISSING_TOKEN_LIST,
    VALID_ROW_FILTER,
    expand_template,
    is_number,
    union_for_each,
)

PREPROCESS_RECORDS = f"""
SELECT {CLEANED_COLUMNS}, (row_number() OVER (ORDER BY record_id) - 1)::VARCHAR AS id FROM intake_records"""

CLEANED_CSV_ROWS = f"""{PARSED_LINES_CTE}, records AS (
    SELECT file_id, line_no, {expand_template("nullif(fields[list_position(names, '$')], '') AS $", ROLE_COLUMNS)}
    FROM lines WHERE kind = 'good' AND len(missing_columns) = 0 AND NOT name_collision
)
SELECT {CLEANED_COLUMNS}, (row_number() OVER (ORDER BY file_id, line_no) - 1)::VARCHAR AS id FROM records"""

APPENDED_ROWS = f"""
WITH existing AS (
    SELECT coalesce(max(TRY_CAST(id AS BIGINT)), -1) AS highest
    FROM {COMBINED_SPLITS} WHERE regexp_full_match(id, '[0-9]{{1,18}}')
)
SELECT {CLEANED_COLUMNS}, (highest + row_number() OVER (ORDER BY load_id, record_id))::VARCHAR AS id, load_id
FROM intake_records, existing"""

_INFERRED_COLUMN = f"""
    SELECT '$' AS column_name, if(bool_and({is_number("$")}) IS NOT FALSE, 'numeric', 'categorical') AS column_role,
           count($) AS present
    FROM intake_records WHERE $ NOT IN ({MISSING_TOKEN_LIST})"""

INGEST_WITH_INFERRED_ROLES = f"""
WITH size AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS test_rows FROM intake_records), described AS (
    SELECT column_name, column_role, present,
           row_number() OVER (ORDER BY column_role, list_position([{expand_template("'$'", FEATURES)}], column_name)) AS ordinal
    FROM ({union_for_each(_INFERRED_COLUMN, FEATURES)})
    UNION ALL SELECT 'diagnosis', 'target', n, 25 FROM size
    UNION ALL SELECT 'id', 'id', n, 26 FROM size
    UNION ALL SELECT 'update_timestamp_utc', 'stamp', n, 27 FROM size
)
SELECT column_name, column_role, ordinal::INT AS ordinal, present, n - test_rows AS train_rows, test_rows
FROM described, size"""

MERGE_RELOADED_SPLITS = f"""
WITH history AS (
    SELECT id, first(split ORDER BY update_timestamp_utc, split DESC) AS split, count(*) AS times_loaded
    FROM {COMBINED_SPLITS} GROUP BY id
)
SELECT {FEATURE_LIST}, diagnosis, id, update_timestamp_utc, history.split, times_loaded
FROM {LATEST_ROWS} JOIN history USING (id)"""

INGEST_ARRIVALS_TO_CATALOG = f"""
WITH arrivals AS (
    SELECT {CLEANED_COLUMNS}, load_id, record_id, date_trunc('month', received_at)::DATE AS run_month FROM intake_records
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY run_month, record_id) - 1 AS id,
           run_month > min(run_month) OVER (PARTITION BY load_id) AS late
    FROM arrivals
)
SELECT run_month, count(*) FILTER (late) AS late_records, count(*) - (count(*) + 4) // 5 AS train_rows,
       (count(*) + 4) // 5 AS test_rows, count(*) FILTER (diagnosis = 1) AS positives,
       count(*) FILTER ({VALID_ROW_FILTER}) AS usable_rows, min(id) AS first_id, max(id) AS last_id
FROM numbered GROUP BY run_month"""

_IMPUTED_NAME_TEMPLATE = "if(isfinite($::DOUBLE) OR $_fill IS NULL, [], ['$'])"

IMPUTE_MISSING_NUMERICS = f"""
WITH medians AS (SELECT {expand_template("median($::DOUBLE) FILTER (isfinite($::DOUBLE)) AS $_fill", NUMERICS)} FROM train_set)
SELECT split, id, update_timestamp_utc, diagnosis, {expand_template("if(isfinite($::DOUBLE), $::DOUBLE, $_fill) AS $", NUMERICS)},
       {expand_template(_IMPUTED_NAME_TEMPLATE, sorted(NUMERICS), " || ")} AS filled_columns
FROM {COMBINED_SPLITS}, medians"""
