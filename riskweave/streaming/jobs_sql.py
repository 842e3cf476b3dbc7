"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from riskweave.plans.terms_sql import (
    CLEANED_COLUMNS,
    CONFUSION_COUNTS,
    LATEST_UPDATES,
    METRIC_COLUMNS,
    DISTINCT_REQUESTS,
    DEDUPLICATED_FEATURES,
    STORED_FEATURE_LIST,
    VALID_ROW_FILTER,
    VALID_TEST_ROWS,
    prediction_columns,
    looked_up,
    scored,
    weights,
)

STREAMED_RECORDS = (
    f"SELECT {CLEANED_COLUMNS}, record_id::VARCHAR AS id FROM intake_records"
)

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, id, (SELECT max(model_version) FROM {weights("lookup")}) AS model_version, {prediction_columns()}
FROM {scored(looked_up(DISTINCT_REQUESTS), "lookup")}"""

STREAM_FEATURE_SYNC = f"""
SELECT id, {STORED_FEATURE_LIST}, is_deleted, update_id AS last_update_id FROM {LATEST_UPDATES}
UNION ALL SELECT id, {STORED_FEATURE_LIST}, false, NULL FROM {DEDUPLICATED_FEATURES} ANTI JOIN feature_updates USING (id)"""

STREAM_REQUEST_MONITOR = f"""
SELECT make_timestamp(epoch_us(coalesce(requested_at, received_at)))::DATE AS request_day,
       count(*) AS requests, count(DISTINCT r.id) AS patients, count(*) FILTER (f.id IS NULL) AS failed_lookups,
       count(*) FILTER (NOT {VALID_ROW_FILTER}) AS unusable,
       count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late
FROM {DISTINCT_REQUESTS} r LEFT JOIN {DEDUPLICATED_FEATURES} f ON r.id = f.id GROUP BY request_day"""

STREAM_HOLDOUT_METRICS = f"""
SELECT *, {METRIC_COLUMNS} FROM (
    SELECT loads.update_timestamp_utc, {CONFUSION_COUNTS}
    FROM (SELECT DISTINCT update_timestamp_utc FROM {VALID_TEST_ROWS}) loads
    JOIN {scored(VALID_TEST_ROWS, "basic")} s ON s.update_timestamp_utc <= loads.update_timestamp_utc
    GROUP BY ALL
)"""
