"""DuckDB SQL reference queries for the jobs in ``lookups``."""

from riskweave.plans.terms_sql import (
    FEATURE_LIST,
    DISTINCT_REQUESTS,
    LIFESTYLE_SCORE_EXPR,
    STORED_FEATURES,
    STORED_FEATURE_LIST,
    UPDATES,
    expand_template,
    looked_up,
)

FEATURE_LOOKUP = f"""
WITH known AS (SELECT id, count(DISTINCT [{STORED_FEATURE_LIST}]) AS variants FROM patient_features GROUP BY id)
SELECT request_id, id, {STORED_FEATURE_LIST},
       CASE WHEN id IS NULL THEN 'no_key' WHEN variants IS NULL THEN 'absent' WHEN variants > 1 THEN 'conflict'
            ELSE 'found' END AS lookup_status
FROM {looked_up("score_requests")} LEFT JOIN known USING (id)"""

BUILD_TRAINING_SET = f"""
SELECT id, {FEATURE_LIST}, {LIFESTYLE_SCORE_EXPR} AS healthy_lifestyle_score, diagnosis
FROM {looked_up(f"(SELECT * EXCLUDE ({STORED_FEATURE_LIST}) FROM train_set)")}"""

LIFESTYLE_SCORE_FUNCTION = f"""
SELECT record_id, physical_activity_level, {LIFESTYLE_SCORE_EXPR} AS healthy_lifestyle_score FROM intake_records"""

POINT_IN_TIME_LOOKUP = f"""
SELECT request_id, r.id, coalesce(requested_at, received_at) AS as_of, update_id,
       {expand_template("if(update_id IS NULL, r.$, u.$) AS $", STORED_FEATURES)}
FROM {looked_up(DISTINCT_REQUESTS)} r LEFT JOIN {UPDATES} u ON r.id = u.id AND changed_at <= coalesce(requested_at, received_at)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, update_id DESC) = 1"""
