"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``scoring``."""

from riskweave.plans.terms_sql import (
    CLEANED_COLUMNS,
    LATEST_UPDATES,
    DISTINCT_REQUESTS,
    LIFESTYLE_SCORE_EXPR,
    STORED_FEATURES,
    STORED_FEATURE_LIST,
    VALID_ROW_FILTER,
    prediction_columns,
    expand_template,
    feature_effects,
    looked_up,
    probability,
    scored,
    weights,
)

_LATEST_REQUESTS = f"""(
    SELECT * FROM score_requests WHERE id IS NOT NULL AND {VALID_ROW_FILTER}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) = 1)"""

SCORE_LATEST_MODEL = f"""
SELECT id, update_timestamp_utc, (SELECT max(model_version) FROM {weights("basic")}) AS model_version,
       (margin > 0)::BIGINT AS prediction
FROM {scored("test_set", "basic")}"""

TEST_ROW_ANSWERS = f"SELECT id, update_timestamp_utc, {prediction_columns()} FROM {scored('test_set', 'custom')}"

SCORE_WITH_LOOKUP = f"""
SELECT request_id, id, {STORED_FEATURE_LIST}, {LIFESTYLE_SCORE_EXPR} AS healthy_lifestyle_score, {prediction_columns()}
FROM {scored(looked_up(DISTINCT_REQUESTS), "lookup")}"""

SCORE_RAW_RECORDS = f"""
SELECT record_id, load_id, (SELECT max(model_version) FROM {weights("custom")}) AS model_version, {prediction_columns()}
FROM {scored(f"(SELECT record_id, load_id, {CLEANED_COLUMNS} FROM intake_records)", "custom")}"""

RESCORE_CHANGED_PATIENTS = f"""
SELECT id, o.request_id, {probability("o.margin")} AS old_probability, {probability("n.margin")} AS new_probability
FROM {scored(looked_up(_LATEST_REQUESTS), "lookup")} o
JOIN {scored(f"(SELECT * FROM {_LATEST_REQUESTS} JOIN {LATEST_UPDATES} USING (id))", "lookup")} n USING (id)
WHERE {expand_template("o.$ IS DISTINCT FROM n.$", STORED_FEATURES, " OR ")}"""

TOP_RISK_BY_COUNTRY = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY round(margin, 9) DESC, request_id))::INT AS risk_rank,
       id, request_id, {probability()} AS positive_diagnosis_probability
FROM {scored(looked_up(_LATEST_REQUESTS), "lookup")}
QUALIFY risk_rank <= 100"""

EXPLAIN_PREDICTIONS = f"""
SELECT id, update_timestamp_utc, (row_number() OVER strongest)::INT AS reason_rank, feature, effect
FROM {feature_effects("custom")} WHERE margin > 0
WINDOW strongest AS (PARTITION BY id, update_timestamp_utc ORDER BY round(effect, 9) DESC, feature)
QUALIFY reason_rank <= 3"""
