"""DuckDB reference queries for the jobs in ``steps`` that have exact results."""

from riskweave.plans.encoding_sql import CATEGORY_VOCABULARY, DESIGN_MATRIX
from riskweave.plans.terms_sql import (
    COMBINED_SPLITS,
    CATEGORICALS,
    CLEANED_COLUMNS,
    CONFUSION_COUNTS,
    FEATURE_LIST,
    LABEL_EXPR,
    METRIC_COLUMNS,
    NUMERICS,
    LIFESTYLE_SCORE_EXPR,
    STORED_FEATURE_LIST,
    VALID_TEST_ROWS,
    VALID_TRAIN_ROWS,
    cells,
    expand_template,
    grade_score,
    number,
    scored,
)

PARSED_NUMERICS = f"SELECT record_id, {expand_template(number('$') + ' AS $', NUMERICS)} FROM intake_records"

WIDENED_REQUESTS = f"""
SELECT * REPLACE ({expand_template("$::BIGINT AS $", ["age", "education_level", "cognitive_test_score"])}) FROM score_requests"""

MARKED_CATEGORICALS = (
    f"SELECT record_id, {expand_template('$', CATEGORICALS)} FROM intake_records"
)

BINARY_LABELS = f"SELECT record_id, {LABEL_EXPR} AS diagnosis FROM intake_records"

RECORD_POSITIONS = "SELECT record_id, (row_number() OVER (ORDER BY record_id) - 1)::VARCHAR AS id FROM intake_records"

TEXT_KEYS = "SELECT record_id, record_id::VARCHAR AS id FROM intake_records"

CLEANED_RECORDS = f"SELECT {CLEANED_COLUMNS}, record_id FROM intake_records"

ROLE_COLUMNS = f"SELECT {FEATURE_LIST}, diagnosis, id FROM train_set"

FEATURES_BY_TYPE = (
    f"SELECT {expand_template('$', NUMERICS + CATEGORICALS)} FROM train_set"
)

FEATURES_WITH_LABEL = f"SELECT {expand_template('$', NUMERICS + CATEGORICALS)}, diagnosis FROM {VALID_TRAIN_ROWS}"

LOOKUP_MODEL_INPUT = (
    f"SELECT * EXCLUDE ({STORED_FEATURE_LIST}, diagnosis) FROM test_set"
)

ALL_LOADED_ROWS = f"SELECT * FROM {COMBINED_SPLITS}"

TABLE_SHAPES = """
SELECT count(*) AS row_count, 27 AS column_count, 'train' AS split FROM train_set
UNION ALL SELECT count(*), 27, 'test' FROM test_set"""

RELOADED_IDS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT [{STORED_FEATURE_LIST}]) AS variants, variants > 1 AS conflicting
FROM {COMBINED_SPLITS} GROUP BY id HAVING count(*) > 1"""

GRADED_ANSWERS = f"""
SELECT id, update_timestamp_utc,
       {expand_template(grade_score("$") + " AS $", ["cholesterol_level", "physical_activity_level", "stress_levels"])}
FROM train_set"""

SCORE_DISTRIBUTION = f"""
SELECT physical_activity_level, {LIFESTYLE_SCORE_EXPR} AS healthy_lifestyle_score, count(*) AS row_count FROM train_set GROUP BY ALL"""

INDICATOR_SLOTS = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT id, update_timestamp_utc, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots
FROM {cells("test_set", CATEGORICALS, "id, update_timestamp_utc")} c
LEFT JOIN vocabulary v ON c.feature = v.feature AND c.category IS NOT DISTINCT FROM v.category
GROUP BY id, update_timestamp_utc"""

FEATURE_VECTORS = f"""
SELECT id, update_timestamp_utc,
       [coalesce(slot_values[list_position(slots, slot)], 0) FOR slot IN range(width)] AS features
FROM ({DESIGN_MATRIX}) WHERE split = 'test'"""

HOLDOUT_QUALITY = f"SELECT *, {METRIC_COLUMNS} FROM (SELECT {CONFUSION_COUNTS} FROM {scored(VALID_TEST_ROWS, 'basic')})"
