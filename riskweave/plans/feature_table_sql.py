"""DuckDB reference queries for the jobs in ``feature_table``."""

from riskweave.plans.terms_sql import (
    LATEST_UPDATES,
    LATEST_ROWS,
    LIFESTYLE_SCORE_EXPR,
    DEDUPLICATED_FEATURES,
    STORED_FEATURES,
    STORED_FEATURE_LIST,
    UPDATES,
    cells,
    diff_snapshots,
    expand_template,
)

PUBLISH_FEATURE_TABLE = f"SELECT id, {STORED_FEATURE_LIST} FROM {LATEST_ROWS}"

FEATURE_CHANGE_FEED = diff_snapshots(
    DEDUPLICATED_FEATURES, LATEST_ROWS, STORED_FEATURES
)

CLEAN_FEATURE_TABLE = f"SELECT * FROM {DEDUPLICATED_FEATURES}"

MERGE_FEATURE_UPDATES = f"""
SELECT id, {STORED_FEATURE_LIST}, changed_at FROM {LATEST_UPDATES} WHERE NOT is_deleted
UNION ALL SELECT id, {STORED_FEATURE_LIST}, NULL FROM {DEDUPLICATED_FEATURES} ANTI JOIN feature_updates USING (id)"""

MERGED_FEATURE_CHANGES = diff_snapshots(
    DEDUPLICATED_FEATURES, f"({MERGE_FEATURE_UPDATES})", STORED_FEATURES
)

BACKFILL_FEATURE_COLUMNS = f"""
SELECT * FROM {DEDUPLICATED_FEATURES}
LEFT JOIN (SELECT id, hypertension, {LIFESTYLE_SCORE_EXPR} AS healthy_lifestyle_score FROM {LATEST_ROWS}) USING (id)"""

FEATURE_KEY_VIOLATIONS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT [{STORED_FEATURE_LIST}]) AS variants, variants > 1 AS conflicting
FROM patient_features GROUP BY id HAVING count(*) > 1"""

FEATURE_STATUS_HISTORY = f"""
WITH instants AS (
    SELECT * FROM {UPDATES} QUALIFY update_id = max(update_id) OVER (PARTITION BY id, changed_at)
), turns AS (
    SELECT * FROM instants WINDOW w AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER w OR {expand_template("$ IS DISTINCT FROM lag($) OVER w", STORED_FEATURES, " OR ")}
)
SELECT id, {STORED_FEATURE_LIST}, changed_at AS valid_from,
       (SELECT min(changed_at) FROM turns later WHERE later.id = t.id AND later.changed_at > t.changed_at) AS valid_to
FROM turns t WHERE NOT is_deleted"""

_FEATURE_HISTORY = f"(SELECT * FROM {UPDATES} UNION ALL BY NAME SELECT *, false AS is_deleted FROM {DEDUPLICATED_FEATURES})"

STATUS_TRANSITIONS = f"""
WITH pairs AS (
    SELECT id, feature, lag(category) OVER w AS from_value, category AS to_value
    FROM {cells(_FEATURE_HISTORY, STORED_FEATURES, "id, changed_at, update_id, is_deleted")}
    WINDOW w AS (PARTITION BY id, feature ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY NOT is_deleted AND NOT lag(is_deleted) OVER w
)
SELECT feature, from_value, to_value, count(*) AS transitions, count(DISTINCT id) AS patients
FROM pairs WHERE from_value IS DISTINCT FROM to_value GROUP BY ALL"""
