"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``monitoring``."""

from riskweave.plans.terms_sql import (
    CATEGORICALS,
    NUMERICS,
    DISTINCT_REQUESTS,
    STORED_FEATURES,
    STORED_FEATURE_LIST,
    SUPPLIED_CATEGORICALS,
    VALID_TEST_ROWS,
    cells,
    expand_template,
    looked_up,
    probability,
    scored,
)

VALIDATE_SCORING_INPUT = f"""
SELECT request_id, feature AS column_name,
       CASE WHEN category IS NULL THEN 'null' WHEN isnan(category) THEN 'nan' ELSE 'infinite' END AS problem
FROM {cells(DISTINCT_REQUESTS, NUMERICS, "request_id")} WHERE isfinite(category) IS NOT TRUE
UNION ALL SELECT request_id, 'id', 'null' FROM {DISTINCT_REQUESTS} WHERE id IS NULL"""

UNSEEN_CATEGORIES = f"""
WITH checked AS (
    SELECT 'test_set' AS source_table, * FROM {cells("test_set", CATEGORICALS)}
    UNION ALL SELECT 'score_requests', * FROM {cells(DISTINCT_REQUESTS, SUPPLIED_CATEGORICALS)}
), counted AS (
    SELECT source_table, feature, category, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_table, feature) AS share
    FROM checked GROUP BY source_table, feature, category
)
SELECT * FROM counted c
ANTI JOIN {cells("train_set", CATEGORICALS)} t
ON c.feature = t.feature AND c.category IS NOT DISTINCT FROM t.category"""

_WEEK_START = (
    "date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start"
)


def _weekly_shares(columns: tuple[str, ...], condition: str) -> str:
    """Build SQL for each value's relative frequency in weekly requests (``p``) and in the train table (``q``)."""
    return f"""(
        SELECT week_start, feature, category,
               sum(a) / nullif(sum(sum(a)) OVER (PARTITION BY week_start, feature), 0) AS p,
               sum(b) / nullif(sum(sum(b)) OVER (PARTITION BY week_start, feature), 0) AS q
        FROM (
            SELECT week_start, feature, category, 1 AS a, 0 AS b FROM {cells(DISTINCT_REQUESTS, columns, _WEEK_START)}
            UNION ALL SELECT week_start, feature, category, 0, 1 FROM {cells("train_set", columns)}, weeks
        ) WHERE {condition} GROUP BY week_start, feature, category)"""


REQUEST_DRIFT = f"""
WITH weeks AS (SELECT {_WEEK_START}, count(*) AS requests FROM {DISTINCT_REQUESTS} GROUP BY ALL), distances AS (
    SELECT week_start, feature, sum(abs(p - q)) / 2 AS distance FROM {_weekly_shares(SUPPLIED_CATEGORICALS, "true")} GROUP BY ALL
    UNION ALL
    SELECT week_start, feature, max(abs(gap)) FROM (
        SELECT *, sum(p - q) OVER (PARTITION BY week_start, feature ORDER BY category) AS gap
        FROM {_weekly_shares(NUMERICS, "isfinite(category)")}
    ) GROUP BY ALL
)
SELECT week_start, feature, requests, distance
FROM (SELECT *, unnest([{expand_template("'$'", SUPPLIED_CATEGORICALS + NUMERICS)}]) AS feature FROM weeks)
LEFT JOIN distances USING (week_start, feature)"""

TRAINING_SERVING_SKEW = f"""
SELECT id, update_timestamp_utc, {expand_template("(o.$ IS DISTINCT FROM s.$)::INT", STORED_FEATURES, " + ")} AS differing_features,
       {probability("o.margin")} AS own_probability, {probability("s.margin")} AS served_probability,
       (o.margin > 0) <> (s.margin > 0) AS flipped
FROM {scored(VALID_TEST_ROWS, "lookup")} o
JOIN {scored(looked_up(f"(SELECT * EXCLUDE ({STORED_FEATURE_LIST}) FROM test_set)"), "lookup")} s
USING (id, update_timestamp_utc)
WHERE differing_features > 0"""

PREDICTION_FLIPS = f"""
SELECT request_id, n.id, {probability("o.margin")} AS old_probability, {probability("n.margin")} AS new_probability,
       (n.margin > 0)::BIGINT AS new_prediction
FROM {scored(looked_up(DISTINCT_REQUESTS), "lookup", age=2)} o JOIN {scored(looked_up(DISTINCT_REQUESTS), "lookup")} n USING (request_id)
WHERE (o.margin > 0) <> (n.margin > 0)"""
