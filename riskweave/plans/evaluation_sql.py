"""DuckDB reference queries for the jobs in ``evaluation``."""

from riskweave.plans.terms_sql import (
    CATEGORICALS,
    CONFUSION_COUNTS,
    FEATURES,
    METRIC_COLUMNS,
    NUMERICS,
    WEIGHTED_TERM,
    VALID_TEST_ROWS,
    cells,
    expand_template,
    feature_effects,
    probability,
    scored,
    weights,
)

_BASIC_SCORED = scored(VALID_TEST_ROWS, "basic")
_CUSTOM_SCORED = scored(VALID_TEST_ROWS, "custom")
_METRIC_NAMES = ('"precision"', "recall", "f1")

CLASSIFICATION_REPORT = f"""
WITH counts AS (SELECT {CONFUSION_COUNTS} FROM {_BASIC_SCORED}), classes AS (
    SELECT entry, {METRIC_COLUMNS}, tp + fn AS support
    FROM (SELECT '1' AS entry, tp, fp, fn FROM counts UNION ALL SELECT '0', tn, fn, fp FROM counts)
), overall AS (SELECT tp + fp + fn + tn AS n, coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy FROM counts)
SELECT * FROM classes
UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, n FROM overall
UNION ALL SELECT 'macro avg', {expand_template("avg($)", _METRIC_NAMES)}, sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', {expand_template("coalesce(sum($ * support) / nullif(sum(support), 0), 0)", _METRIC_NAMES)},
                 sum(support)::BIGINT FROM classes"""

METRICS_BY_SEGMENT = f"""
SELECT *, {METRIC_COLUMNS}
FROM (SELECT feature, category, {CONFUSION_COUNTS} FROM {cells(_BASIC_SCORED, CATEGORICALS, "diagnosis, margin")} GROUP BY ALL)"""

THRESHOLD_SWEEP = f"""
SELECT *, {METRIC_COLUMNS} FROM (
    SELECT threshold_pct::INT AS threshold_pct, {CONFUSION_COUNTS} FROM (
        SELECT threshold_pct, diagnosis, {probability()} - threshold_pct / 100 AS margin
        FROM range(1, 100) t(threshold_pct) LEFT JOIN {_CUSTOM_SCORED} ON true
    ) GROUP BY ALL
)"""

RANKING_QUALITY = f"""
WITH s AS MATERIALIZED (SELECT diagnosis = 1 AS positive, margin, round(margin, 9) AS level FROM {_CUSTOM_SCORED})
SELECT count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (SELECT avg((sign(p.level - n.level) + 1) / 2) FROM s p, s n WHERE p.positive AND NOT n.positive) AS roc_auc,
       avg(share) FILTER (positive) AS average_precision,
       avg(ln(1 + exp(if(positive, -margin, margin)))) AS log_loss
FROM (SELECT *, avg(positive::INT) OVER (ORDER BY level DESC) AS share FROM s)"""

PROBABILITY_CALIBRATION = f"""
SELECT least(floor(10 * ({probability()})), 9)::INT AS band, count(*) AS row_count,
       count(*) FILTER (diagnosis = 1) AS positives, avg({probability()}) AS mean_probability,
       avg(diagnosis) AS observed_rate
FROM {_CUSTOM_SCORED} GROUP BY band"""

COMPARE_MODEL_VERSIONS = f"""
WITH margins AS (
    SELECT model_name, model_version, id, update_timestamp_utc, diagnosis, sum({WEIGHTED_TERM}) AS margin
    FROM model_weights w LEFT JOIN {VALID_TEST_ROWS} r ON true GROUP BY ALL
)
SELECT *, {METRIC_COLUMNS} FROM (SELECT model_name, model_version, {CONFUSION_COUNTS} FROM margins GROUP BY ALL)"""

FEATURE_IMPORTANCE = f"""
SELECT feature, avg(abs(effect)) AS mean_absolute_effect,
       avg(ln(1 + exp(wrong * (margin - effect))) - ln(1 + exp(wrong * margin))) AS log_loss_gain
FROM (SELECT *, 1 - 2 * diagnosis AS wrong FROM {feature_effects("basic")}) GROUP BY feature"""

RANK_COEFFICIENTS = f"""
WITH named AS (
    SELECT *, if(feature IN ({expand_template("'$'", NUMERICS)}), 'remainder__' || feature,
                 'cat__' || feature || '_' || coalesce(category, 'nan')) AS column_name
    FROM {weights("basic")} WHERE feature IN ({expand_template("'$'", FEATURES)})
), ranked AS (SELECT *, (row_number() OVER (ORDER BY weight, column_name))::INT AS ordinal FROM named)
SELECT ordinal, column_name, weight AS coefficient, count(r.id) FILTER (CASE feature
           {expand_template("WHEN '$' THEN isfinite(r.$::DOUBLE)", NUMERICS, " ")}
           {expand_template("WHEN '$' THEN r.$ IS NOT DISTINCT FROM category", CATEGORICALS, " ")} END) AS train_rows
FROM ranked LEFT JOIN train_set r ON true WHERE ordinal <= 80 GROUP BY ALL"""
