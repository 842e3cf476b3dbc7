"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules, using the default configuration.

The queries express each job's expected output as directly as possible, using windows, range joins and cross joins that
would not scale. They share no logic with the Spark code, so they validate it independently.
"""

from collections.abc import Iterable, Sequence

from riskweave.config import SCREENING
from riskweave.functions.values import MISSING_TOKENS

CATEGORICALS = SCREENING.roles.categoricals
NUMERICS = SCREENING.roles.numerics
FEATURES = SCREENING.roles.features
ROLE_COLUMNS = SCREENING.roles.columns
STORED_FEATURES = SCREENING.features.stored
SUPPLIED_CATEGORICALS = SCREENING.supplied_roles.categoricals


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def union_for_each(template: str, names: Iterable[str]) -> str:
    """Render the query template for each name and combine the queries with ``UNION ALL``."""
    return expand_template(template, names, " UNION ALL ")


def is_number(expr: str) -> str:
    """Build a predicate that checks whether a string expression is numeric."""
    pattern = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"
    return f"regexp_full_match(trim({expr}, ' '), '{pattern}')"


def number(expr: str) -> str:
    """Build an expression that casts a string to a double, or null if it is not numeric."""
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


def grade_score(expr: str) -> str:
    """Build an expression that ordinal-encodes a Low/Medium/High value."""
    return f"CASE {expr} WHEN 'Low' THEN 0 WHEN 'High' THEN 10 ELSE 5 END"


def probability(margin: str = "margin") -> str:
    """Build the sigmoid expression for the positive-class probability."""
    return f"1 / (1 + exp(-{margin}))"


def prediction_columns(margin: str = "margin") -> str:
    """Build the probability and prediction columns with their standard aliases."""
    return f"{probability(margin)} AS positive_diagnosis_probability, ({margin} > 0)::BIGINT AS prediction"


MISSING_TOKEN_LIST = expand_template("'$'", MISSING_TOKENS)
STORED_FEATURE_LIST = ", ".join(STORED_FEATURES)
FEATURE_LIST = ", ".join(FEATURES)
VALID_ROW_FILTER = (
    f"coalesce({expand_template('isfinite($::DOUBLE)', NUMERICS, ' AND ')}, false)"
)
LIFESTYLE_SCORE_EXPR = grade_score("physical_activity_level")
LABEL_EXPR = "coalesce(diagnosis = 'Yes', false)::BIGINT"
CLEANED_COLUMNS = f"{', '.join(CATEGORICALS)}, {expand_template(number('$') + ' AS $', NUMERICS)}, {LABEL_EXPR} AS diagnosis"

COMBINED_SPLITS = "(SELECT *, 'train' AS split FROM train_set UNION ALL BY NAME SELECT *, 'test' AS split FROM test_set)"
LATEST_ROWS = f"""(
    SELECT * FROM {COMBINED_SPLITS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_timestamp_utc DESC, split DESC) = 1)"""
VALID_TRAIN_ROWS = f"(SELECT * FROM train_set WHERE {VALID_ROW_FILTER})"
VALID_TEST_ROWS = f"(SELECT * FROM test_set WHERE {VALID_ROW_FILTER})"

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM score_requests)"
DEDUPLICATED_FEATURES = """(
    SELECT * FROM (SELECT DISTINCT * FROM patient_features) QUALIFY count(*) OVER (PARTITION BY id) = 1)"""
UPDATES = f"""(
    SELECT DISTINCT update_id, id, changed_at, change_type = 'delete' AS is_deleted,
           {expand_template("CASE WHEN change_type <> 'delete' THEN $ END AS $", STORED_FEATURES)}
    FROM feature_updates)"""
LATEST_UPDATES = f"""(
    SELECT * FROM {UPDATES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)"""

CONFUSION_COUNTS = """
    count(*) FILTER (diagnosis = 1 AND margin > 0) AS tp, count(*) FILTER (diagnosis <> 1 AND margin > 0) AS fp,
    count(*) FILTER (diagnosis = 1 AND margin <= 0) AS fn, count(*) FILTER (diagnosis <> 1 AND margin <= 0) AS tn"""
METRIC_COLUMNS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# Contribution of weight row ``w`` to the margin of data row ``r``.
WEIGHTED_TERM = f"""w.weight * CASE w.feature
    WHEN 'intercept' THEN 1
    WHEN 'healthy_lifestyle_score' THEN {grade_score("r.physical_activity_level")}
    {expand_template("WHEN '$' THEN r.$::DOUBLE", NUMERICS, " ")}
    {expand_template("WHEN '$' THEN (r.$ IS NOT DISTINCT FROM w.category)::INT", CATEGORICALS, " ")}
    ELSE 0 END"""


def weights(model_name: str, age: int = 1) -> str:
    """Build a subquery for a model version's weights. ``age`` is 1 for the latest version, 2 for the previous one."""
    return f"""(
        SELECT * FROM model_weights WHERE model_name = '{model_name}'
        QUALIFY dense_rank() OVER (ORDER BY model_version DESC) = {age})"""


def scored(relation: str, model_name: str, age: int = 1) -> str:
    """Build a subquery that adds a ``margin`` column, which is null for invalid rows."""
    return f"""(
        WITH r AS MATERIALIZED (SELECT *, row_number() OVER () AS serial FROM {relation}),
             m AS (SELECT serial, sum({WEIGHTED_TERM}) AS margin FROM r, {weights(model_name, age)} w WHERE {VALID_ROW_FILTER} GROUP BY serial)
        SELECT * EXCLUDE (serial) FROM r LEFT JOIN m USING (serial))"""


def feature_effects(model_name: str) -> str:
    """Build a subquery with one row per valid test row and feature, with ``margin`` and the feature's ``effect``."""
    return f"""(
        SELECT *, term - avg(term) OVER (PARTITION BY feature) AS effect FROM (
            SELECT id, update_timestamp_utc, diagnosis, margin, f.feature, coalesce(sum({WEIGHTED_TERM}), 0) AS term
            FROM {scored(VALID_TEST_ROWS, model_name)} r,
                 (SELECT unnest([{expand_template("'$'", FEATURES)}]) AS feature) f
                 LEFT JOIN {weights(model_name)} w ON f.feature = w.feature
            GROUP BY ALL))"""


def looked_up(relation: str) -> str:
    """Build a subquery that left-joins the stored features on ``id``."""
    return f"(SELECT * FROM {relation} LEFT JOIN {DEDUPLICATED_FEATURES} USING (id))"


def cells(relation: str, columns: Iterable[str], keep: str = "1 AS one") -> str:
    """Build a subquery that unpivots ``columns`` into ``feature`` and ``category`` pairs."""
    union_sql = union_for_each(
        f"SELECT {keep}, '$' AS feature, $ AS category FROM source", columns
    )
    return f"(WITH source AS MATERIALIZED (SELECT * FROM {relation}) {union_sql})"


def diff_snapshots(old_snapshot: str, new_snapshot: str, columns: Sequence[str]) -> str:
    """Build a query for the change data feed between two snapshots of the feature table."""
    change_condition = expand_template("o.$ IS DISTINCT FROM n.$", columns, " OR ")
    return f"""
        WITH o AS (SELECT id, {expand_template("$", columns)} FROM {old_snapshot}), n AS (SELECT id, {expand_template("$", columns)} FROM {new_snapshot})
        SELECT n.*, 'insert' AS _change_type FROM n ANTI JOIN o USING (id)
        UNION ALL SELECT o.*, 'delete' FROM o ANTI JOIN n USING (id)
        UNION ALL SELECT o.*, 'update_preimage' FROM o JOIN n ON o.id = n.id WHERE {change_condition}
        UNION ALL SELECT n.*, 'update_postimage' FROM o JOIN n ON o.id = n.id WHERE {change_condition}"""
