"""DuckDB reference queries for the jobs in ``exploration`` that produce exact results."""

from riskweave.plans.terms_sql import (
    COMBINED_SPLITS,
    CATEGORICALS,
    NUMERICS,
    cells,
    is_number,
    number,
    union_for_each,
)

PROFILE_NUMERIC = union_for_each(
    f"""
    SELECT '$' AS column_name, count(x) AS value_count, count(*) - count(x) AS missing_count, avg(x) AS mean,
           stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {number("$")} AS parsed, CASE WHEN isfinite(parsed) THEN parsed END AS x FROM intake_records)""",
    NUMERICS,
)

PROFILE_CATEGORICAL = union_for_each(
    """
    SELECT '$' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
           first($ ORDER BY n DESC, $) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT $, count(*) AS n FROM intake_records WHERE $ IS NOT NULL GROUP BY $)""",
    [*CATEGORICALS, "diagnosis", "notes"],
)

COERCION_LOSSES = f"""
SELECT feature AS column_name, category AS raw_text, count(*) AS row_count, min(record_id) AS first_record_id
FROM {cells("intake_records", [*NUMERICS, "diagnosis"], "record_id")}
WHERE if(feature = 'diagnosis', coalesce(category, '') NOT IN ('Yes', 'No'), NOT {is_number("category")})
GROUP BY ALL"""

DIAGNOSIS_RATE_BY_CATEGORY = f"""
SELECT feature, category,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       avg(diagnosis) FILTER (split = 'train') AS train_rate, avg(diagnosis) FILTER (split = 'test') AS test_rate,
       avg(diagnosis) FILTER (split = 'train') / (SELECT nullif(avg(diagnosis), 0) FROM train_set) AS lift
FROM {cells(COMBINED_SPLITS, CATEGORICALS, "split, diagnosis")} GROUP BY feature, category"""
