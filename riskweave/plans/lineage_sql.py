"""DuckDB SQL reference queries for the jobs in ``lineage``."""

from riskweave.plans.terms_sql import (
    COMBINED_SPLITS,
    FEATURE_LIST,
    FEATURES,
    expand_template,
)

TRAINING_DATA_AS_OF = f"""
SELECT run_id, {FEATURE_LIST}, diagnosis, id, update_timestamp_utc
FROM train_set, (SELECT * FROM model_runs WHERE model_name = 'basic' ORDER BY started_at DESC, run_id DESC LIMIT 1)
WHERE update_timestamp_utc <= data_cutoff"""

RUN_DATA_LINEAGE = """
SELECT run_id, model_name, data_cutoff,
       (SELECT count(*) FROM train_set WHERE update_timestamp_utc <= data_cutoff) AS train_rows,
       (SELECT count(*) FROM test_set WHERE update_timestamp_utc <= data_cutoff) AS test_rows,
       (SELECT count(DISTINCT id) FROM train_set WHERE update_timestamp_utc <= data_cutoff) AS train_ids,
       (SELECT count(*) FROM train_set WHERE update_timestamp_utc <= data_cutoff AND diagnosis = 1) AS train_positives,
       (SELECT count(DISTINCT id) FROM train_set a JOIN test_set b USING (id)
        WHERE a.update_timestamp_utc <= data_cutoff AND b.update_timestamp_utc <= data_cutoff) AS shared_ids,
       (SELECT count(*) FROM train_set WHERE update_timestamp_utc > data_cutoff) AS newer_train_rows
FROM model_runs"""

SPLIT_SHAPES = f"""
SELECT split, update_timestamp_utc, count(*) AS row_count, count(*) FILTER (diagnosis = 1) AS positives,
       (sum(count(*)) OVER (PARTITION BY split ORDER BY update_timestamp_utc))::BIGINT AS total_rows, 27 AS column_count
FROM {COMBINED_SPLITS} GROUP BY split, update_timestamp_utc"""

SPLIT_ID_OVERLAP = f"""
SELECT id, count(DISTINCT a.update_timestamp_utc) AS train_rows, count(DISTINCT b.update_timestamp_utc) AS test_rows,
       greatest(min(a.update_timestamp_utc), min(b.update_timestamp_utc)) AS overlap_since,
       bool_or({expand_template("a.$ IS NOT DISTINCT FROM b.$", FEATURES, " AND ")}) AS same_features
FROM train_set a JOIN test_set b USING (id) GROUP BY id"""
