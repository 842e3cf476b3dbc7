"""DuckDB reference queries for the jobs in ``exports``."""

from riskweave.plans.terms_sql import (
    COMBINED_SPLITS,
    LATEST_ROWS,
    DEDUPLICATED_FEATURES,
    STORED_FEATURE_LIST,
)

EXPORT_SETS = f"SELECT * FROM {COMBINED_SPLITS}"

EXPORT_FEATURES = f"""
SELECT * FROM {DEDUPLICATED_FEATURES}
UNION ALL SELECT id, {STORED_FEATURE_LIST} FROM {LATEST_ROWS} ANTI JOIN {DEDUPLICATED_FEATURES} USING (id)"""
