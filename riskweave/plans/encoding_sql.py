"""DuckDB reference queries for the jobs in ``encoding``."""

from riskweave.plans.terms_sql import (
    COMBINED_SPLITS,
    CATEGORICALS,
    NUMERICS,
    VALID_ROW_FILTER,
    VALID_TRAIN_ROWS,
    cells,
    expand_template,
)


def _vocabulary_sql(relation: str) -> str:
    position = f"""list_position([{expand_template("'$'", CATEGORICALS)}], feature)"""
    return f"""
        SELECT feature, category,
               (row_number() OVER (PARTITION BY feature ORDER BY category NULLS LAST) - 1)::INT AS category_index,
               (row_number() OVER (ORDER BY {position}, category NULLS LAST) - 1)::INT AS slot, count(*) AS row_count
        FROM {cells(relation, CATEGORICALS)} GROUP BY feature, category"""


_ROW_COLUMNS = "split, id, update_timestamp_utc, diagnosis"
_VALID_ROWS = f"(SELECT * FROM {COMBINED_SPLITS} WHERE {VALID_ROW_FILTER})"
ENCODED_CELLS = f"""
WITH vocabulary AS ({_vocabulary_sql(VALID_TRAIN_ROWS)}), encoded AS (
    SELECT {_ROW_COLUMNS}, c.feature, 'cat__' || c.feature || '_' || coalesce(c.category, 'nan') AS column_name, slot,
           1::DOUBLE AS cell_value
    FROM {cells(_VALID_ROWS, CATEGORICALS, _ROW_COLUMNS)} c
    JOIN vocabulary v ON c.feature = v.feature AND c.category IS NOT DISTINCT FROM v.category
    UNION ALL
    SELECT {_ROW_COLUMNS}, feature, 'remainder__' || feature,
           ((SELECT count(*) FROM vocabulary) + list_position([{expand_template("'$'", NUMERICS)}], feature) - 1)::INT, category
    FROM {cells(_VALID_ROWS, NUMERICS, _ROW_COLUMNS)}
)"""

CATEGORY_VOCABULARY = _vocabulary_sql("train_set")

ENCODED_TABLE = f"""{ENCODED_CELLS}
SELECT id, update_timestamp_utc, feature, column_name, cell_value FROM encoded WHERE split = 'test'"""

DESIGN_MATRIX = f"""{ENCODED_CELLS}
SELECT {_ROW_COLUMNS}, (SELECT count(*) + 4 FROM vocabulary)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (cell_value <> 0), []) AS slots,
       coalesce(list(cell_value ORDER BY slot) FILTER (cell_value <> 0), []) AS slot_values
FROM encoded GROUP BY {_ROW_COLUMNS}"""
