"""Impute missing numerics with values learned from the training data. Null, NaN and infinities count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.values import all_finite, finite_or_null
from riskweave.operators.profiling import numeric_profile
from riskweave.operators.schemas import require_columns

FILLED_COLUMNS = "filled_columns"


def median_fill_values(train_df: DataFrame, numerics: Sequence[str]) -> DataFrame:
    """Return each numeric's ``column_name`` and its exact median as ``fill_value`` (null if all values are missing)."""
    return numeric_profile(train_df, numerics).select(
        "column_name", F.col("q50").alias("fill_value")
    )


def fill_missing(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Cast numerics to double, impute missing values and list the imputed columns in ``filled_columns``.

    If a column has no fill value, its missing values become null and it is not listed. Supports streaming.
    """
    fill_map = dict(sorted(fill_values.collect()))
    require_columns(df, fill_map)
    filled_names = (
        F.when(~all_finite([name]), name)
        for name, value in fill_map.items()
        if value is not None
    )
    imputed = {
        name: F.coalesce(finite_or_null(name), F.lit(value))
        for name, value in fill_map.items()
    }
    return df.withColumns(
        {
            **imputed,
            FILLED_COLUMNS: F.array_compact(
                F.array(*filled_names).cast("array<string>")
            ),
        }
    )
