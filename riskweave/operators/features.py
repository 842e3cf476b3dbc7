"""Look up stored features by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.joins import salted_join
from riskweave.operators.keys import CONFLICTING, deduplicate_and_flag_conflicts
from riskweave.operators.schemas import forbid_columns, require_columns

LOOKUP_STATUS = "lookup_status"
FOUND = "found"


def prepare_feature_table(
    df: DataFrame, key: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Prepare a feature table for ``look_up``: cast the key to string, deduplicate by key and flag conflicts."""
    require_columns(df, [key, *feature_cols])
    return deduplicate_and_flag_conflicts(
        df.select(F.col(key).cast("string").alias(key), *feature_cols), key
    )


def look_up(
    df: DataFrame, features: DataFrame, key: str, traffic: DataFrame | None = None
) -> DataFrame:
    """Join the features from ``prepare_feature_table`` to every row and add ``lookup_status``.

    The status is ``found``, or the reason the features are null: ``no_key``, ``absent`` or ``conflict``. Join keys are
    compared as strings. See ``salted_join`` for ``traffic``.
    """
    require_columns(df, [key])
    forbid_columns(df, features.drop(key).columns)
    string_key = F.col(key).cast("string")
    status = (
        F.when(F.col(key).isNull(), "no_key")
        .when(F.col(CONFLICTING).isNull(), "absent")
        .when(F.col(CONFLICTING), "conflict")
        .otherwise(FOUND)
    )
    sample_source = (df if traffic is None else traffic).withColumn(key, string_key)
    joined = salted_join(df.withColumn(key, string_key), features, key, sample_source)
    return joined.withColumn(LOOKUP_STATUS, status).drop(CONFLICTING)
