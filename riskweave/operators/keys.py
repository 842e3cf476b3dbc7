"""Deduplication by key and key uniqueness checks.

These operators use aggregations rather than windows, so partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.errors import KeyViolationError
from riskweave.operators.joins import adaptive_broadcast_join

CONFLICTING = "conflicting"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``. All values, including nulls, come from that row."""
    values = F.struct(*df.drop(*keys).columns)
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def deduplicate_and_flag_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per key and add a ``conflicting`` flag.

    Duplicates are compared with null-safe equality. A key whose rows differ is flagged as conflicting and its values
    are set to null, because there is no way to tell which row is correct.
    """
    value_cols = df.drop(key).columns
    values = F.struct(*value_cols)
    min_max = df.groupBy(key).agg(
        F.min(values).alias("_lowest"), F.max(values).alias("_highest")
    )
    all_equal = F.col("_lowest") == F.col("_highest")
    return min_max.select(
        key,
        *(F.when(all_equal, F.col("_lowest")[name]).alias(name) for name in value_cols),
        (~all_equal).alias(CONFLICTING),
    )


def drop_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per key, dropping keys with conflicting rows."""
    return (
        deduplicate_and_flag_conflicts(df, key)
        .filter(~F.col(CONFLICTING))
        .drop(CONFLICTING)
    )


def unusable_rows(df: DataFrame, deduplicated: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with a null or conflicting key, along with its ``row_count``.

    ``deduplicated`` is the output of ``deduplicate_and_flag_conflicts``.
    """
    flagged = adaptive_broadcast_join(
        df, deduplicated.filter(CONFLICTING).select(key, CONFLICTING), key
    )
    invalid_rows = flagged.filter(F.col(CONFLICTING) | F.col(key).isNull())
    return invalid_rows.groupBy(*df.columns).agg(F.count("*").alias("row_count"))


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null keys with their total and distinct row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variants"))
        .filter((F.col("row_count") > 1) | F.col(key).isNull())
        .withColumn(CONFLICTING, F.col("variants") > 1)
    )


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``KeyViolationError``, with a few examples, unless the key is unique and non-null."""
    examples = [row[0] for row in find_key_violations(df.select(key), key).take(5)]
    if examples:
        raise KeyViolationError(
            f"{key} must be unique and non-null, but is not for {examples}"
        )
