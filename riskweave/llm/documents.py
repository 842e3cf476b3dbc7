"""Input helpers for cross-document operators on tables whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.errors import ConfigError
from riskweave.functions.names import quoted
from riskweave.operators.joins import adaptive_broadcast_join


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each id, breaking ties on the remaining columns.

    Rows with a null id are all kept. Only the ids are shuffled unless there are duplicates.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if not non_null_df.groupBy(id_col).count().filter("count > 1").count():
        return df
    row = F.struct(*map(quoted, df.columns))
    deduped_df = non_null_df.groupBy(id_col).agg(
        F.max_by(row, F.struct(content_col, F.to_json(row))).alias("greatest")
    )
    return deduped_df.select("greatest.*").union(df.filter(F.col(id_col).isNull()))


def select_valid_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()


def exclude_keys(docs: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``join_key`` with ``keys_df``, a single column of distinct keys, preserving all columns."""
    keyed_df = docs.select(
        join_key.alias("key"), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    joined_df = adaptive_broadcast_join(
        keyed_df, keys_df.toDF("key").withColumn("unwanted", F.lit(True)), "key"
    )
    return joined_df.filter("unwanted IS NULL").select("row.*")


def require_positive(**settings: float) -> None:
    """Raise ``ConfigError`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ConfigError(f"{name} must be positive, not {value}")
