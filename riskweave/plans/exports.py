"""Jobs that export tables to the catalog for downstream consumers to read by qualified name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.operators.sides import union_splits
from riskweave.plans.feature_table import (
    get_latest_features,
    read_deduplicated_features,
)
from riskweave.sources.catalog import append_to_table, export_schema, insert_keyed_rows
from riskweave.sources.workspace import Workspace

__all__ = ["export_features", "export_sets"]


def export_sets(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Append missing rows to the catalog copies of the train and test tables, creating the copies if needed."""
    workspace = Workspace(spark, source, config)
    schema = export_schema(workspace)

    def export_table(name: str) -> DataFrame:
        source_df = workspace.read(name)
        target = f"{schema}.{name}"
        if not spark.catalog.tableExists(target):
            append_to_table(source_df, target)
        elif not (
            missing_df := _find_missing_rows(source_df, spark.table(target))
        ).isEmpty():
            append_to_table(missing_df, target)
        return spark.table(target)

    return union_splits(
        export_table(config.tables.train), export_table(config.tables.test)
    )


def export_features(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Create a catalog copy of the feature table if needed, and insert any loaded patients missing from it."""
    workspace = Workspace(spark, source, config)
    target = f"{export_schema(workspace)}.{config.tables.features}"
    if not spark.catalog.tableExists(target):
        append_to_table(read_deduplicated_features(workspace), target)
    insert_keyed_rows(
        get_latest_features(workspace).join(spark.table(target), ID, "anti"), target, ID
    )
    return spark.table(target)


def _find_missing_rows(rows: DataFrame, copy: DataFrame) -> DataFrame:
    """Return rows missing from ``copy``, anti-joining only the loads from the first id checksum mismatch onward."""
    source_checksums, target_checksums = (
        df.groupBy(UPDATE_TIMESTAMP).agg(F.bit_xor(F.xxhash64(ID)))
        for df in (rows, copy)
    )
    first_mismatch_micros = (
        source_checksums.subtract(target_checksums)
        .agg(F.unix_micros(F.min(UPDATE_TIMESTAMP)))
        .first()[0]
    )
    is_recent = F.col(UPDATE_TIMESTAMP) >= F.timestamp_micros(
        F.lit(first_mismatch_micros).cast("long")
    )
    return rows.filter(is_recent).join(
        copy.filter(is_recent), [ID, UPDATE_TIMESTAMP], "anti"
    )
