"""Jobs that inspect delivered CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import SCREENING, Config
from riskweave.operators import deliveries
from riskweave.sources.workspace import Workspace

__all__ = [
    "csv_delivery_audit",
    "csv_infer_schema",
    "csv_scan_missing_tokens",
    "normalize_headers",
]


def normalize_headers(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the lightly normalized and SQL-safe names of each CSV header, and flag name collisions."""
    lines = Workspace(spark, source, config).read_delivered_lines()
    return deliveries.header_fields(deliveries.read_headers(lines))


def csv_delivery_audit(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Check each delivered file for the configured columns, and count its valid and malformed lines."""
    return deliveries.audit_files(
        Workspace(spark, source, config).read_delivered_lines(), config.roles.columns
    )


def csv_infer_schema(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Infer each delivered file's column types from all values, and derive column roles from those types."""
    role = (
        F.when(F.col("column_name") == config.roles.target, "target")
        .when(F.col("data_type") == "string", "categorical")
        .otherwise("numeric")
    )
    lines = Workspace(spark, source, config).read_delivered_lines()
    return deliveries.infer_field_types(lines).withColumn("column_role", role)


def csv_scan_missing_tokens(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Parse well-formed CSV lines into fields regardless of schema, converting tokens such as NA to null."""
    return deliveries.nullify_missing_fields(
        Workspace(spark, source, config).read_delivered_lines()
    )
