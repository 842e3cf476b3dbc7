"""Write to tables in the session catalog, for downstream consumers that read tables by qualified name.

Write atomicity depends on the catalog's table format. Plain Parquet tables do not enforce key constraints, so keys
are validated before writing.
"""

import uuid

from pyspark.sql import DataFrame

from riskweave.errors import ConfigError, SchemaError
from riskweave.operators.keys import require_unique_key
from riskweave.operators.schemas import conform_to_schema
from riskweave.sources.tables import Table
from riskweave.sources.workspace import Workspace


def export_schema(workspace: Workspace) -> str:
    """Return the configured catalog schema, or create one located under the output directory."""
    if workspace.config.catalog_schema:
        return workspace.config.catalog_schema
    schema = f"riskweave_{uuid.uuid4().hex}"
    workspace.spark.sql(
        f"CREATE SCHEMA {schema} LOCATION :folder",
        {"folder": f"{workspace.output_dir}/{schema}"},
    )
    return schema


def register_table(table: Table, schema: str, replace: bool = False) -> str:
    """Register an output table as an external table in ``schema``, without copying data, and return its qualified name.

    Raise if a different table already has that name, unless ``replace`` is set, in which case the existing table's
    location is switched to this one in a single step. Files at the previous location are left in place.
    """
    spark = table.spark
    df = table.read()
    table_name = f"{schema}.{table.path.rsplit('/', 1)[1]}"
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(
            table_name, table.path, "parquet", df.schema, recursiveFileLookup="true"
        )
        return table_name
    if replace:
        catalog_types = dict(spark.table(table_name).dtypes)
        if mismatched_columns := [
            column
            for column, dtype in df.dtypes
            if catalog_types.get(column, dtype) != dtype
        ]:
            raise SchemaError(
                f"{table_name} declares other types for {', '.join(mismatched_columns)}"
            )
        if new_fields := df.drop(*catalog_types).schema:
            spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({new_fields.toDDL()})")
        spark.sql(
            f"ALTER TABLE {table_name} SET LOCATION :folder", {"folder": table.path}
        )
    spark.catalog.refreshTable(table_name)
    if set(spark.table(table_name).inputFiles()) != set(df.inputFiles()):
        raise ConfigError(
            f"{table_name} is not the table at {table.path}; use its output_dir or another catalog_schema"
        )
    return table_name


def append_to_table(df: DataFrame, table_name: str) -> None:
    """Append rows, matching columns by name. Create the table if it does not exist."""
    df.write.saveAsTable(table_name, mode="append")


def insert_keyed_rows(df: DataFrame, table_name: str, key: str) -> None:
    """Conform ``df`` to an existing table's schema and insert it. Raise if ``key`` would not be unique."""
    target_df = df.sparkSession.table(table_name)
    inserts_df = conform_to_schema(df, target_df.schema)
    require_unique_key(target_df.select(key).union(inserts_df.select(key)), key)
    inserts_df.write.insertInto(table_name)
