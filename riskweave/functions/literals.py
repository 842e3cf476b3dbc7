"""Helpers for converting small Python values to Spark literals and DataFrames.

Every ``Column`` operation is a Py4J call, so expressions with one term per feature or weight are cheaper to build as
SQL strings and parse once.
"""

import json
import math
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# Spark's default JSON timestamp formats only have millisecond precision.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a list or dict to a single array or map literal.

    The optimiser constant-folds the JSON into a literal; ``F.lit`` would make one Py4J call per element.
    """
    return F.from_json(
        F.lit(json.dumps(value)),
        data_type,
        {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"},
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame from Python rows via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sql_text(text: str) -> str:
    """Format a Spark SQL string literal, hex-encoding unsafe strings to bypass escaping and variable substitution."""
    if text.isprintable() and not set(text) & set("'\\$"):
        return f"'{text}'"
    return f"string(X'{text.encode().hex()}')"


def sql_number(number: float) -> str:
    """Format a number as a lossless Spark SQL literal: an integer for an ``int``, otherwise a double."""
    if isinstance(number, int):
        return f"{number:d}"
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"
