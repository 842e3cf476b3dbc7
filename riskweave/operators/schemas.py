"""Schema validation for job and model inputs. None of these checks reads any rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from riskweave.errors import SchemaError


def column_type(df: DataFrame, name: str) -> DataType | None:
    """Return the column's data type, or None if it is missing. Matching is case-insensitive, as in Spark."""
    return next(
        (field.dataType for field in df.schema if field.name.lower() == name.lower()),
        None,
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the given columns is missing."""
    missing = [name for name in columns if column_type(df, name) is None]
    if missing:
        raise SchemaError(f"the input lacks these columns: {', '.join(missing)}")


def forbid_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if a column that is about to be added already exists."""
    present = [name for name in columns if column_type(df, name) is not None]
    if present:
        raise SchemaError(f"the input already has these columns: {', '.join(present)}")


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has an incompatible type."""
    require_columns(df, expected.names)
    actual_types = {field.name: column_type(df, field.name) for field in expected}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaError(
            f"the input has columns of the wrong type: {'; '.join(mismatches)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    require_schema(df, schema)
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Accept any numeric type for a double, and an integer for any integer type or a string key or category code."""
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType)
    if isinstance(expected, StringType):
        return isinstance(actual, StringType | IntegralType)
    return actual == expected
