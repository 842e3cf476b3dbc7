"""Preprocessing for raw tables: SQL-safe column names, parsed numerics, a binary label and sequential ids."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskweave.columns import ID, UPDATE_TIMESTAMP
from riskweave.config import Roles
from riskweave.errors import SchemaError
from riskweave.functions.names import light_name, quoted, safe_name
from riskweave.functions.values import (
    all_finite,
    binary_label,
    is_number_text,
    null_if_missing,
    invalid_number_reason,
    parse_number,
)
from riskweave.operators.ordered import with_position
from riskweave.operators.schemas import column_type, require_columns

CATEGORICAL_METADATA = {"role": "categorical"}
PROBLEMS = "problems"


def normalize_names(df: DataFrame, light: bool = False) -> DataFrame:
    """Rename all columns with ``safe_name``, or ``light_name`` if ``light``. Raise ``SchemaError`` on collisions."""
    names = [(light_name if light else safe_name)(header) for header in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise SchemaError(f"several columns would be named {', '.join(collisions)}")
    return df.toDF(*names)


def nullify_missing_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens such as ``NA`` and ``None`` with null in the given string columns."""
    return df.withColumns(
        {name: null_if_missing(F.col(quoted(name))) for name in columns}
    )


def widen_numerics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Widen the given numeric columns to 64 bits: integral types to long, all others to double."""
    wide_types = {
        name: "long" if isinstance(column_type(df, name), IntegralType) else "double"
        for name in columns
    }
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast(data_type)
            for name, data_type in wide_types.items()
        }
    )


def coerce_numerics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to 64-bit numeric types. NaN and non-numeric strings become null."""

    def coerce_column(name: str) -> Column:
        value = F.col(quoted(name))
        data_type = column_type(df, name)
        if isinstance(data_type, IntegralType):
            return value.cast("long")
        if isinstance(data_type, NumericType):
            return F.nanvl(value.cast("double"), F.lit(None))
        return parse_number(value.cast("string"))

    return df.withColumns({name: coerce_column(name) for name in columns})


def mark_categoricals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark the given columns as categorical in schema metadata, which Parquet preserves. Values are unchanged."""
    categoricals = {name.lower() for name in columns}
    fields = [
        (
            StructField(field.name, field.dataType, metadata=CATEGORICAL_METADATA)
            if field.name.lower() in categoricals
            else field
        )
        for field in df.schema
    ]
    return df.to(StructType(fields))


def binarize_label(df: DataFrame, roles: Roles) -> DataFrame:
    """Encode the string label as 0 or 1. Other types are rejected, since encoding twice would zero every label."""
    if not isinstance(column_type(df, roles.target), StringType):
        raise SchemaError(f"the label {roles.target} must be a text column")
    return df.withColumn(
        roles.target, binary_label(F.col(roles.target), roles.positive)
    )


def clean(df: DataFrame, roles: Roles, keep: Sequence[str] = ()) -> DataFrame:
    """Return the categoricals, parsed numerics and binary label, then the ``keep`` columns. Supports streaming."""
    require_columns(df, roles.columns)
    selected = mark_categoricals(
        df.selectExpr(*map(quoted, [*roles.columns, *keep])), roles.categoricals
    )
    return binarize_label(coerce_numerics(selected, roles.numerics), roles)


def assign_ids(df: DataFrame, order: Sequence[str], start: int = 0) -> DataFrame:
    """Add a consecutive string ``id`` beginning at ``start``. The ``order`` columns must form a unique sort key."""
    return with_position(df, order, ID).withColumn(
        ID, (F.col(ID) + start).cast("string")
    )


def with_id_from_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``id`` by casting an existing key column to string. Unlike ``assign_ids``, this supports streaming."""
    return df.withColumn(ID, F.col(key).cast("string"))


def preprocess(
    df: DataFrame, roles: Roles, order: Sequence[str], start: int = 0
) -> DataFrame:
    """Normalize column names, clean the role columns, assign ids by ``order`` and drop all other columns."""
    return assign_ids(clean(normalize_names(df), roles, keep=order), order, start).drop(
        *order
    )


def stamp(df: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add the load timestamp column. ``timestamp`` defaults to the start time of the query or micro-batch."""
    return df.withColumn(
        UPDATE_TIMESTAMP, F.current_timestamp() if timestamp is None else timestamp
    )


def infer_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the given string columns whose non-null values are all numeric. Runs one full scan."""
    non_numeric_counts = df.agg(
        *(F.count_if(~is_number_text(F.col(quoted(name)))) for name in columns)
    ).first()
    return [
        name
        for name, count in zip(columns, non_numeric_counts, strict=True)
        if count == 0
    ]


def roles_from_types(
    df: DataFrame, label_roles: Roles, ignore: Sequence[str] = ()
) -> Roles:
    """Infer categorical (string) and numeric roles from the schema. Only the target comes from ``label_roles``."""
    fields = [
        field
        for field in df.schema
        if field.name not in (label_roles.target, ID, *ignore)
    ]
    return replace(
        label_roles,
        categoricals=tuple(
            field.name for field in fields if isinstance(field.dataType, StringType)
        ),
        numerics=tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ),
    )


def usable_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """Filter to rows whose numerics are all finite, so a model can use them without imputation."""
    return df.filter(all_finite(roles.numerics))


def with_validation_problems(
    df: DataFrame, numerics: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Add ``problems``: a (column_name, problem) struct for each invalid numeric and each null required column."""
    checks = {name: invalid_number_reason(F.col(name)) for name in numerics}
    checks |= {name: F.when(F.col(name).isNull(), "null") for name in required}
    results = [
        F.struct(F.lit(name).alias("column_name"), check.alias("problem"))
        for name, check in checks.items()
    ]
    return df.withColumn(
        PROBLEMS,
        F.filter(F.array(*results), lambda result: result["problem"].isNotNull()),
    )
