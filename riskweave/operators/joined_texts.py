"""Pack many short string columns into one to reduce shuffle size.

In a shuffled row, each string takes eight bytes for its offset and length and is padded to a multiple of eight. For
values such as ``Yes`` and ``Low`` this overhead dominates, so packing more than halves the data to shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskweave.functions.names import quoted

SEPARATOR = "\x1f"
NULL_MARKER = "\x1e"

_PACKED_COLUMN = "_joined_texts"
_FALLBACK_COLUMN = "_texts_apart"


def pack_text_columns(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Pack the string columns ``fields`` into one delimited string, which ``unpack_text_columns`` restores losslessly.

    Rows containing the separator, the null marker or invalid UTF-8 would not round-trip, so they fall back to an array.
    """
    array_df = df.withColumn(
        _FALLBACK_COLUMN, F.array(*(quoted(field.name) for field in fields))
    )
    content = F.concat_ws(" ", _FALLBACK_COLUMN)
    is_packable = (
        F.is_valid_utf8(content)
        & ~content.contains(SEPARATOR)
        & ~content.contains(NULL_MARKER)
    )
    return (
        array_df.withColumn(
            _PACKED_COLUMN,
            F.when(is_packable, F.array_join(_FALLBACK_COLUMN, SEPARATOR, NULL_MARKER)),
        )
        .withColumn(
            _FALLBACK_COLUMN, F.when(F.isnull(_PACKED_COLUMN), F.col(_FALLBACK_COLUMN))
        )
        .drop(*(field.name for field in fields))
    )


def unpack_text_columns(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Reverse ``pack_text_columns``, appending the ``fields`` columns with their original metadata."""
    parts = F.transform(
        F.split(_PACKED_COLUMN, SEPARATOR),
        lambda part: F.when(part != NULL_MARKER, part),
    )
    unpacked_cols = (
        F.get(_FALLBACK_COLUMN, index).alias(field.name, metadata=field.metadata)
        for index, field in enumerate(fields)
    )
    return (
        df.withColumn(_FALLBACK_COLUMN, F.coalesce(parts, _FALLBACK_COLUMN))
        .select("*", *unpacked_cols)
        .drop(_PACKED_COLUMN, _FALLBACK_COLUMN)
    )
