"""Parsing of numbers, labels and missing values from raw strings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.names import quoted

# Spark's cast also accepts strings such as "1d", "0x1p3" and "NaN", which are not valid measurements.
NUMBER_TEXT = r"(?i)\A *+[+-]?(?:(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity) *+\z"
# Up to 18 digits always fit in a 64-bit integer.
INTEGER_TEXT = r"\A *+[+-]?[0-9]{1,18} *+\z"

# Missing-value markers used by spreadsheets and statistics packages.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_number_text(text: Column) -> Column:
    """Check whether the string is an ASCII decimal number or infinity, ignoring surrounding spaces."""
    return text.rlike(NUMBER_TEXT)


def is_integer_text(text: Column) -> Column:
    """Check whether the string is an integer of at most 18 digits, ignoring surrounding spaces."""
    return text.rlike(INTEGER_TEXT)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return F.when(is_number_text(text), text.try_cast("double"))


def null_if_missing(text: Column) -> Column:
    """Replace strings that exactly match a missing-value token with null."""
    # Use a set lookup. An array search generates a loop per column, soon making the method too large to compile.
    return F.when(~text.isin(*MISSING_TOKENS), text)


def binary_label(text: Column, positive_label: str) -> Column:
    """Encode an exact match of ``positive_label`` as 1 and anything else, including null, as 0."""
    return text.eqNullSafe(positive_label).cast("long")


def all_finite(col_names: Iterable[str]) -> Column:
    """Check that none of the given numeric columns is null, NaN or infinite. Spark orders NaN above infinity."""
    checks = [
        f"{quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < double('inf')"
        for name in col_names
    ]
    return F.expr(" AND ".join(checks) or "true")


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return F.when(all_finite([col_name]), F.col(quoted(col_name)).cast("double"))


def invalid_number_reason(number: Column) -> Column:
    """Return the reason a number is invalid model input ('null', 'nan' or 'infinite'), or null if it is valid."""
    value = number.cast("double")
    return (
        F.when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(F.abs(value) == math.inf, "infinite")
    )
