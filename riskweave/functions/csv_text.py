"""Strict CSV line parsing.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Schemas vary between deliveries
and malformed lines must be reported, so lines are parsed with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Spark's CSV reader only recognises an opening quote at the start of a field; a stray quote elsewhere is literal text.
_UNCLOSED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_LINE = rf'\A(?:(?:{_UNCLOSED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD}\z'


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether the line ends inside a quoted field, meaning the record continues on the next line."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _UNCLOSED_LINE
    )


def csv_fields(line: Column) -> Column:
    """Parse a line into unquoted, untrimmed fields, or return null if it is empty or has malformed quoting.

    Each field must either contain no commas or quotes, or be fully quoted with embedded quotes escaped by doubling.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ",", -1))
        .when(line.rlike(_LINE), F.transform(raw_fields, _unquote))
    )
