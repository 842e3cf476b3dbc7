"""Normalisation of human-readable headers into column names.

Each rule has two versions: a Python function for schema field names, and a column expression for headers stored as data.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPOGRAPHIC_APOSTROPHE = "’"
UNSAFE_CHARACTER = "[^a-z0-9]"
# The only characters besides A-Z that yield an ASCII letter when lowercased: k, and i with a combining dot.
KELVIN_SIGN = "\N{KELVIN SIGN}"
DOTTED_CAPITAL_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def light_name(header: str) -> str:
    """Lowercase a header, replace spaces with underscores and drop typographic apostrophes. Keep other punctuation."""
    return header.replace(" ", "_").lower().replace(TYPOGRAPHIC_APOSTROPHE, "")


def safe_name(header: str) -> str:
    """Apply ``light_name``, then replace each character that requires SQL quoting with an underscore."""
    return re.sub(UNSAFE_CHARACTER, "_", light_name(header))


def light_name_of(header: Column) -> Column:
    """Apply the ``light_name`` normalisation to a column of headers."""
    return F.translate(
        F.lower(F.translate(header, " ", "_")), TYPOGRAPHIC_APOSTROPHE, ""
    )


def safe_name_of(header: Column) -> Column:
    """Apply the ``safe_name`` normalisation to a column of headers.

    Only letters kept in the output are lowercased, since ``lower`` makes each executor build Unicode case tables first.
    """
    undotted = F.replace(header, F.lit(DOTTED_CAPITAL_I), F.lit("i_"))
    lowercased = F.translate(
        undotted,
        ascii_uppercase + KELVIN_SIGN + TYPOGRAPHIC_APOSTROPHE,
        ascii_lowercase + "k",
    )
    return F.regexp_replace(lowercased, UNSAFE_CHARACTER, "_")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling embedded dots and backticks."""
    return "`" + name.replace("`", "``") + "`"
