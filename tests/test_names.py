"""Check that the Python and Spark implementations sanitize headers to the same column names."""

import sys
import unicodedata
from itertools import batched

from pyspark.sql import functions as F

from riskweave.functions.names import safe_name, safe_name_of


def test_python_and_spark_sanitizers_match_on_all_characters(spark):
    characters = (
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cs", "Cn")
    )
    headers = ["", "Patient’s BMI (kg/m²)", *map("".join, batched(characters, 5_000))]
    df = spark.createDataFrame(
        [(header,) for header in [*headers, None]], "header string"
    )
    sanitized_names = dict(df.select("header", safe_name_of(F.col("header"))).collect())
    assert sanitized_names == {None: None} | {
        header: safe_name(header) for header in headers
    }
