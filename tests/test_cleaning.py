"""Tests for cleaning column names, numerics, labels and CSV fields. Headers and malformed values are synthetic."""

import csv
import math
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskweave.config import Roles
from riskweave.errors import SchemaError
from riskweave.functions.csv_text import csv_fields
from riskweave.functions.literals import create_local_df, sql_number, sql_text
from riskweave.functions.names import light_name, light_name_of, safe_name, safe_name_of
from riskweave.operators import cleaning
from riskweave.scratch import materialize
from tests.compare import sorted_tuples
from tests.made_up import EDGE_CASE_CATEGORIES, csv_line

ROLES = Roles(("habit",), ("age",), "ill")


def evaluate_expression(spark, texts, expression):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return df.select(expression(F.col("text"))).toArrow().column(0).to_pylist()


def test_header_normalization_matches_in_python_and_spark(spark):
    names = {
        "Owner’s Plan": ("owners_plan", "owners_plan"),
        "Owner's Plan": ("owner's_plan", "owner_s_plan"),
        "Risk (A-ε4 type)": ("risk_(a-ε4_type)", "risk__a__4_type_"),
        " ΟΔΟΣ 😀İ": ("_οδος_😀i̇", "_______i_"),
    }
    assert {
        header: (light_name(header), safe_name(header)) for header in names
    } == names
    spark_names = zip(
        evaluate_expression(spark, names, light_name_of),
        evaluate_expression(spark, names, safe_name_of),
        strict=True,
    )
    assert list(spark_names) == list(names.values())


@given(st.text())
def test_safe_name_is_idempotent(header):
    assert safe_name(safe_name(header)) == safe_name(header)


def test_rejects_colliding_column_names(spark):
    with pytest.raises(SchemaError, match="a_b"):
        cleaning.normalize_names(spark.range(1).select("id", "id").toDF("A B", "a-b"))


def test_parses_only_plain_decimals_and_infinities(spark):
    valid_cases = {
        "1": 1,
        " 2 ": 2,
        "1e3": 1000,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "inf": math.inf,
        " -INFINITY": -math.inf,
    }
    invalid_cases = dict.fromkeys(
        ["", " ", "x", "NaN", "1d", "1f", "0x10", "1,000", "２８", "7\n", "\t7", None]
    )
    invalid_cases["1" * 50_000 + "x"] = None
    df = create_local_df(
        spark,
        [(text, text) for text in valid_cases | invalid_cases],
        "text string, age string",
    )
    assert (
        dict(sorted_tuples(cleaning.coerce_numerics(df, ["age"])))
        == valid_cases | invalid_cases
    )


def test_typed_numerics_are_widened_and_nan_becomes_null(spark):
    df = create_local_df(
        spark, [(1, 1.5), (None, math.nan)], "`whole.number` short, part float"
    )
    coerced_df = cleaning.coerce_numerics(df, df.columns)
    assert coerced_df.dtypes == [("whole.number", "bigint"), ("part", "double")]
    assert sorted_tuples(coerced_df) == [(None, None), (1, 1.5)]


def test_preprocess_orders_columns_tags_categoricals_and_assigns_ids(spark):
    raw_rows = [(30, "Yes", "7", "NA"), (10, "yes", "x", None), (20, None, "8", " a")]
    df = create_local_df(
        spark, raw_rows, "serial long, Ill string, AGE string, Habit string"
    )
    preprocessed_df = materialize(cleaning.preprocess(df, ROLES, ["serial"], start=99))
    assert preprocessed_df.columns == ["habit", "age", "ill", "id"]
    assert preprocessed_df.schema["habit"].metadata == cleaning.CATEGORICAL_METADATA
    assert sorted_tuples(preprocessed_df) == [
        (None, None, 0, "99"),
        (" a", 8.0, 0, "100"),
        ("NA", 7.0, 1, "101"),
    ]


def test_clean_rejects_missing_column_and_already_encoded_label(spark):
    df = create_local_df(spark, [], "habit string, age string, ill long")
    with pytest.raises(SchemaError, match="lacks these columns: age"):
        cleaning.clean(df.drop("age"), ROLES)
    with pytest.raises(SchemaError, match="label ill"):
        cleaning.clean(df, ROLES)


def test_csv_fields_matches_strict_parser_on_all_short_lines(spark):
    def parse_strict(line):
        """Return the fields if some choice of per-field quoting reproduces the non-empty line, otherwise None."""
        fields = next(csv.reader([line]), [])
        quoting_variants = [
            (csv_line([field]), csv_line([field], quote_all=True)) for field in fields
        ]
        return (
            fields
            if line and line in map(",".join, product(*quoting_variants))
            else None
        )

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('é ,"', repeat=length)
    ]
    assert evaluate_expression(spark, lines, csv_fields) == list(
        map(parse_strict, lines)
    )


def test_csv_fields_parses_long_lines_without_truncation(spark):
    lines = ['"' + 'a"",' * 100_000 + '",b', '"x",' * 50_000]
    assert evaluate_expression(spark, lines, csv_fields) == [
        ['a",' * 100_000, "b"],
        ["x"] * 50_000 + [""],
    ]


def test_sql_literals_round_trip(spark):
    texts = [*filter(None, EDGE_CASE_CATEGORIES), "", "\0", "--", "/*"]
    numbers = [0.1, -1e-300, 5e-324, 1e300, -math.inf, -3]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(sql_text, texts), *map(sql_number, numbers))
            .first()
        )
        == texts + numbers
    )
