"""Helpers for comparing results and inspecting query plans."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def records(rows):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps in UTC."""
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def sorted_tuples(rows):
    """Return the rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in records(rows)), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that columns match in order and rows match in any order, comparing doubles to nine digits."""
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(sorted_tuples(actual), sorted_tuples(expected), strict=True):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"


def get_physical_plan(rows, mode="formatted"):
    """Return the physical plan as a string."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def _column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(value):
    """Sort nulls first and NaN last. Doubles are rounded so that floating-point error does not affect the order."""
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0,) if value is None else (1, value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
