"""Read CSV deliveries whose schema varies from file to file.

The input is a table of lines (``file_id``, ``line_no``, ``line_text``). Headers are parsed as data and joined to
their lines, so one job can read any number of files and schemas, and a large file stays distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.barriers import pushdown_barrier
from riskweave.functions.csv_text import csv_fields
from riskweave.functions.literals import collection_literal
from riskweave.functions.names import light_name_of, quoted, safe_name_of
from riskweave.functions.values import is_integer_text, is_number_text, null_if_missing
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize

LINE_KEY = ("file_id", "line_no")
LINE_KINDS = ("empty", "badly_quoted", "short", "long", "good")
# Ordered from narrowest to widest: each type can hold every value of the preceding types.
FIELD_TYPES = ("bigint", "double", "string")
REJECTION_REASON = "reason"


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with ``header_line``, its ``line_text``, unquoted ``headers`` and SQL-safe ``names``.

    An empty or badly quoted header has no fields.
    """
    # This bound is normally 0, and lets the scan skip the text of row groups that contain no header.
    last_header_line = (
        lines.groupBy("file_id")
        .agg(F.min("line_no").alias("first"))
        .agg(F.max("first"))
        .scalar()
    )
    headers = F.coalesce(
        csv_fields(F.col("line_text")), F.array().cast("array<string>")
    )
    return (
        lines.filter(F.col("line_no") <= last_header_line)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line"),
            F.min_by("line_text", "line_no").alias("line_text"),
        )
        .withColumn("headers", headers)
        .withColumn("names", F.transform("headers", safe_name_of))
    )


def header_fields(headers: DataFrame) -> DataFrame:
    """Return one row per file and header field, with both normalized names and whether the SQL-safe name collides."""
    fields = headers.select(
        "file_id", "names", F.posexplode("headers").alias("index", "header_text")
    )
    name = F.get("names", "index")
    return fields.select(
        "file_id",
        (F.col("index") + 1).alias("ordinal"),
        "header_text",
        light_name_of(F.col("header_text")).alias("light_name"),
        name.alias("column_name"),
        (F.size("names") - F.size(F.array_remove("names", name)) > 1).alias("collides"),
    )


def parse_lines(lines: DataFrame, headers: DataFrame, *file_cols: Column) -> DataFrame:
    """Parse each data line into ``fields``, adding its ``kind`` (see LINE_KINDS) and its file's ``file_cols``."""
    files = headers.select(
        "file_id", "header_line", F.size("names").alias("field_count"), *file_cols
    )
    field_count_diff = F.size("fields") - F.col("field_count")
    kind = (
        F.when(F.col("line_text") == "", "empty")
        .when(F.col("fields").isNull(), "badly_quoted")
        .when(field_count_diff < 0, "short")
        .when(field_count_diff > 0, "long")
        .otherwise("good")
    )
    return (
        adaptive_broadcast_join(lines, files, "file_id")
        .filter(F.col("line_no") > F.col("header_line"))
        .withColumn("fields", pushdown_barrier(csv_fields(F.col("line_text"))))
        .withColumn("kind", kind)
    )


def nullify_missing_fields(lines: DataFrame) -> DataFrame:
    """Return each well-formed line's fields, with missing-value tokens replaced by null, and its null count."""
    return (
        parse_lines(lines, read_headers(lines))
        .filter(F.col("kind") == "good")
        .select(*LINE_KEY, F.transform("fields", null_if_missing).alias("fields"))
        .withColumn("missing", F.size("fields") - F.size(F.array_compact("fields")))
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Count the non-empty values per file and header field, and infer the narrowest type that fits them all."""
    headers = materialize(read_headers(lines))
    field = F.col("field")
    type_index = (
        F.when(is_integer_text(field), 0).when(is_number_text(field), 1).otherwise(2)
    )
    field_stats = (
        parse_lines(lines, headers)
        .filter(F.col("kind") == "good")
        .select("file_id", F.posexplode("fields").alias("index", "field"))
        .filter(field != "")
        .groupBy("file_id", (F.col("index") + 1).alias("ordinal"))
        .agg(F.count("*").alias("present"), F.max(type_index).alias("type_index"))
    )
    return (
        header_fields(headers)
        .join(field_stats, ["file_id", "ordinal"], "left")
        .select(
            "file_id",
            "ordinal",
            "column_name",
            F.coalesce("present", F.lit(0)).alias("present"),
            F.coalesce(
                F.get(F.lit(list(FIELD_TYPES)), "type_index"), F.lit("string")
            ).alias("data_type"),
        )
    )


def _missing_columns(required: Sequence[str]) -> Column:
    return F.array_except(
        collection_literal(sorted(required), "array<string>"), "names"
    )


def _has_duplicate_names() -> Column:
    return F.size(F.array_distinct("names")) < F.size("names")


def audit_files(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate each file's header and count its lines by kind."""
    headers = materialize(read_headers(lines))
    counts = (
        parse_lines(lines, headers)
        .groupBy("file_id")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in LINE_KINDS))
    )
    missing_cols = _missing_columns(required)
    has_collision = _has_duplicate_names()
    return headers.join(counts, "file_id", "left").select(
        "file_id",
        missing_cols.alias("missing_columns"),
        has_collision.alias("name_collision"),
        ((F.size(missing_cols) == 0) & ~has_collision).alias("loadable"),
        *(F.coalesce(kind, F.lit(0)).alias(f"{kind}_lines") for kind in LINE_KINDS),
    )


def parse_deliveries(
    lines: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse each line once and return the accepted records and the rejected lines.

    Records contain the line key and ``columns`` as strings, matched to the header by name; empty fields become null.
    Rejected lines keep their text and get a ``reason``. A file with missing or duplicate columns is rejected
    entirely, including its header, so that it is reported even if it has no data lines.
    """
    headers = materialize(read_headers(lines))
    missing_cols = _missing_columns(columns)
    file_problem = (
        F.when(F.size("names") == 0, "unreadable_header")
        .when(_has_duplicate_names(), "name_collision")
        .when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("missing_columns: "), F.array_join(missing_cols, ", ")),
        )
    )
    indexes = F.transform(
        collection_literal(list(columns), "array<string>"),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    line_problem = F.when(F.col("kind") != "good", F.concat("kind", F.lit("_line")))
    is_valid = F.col(REJECTION_REASON).isNull()
    parsed = materialize(
        parse_lines(
            lines, headers, indexes.alias("indexes"), file_problem.alias("file_problem")
        )
        .withColumn(REJECTION_REASON, F.coalesce("file_problem", line_problem))
        .withColumn("fields", F.when(is_valid, F.col("fields")))
        .select(
            *LINE_KEY,
            REJECTION_REASON,
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            *(
                F.expr(f"get(fields, get(indexes, {index})) AS {quoted(name)}")
                for index, name in enumerate(columns)
            ),
        )
    )
    header_lines = headers.select("file_id", "header_line", file_problem, "line_text")
    rejected = (
        parsed.select(*LINE_KEY, REJECTION_REASON, "line_text")
        .union(header_lines)
        .filter(~is_valid)
    )
    value_exprs = (f"nullif({name}, '') AS {name}" for name in map(quoted, columns))
    return parsed.filter(is_valid).selectExpr(*LINE_KEY, *value_exprs), rejected
