"""Assemble CSV records from numbered lines, where quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. However, each line either preserves that state,
toggles it, or resets it to a fixed value, so running totals over the lines containing quotes can compute it without
a sequential scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.csv_text import csv_fields, ends_in_quotes
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.operators.ordered import running_totals, with_next, with_previous
from riskweave.scratch import materialize, stores_result

# Lines per page of the line-to-record index. Paging keeps the lookup table compact.
PAGE_LINES = 64


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble rows of ``file_id``, ``line_no`` and ``line_text`` into ``record``, skipping headers and empty lines.

    Only multiline records are grouped. An unclosed quote extends to the end of its file.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    bounds = (
        F.min(F.when(text != "", line_no)).alias("header_no"),
        F.max(line_no).alias("end_no"),
    )
    files = materialize(
        lines.groupBy("file_id")
        .agg(*bounds)
        .withColumn("file_no", F.monotonically_increasing_id())
    )
    lines = adaptive_broadcast_join(lines, files, "file_id").drop("file_id")

    paged = adaptive_broadcast_join(
        lines.withColumn("page", _page_key()),
        _build_page_index(_find_multiline_records(lines)),
        "page",
    )
    annotated = paged.withColumn("first", F.try_element_at("firsts", line_no))
    record_start = F.col("first")

    single_line = annotated.filter(
        record_start.isNull() & (line_no > F.col("header_no")) & (text != "")
    ).select(text.alias("record"))
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, text)))["line_text"], "\n"
    ).alias("record")
    multiline = (
        annotated.filter(record_start > F.col("header_no"))
        .groupBy("file_no", "first")
        .agg(record_text)
    )
    return single_line.union(multiline.select("record"))


def parse_record_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``record`` into string columns. Spark repairs bad quoting; missing fields are null and extras dropped."""
    indexes = range(len(columns))
    repaired = F.from_csv(
        "record", ", ".join(f"_{index} string" for index in indexes), {"escape": '"'}
    )
    # Use a lambda so the record is parsed once rather than once per field.
    fallback_fields = F.transform(
        F.array(repaired), lambda row: F.array(*(row[f"_{index}"] for index in indexes))
    )[0]
    parsed = records.select(
        F.coalesce(csv_fields(F.col("record")), fallback_fields).alias("fields")
    )
    return parsed.select(
        *(F.get("fields", index).alias(name) for index, name in enumerate(columns))
    )


def _page_key() -> Column:
    return F.struct("file_no", F.floor(F.col("line_no") / PAGE_LINES).alias("page_no"))


def _build_page_index(records: DataFrame) -> DataFrame:
    """Build a ``firsts`` map per ``page``, from each line of a multiline record to that record's first line."""
    # Explode in two steps so that a very long record does not require a very large array.
    chunks = records.withColumn(
        "start", F.explode(F.sequence("first", "last", F.lit(PAGE_LINES)))
    )
    lines = chunks.withColumn(
        "line_no",
        F.explode(F.sequence("start", F.least("last", chunks.start + PAGE_LINES - 1))),
    )
    record_starts = F.map_from_entries(F.collect_list(F.struct("line_no", "first")))
    return lines.groupBy(_page_key().alias("page")).agg(record_starts.alias("firsts"))


@stores_result
def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return ``file_no`` and the ``first`` and ``last`` line numbers of each record with a quoted line break."""
    text = F.col("line_text")
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    quote_flags = {
        "opens": ends_in_quotes(text),
        "stays": ends_in_quotes(text, starts_in_quotes=True),
    }
    quote_lines = (
        lines.filter(text.contains('"'))
        .withColumns(quote_flags)
        .select("file_no", "line_no", "end_no", *quote_flags)
    )
    transitions = materialize(quote_lines).filter(opens_quote | ~stays_quoted)
    order_cols = ["line_no"]
    partition_cols = ["file_no"]

    toggle = (opens_quote & ~stays_quoted).cast("long")
    toggle_counts = materialize(
        running_totals(transitions, order_cols, {"flips": toggle}, partition_cols)
    )
    # The parity of (quote state + running toggle count) is constant until the next line that resets the state.
    reset_parity = F.when(
        opens_quote == stays_quoted, opens_quote.cast("long") + F.col("flips")
    )
    parities = with_previous(
        toggle_counts, order_cols, "parity", reset_parity, partition_cols
    )
    starts_in_quotes = (
        F.coalesce("parity", F.lit(0)) + F.col("flips") - toggle
    ) % 2 == 1
    boundaries = materialize(
        parities.filter(
            F.when(starts_in_quotes, ~stays_quoted).otherwise(opens_quote)
        ).withColumn("closes", starts_in_quotes)
    )
    opening_lines = with_next(
        boundaries, order_cols, "closing_no", F.col("line_no"), partition_cols
    ).filter(~F.col("closes"))
    return opening_lines.select(
        "file_no",
        F.col("line_no").alias("first"),
        F.coalesce("closing_no", "end_no").alias("last"),
    )
