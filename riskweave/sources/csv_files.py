"""CSV readers: load files with a shared schema as typed columns, or files with any schema as numbered lines."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.folders import read_first_bytes, literal
from riskweave.operators.cleaning import (
    coerce_numerics,
    nullify_missing_tokens,
    infer_numeric_columns,
)
from riskweave.operators.csv_records import assemble_records, parse_record_fields
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize

# Multiline CSV files above this size are split across tasks.
MAX_WHOLE_FILE_BYTES = 64 << 20
HEADER_BYTES = 64 << 10

# Quotes inside quoted fields are escaped by doubling; by default Spark expects a backslash.
_DIALECT = {"header": True, "escape": '"'}
_COMPRESSED = (".bz2", ".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. Only empty fields become null, since ``None`` can be a valid value.

    Without a ``schema``, types are inferred in an extra pass over the files. With ``multi_line``, quoted fields may
    contain line breaks; files are then not splittable, so each is read by a single task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        multiLine=multi_line,
        **_DIALECT,
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Like ``read_csv``, but read all columns as strings and convert missing-value tokens such as ``NA`` to null.

    With ``multi_line``, a large file is still split across tasks, unless it is compressed, uses CR-only line endings,
    or has partition columns in its path.
    """
    raw_df = spark.read.csv(path, multiLine=multi_line, **_DIALECT)
    if multi_line and (large_files := _find_large_files(spark, path)):
        small_files_df = raw_df.filter(~F.col("_metadata.file_path").isin(*large_files))
        raw_df = small_files_df.union(
            parse_record_fields(_read_records(spark, large_files), raw_df.columns)
        )
    return nullify_missing_tokens(raw_df, raw_df.columns)


def read_csv_with_missing_tokens(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Like ``read_csv_as_strings``, but cast columns that contain only numbers to double."""
    strings_df = read_csv_as_strings(spark, path, multi_line)
    return coerce_numerics(
        strings_df, infer_numeric_columns(strings_df, strings_df.columns)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id``, ``length`` and ``modified`` time of each non-empty file at ``path`` without reading it."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "_metadata.file_path AS file_id", "length", "modificationTime AS modified"
    )


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    files: DataFrame | None = None,
    separator: str | None = None,
) -> DataFrame:
    """Read each line of the files at ``path`` as ``file_id`` (the file path), zero-based ``line_no`` and ``line_text``.

    If ``files`` (rows from ``list_files``) is given, files older than its oldest entry are skipped. Large files are
    read in parallel blocks. Each line number is the line's offset within its block plus the line count of the file's
    preceding blocks, which avoids shuffling the lines. Without a ``separator``, any line ending is accepted.
    """
    text_df = spark.read.text(path, lineSep=separator)
    if files is not None:
        min_mtime = files.agg(F.unix_micros(F.min("modified"))).first()[0]
        text_df = text_df.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(min_mtime).cast("long"))
        )
    block = F.struct(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    # The generated ids are consecutive within a block. Materialize them so the aggregation and join see the same ids.
    lines_df = materialize(
        text_df.select(
            block.alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    blocks_df = lines_df.groupBy("block").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("block.file_id").orderBy("block.start")
    ) - F.col("size")
    offsets_df = blocks_df.select(
        "block", (lines_before - F.col("first_serial")).alias("shift")
    )
    return adaptive_broadcast_join(lines_df, offsets_df, "block").select(
        "block.file_id",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _find_large_files(spark: SparkSession, path: str) -> dict[str, bool]:
    """Find the large, splittable files and map each path to whether the file uses CRLF line endings."""
    large_files = (
        list_files(spark, path)
        .filter(F.col("length") > MAX_WHOLE_FILE_BYTES)
        .select("file_id")
        .collect()
    )
    if not large_files or spark.read.text(path).columns != ["value"]:
        return {}
    eol_matches = {
        file: re.match(
            rb"[^\r\n]*(\r?)\n", read_first_bytes(spark, unquote(file), HEADER_BYTES)
        )
        for (file,) in large_files
    }
    return {
        file: bool(match[1])
        for file, match in eol_matches.items()
        if match and not file.endswith(_COMPRESSED)
    }


def _read_records(spark: SparkSession, files: dict[str, bool]) -> DataFrame:
    """Read records from the files returned by ``_find_large_files``, normalizing CRLF files to LF as Spark does."""
    lines_df = read_lines(
        spark, [literal(unquote(file)) for file in files], separator="\n"
    )
    is_crlf_file = F.col("file_id").isin(
        [file for file, uses_crlf in files.items() if uses_crlf]
    )
    line = F.col("line_text")
    normalized_line = F.when(
        is_crlf_file, F.regexp_replace(line, r"\r\z", "")
    ).otherwise(line)
    return assemble_records(lines_df.withColumn("line_text", normalized_line))
