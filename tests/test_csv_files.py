"""Tests for reading CSV files from disk. All file contents are synthetic."""

import gzip
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.functions.values import MISSING_TOKENS
from riskweave.operators.cleaning import nullify_missing_tokens
from riskweave.operators.csv_records import parse_record_fields
from riskweave.session import session_setting
from riskweave.sources import csv_files
from riskweave.sources.csv_files import (
    read_csv,
    read_csv_as_strings,
    read_csv_with_missing_tokens,
    read_lines,
)
from tests.compare import get_physical_plan, sorted_tuples

CSV_TEXT = 'Age,B.M.I.,Habit\n61,NA,None\n70,22.5,"says ""no"", often"\n,1e1,\n'
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_BYTES = 8_000


def test_only_empty_fields_are_null_by_default(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_TEXT)
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("Age", "int"), ("B.M.I.", "string"), ("Habit", "string")]
    assert sorted_tuples(df) == [
        (None, "1e1", None),
        (61, "NA", "None"),
        (70, "22.5", 'says "no", often'),
    ]


def test_reads_missing_tokens_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_TEXT)
    df = read_csv_with_missing_tokens(spark, str(tmp_path))
    assert df.dtypes == [("Age", "double"), ("B.M.I.", "double"), ("Habit", "string")]
    assert sorted_tuples(df) == [
        (None, 10.0, None),
        (61.0, None, None),
        (70.0, 22.5, 'says "no", often'),
    ]


def test_nullifies_missing_tokens_in_wide_records_within_jit_limit(spark, tmp_path):
    columns = [f"field_{index}" for index in range(27)]
    non_missing_values = [" NA", "NA ", "na", "none", "N", "é", "é"]
    (tmp_path / "a.csv").write_text(
        "".join(f"{text},{text}\n" for text in [*MISSING_TOKENS, *non_missing_values])
    )
    df = nullify_missing_tokens(
        parse_record_fields(spark.read.text(str(tmp_path)).toDF("record"), columns),
        columns,
    )
    expected = [
        (text, text, *[None] * 25)
        for text in [None] * len(MISSING_TOKENS) + sorted(non_missing_values)
    ]
    assert sorted_tuples(df) == expected
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
                ),
            )
        )
        < MAX_COMPILED_BYTES
    )


def test_preserves_newlines_in_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Age,Note\n61," fine,\n""really"" "\nNA,None\n')
    df = read_csv_with_missing_tokens(spark, str(tmp_path), multi_line=True)
    assert sorted_tuples(df) == [(None, None), (61.0, ' fine,\n"really" ')]


def test_splits_large_multiline_file_across_partitions(spark, tmp_path, monkeypatch):
    notes = [
        "a,\n" * 2_000 if index == 7 else 'b\n\n"c"' if index % 20 == 0 else "plain"
        for index in range(2_000)
    ]
    lines = (
        f"""{index},"{note.replace('"', '""')}"\n""" for index, note in enumerate(notes)
    )
    (tmp_path / "a.csv").write_text("Number,Note\n" + "".join(lines))
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 2_000)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        df = read_csv_as_strings(spark, str(tmp_path), multi_line=True)
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((int(row.Number), row.Note) for row in rows) == list(enumerate(notes))
    assert max(Counter(row.task for row in rows).values()) < 400


@pytest.mark.usefixtures("as_if_large")
def test_block_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    fields = [
        "",
        "NA",
        " é ",
        '5" nail',
        '""',
        '"a,b"',
        '"\n"',
        '"""\n"""',
        '",\n\n,"',
        '"a\rb"',
        '"x\nA,B\n"',
        "#",
    ]
    for name, line_ending in {
        "line feeds.csv": "\n",
        "both.csv": "\r\n",
        "returns.csv": "\r",
    }.items():
        records = [
            ",".join(rng.choices(fields, k=rng.choice([0, 1, 2, 3, 3, 3, 4])))
            for _ in range(300)
        ]
        text = "\n".join(["", 'A,B,"C.\nD"', *records, 'last,"never\nclosed'])
        (tmp_path / name).write_bytes(text.replace("\n", line_ending).encode())
    (tmp_path / "small.csv").write_text('A,B,"C.\nD"\n1,2,"3\n4"\n')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    whole_file_df = read_csv_as_strings(spark, str(tmp_path), multi_line=True)
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 100)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        block_read_df = read_csv_as_strings(spark, str(tmp_path), multi_line=True)
    assert block_read_df.dtypes == whole_file_df.dtypes
    assert Counter(block_read_df.collect()) == Counter(whole_file_df.collect())


def test_block_read_preserves_line_numbers(spark, tmp_path):
    lines = ["é" * (index % 7) for index in range(3_000)]
    (tmp_path / "large.csv").write_bytes(
        "".join(line + "\r\n" for line in lines).encode()
    )
    (tmp_path / "marked.csv").write_text("a\nb", encoding="utf-8-sig")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"c\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        numbered_lines = sorted_tuples(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {"large.csv": lines, "marked.csv": ["a", "b"], "packed.csv.gz": ["c"]}
    expected = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts)
    ]
    assert [
        (path.rsplit("/", 1)[-1], *line) for path, *line in numbered_lines
    ] == expected
