"""Utilities for document spans, represented as rows of ``doc_id``, ``start`` and ``end``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per document with a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    merged = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def split_around_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the given sorted byte spans."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends, strict=True)]
