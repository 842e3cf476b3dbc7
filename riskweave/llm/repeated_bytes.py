"""Remove all occurrences of long repeated byte substrings, using suffix arrays built by external induced sorting.

Winnowing (see ``passages``) assigns identical substrings to the same bucket, given by the ``home`` column. Buckets are
hash-partitioned into shards, so all occurrences of a substring end up in one shard. Each shard's suffixes are sorted
along with their longest common prefix (LCP) lengths (see ``induced_sorting``). A suffix starts a repeat if its LCP
with an adjacent suffix reaches the required length.

Skew is reduced before sharding. Identical passages are marked as repeats directly and only one copy is sorted. Buckets
that are still oversized are winnowed again on full-length substrings to split them into buckets of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import PADDING, lengths_to_offsets, segment_indices
from riskweave.llm.documents import (
    select_valid_documents,
    deduplicate_by_id,
    require_positive,
)
from riskweave.llm.induced_sorting import sort_suffixes_descending
from riskweave.llm.passages import WinnowingSettings, candidate_passages
from riskweave.llm.spans import merge_spans_by_document
from riskweave.llm.spilling import SpillManager
from riskweave.llm.texts import TokenizedBytes
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize, new_scratch_path, stores_result
from riskweave.session import shuffle_partitions

REPEAT_BYTES = 400
SHARD_BYTES = 32 << 20
# Memory limit for each of the sorter's queues and arrays.
SORTER_MEMORY_BYTES = 8 << 20
# A bucket is winnowed again if it exceeds both this size and the average shard size.
CROWDED_HOME_BYTES = 256 << 10
FINE_HOME_SPAN = 128
# Passages are sorted in overlapping chunks of this many substrings, to bound runs of identical bytes in a shard.
PART_STRINGS = 4_096

_PART_END = 1
_FIRST_BYTE = 2


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, within or across documents.

    Occurrences may overlap but never cross document boundaries, and are all detected on the original input. Returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the remaining bytes as ``kept``. A span boundary can
    split a multibyte character. Null text is treated as empty. Rows are deduplicated by id (see
    ``deduplicate_by_id``); rows with a null id are returned with nothing removed.
    """
    require_positive(length=length)
    docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    with_spans = adaptive_broadcast_join(
        docs, repeated_byte_spans(docs, length), "doc_id"
    )
    with_spans = with_spans.selectExpr(
        "doc_id",
        "binary(coalesce(text, '')) AS bytes",
        "coalesce(spans, array()) AS spans",
    )
    n_bytes = F.octet_length("bytes").cast("long")
    gap_starts = F.array_prepend("spans.end", F.lit(0).cast("long"))
    gap_ends = F.array_append("spans.start", n_bytes)
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.substring("bytes", start + 1, end - start),
    )
    # array_join only accepts strings; casting to string and back preserves every byte.
    remaining_bytes = F.array_join(gaps.cast("array<string>"), "").cast("binary")
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", remaining_bytes.alias("kept")
    )


@stores_result
def repeated_byte_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents containing a repeated substring. Input ids must be unique."""
    spark = docs.sparkSession
    doc_contents = select_valid_documents(docs).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS content"
    )
    passages, duplicate_spans = _deduplicate_passages(
        candidate_passages(
            doc_contents,
            WinnowingSettings(TokenizedBytes, length, anchor=math.ceil(length / 4)),
        )
    )

    bucket_sizes = passages.groupBy("home").agg(F.sum("size").alias("home_size"))
    total_bytes, max_bucket_bytes = (
        bucket_sizes.agg(F.sum("home_size"), F.max("home_size")).fillna(0).first()
    )
    n_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        min(shuffle_partitions(spark), total_bytes // CROWDED_HOME_BYTES),
        1,
    )
    skew_threshold = max(total_bytes / n_shards, CROWDED_HOME_BYTES)
    if max_bucket_bytes > skew_threshold:
        flagged = adaptive_broadcast_join(
            passages, bucket_sizes.filter(F.col("home_size") > skew_threshold), "home"
        )
        skewed = flagged.filter("home_size IS NOT NULL").select(*doc_contents.columns)
        rebucketed, extra_spans = _deduplicate_passages(
            candidate_passages(
                skewed,
                WinnowingSettings(TokenizedBytes, length, length, FINE_HOME_SPAN),
            )
        )
        passages = (
            flagged.filter("home_size IS NULL")
            .drop("home_size")
            .unionByName(rebucketed)
        )
        duplicate_spans = duplicate_spans.union(extra_spans)

    spill_dir = new_scratch_path(spark, "spill")
    memory_bytes = SORTER_MEMORY_BYTES
    chunk_stride = PART_STRINGS

    def process_shard(shard: pa.Table) -> pa.Table:
        with SpillManager(spill_dir, memory_bytes) as spill:
            return find_shard_repeats(shard, length, chunk_stride, spill)

    sharded = passages.withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(n_shards)).cast("int")
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    return merge_spans_by_document(
        by_shard.applyInArrow(process_shard, "doc_id long, start long, end long").union(
            duplicate_spans
        )
    )


def find_shard_repeats(
    passages: pa.Table, length: int, chunk_stride: int, spill: SpillManager
) -> pa.Table:
    """Return the spans covered by substrings of ``length`` bytes that occur more than once in ``passages``."""
    sizes = pc.binary_length(passages["content"]).to_numpy().astype(np.int64)
    chunk_counts = (sizes - length) // chunk_stride + 1
    passage_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_starts = (
        np.arange(len(passage_idx)) - lengths_to_offsets(chunk_counts)[passage_idx]
    ) * chunk_stride
    chunk_sizes = np.minimum(
        sizes[passage_idx] - chunk_starts, chunk_stride + length - 1
    )
    offsets = lengths_to_offsets(chunk_sizes + 1)

    symbols = spill.array(offsets[-1] + 1 + PADDING, np.uint16)
    for row, start, size, offset in zip(
        passage_idx, chunk_starts, chunk_sizes, offsets[:-1], strict=True
    ):
        symbols[offset : offset + size] = np.frombuffer(
            passages["content"][row].as_buffer(), np.uint8, size, start
        )
    symbols[: offsets[-1]] += _FIRST_BYTE
    symbols[offsets[1:] - 1] = _PART_END

    is_repeat = spill.array(offsets[-1] + 2, bool)
    for positions in _find_repeated_suffixes(symbols, length, spill):
        is_repeat[positions + 1] = True
    for chunk_end in offsets[1:]:
        is_repeat[chunk_end - length + 1 : chunk_end + 1] = False
    run_starts, run_ends = (
        np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    )
    chunk_idx = segment_indices(offsets, run_starts)
    start = (
        passages["start"].to_numpy()[passage_idx[chunk_idx]]
        + chunk_starts[chunk_idx]
        + run_starts
        - offsets[chunk_idx]
    )
    doc_id = passages["doc_id"].take(passage_idx[chunk_idx])
    return pa.table(
        {
            "doc_id": doc_id,
            "start": start,
            "end": start + run_ends - run_starts + length - 1,
        }
    )


def _find_repeated_suffixes(
    symbols: np.ndarray, length: int, spill: SpillManager
) -> Iterator[np.ndarray]:
    """Yield the positions of suffixes whose LCP with an adjacent suffix array entry is at least ``length``."""
    prev_position = 0
    for positions, lcp in sort_suffixes_descending(symbols, length, spill):
        is_match = lcp >= length
        yield positions[is_match]
        yield np.append(prev_position, positions[:-1])[is_match]
        prev_position = positions[-1]


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct passages with their ``size``, and the spans of all occurrences of duplicated passages."""
    hashed = passages.withColumns(
        {"size": F.octet_length("content"), "digest": F.unhex(F.sha2("content", 256))}
    )
    deduplicated = hashed.groupBy("content", "size", "digest", "home").agg(
        F.min(F.struct("doc_id", "start")).alias("place"), F.count("*").alias("copies")
    )
    deduplicated = materialize(deduplicated)
    with_counts = adaptive_broadcast_join(
        hashed.drop("content"),
        deduplicated.filter("copies > 1").select("digest", "copies"),
        "digest",
    )
    duplicate_spans = with_counts.filter("copies > 1").selectExpr(
        "doc_id", "start", "start + size AS end"
    )
    return deduplicated.select("place.*", "content", "size", "home"), duplicate_spans
