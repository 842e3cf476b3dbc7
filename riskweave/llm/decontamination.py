"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards and builds a word-level suffix array for each shard. Every suffix of every
benchmark item is then binary-searched in it to find the longest exact matches and their positions. Documents are
never shuffled. The benchmark is split by size into blocks, each broadcast for one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are compared exactly.
A null text has no words. Items with a null id or no words never match; items that share an id count as one item.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import (
    PADDING,
    refine_ranks,
    common_prefix_lengths,
    lengths_to_offsets,
    segment_indices,
    run_start_mask,
    build_struct_lists,
)
from riskweave.llm.documents import require_positive, exclude_keys
from riskweave.llm.texts import ALPHANUMERIC, TokenizedWords, as_bytes, split_batches
from riskweave.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
ITEM_OVERHEAD_BYTES = 32


class BenchmarkBlock:
    """A block of dictionary-encoded benchmark items. Token id 0 is reserved for out-of-vocabulary words."""

    def __init__(self, items: pa.Table) -> None:
        words = TokenizedWords(as_bytes(items["text"]), ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = np.pad(encoded.indices.to_numpy() + 1, (0, PADDING))
        self.ids = items["item_id"].combine_chunks()
        self.sizes = words.counts
        # Per suffix: item index, start offset within the item, and length in words.
        self.item = np.repeat(np.arange(len(items)), words.counts)
        self.start = np.arange(len(self.item)) - words.offsets[self.item]
        self.length = self.sizes[self.item] - self.start


class ShardIndex:
    """A suffix array index over one shard of documents.

    Words outside the benchmark vocabulary can never match, so they terminate a suffix just like a document boundary.
    """

    def __init__(self, docs: pa.RecordBatch, benchmark: BenchmarkBlock) -> None:
        words = TokenizedWords(as_bytes(docs["text"]), ALPHANUMERIC)
        token_ids = (
            pc.index_in(words.to_arrow(), benchmark.vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        self.docs = docs
        self.benchmark = benchmark
        self.sizes = words.counts
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.symbols = np.pad(np.insert(token_ids, words.offsets[1:], 0), (0, PADDING))
        self.suffixes = _build_suffix_array(self.symbols)

    def search(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each benchmark suffix's longest match length, capped by ``limits``, and its suffix array range."""
        match_lengths, low = np.zeros((2, len(limits)), np.int64)
        high = np.full(len(limits), len(self.suffixes))
        active, depth = np.flatnonzero(limits > 0), 0
        while active.size:
            targets = self.benchmark.symbols[active + depth]
            start = self._bisect(low[active], high[active], depth, targets)
            end = self._bisect(start.copy(), high[active], depth, targets + 1)
            has_match = start < end
            active, depth = active[has_match], depth + 1
            match_lengths[active], low[active], high[active] = (
                depth,
                start[has_match],
                end[has_match],
            )
            active = active[limits[active] > depth]
        return match_lengths, low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose token id at ``depth`` is at least ``wanted``."""
        active = np.flatnonzero(low < high)
        while active.size:
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.suffixes[mid] + depth] < wanted[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words`` and the exact benchmark ``matches`` for each document.

    A match has ``start``, ``n_words``, ``item_id`` and ``item_start``, with offsets in words. It spans at least
    ``window`` words, or all of a shorter item. Matches contained in another match for the same item are dropped.
    Rows are deduplicated by id and text; all other rows, including those with a null id, are evaluated independently.
    """
    require_positive(window=window)
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start: long, n_words: long, item_id: {item_id_type}, item_start: long>"
    )
    schema = f"doc_id long, text_hash long, n_words long, matches array<{match_type}>"
    matches_df = _search_shards(
        docs, benchmark, lambda shard: _find_document_matches(shard, window), schema
    )
    merged_matches = F.array_sort(F.array_distinct(F.flatten(F.collect_set("matches"))))
    return matches_df.groupBy("doc_id", "text_hash", "n_words").agg(
        merged_matches.alias("matches")
    )


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest prefix of each benchmark suffix that occurs in the corpus, with no minimum length.

    Returns ``item_id``, ``item_start``, ``n_words``, and the ``doc_id`` and ``start`` of one occurrence. Suffixes whose
    first word is not in the corpus are omitted.
    """
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_id_type}, item_start long, n_words long, doc_id long, start long"
    by_suffix = _search_shards(docs, benchmark, _find_suffix_matches, schema).groupBy(
        "item_id", "item_start"
    )
    longest_df = by_suffix.agg(
        F.max(F.struct("n_words", "doc_id", "start")).alias("longest")
    )
    return longest_df.select("item_id", "item_start", "longest.*")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns and duplicate rows."""
    contaminated_df = find_benchmark_matches(docs, benchmark, window).filter(
        F.size("matches") > 0
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return exclude_keys(
        docs, join_key, contaminated_df.select(F.struct("doc_id", "text_hash"))
    )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    match_fn: Callable[[ShardIndex], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``match_fn`` to every (shard, benchmark block) pair and union the results."""
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    items_df = (
        benchmark.select("item_id", F.col("text").cast("string")).dropna().distinct()
    )
    benchmark_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(benchmark_bytes / BENCHMARK_BLOCK_BYTES)
    shard_bytes = SHARD_BYTES

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(block_df.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = BenchmarkBlock(broadcast_items.value)
            for batch in split_batches(batches, "text", shard_bytes):
                yield match_fn(ShardIndex(batch, block))

        return texts_df.mapInArrow(search_partition, schema)

    if n_blocks == 1:
        return search_block(0)
    return reduce(
        DataFrame.union,
        (materialize(search_block(block_id)) for block_id in range(n_blocks)),
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, omitting suffixes that start with 0. Each 0 is a unique sentinel."""
    sentinels = np.flatnonzero(symbols == 0)
    tied = np.flatnonzero(symbols)
    rank = lengths_to_offsets(np.bincount(symbols))[symbols]
    rank[sentinels] = np.arange(len(sentinels))
    prefix_length = 1
    while tied.size:
        tied = refine_ranks(rank, tied, rank[tied + prefix_length])
        prefix_length = 2 * prefix_length
    suffixes = np.empty_like(rank)
    suffixes[rank] = np.arange(len(rank))
    return suffixes[len(sentinels) :]


def _find_document_matches(shard: ShardIndex, window: int) -> pa.RecordBatch:
    benchmark = shard.benchmark
    min_lengths = np.minimum(window, benchmark.sizes[benchmark.item])
    match_lengths, low, high = shard.search(np.minimum(min_lengths, benchmark.length))
    matched = np.flatnonzero(match_lengths == min_lengths)
    hits = [
        _filter_left_maximal(shard, suffix, shard.suffixes[low[suffix] : high[suffix]])
        for suffix in matched
    ]
    suffixes = np.repeat(matched, [len(suffix_hits) for suffix_hits in hits])
    positions = np.concatenate([np.empty(0, np.int64), *hits])
    lengths = common_prefix_lengths(
        shard.symbols,
        positions,
        benchmark.symbols,
        suffixes,
        benchmark.length[suffixes],
    )

    # Drop nested matches: sort by item, position and descending length, then keep those that extend the maximum end.
    order = np.lexsort((suffixes, -lengths, positions, benchmark.item[suffixes]))
    max_end = np.maximum.accumulate(
        (benchmark.item[suffixes] << 32 | positions + lengths)[order]
    )
    keep = order[run_start_mask(max_end)]
    keep = keep[np.argsort(positions[keep], kind="stable")]
    suffixes, positions, doc_indices = (
        suffixes[keep],
        positions[keep],
        segment_indices(shard.offsets, positions[keep]),
    )
    matches = build_struct_lists(
        doc_indices,
        shard.docs.num_rows,
        start=positions - shard.offsets[doc_indices],
        n_words=lengths[keep],
        item_id=benchmark.ids.take(benchmark.item[suffixes]),
        item_start=benchmark.start[suffixes],
    )
    key_columns = {name: shard.docs[name] for name in ("doc_id", "text_hash")}
    return pa.record_batch({**key_columns, "n_words": shard.sizes, "matches": matches})


def _filter_left_maximal(
    shard: ShardIndex, suffix: int, positions: np.ndarray
) -> np.ndarray:
    """Return the positions where a benchmark suffix's match cannot be extended to the left."""
    if shard.benchmark.start[suffix] == 0:
        return positions
    return positions[
        shard.symbols[positions - 1] != shard.benchmark.symbols[suffix - 1]
    ]


def _find_suffix_matches(shard: ShardIndex) -> pa.RecordBatch:
    benchmark = shard.benchmark
    match_lengths, low, _ = shard.search(benchmark.length)
    suffixes = np.flatnonzero(match_lengths)
    positions = shard.suffixes[low[suffixes]]
    doc_indices = segment_indices(shard.offsets, positions)
    return pa.record_batch(
        {
            "item_id": benchmark.ids.take(benchmark.item[suffixes]),
            "item_start": benchmark.start[suffixes],
            "n_words": match_lengths[suffixes],
            "doc_id": shard.docs["doc_id"].take(doc_indices),
            "start": positions - shard.offsets[doc_indices],
        }
    )
