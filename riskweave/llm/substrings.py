"""Deduplicate word sequences using a prefix-partitioned suffix tree.

The full suffix tree of the corpus is never built. It is partitioned into subtrees by variable-length prefixes, each
extended until few suffixes share it. Subtrees are packed into groups that fit in memory, with one task per group. A
repeat is an internal node at depth ``window`` or more, so the trees are truncated at that depth. Every leaf under such
a node except the earliest duplicates earlier text, and adjacent duplicates are merged into maximal repeats.

Two steps reduce the number of suffixes to shuffle. First, winnowing (see ``passages``) drops suffixes that cannot
start a repeat. The rest are then deduplicated locally with one partial tree per batch of similar passages, and only
the first occurrence in each batch is shuffled. This avoids skew even if a third of the corpus shares a passage.

Words are delimited by ASCII whitespace, and partial trees compare them exactly. Shuffled suffixes are encoded as
fingerprints: one byte of each word's hash, followed by a 64-bit hash of the whole window. The collision probability
for two different windows is at most 2**-72.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.barriers import pushdown_barrier
from riskweave.functions.names import quoted
from riskweave.llm.arrays import (
    extend_hashes,
    ngram_hashes,
    duplicate_mask,
    concat_ranges,
    run_start_mask,
    runs,
    mix64,
)
from riskweave.llm.documents import (
    select_valid_documents,
    deduplicate_by_id,
    require_positive,
)
from riskweave.llm.passages import WinnowingSettings, candidate_passages, slice_texts
from riskweave.llm.spans import split_around_spans, merge_spans_by_document
from riskweave.llm.texts import TokenizedWords, as_bytes, split_batches
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize, stores_result
from riskweave.session import shuffle_partitions

WINDOW_WORDS = 20
GROUP_SUFFIXES = 250_000
# A prefix is extended while its suffix count exceeds both this fraction of a group and this absolute count.
PREFIX_SHARE = 1 / 8
PREFIX_SUFFIXES = 2_048
SAMPLES_PER_PREFIX = 16
# Broadcast at most this many of the most frequent prefixes (8 MiB) for extension. This only affects load balancing.
MAX_CROWDED_PREFIXES = 1 << 20
# Groups are processed in waves, each shuffling at most this multiple of the candidate passages' size in bytes.
WAVE_FACTOR = 3
SUFFIX_OVERHEAD_BYTES = 24

_EARLIEST_FIRST = [("doc_id", "ascending"), ("start", "ascending")]


class Suffixes:
    """Suffixes of at least ``window`` words from a batch of passages, ordered by position in the corpus."""

    def __init__(self, passages: pa.RecordBatch | pa.Table, window: int) -> None:
        passages = passages.sort_by(_EARLIEST_FIRST)
        self.window = window
        self._texts = as_bytes(passages["content"])
        self._words = TokenizedWords(self._texts)
        suffix_counts = self._words.counts - window + 1
        self.passage = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
        self._first_word = concat_ranges(self._words.offsets[:-1], suffix_counts)
        self._within = self._first_word - self._words.offsets[self.passage]
        self.doc_id = passages["doc_id"].to_numpy()[self.passage]
        self.start = passages["start"].to_numpy()[self.passage] + self._within

    def repeats(self) -> np.ndarray:
        """Return a mask of suffixes whose first ``window`` words match those of an earlier suffix in the batch."""
        symbols = self._words.to_arrow().dictionary_encode().indices.to_numpy()
        leaves, is_first_leaf = find_nodes_at_depth(
            symbols, self._first_word, self.window
        )
        is_duplicate = np.zeros(len(self.start), bool)
        is_duplicate[leaves[~is_first_leaf]] = True
        return is_duplicate

    def spellings(self, indices: np.ndarray) -> pa.BinaryArray:
        """Encode the suffixes at ``indices`` as compact fingerprints for the shuffle."""
        word_hashes = self._words.symbols()
        starts = self._first_word[indices]
        window_hashes = ngram_hashes(word_hashes, self.window)[starts, None].view(
            np.uint8
        )
        encoded = np.hstack(
            (
                sliding_window_view(word_hashes.astype(np.uint8), self.window)[starts],
                window_hashes,
            )
        )
        fingerprints = pa.Array.from_buffers(
            pa.binary(encoded.shape[1]),
            len(encoded),
            [None, pa.py_buffer(encoded.tobytes())],
        )
        return fingerprints.cast(pa.binary())

    def texts(self, indices: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
        """Return the text covered by the windows of ``counts`` consecutive suffixes starting at each index."""
        starts = self._within[indices]
        return slice_texts(
            self._texts,
            self._words,
            self.passage[indices],
            starts,
            starts + counts + self.window - 1,
        )

    def all_prefixes(self, indices: np.ndarray) -> np.ndarray:
        """Hash every prefix of up to ``window`` words for the suffixes at ``indices``."""
        word_hashes = self._words.symbols()
        starts = self._first_word[indices]
        hashes_by_length = [word_hashes[starts]]
        for length in range(1, self.window):
            hashes_by_length.append(
                extend_hashes(hashes_by_length[-1], word_hashes[starts + length])
            )
        return np.concatenate(hashes_by_length)

    def shortest_prefixes(self, skewed_prefixes: np.ndarray) -> np.ndarray:
        """Return the hash of each suffix's shortest prefix not in ``skewed_prefixes``, a sorted array of hashes."""
        word_hashes = self._words.symbols()
        prefixes = word_hashes[self._first_word]
        active = np.arange(len(self.start))
        for length in range(1, self.window if skewed_prefixes.size else 1):
            candidates = skewed_prefixes[
                np.searchsorted(skewed_prefixes[:-1], prefixes[active])
            ]
            active = active[candidates == prefixes[active]]
            prefixes[active] = extend_hashes(
                prefixes[active], word_hashes[self._first_word[active] + length]
            )
        return prefixes


def find_nodes_at_depth(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree top-down for the suffixes at ``starts`` and find its internal nodes at ``depth``.

    Each level partitions every node's leaves by their next symbol and prunes singletons. Returns the leaves under the
    nodes at ``depth`` as indices into ``starts``, ascending within each node, and a mask of each node's first leaf.
    """
    leaves = np.arange(len(starts))
    node_ids = np.zeros(len(starts), np.int64)
    for level in range(depth):
        edges = node_ids << 32 | symbols[starts[leaves] + level]
        order = np.argsort(edges, kind="stable")
        is_child_start = run_start_mask(edges[order])
        is_internal = duplicate_mask(is_child_start)
        leaves = leaves[order[is_internal]]
        node_ids = np.cumsum(is_child_start[is_internal])
    return leaves, run_start_mask(node_ids)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position, and are all detected on the original input. Returns
    ``row`` (a struct of the input columns with the cleaned ``text``), ``n_words`` and ``n_removed``. Whitespace after
    a removed span is also removed; all other text is preserved. Null text stays null and has a word count of zero.
    Rows are deduplicated by id (see ``deduplicate_by_id``); rows with a null id are returned unchanged.
    """
    require_positive(window=window)
    docs = deduplicate_by_id(docs)
    doc_structs = docs.select(
        F.col("doc_id").cast("long"), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    with_spans = adaptive_broadcast_join(
        doc_structs, repeated_word_spans(docs, window), "doc_id"
    )
    removal_result = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("row.text", "spans")
    updated_row = F.col("row").withField("text", F.col("cut.text")).alias("row")
    return with_spans.withColumn("cut", pushdown_barrier(removal_result)).select(
        updated_row, "cut.n_words", "cut.n_removed"
    )


@stores_result
def repeated_word_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and the maximal duplicate ``spans``, as word offsets, for documents that repeat earlier text.

    Ids in ``docs`` must be unique.
    """
    doc_contents = select_valid_documents(docs).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS content"
    )
    passages = candidate_passages(
        doc_contents,
        WinnowingSettings(TokenizedWords, window, anchor=math.ceil(window / 2)),
    )
    sort_keys = ("home", "doc_id", "start")
    sorted_passages = passages.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = "doc_id long, start long, end long, content binary"
    batch_results = materialize(
        sorted_passages.mapInArrow(
            lambda batches: _find_batch_repeats(batches, window), schema
        )
    )
    wave_bytes = WAVE_FACTOR * (
        passages.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    )
    cross_batch_spans = _find_subtree_repeats(
        batch_results.filter("content IS NOT NULL"), window, wave_bytes
    )
    within_batch_spans = batch_results.filter("content IS NULL").drop("content")
    return merge_spans_by_document(
        reduce(DataFrame.union, cross_batch_spans, within_batch_spans)
    )


def _find_batch_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of suffixes, with null ``content`` for within-batch duplicates and the text for all other runs."""
    for batch in split_batches(batches, "content"):
        suffixes = Suffixes(batch, window)
        is_duplicate = suffixes.repeats()
        run_starts, run_lengths = runs(suffixes.passage, is_duplicate)
        is_candidate = ~is_duplicate[run_starts]
        texts = suffixes.texts(run_starts[is_candidate], run_lengths[is_candidate])
        yield pa.record_batch(
            {
                "doc_id": suffixes.doc_id[run_starts],
                "start": suffixes.start[run_starts],
                "end": suffixes.start[run_starts] + run_lengths + window - 1,
                "content": texts.take(
                    pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
                ),
            }
        )


def _find_subtree_repeats(
    passages: DataFrame, window: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per wave with the spans of windows that duplicate an earlier window."""
    spark = passages.sparkSession
    n_suffixes = passages.agg(
        F.sum(F.col("end") - F.col("start") - window + 1)
    ).first()[0]
    if not n_suffixes:
        return
    min_wave_capacity = spark.sparkContext.defaultParallelism * GROUP_SUFFIXES
    n_waves = math.ceil(
        n_suffixes
        / max(wave_bytes / (window + SUFFIX_OVERHEAD_BYTES), min_wave_capacity)
    )
    n_groups = max(
        math.ceil(n_suffixes / n_waves / GROUP_SUFFIXES),
        min(shuffle_partitions(spark), n_suffixes // PREFIX_SUFFIXES),
    )
    capacity = max(PREFIX_SHARE * n_suffixes / n_waves / n_groups, PREFIX_SUFFIXES)
    skewed_prefixes = spark.sparkContext.broadcast(
        find_skewed_prefixes(passages, window, capacity)
    )

    def assign_groups(
        batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content"):
            suffixes = Suffixes(batch, window)
            wave_keys, group_ids = np.divmod(
                mix64(suffixes.shortest_prefixes(skewed_prefixes.value)), n_groups
            )
            indices = np.flatnonzero(wave_keys % n_waves == wave)
            positions = {
                "doc_id": suffixes.doc_id[indices],
                "start": suffixes.start[indices],
            }
            yield pa.record_batch(
                {
                    "group": group_ids[indices].astype(np.int32),
                    **positions,
                    "spelling": suffixes.spellings(indices),
                }
            )

    def find_group_repeats(group: pa.Table) -> pa.Table:
        group = group.sort_by(_EARLIEST_FIRST)
        symbols = np.frombuffer(b"".join(as_bytes(group["spelling"])), np.uint8)
        depth = len(symbols) // len(group)
        leaves, is_first_leaf = find_nodes_at_depth(
            symbols, np.arange(len(group)) * depth, depth
        )
        duplicates = group.select(["doc_id", "start"]).take(leaves[~is_first_leaf])
        return duplicates.append_column("end", pc.add(duplicates["start"], window))

    for wave in range(n_waves):
        wave_suffixes = passages.mapInArrow(
            partial(assign_groups, wave=wave),
            "group int, doc_id long, start long, spelling binary",
        )
        by_group = wave_suffixes.repartitionById(n_groups, "group").groupBy("group")
        yield materialize(
            by_group.applyInArrow(
                find_group_repeats, "doc_id long, start long, end long"
            )
        )


def find_skewed_prefixes(
    passages: DataFrame, window: int, capacity: float
) -> np.ndarray:
    """Return the sorted hashes of prefixes shared by more than approximately ``capacity`` suffixes.

    Counts are estimated from a sample, since they only affect how subtrees are assigned to tasks.
    """
    sample_interval = max(1, int(capacity / SAMPLES_PER_PREFIX))

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content"):
            suffixes = Suffixes(batch, window)
            position_hashes = mix64(
                mix64(suffixes.doc_id.view(np.uint64)) + suffixes.start.view(np.uint64)
            )
            yield pa.record_batch(
                {
                    "prefix": suffixes.all_prefixes(
                        np.flatnonzero(position_hashes % sample_interval == 0)
                    ).view(np.int64)
                }
            )

    prefix_counts = (
        passages.mapInArrow(sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    skewed = (
        prefix_counts.filter(F.col("count") > SAMPLES_PER_PREFIX)
        .orderBy(F.desc("count"))
        .limit(MAX_CROWDED_PREFIXES)
    )
    return np.sort(skewed.toArrow()["prefix"].to_numpy().view(np.uint64))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in split_batches(
        [pa.record_batch({"text": texts, "spans": spans})], "text"
    ):
        contents = as_bytes(batch["text"])
        words = TokenizedWords(contents)
        for row, (text, row_spans) in enumerate(
            zip(contents, batch["spans"].to_pylist(), strict=True)
        ):
            byte_spans = [
                words.byte_span(row, span["start"], span["end"])
                for span in row_spans or ()
            ]
            first, *rest = split_around_spans(text, byte_spans)
            removed_count = sum(span["end"] - span["start"] for span in row_spans or ())
            results.append(
                (
                    first + b"".join(map(bytes.lstrip, rest)),
                    words.counts[row],
                    removed_count,
                )
            )
    cleaned_texts, n_words, n_removed = zip(*results, strict=True)
    text = pa.array(cleaned_texts, pa.binary(), mask=texts.is_null()).view(pa.string())
    return pa.StructArray.from_arrays(
        [text, pa.array(n_words), pa.array(n_removed)], ["text", "n_words", "n_removed"]
    )
