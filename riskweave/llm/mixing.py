"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order into one stream of words, which is split into blocks. The
weights determine an exact block quota for each source. A binary tree distributes these quotas across output shards:
each node splits its quotas between its children with one multivariate-hypergeometric sample, matching the
distribution of a global shuffle. A shard needs only the samples on its path from the root, so shards are computed
independently. Each takes its own range of every source's permuted blocks and shuffles them locally.

Words are runs of characters other than ASCII whitespace. A null text has no words, and null is a valid source.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.errors import ConfigError
from riskweave.llm.arrays import concat_ranges, mix64
from riskweave.llm.documents import deduplicate_by_id, require_positive
from riskweave.llm.texts import TokenizedWords, as_bytes, split_batches
from riskweave.scratch import materialize
from riskweave.session import shuffle_partitions

# Size limit for the source names and quotas, which are broadcast.
MAX_SOURCE_BYTES = 64 << 20
SOURCE_OVERHEAD_BYTES = 64
SLICE_ROWS = 1_000_000

_FEISTEL_STEPS = 6

SourceWeights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixSettings:
    """Mixing options. ``volume`` is a multiple of the corpus word count; ``max_epochs`` caps passes per source."""

    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2_048
    shard_blocks: int = 1_024
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            **{name: value for name, value in vars(self).items() if name != "seed"}
        )


@dataclass(frozen=True)
class Mix:
    """A sampled mixture of sources.

    ``sources`` holds each ``source`` with its ``source_size`` and ``target`` in words. ``sizes`` holds each row's
    ``doc_id``, ``source`` and ``size``. ``pieces`` maps word ranges of documents to output blocks, identified by
    ``shard`` and ``position``. Each range starts at word ``offset`` within its block.
    """

    docs: DataFrame
    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target`` and words sampled (``taken``)."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        joined = _join_sources(self.sizes, self.sources).join(
            sampled_words, "doc_id", "left"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def texts(self) -> DataFrame:
        """Return the pieces with their ``text``, partitioned by shard and sorted in reading order."""
        fields = self.pieces.drop("doc_id").columns
        by_document = self.pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct(*fields)).alias("pieces")
        )
        joined = by_document.join(self.docs, "doc_id")
        extracted = joined.mapInArrow(
            _extract_pieces,
            self.pieces.select("doc_id", *fields, F.lit("").alias("text")).schema,
        )
        return extracted.repartition("shard").sortWithinPartitions(
            "shard", "position", "offset"
        )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights | Callable[[Sequence[str | None]], SourceWeights],
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Deterministically sample a mix in which each source contributes its target word count, rounded down.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the source names (sorted by
    code point, null last). Sources without a weight are not sampled. Any allocation beyond ``max_epochs`` is
    redistributed to the other sources by weight. Rows are deduplicated by id (see ``deduplicate_by_id``). Rows with a
    null id are never sampled and do not count towards their source's size. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    columns = (
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text").cast("string"),
    )
    docs = deduplicate_by_id(docs.select(*columns))
    sizes = materialize(
        docs.mapInArrow(_count_words, "doc_id long, source string, size long")
    )
    names, totals, max_rows = _collect_source_totals(sizes)
    weight_by_source = weights(names) if callable(weights) else weights
    weight_values = np.array(
        [weight_by_source.get(name, 0) for name in names], np.float64
    )
    if not np.all(np.isfinite(weight_values) & (weight_values >= 0)):
        raise ConfigError("source weights must be finite and not negative")
    targets = allocate_capped_targets(
        weight_values, settings.max_epochs * totals, settings.volume * totals.sum()
    )

    stream_ids = np.arange(len(names))
    table = {
        "source": pa.array(names, pa.string()),
        "stream": stream_ids,
        "source_size": totals,
        "target": targets,
    }
    sources = spark.createDataFrame(
        pa.table(table), "source string, stream long, source_size long, target double"
    )
    eligible_docs = _join_sources(
        sizes.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0)), sources
    )
    num_slices = max(4 * shuffle_partitions(spark), math.ceil(max_rows / SLICE_ROWS))
    doc_blocks = _assign_docs_to_blocks(
        _with_stream_offsets(eligible_docs, num_slices, settings.seed),
        settings.block_words,
    )
    sampled_blocks = _sample_blocks(
        spark, totals, np.floor(targets).astype(np.int64), settings
    )
    clipped_length = F.least("n_words", F.col("block_size") - F.col("offset")).alias(
        "n_words"
    )
    pieces = sampled_blocks.join(doc_blocks, ["stream", "block"]).select(
        "doc_id",
        "source",
        "shard",
        "position",
        "offset",
        "epoch",
        "first_word",
        clipped_length,
    )
    return Mix(
        docs.select("doc_id", "text"),
        sources,
        sizes,
        pieces.filter(F.col("n_words") > 0),
    )


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess so that no target exceeds its cap."""
    targets = np.zeros(len(weights))
    nonzero = np.flatnonzero(weights)
    allocation_order = nonzero[
        np.argsort(caps[nonzero] / weights[nonzero], kind="stable")
    ]
    remaining_weights = np.cumsum(weights[allocation_order][::-1])[::-1]
    for source, remaining_weight in zip(
        allocation_order, remaining_weights, strict=True
    ):
        targets[source] = min(caps[source], total * weights[source] / remaining_weight)
        total -= targets[source]
    return targets


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample without replacement from a population of any size and return the count per category.

    Each item is selected independently, then any surplus is removed or shortfall filled in the same way.
    Every step treats all items alike, so each subset of ``sample_size`` items is equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend the splitting tree and return per-source block counts for all earlier shards and for this shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_quotas = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_capacity
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indices are unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    values = indices.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < limits)
    while pending.size:
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_STEPS):
            left, right = (
                right,
                left ^ mix64(mix64(keys[pending] + round_index) + right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        yield batch.drop_columns("text").append_column(
            "size", pa.array(TokenizedWords(as_bytes(batch["text"])).counts)
        )


def _collect_source_totals(
    sizes: DataFrame,
) -> tuple[list[str | None], np.ndarray, int]:
    """Return the sorted source names, their word counts, and the largest row count of any source."""
    word_count = F.sum(F.when(F.col("doc_id").isNotNull(), F.col("size")).otherwise(0))
    totals = sizes.groupBy("source").agg(
        word_count.alias("words"), F.count("*").alias("rows")
    )
    name_bytes = F.coalesce(F.octet_length("source"), F.lit(0))
    broadcast_bytes, max_rows = totals.agg(
        F.sum(name_bytes + SOURCE_OVERHEAD_BYTES), F.max("rows")
    ).first()
    if (broadcast_bytes or 0) > MAX_SOURCE_BYTES:
        raise ConfigError(
            "source has too many values to give each a weight; group them into fewer sources"
        )
    rows = sorted(totals.collect(), key=lambda row: (row.source is None, row.source))
    return (
        [row.source for row in rows],
        np.array([row.words for row in rows], np.int64),
        max_rows or 0,
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup = sources.withColumnRenamed("source", "name")
    return df.join(F.broadcast(lookup), F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _with_stream_offsets(docs: DataFrame, num_slices: int, seed: int) -> DataFrame:
    """Add each document's stream offset as ``start``, using per-slice prefix sums so no task gets a whole source.

    Slices are ranges of the seeded hash that orders the documents, so their number does not affect the result.
    """

    def exclusive_prefix_sum(*keys: str, order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    hashed = docs.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    sliced = hashed.withColumn(
        "slice", F.shiftright("draw", 64 - num_slices.bit_length())
    )
    totals = sliced.groupBy("stream", "slice").agg(F.sum("size").alias("size"))
    slice_offsets = totals.select(
        "stream",
        "slice",
        exclusive_prefix_sum("stream", order_by=["slice"]).alias("base"),
    )
    start = F.col("base") + exclusive_prefix_sum(
        "stream", "slice", order_by=["draw", "doc_id"]
    )
    return sliced.join(slice_offsets, ["stream", "slice"]).withColumn("start", start)


def _assign_docs_to_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per stream block that it overlaps."""
    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    begin = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + block_words)
    return docs.withColumn("block", F.explode(blocks)).select(
        "doc_id",
        "source",
        "stream",
        "block",
        (begin - block_start).alias("offset"),
        (begin - F.col("start")).alias("first_word"),
        (end - begin).alias("n_words"),
    )


def _sample_blocks(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, settings: MixSettings
) -> DataFrame:
    """Sample each shard's blocks. A stream's partial block ends each epoch; its last sample is truncated to fit."""
    block_words = settings.block_words
    seed = settings.seed % (1 << 64)
    block_counts = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * block_counts - (-remainder // block_words)
    num_shards = math.ceil(quotas.sum() / settings.shard_blocks)
    broadcast_stats = spark.sparkContext.broadcast(
        (sizes, block_counts, targets, quotas)
    )

    def sample_shard(shard: int) -> pa.RecordBatch:
        stream_words, stream_blocks, target_words, target_blocks = broadcast_stats.value
        offsets, shard_quotas = compute_shard_quotas(
            target_blocks, num_shards, shard, seed
        )
        stream = np.repeat(np.arange(len(shard_quotas)), shard_quotas)
        epoch, index_in_epoch = np.divmod(
            concat_ranges(offsets, shard_quotas), stream_blocks[stream]
        )
        keys = mix64(mix64((stream << 32 | epoch).astype(np.uint64)) + seed)
        remaining_words = (
            target_words[stream]
            - epoch * stream_words[stream]
            - index_in_epoch * block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(stream), shard),
                "position": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(stream)
                ),
                "stream": stream,
                "epoch": epoch,
                "block": permute_indices(
                    index_in_epoch, stream_words[stream] // block_words, keys
                ),
                "block_size": np.minimum(block_words, remaining_words),
            }
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_shard(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, shuffle_partitions(spark)))
    )
    schema = "shard long, position long, stream long, epoch long, block long, block_size long"
    return shard_ids.mapInArrow(sample_partition, schema)


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts, pieces = as_bytes(batch["text"]), pa.RecordBatch.from_struct_array(
            batch["pieces"].flatten()
        )
        doc_idx = np.repeat(np.arange(batch.num_rows), batch["pieces"].value_lengths())
        first_word = pieces["first_word"].to_numpy()
        starts, ends = TokenizedWords(texts).byte_span(
            doc_idx, first_word, first_word + pieces["n_words"].to_numpy()
        )
        piece_texts = pa.array(
            [
                texts[row][start:end]
                for row, start, end in zip(doc_idx, starts, ends, strict=True)
            ],
            pa.binary(),
        )
        yield pieces.add_column(
            0, "doc_id", batch["doc_id"].take(doc_idx)
        ).append_column("text", piece_texts.view(pa.string()))
