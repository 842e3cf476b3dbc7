"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each document is added to one posting list per (coordinate, value) pair in its signature. Two documents collide on
one list for every coordinate where their signatures agree, and become a candidate pair if that count reaches the
match threshold. With each document's lists sorted shortest first, a candidate pair must share a list within both
prefixes (prefix filtering), so only the prefixes are merged. The long lists are skipped, and their collisions are
counted from the signatures.

Candidate pairs form clusters, within which matches are verified on the full shingle sets. Documents with identical
sets share one representative throughout, and ``linking`` avoids all-pairs comparison in large near-duplicate groups.

Words are runs of characters other than ASCII whitespace, with A-Z lower-cased. Shingles are stored as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.errors import ConfigError
from riskweave.llm.arrays import ngram_hashes, lengths_to_offsets, runs, mix64
from riskweave.llm.components import connected_components
from riskweave.llm.documents import deduplicate_by_id, require_positive, exclude_keys
from riskweave.llm.linking import PairMatcher, find_spanning_edges
from riskweave.llm.texts import LOWER_CASE, TokenizedWords, as_bytes, split_batches
from riskweave.operators.joins import (
    salted_join,
    prefilter_by_keys,
    adaptive_broadcast_join,
)
from riskweave.scratch import materialize, stores_result

_SIGNATURE_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching options. Documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.

    ``miss_rate`` is the maximum false-negative probability of the join for a pair with exactly that similarity.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.similarity > 1 or not 0 < self.match_threshold <= self.coordinates:
            raise ConfigError(
                "the similarity must be at most 1, with enough coordinates for the miss rate"
            )

    @property
    def match_threshold(self) -> int:
        """The highest collision threshold within ``miss_rate``. Collisions follow Binomial(coordinates, similarity)."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(miss_probability <= self.miss_rate for miss_probability in cdf)


def cluster_near_duplicates(
    docs: DataFrame, resemblance: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether it is the document with that id).

    A text shorter than one shingle counts as a single shingle. A text that is null or has no words has no shingles
    and never matches. Rows are deduplicated by id (see ``deduplicate_by_id``). Rows with a null id never match and
    are kept.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")), resemblance
    )


def remove_near_duplicates(
    docs: DataFrame, resemblance: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_keys(
        docs,
        F.col("doc_id"),
        _assign_components(docs, resemblance).filter("NOT kept").select("doc_id"),
    )


@stores_result
def _assign_components(docs: DataFrame, resemblance: SimilaritySettings) -> DataFrame:
    shingle_words = resemblance.shingle_words
    num_hashes = resemblance.coordinates
    threshold = resemblance.match_threshold
    similarity = Fraction(resemblance.similarity).limit_denominator()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, payload binary"
    signatures = materialize(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, shingle_words, num_hashes),
            schema,
        )
    )

    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    with_nodes = adaptive_broadcast_join(
        signatures, digest_groups.filter("copies > 1").drop("copies"), "digest"
    )
    with_nodes = with_nodes.withColumn("node", F.coalesce("node", "doc_id"))
    representatives = with_nodes.filter("digest IS NOT NULL AND node = doc_id")

    prefixes = _build_prefixes(representatives, threshold)
    clustered = _cluster_candidates(prefixes, signatures, threshold).join(
        prefixes.drop("prefix"), "doc_id"
    )
    with_texts = clustered.join(prefilter_by_keys(texts, clustered, "doc_id"), "doc_id")
    members = materialize(with_texts.withColumnRenamed("text", "payload"))
    components = connected_components(
        find_spanning_edges(
            members,
            lambda payloads: _jaccard_matcher(payloads, shingle_words, similarity),
        )
    )

    component = F.coalesce("component", "node")
    return adaptive_broadcast_join(with_nodes, components, "node").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


@stores_result
def _build_prefixes(signed: DataFrame, threshold: int) -> DataFrame:
    """Return the posting-list ``prefix`` and ``centrality`` of each document that could reach the threshold.

    A prefix contains all of a document's posting lists except singletons and the ``threshold - 1`` longest. Lists are
    identified by a hash of their members, so the many lists holding the same few near-duplicates are merged once.

    Common shingles put every document on many lists, but with different documents each time. To prune these, each
    document hashes to one of 64 bits and each list stores a bitmask of its members. A matching document's bit must
    then be set on at least ``threshold`` of the lists.
    """
    doc_bit = F.expr("shiftleft(1L, hash(doc_id))")
    length = F.col("length")
    postings = signed.select("doc_id", F.explode("signature").alias("list"))
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"),
        F.bit_xor(F.xxhash64("doc_id")).alias("name"),
        F.bit_or(doc_bit).alias("marks"),
    )
    shared_postings = salted_join(
        postings, materialize(list_stats.filter(length > 1)), "list"
    ).filter(length > 1)
    other_bits = F.when(
        F.bit_count("marks") == length, F.col("marks").bitwiseXOR(doc_bit)
    ).otherwise(F.col("marks"))
    # A document's postings are spread over as many tasks as it has lists, so map-side aggregation would merge nothing.
    by_document = (
        shared_postings.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", "name", other_bits.alias("others")))
            ).alias("lists"),
            F.sum(F.floor(4 * F.log2("length"))).cast("int").alias("centrality"),
        )
    )
    max_collisions = F.arrow_udf(_max_bit_counts, "long")("lists.others")
    candidates = by_document.filter(F.size("lists") >= threshold).filter(
        max_collisions >= threshold
    )
    prefix = F.array_distinct(F.slice("lists.name", 1, F.size("lists") - threshold + 1))
    return candidates.select("doc_id", "centrality", prefix.alias("prefix"))


@stores_result
def _cluster_candidates(
    prefixes: DataFrame, signed: DataFrame, threshold: int
) -> DataFrame:
    """Merge the prefix posting lists and assign the same ``group`` to documents connected by candidate pairs."""
    sketches = prefilter_by_keys(signed.select("doc_id", "payload"), prefixes, "doc_id")
    postings = materialize(
        prefixes.join(sketches, "doc_id")
        .withColumn("group", F.explode("prefix"))
        .drop("prefix")
    )
    candidate_edges = find_spanning_edges(
        postings, lambda payloads: _collision_matcher(payloads, threshold)
    )
    return connected_components(candidate_edges).toDF("doc_id", "group")


def _max_bit_counts(masks: pa.Array) -> pa.Array:
    """For each non-empty list of 64-bit masks, return the maximum number of masks with the same bit set."""
    flat_masks = masks.flatten().to_numpy()
    starts = lengths_to_offsets(masks.value_lengths())[:-1]
    # Sum four bit positions at once, each in its own 16-bit lane.
    sums = [
        np.add.reduceat(flat_masks >> bit & 0x0001_0001_0001_0001, starts)
        for bit in range(16)
    ]
    return pa.array(np.stack(sums, axis=1).view(np.uint16).max(axis=1), pa.int64())


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedWords(as_bytes(texts), LOWER_CASE)
    symbols = words.symbols()
    shingles = ngram_hashes(symbols, shingle_words)

    def get_distinct_shingles(offset: int, count: int) -> np.ndarray:
        if count < shingle_words:
            return ngram_hashes(symbols[offset : offset + count], max(count, 1))
        sorted_hashes = np.sort(shingles[offset : offset + count - shingle_words + 1])
        return sorted_hashes[runs(sorted_hashes)[0]]

    return list(
        map(get_distinct_shingles, words.offsets.tolist(), words.counts.tolist())
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, num_hashes: int
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures as one hash per (coordinate, value) pair, packing 4 bits of each into ``payload``.

    ``digest`` is a hash of the shingle set, and is null for rows that cannot match (null id or no shingles).
    """
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1
    for batch in split_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
        sets = _shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(hashes) for hashes in sets])
        shingles = np.concatenate(sets)
        nonempty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[nonempty]
        minima = np.zeros((len(sets), num_hashes), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            minima[nonempty, coordinate] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        signatures = mix64(minima ^ multipliers).view(np.int64)
        sketches = np.packbits(
            (signatures[:, :, None] >> np.arange(4) & 1).reshape(len(sets), -1), axis=1
        )
        unmatchable = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    pa.binary(),
                    mask=unmatchable,
                ),
                "signature": pa.array(list(signatures)),
                "payload": [sketch.tobytes() for sketch in sketches],
            }
        )


def _collision_matcher(payloads: pa.Array, threshold: int) -> PairMatcher:
    """Build a matcher on 4-bit sketches. Chance collisions can cause false positives but never false negatives."""
    sketches = np.frombuffer(b"".join(as_bytes(payloads)), np.uint8).reshape(
        len(payloads), -1
    )
    values = np.hstack((sketches >> 4, sketches & 15))
    return (
        lambda left, right: np.count_nonzero(values[left] == values[right], axis=1)
        >= threshold
    )


def _jaccard_matcher(
    texts: pa.Array, shingle_words: int, similarity: Fraction
) -> PairMatcher:
    sets = _shingle_sets(texts, shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    in_probe = np.zeros(len(vocabulary), np.int32)

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.empty(len(left), np.int64)
        for start, count in zip(*runs(left), strict=True):
            probe, candidates = encoded_sets[left[start]], right[start : start + count]
            in_probe[probe] = 1
            hits = in_probe[
                np.concatenate([encoded_sets[candidate] for candidate in candidates])
            ]
            overlap[start : start + count] = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1]
            )
            in_probe[probe] = 0
        return (
            overlap * similarity.denominator
            >= (sizes[left] + sizes[right] - overlap) * similarity.numerator
        )

    return match_pairs
