"""Find the connected members of each group without comparing or enumerating all pairs.

Members are compared one probe at a time, skipping those already connected to the probe, so a group of
near-duplicates costs one comparison per member. In a group too large for one task, every member is first compared
with the representative (the member with the highest centrality). Matching members form the core and need no further
comparison with each other. Unmatched and core members are split into chunks, and each unmatched chunk is compared
with itself and every later chunk, unmatched or core. Each pair of chunks is processed as a separate tile.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import concat_ranges, run_start_mask, runs
from riskweave.llm.components import union_components
from riskweave.llm.texts import split_batches
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize

CHUNK_MEMBERS = 256
CHUNK_BYTES = 4 << 20

# Built from an array of member payloads. Takes pairs of indices into that array and returns which pairs match.
PairMatcher = Callable[[np.ndarray, np.ndarray], np.ndarray]

_TILE = ("group", "first_chunk", "second_chunk")
_LINKS = "left long, right long"


def find_spanning_edges(
    members: DataFrame, matcher_factory: Callable[[pa.Array], PairMatcher]
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all matching pairs within groups.

    Each row of ``members`` assigns a ``doc_id`` to a ``group``. The matcher compares ``payload`` values, and members
    with higher ``centrality`` are probed first. The input is scanned more than once.
    """
    chunk_counts = members.groupBy("group").agg(
        _chunk_count(F.lit(True)).alias("chunks")
    )
    large_groups = materialize(chunk_counts.filter("chunks > 1"))
    single_tile = {
        "first_chunk": F.lit(0),
        "second_chunk": F.lit(0),
        "probes": F.lit(True),
        "in_core": F.lit(False),
    }
    if large_groups.isEmpty():
        return _find_tile_edges(members.withColumns(single_tile), matcher_factory)

    with_counts = adaptive_broadcast_join(members, large_groups, "group")
    compared = materialize(
        _match_group_representatives(
            with_counts.filter("chunks > 1").drop("chunks"), matcher_factory
        )
    )
    tiles = with_counts.filter("chunks IS NULL").drop("chunks").withColumns(single_tile)
    tiles = tiles.unionByName(_assign_tiles(compared).select(tiles.columns))
    return _find_tile_edges(tiles, matcher_factory).union(
        compared.filter("in_core").select("head", "doc_id")
    )


def _chunk_count(condition: Column) -> Column:
    """Return an aggregate for the number of chunks needed to hold the members that satisfy ``condition``."""
    chunk_fraction = F.greatest(
        F.lit(1 / CHUNK_MEMBERS), F.octet_length("payload") / CHUNK_BYTES
    )
    return F.ceil(F.sum(F.when(condition, chunk_fraction).otherwise(0))).cast("int")


def _match_group_representatives(
    members: DataFrame, matcher_factory: Callable[[pa.Array], PairMatcher]
) -> DataFrame:
    """Add the group representative's id as ``head``, and whether the member matches it as ``in_core``."""

    def matches_representative(
        payloads: pa.Array, representative_payloads: pa.Array
    ) -> pa.Array:
        matches = []
        for batch in split_batches(
            [pa.record_batch({"own": payloads, "head": representative_payloads})], "own"
        ):
            indices = np.arange(batch.num_rows)
            matches.append(
                matcher_factory(pa.concat_arrays(batch.columns))(
                    indices, indices + batch.num_rows
                )
            )
        return pa.array(np.concatenate(matches))

    representatives = members.groupBy("group").agg(
        F.max(F.struct("centrality", "doc_id", "payload")).alias("head")
    )
    in_core = F.arrow_udf(matches_representative, "boolean")("payload", "head.payload")
    return adaptive_broadcast_join(members, representatives, "group").withColumns(
        {"in_core": in_core, "head": F.col("head.doc_id")}
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile containing its chunk. Unmatched chunks are numbered before core chunks."""
    in_core, chunk, unmatched_chunks, core_chunks = map(
        F.col, ("in_core", "chunk", "stray_chunks", "core_chunks")
    )
    chunk_counts = members.groupBy("group").agg(
        _chunk_count(~in_core).alias("stray_chunks"),
        _chunk_count(in_core).alias("core_chunks"),
    )
    doc_hash = F.hash("doc_id")
    chunked = adaptive_broadcast_join(members, chunk_counts, "group").filter(
        unmatched_chunks > 0
    )
    chunked = chunked.withColumn(
        "chunk",
        F.when(in_core, unmatched_chunks + F.pmod(doc_hash, core_chunks)).otherwise(
            F.pmod(doc_hash, unmatched_chunks)
        ),
    )
    last_paired_chunk = (
        F.when(in_core, unmatched_chunks).otherwise(unmatched_chunks + core_chunks) - 1
    )
    paired = chunked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_paired_chunk))
    )
    first = F.least("chunk", "partner")
    second = F.greatest("chunk", "partner")
    return paired.withColumns(
        {"first_chunk": first, "second_chunk": second, "probes": chunk == first}
    )


def _find_tile_edges(
    tiles: DataFrame, matcher_factory: Callable[[pa.Array], PairMatcher]
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(split_batches(batches, "payload")):
            yield _skip_merge(batch, matcher_factory(batch["payload"]))

    ordered = tiles.repartition(*_TILE).sortWithinPartitions(
        *_TILE, F.desc("probes"), F.desc("centrality"), "doc_id"
    )
    return ordered.mapInArrow(find_edges, _LINKS)


def _tile_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(*(batch[name].to_numpy() for name in _TILE))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(_tile_start_mask(rows))[-1]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        pending = [rows.slice(last_tile_start)]
    yield from pending


def _skip_merge(members: pa.RecordBatch, matcher: PairMatcher) -> pa.RecordBatch:
    """Find edges by comparing each probe with later members not yet connected to it, vectorised across tiles."""
    starts, sizes = runs(np.cumsum(_tile_start_mask(members)))
    tile_end = np.repeat(starts + sizes, sizes)
    is_probe = np.append(members["probes"].to_numpy(zero_copy_only=False), False)
    core_rows = np.flatnonzero(members["in_core"])
    labels = union_components(
        np.arange(members.num_rows), core_rows, tile_end[core_rows] - 1
    )

    active_probes = starts[is_probe[starts]]
    while active_probes.size:
        candidate_counts = tile_end[active_probes] - active_probes - 1
        left = np.repeat(active_probes, candidate_counts)
        right = concat_ranges(active_probes + 1, candidate_counts)
        disconnected = labels[left] != labels[right]
        left = left[disconnected]
        right = right[disconnected]
        is_match = matcher(left, right)
        labels = union_components(labels, left[is_match], right[is_match])
        active_probes = np.unique(left[~is_match]) + 1
        active_probes = active_probes[is_probe[active_probes]]
    ids = members["doc_id"].to_numpy()
    emit_edge = labels != np.arange(len(labels))
    # Core members are already connected, so only the last one in each tile needs an edge.
    emit_edge[core_rows[core_rows < tile_end[core_rows] - 1]] = False
    return pa.record_batch({"left": ids[labels[emit_edge]], "right": ids[emit_edge]})
