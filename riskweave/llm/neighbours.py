"""Nearest-neighbour search by cosine similarity, using a block matrix join with int8 prefiltering.

Queries and candidates are partitioned into blocks, and each pair of blocks is processed in one task. The task
quantises the unit vectors to int8 and uses tiled integer products to estimate every cosine within a proven error
bound. Only pairs whose upper bound reaches a query's k-th best score are rescored in double precision and pushed to
that query's top-k heap. The bound never prunes a true neighbour, so recall is 1.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.arrays import concat_ranges, runs
from riskweave.llm.documents import deduplicate_by_id, require_positive

# Average block size in components, summed over its vectors: 32 MiB of doubles.
BLOCK_COMPONENTS = 4 << 20
TILE_QUERIES = 256
TILE_CANDIDATES = 4_096

_LEVELS = 127
_ROUNDING_SLACK = 1e-9
_RESCORED_COMPONENTS = 1 << 20
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class Quantised:
    """Int8-quantised vectors of one dimension. ``scales * codes`` is at distance ``errors`` from the unit vector."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["vec_id"].to_numpy()
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosines bit for bit and prevents the squares from overflowing.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        unit_vectors = self.values / self.norms[:, None]
        self.scales = np.abs(unit_vectors).max(axis=1) / _LEVELS
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None], axis=1
        )

    def cosine_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine of every pair, using the Cauchy-Schwarz inequality."""
        # BLAS has no int8 matrix product, but floats represent these integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * _LEVELS**2 < 1 << 24 else np.float64
        estimate = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        error = np.outer(1 + self.errors, 1 + other.errors) - (1 - _ROUNDING_SLACK)
        return estimate - error, estimate + error

    def cosines(
        self, indices: np.ndarray, other: "Quantised", other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute double-precision cosines for the given index pairs. Equal vectors get equal results in any tile."""
        dot_products = np.empty(len(indices))
        chunk_size = max(1, _RESCORED_COMPONENTS // self.values.shape[1])
        for start in range(0, len(indices), chunk_size):
            chunk = slice(start, start + chunk_size)
            dot_products[chunk] = (
                self.values[indices[chunk]] * other.values[other_indices[chunk]]
            ).sum(axis=1)
        return dot_products / (self.norms[indices] * other.norms[other_indices])


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id or a vector of another dimension,
    and ties go to the smaller id. Rows with a null id are ignored, as are vectors that are null, empty, zero or
    contain a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    """
    require_positive(k=k)
    queries = _usable(queries)
    candidates = _usable(candidates)
    query_blocks = _blocks_needed(queries)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        _blocks_needed(candidates), math.ceil(parallelism / query_blocks)
    )

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k)

    left = queries.select(
        "*",
        assign_block(query_blocks).alias("row"),
        explode_blocks(candidate_blocks).alias("column"),
    )
    right = candidates.select(
        "*",
        explode_blocks(query_blocks).alias("row"),
        assign_block(candidate_blocks).alias("column"),
    )
    block_pairs = left.groupBy("row", "column", "length").cogroup(
        right.groupBy("row", "column", "length")
    )
    neighbours = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    nonzero = F.exists("embedding", lambda component: component != 0)
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )
    df = deduplicate_by_id(df, "vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & finite & nonzero
    )
    return df.withColumn("length", F.size("embedding"))


def _blocks_needed(vectors: DataFrame) -> int:
    return math.ceil((vectors.agg(F.sum("length")).first()[0] or 1) / BLOCK_COMPONENTS)


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidate_tiles = [
        Quantised(candidates.slice(start, TILE_CANDIDATES))
        for start in range(0, len(candidates), TILE_CANDIDATES)
    ]
    result_batches = []
    for start in range(0, len(queries), TILE_QUERIES):
        query_tile = Quantised(queries.slice(start, TILE_QUERIES))
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            _search_tile(query_tile, candidate_tile, heaps, k)
        top_k = [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(query_tile.ids, heaps, strict=True)
            for score, negated_id in heap
        ]
        result_batches.append(pa.RecordBatch.from_pylist(top_k, _FOUND))
    return pa.Table.from_batches(result_batches, _FOUND)


def _search_tile(
    queries: Quantised,
    candidates: Quantised,
    heaps: list[list[tuple[float, int]]],
    k: int,
) -> None:
    """Rescore a tile's unpruned pairs and update each query's top-k min-heap of (score, negated id)."""
    lower, upper = queries.cosine_bounds(candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    query_idx, candidate_idx = np.nonzero(
        (upper >= thresholds[:, None]) & ~is_self_match
    )
    scores = queries.cosines(query_idx, candidates, candidate_idx)
    ids = candidates.ids[candidate_idx]
    starts, counts = runs(query_idx)
    top_k = np.lexsort((ids, -scores, query_idx))[
        concat_ranges(starts, np.minimum(counts, k))
    ]
    for query, score, vec_id in zip(
        query_idx[top_k].tolist(),
        scores[top_k].tolist(),
        ids[top_k].tolist(),
        strict=True,
    ):
        push = heapq.heappush if len(heaps[query]) < k else heapq.heappushpop
        push(heaps[query], (score, -vec_id))
