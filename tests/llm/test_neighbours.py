import math

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm import neighbours
from riskweave.llm.neighbours import Quantised, find_nearest_neighbours
from tests.compare import sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("length", [1, 3, 64, 1_500])
def test_cosine_bounds_contain_exact_similarities(length):
    embeddings = np.random.default_rng(length).standard_cauchy((60, length))
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    block = Quantised(
        pa.table({"vec_id": np.arange(60), "embedding": list(embeddings)})
    )
    lower, upper = block.cosine_bounds(block)
    assert np.all(
        (lower <= unit_vectors @ unit_vectors.T)
        & (unit_vectors @ unit_vectors.T <= upper)
    )
    assert np.median(upper - lower) < 0.25


def test_full_recall_across_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 300)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 9)
    embeddings = 1 + np.random.default_rng(1).normal(size=(300, 8)) / 50
    embeddings[::3] = embeddings[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings.tolist())), VECTOR_SCHEMA
    )
    actual = sorted_tuples(
        find_nearest_neighbours(vectors_df.filter("vec_id % 5 = 0"), vectors_df)
    )

    expected = []
    norms = np.linalg.norm(embeddings, axis=1)
    for query_id in range(0, 300, 5):
        cosines = (embeddings * embeddings[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        nearest_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-cosines[vec_id], vec_id)
        )[:5]
        for rank, vec_id in enumerate(nearest_ids, start=1):
            expected.append(
                (query_id, rank, vec_id, pytest.approx(cosines[vec_id], abs=1e-14))
            )
    assert actual == expected


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (2, [-3.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS row", "2 AS score")
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df
    )
    assert sorted_tuples(neighbours_df) == [(0, 1, 1, 0.0), (0, 2, 2, -1.0)]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).count() == 0
