import math
from collections import Counter

import numpy as np
import pytest

from riskweave.errors import ConfigError
from riskweave.llm.mixing import (
    MixSettings,
    allocate_capped_targets,
    sample_hypergeometric,
    mix_sources,
    permute_indices,
    compute_shard_quotas,
)
from riskweave.llm.queries import source_weights
from riskweave.session import session_setting
from tests.compare import sorted_tuples
from tests.llm.corpora import empty_documents, edge_case_documents


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        np.array([5.0, 2, 1, 0, 1]), np.array([10.0, 40, 900, 900, 900]), 100
    )
    assert targets.tolist() == [10, 40, 25, 0, 25]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([3, 2, 4, 0])
    counts = Counter(
        tuple(sample_hypergeometric(rng, category_sizes, 4)) for _ in range(6_000)
    )
    for outcome, count in counts.items():
        assert count / 6_000 == pytest.approx(
            math.prod(map(math.comb, category_sizes, outcome)) / math.comb(9, 4),
            abs=0.02,
        )
    assert (
        sample_hypergeometric(rng, np.array([10**13, 10**12]), 5 * 10**12).sum()
        == 5 * 10**12
    )


def test_allocates_quotas_exactly_across_balanced_shards():
    quotas = np.array([700, 0, 1, 299])
    allocated = np.zeros(4, np.int64)
    for shard in range(13):
        offsets, shard_quotas = compute_shard_quotas(quotas, 13, shard, seed=1)
        assert offsets.tolist() == allocated.tolist()
        assert shard_quotas.sum() in (76, 77)
        allocated += shard_quotas
    assert allocated.tolist() == quotas.tolist()


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_000])
def test_blocks_are_permuted(size):
    permuted = permute_indices(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, 9, np.uint64)
    )
    assert sorted(permuted[:-1]) == list(range(size))
    assert permuted[-1] == size
    assert np.count_nonzero(permuted == np.arange(size + 1)) < 8


def test_mix_meets_targets_exactly_and_is_deterministic(spark):
    rows = [
        (
            n,
            "hot" if n % 3 else f"s{n % 4}",
            " ".join(f"{n}:{i}" for i in range(n % 37)),
        )
        for n in range(300)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {"hot": 3, "s0": 9, "s1": 0.3, "s2": 0.01}
    settings = MixSettings(block_words=16, shard_blocks=30)
    mix = mix_sources(docs, weights, settings)
    segments = mix.texts().collect()

    for source in mix.sources.collect():
        word_counts = Counter(
            word
            for segment in segments
            if segment.source == source.source
            for word in segment.text.split()
        )
        assert word_counts.total() == math.floor(source.target)
        epochs = source.target / source.source_size
        assert (
            set(word_counts.values())
            <= {math.floor(epochs), math.ceil(epochs)}
            <= {0, 1, 2}
        )
    block_sizes = Counter()
    for segment in segments:
        assert segment.offset == block_sizes[segment.shard, segment.position]
        assert (
            segment.text.split()
            == rows[segment.doc_id][2].split()[segment.first_word :][: segment.n_words]
        )
        block_sizes[segment.shard, segment.position] += segment.n_words
    assert sum(n_words != 16 for n_words in block_sizes.values()) <= 8
    assert sum(row.taken for row in mix.usage().collect()) == block_sizes.total()

    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert sorted_tuples(
            mix_sources(docs.repartition(5), weights, settings).pieces
        ) == sorted_tuples(mix.pieces)


def test_handles_edge_case_rows(spark):
    usage_df = mix_sources(
        edge_case_documents(spark), source_weights, MixSettings(volume=1.5)
    ).usage()
    assert sorted_tuples(usage_df.drop("target")) == [
        *[
            (None, 0, 329, 0),
            (None, 120, 222, 0),
            (1, 120, 222, 240),
            (2, 329, 329, 658),
            (3, 0, 222, 0),
        ],
        *[
            (4, 0, 40_000, 0),
            (5, 0, 40_000, 0),
            (6, 40_000, 40_000, 59_724),
            (7, 100, 222, 200),
            (8, 2, 222, 4),
        ],
    ]


def test_handles_empty_input_and_rejects_negative_weight(spark):
    mix = mix_sources(empty_documents(spark), source_weights)
    assert mix.usage().count() == mix.texts().count() == 0
    with pytest.raises(ConfigError):
        mix_sources(edge_case_documents(spark), {"a": -1})
