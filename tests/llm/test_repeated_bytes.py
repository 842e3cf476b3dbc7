import math
import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import repeated_bytes
from riskweave.llm.arrays import PADDING
from riskweave.llm.induced_sorting import sort_suffixes_descending
from riskweave.llm.repeated_bytes import remove_repeated_bytes
from riskweave.llm.spilling import BucketQueue, SpillManager
from tests.llm.brute_force import deduplicate_bytes
from tests.llm.corpora import (
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
)


@settings(deadline=None)
@given(
    phrase=st.lists(st.integers(1, 3), max_size=40)
    | st.lists(st.integers(1, 300), max_size=40),
    repeats=st.integers(1, 4),
    depth=st.sampled_from([1, 4, 400]),
    memory_bytes=st.sampled_from([256, 2_048, 1 << 20]),
)
def test_induced_sorting_matches_naive_suffix_sort(
    tmp_path_factory, phrase, repeats, depth, memory_bytes
):
    text = [*phrase * repeats, 0]
    with SpillManager(str(tmp_path_factory.getbasetemp()), memory_bytes) as spill:
        blocks = list(
            sort_suffixes_descending(
                np.pad(np.array(text, np.uint16), (0, PADDING)), depth, spill
            )
        )
    positions, lcp_lengths = (
        np.concatenate(arrays).tolist() for arrays in zip(*blocks, strict=True)
    )
    assert positions == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    adjacent_pairs = zip(positions, positions[1:], strict=False)
    assert lcp_lengths == [
        0,
        *(
            min(depth, len(os.path.commonprefix([text[a:], text[b:]])))
            for a, b in adjacent_pairs
        ),
    ]


def test_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    size, n_suffixes = 400_000, 0
    symbols = np.pad(
        np.tile(np.random.default_rng(0).integers(1, 30, size // 200, np.uint16), 200),
        (0, 1 + PADDING),
    )
    tracemalloc.start()
    with SpillManager(tmp_path.as_uri(), 256 << 10) as spill:
        for positions, _ in sort_suffixes_descending(symbols, 400, spill):
            n_suffixes += len(positions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == size + 1
    assert peak_bytes < 8 * size
    assert spill.files_made > 10
    assert not list(tmp_path.iterdir())


def test_bucket_queue_preserves_order_across_spills(tmp_path):
    with SpillManager(str(tmp_path), 64) as spill:
        queue = BucketQueue(spill)
        for start in range(0, 100, 4):
            queue.push(np.array([7, 7, 2, 2]), np.arange(start, start + 4))
        assert queue.pop(7, 3).tolist() == [0, 1, 4, 5]
        assert queue.pop(2, math.inf, newest_first=True).tolist() == [
            n for n in range(99, -1, -1) if n % 4 > 1
        ]
        assert queue.pop(7, math.inf).tolist() == [
            n for n in range(8, 100) if n % 4 < 2
        ]


@pytest.mark.parametrize(("length", "crowded_bytes"), [(12, 10**6), (400, 1_000)])
def test_retained_bytes_match_brute_force_across_shards_and_skewed_partitions(
    spark, monkeypatch, length, crowded_bytes
):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 5_000)
    monkeypatch.setattr(repeated_bytes, "CROWDED_HOME_BYTES", crowded_bytes)
    monkeypatch.setattr(repeated_bytes, "SORTER_MEMORY_BYTES", 16 << 10)
    monkeypatch.setattr(repeated_bytes, "PART_STRINGS", 300)
    template = random_text("template", 400)
    frequent_text = random_text("hot", 200)
    texts = [replace_random_words(template, seed, seed % 4) for seed in range(20)]
    texts += [
        f"{random_text(seed, 70)}{frequent_text[: length - 5 + seed]}{random_text(f'end{seed}', 70)}"
        for seed in range(30)
    ]
    text_to_split = random_text("halves", 200)[:length]
    texts += [
        text_to_split,
        text_to_split[: length // 2],
        text_to_split[length // 2 :],
        "a" * length,
        "b" * (length + 1),
        "cd" * 2_000,
    ]
    texts += [
        f"{random_text('accent', 99)}é",
        f"{random_text('accent', 99)}è",
        "\0" * length + "\1",
        "\0" * length,
    ]
    texts_by_id = dict(enumerate(texts))

    rows = remove_repeated_bytes(documents(spark, texts_by_id), length).collect()
    assert {
        row.doc_id: (row.kept, len(row.spans)) for row in rows
    } == deduplicate_bytes(texts_by_id, length)


def test_handles_edge_case_rows(spark):
    rows = (
        remove_repeated_bytes(edge_case_documents(spark))
        .orderBy("doc_id", "n_bytes")
        .collect()
    )
    assert [row.doc_id for row in rows] == [None, None, *range(1, 9)]
    shared_length = len(random_text("shared", 120))
    assert [row.n_bytes - len(row.kept) for row in rows] == [
        0,
        0,
        shared_length,
        shared_length,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [row.kept for row in rows[4:7]] == [b"", b"", b" \t\n"]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(empty_documents(spark)).count() == 0
