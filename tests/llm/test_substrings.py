import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm import passages, substrings
from riskweave.llm.substrings import (
    Suffixes,
    find_skewed_prefixes,
    find_nodes_at_depth,
    remove_repeated_words,
)
from riskweave.session import session_setting
from tests.llm.brute_force import windows, deduplicate_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
)


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5))
def test_nodes_at_depth_match_repeated_ngrams(symbols, depth):
    ngrams = windows(symbols, depth)
    leaves, is_node_start = find_nodes_at_depth(
        np.array(symbols, np.int32), np.arange(len(ngrams)), depth
    )
    nodes = [
        node.tolist() for node in np.split(leaves, np.flatnonzero(is_node_start))[1:]
    ]
    ngram_positions = [
        [i for i, other in enumerate(ngrams) if other == ngram] for ngram in set(ngrams)
    ]
    assert sorted(nodes) == sorted(group for group in ngram_positions if len(group) > 1)


@pytest.mark.parametrize("window", [3, 20])
def test_retained_words_match_brute_force_across_batches_groups_and_passes(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substrings, "GROUP_SUFFIXES", 40)
    monkeypatch.setattr(substrings, "PREFIX_SUFFIXES", 1)
    monkeypatch.setattr(substrings, "WAVE_FACTOR", 1)
    monkeypatch.setattr(passages, "CHUNK_WINDOWS", 37)
    template = random_text("template", 150)
    frequent_text = random_text("hot", 25)
    texts = [replace_random_words(template, seed, seed % 5) for seed in range(20)]
    texts += [
        f"{random_text(seed, seed)}\t{frequent_text}\r\n{random_text(f'end{seed}', 30)}"
        for seed in range(40)
    ]
    texts += [random_text(seed, 200, 2) for seed in range(10)]
    texts += [
        "la " * 90,
        "ding dong " * 11,
        random_text("hot", window - 1),
        random_text("hot", window),
        frequent_text.upper(),
        "é ü " * 21,
    ]
    texts_by_id = dict(
        zip(
            random.Random(window).sample(range(-500, 500), len(texts)),
            texts,
            strict=True,
        )
    )

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        rows = remove_repeated_words(documents(spark, texts_by_id), window).collect()
    assert {
        row.doc_id: row.text.encode().split() for row, _, _ in rows
    } == deduplicate_words(texts_by_id, window)
    for row, n_words, n_removed in rows:
        assert (
            n_words
            == len(texts_by_id[row.doc_id].encode().split())
            == n_removed + len(row.text.encode().split())
        )


def test_extends_skewed_prefixes_to_limit_group_size(spark):
    words = random.Random(0).choices(
        ["the", "of", *map(str, range(30))], [40, 10] + [1] * 30, k=20_000
    )
    batch = pa.table(
        {"doc_id": [1], "start": [0], "content": [" ".join(words).encode()]}
    )
    prefixes = Suffixes(batch, 20).shortest_prefixes(
        find_skewed_prefixes(spark.createDataFrame(batch), 20, capacity=200)
    )
    assert words.count("the") > 9_000
    assert max(Counter(prefixes.tolist()).values()) < 500


def test_preserves_columns_and_whitespace_in_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    rows = remove_repeated_words(docs).orderBy("row.doc_id", "n_words").collect()
    assert [(row.doc_id, n_words, n_removed) for row, n_words, n_removed in rows] == [
        *[(None, 0, 0), (None, 120, 0), (1, 120, 0), (2, 329, 120), (3, 0, 0)],
        *[(4, 0, 0), (5, 0, 0), (6, 40_000, 0), (7, 100, 0), (8, 2, 0)],
    ]
    assert [row.text for row, _, _ in rows[3:7]] == [
        f"{random_text(2, 200)}\n{random_text(3, 9)}",
        None,
        "",
        " \t\n",
    ]
    assert all(tuple(row)[5:] == CONFLICTING_COLUMNS for row, _, _ in rows)


def test_handles_empty_input(spark):
    assert remove_repeated_words(empty_documents(spark)).count() == 0
