import os

import pytest

from riskweave.llm import decontamination
from riskweave.llm.decontamination import (
    find_benchmark_matches,
    find_longest_matches,
    remove_contaminated,
)
from tests.llm.brute_force import alphanumeric_words, benchmark_hits
from tests.llm.corpora import (
    documents,
    empty_documents,
    edge_case_documents,
    random_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_locates_matches_ignoring_case_and_punctuation(spark):
    docs = documents(
        spark,
        ["Well: ONE, two... three-four five!", "one two", "three four", "É two three"],
    )
    matches_df = find_benchmark_matches(
        docs, benchmark(spark, [(7, "é one two three four six")]), window=3
    )
    assert {
        row.doc_id: [tuple(match) for match in row.matches]
        for row in matches_df.collect()
    } == {
        0: [(1, 4, 7, 1)],
        1: [],
        2: [],
        3: [],
    }


@pytest.mark.parametrize("block_bytes", [10**6, 250])
def test_hits_match_brute_force_across_shards_and_benchmark_blocks(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 600)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    texts = [random_text(seed, seed, 3) for seed in range(60)] + ["w0 " * 50, None]
    items = [
        (1, random_text("a", 30, 3)),
        (2, "w2 w2 w1"),
        (3, "w0 " * 20),
        (3, random_text("b", 9, 4)),
        (4, None),
        (5, "?!"),
    ]
    for row in find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items * 2), window=5
    ).collect():
        hits = {
            (match.item_id, match.start + offset)
            for match in row.matches
            for offset in range(match.n_words)
        }
        assert hits == benchmark_hits(texts[row.doc_id], items, 5)
        assert row.n_words == len(alphanumeric_words(texts[row.doc_id]))


def test_finds_longest_match_for_each_suffix(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 400)
    texts = [random_text(seed, 40, 4) for seed in range(20)]
    item = random_text("item", 30, 5)
    suffixes = [text.split()[start:] for text in texts for start in range(40)]
    max_lengths = [
        max(
            len(os.path.commonprefix([item.split()[i:], suffix])) for suffix in suffixes
        )
        for i in range(30)
    ]
    matches = find_longest_matches(
        documents(spark, texts), benchmark(spark, [(1, item)])
    ).collect()
    assert {row.item_start: row.n_words for row in matches} == {
        i: length for i, length in enumerate(max_lengths) if length
    }
    for row in matches:
        assert (
            texts[row.doc_id].split()[row.start :][: row.n_words]
            == item.split()[row.item_start :][: row.n_words]
        )


def test_remove_contaminated_filters_edge_case_rows_by_text(spark):
    docs = edge_case_documents(spark)
    clean_df = remove_contaminated(
        docs,
        benchmark(spark, [(1, random_text("shared", 12)), (2, "AAA"), (None, "zzz")]),
    )
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.orderBy("doc_id").collect()] == [
        None,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
    ]


def test_handles_empty_inputs(spark):
    assert (
        remove_contaminated(edge_case_documents(spark), benchmark(spark, [])).count()
        == 12
    )
    assert (
        find_benchmark_matches(
            empty_documents(spark), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
