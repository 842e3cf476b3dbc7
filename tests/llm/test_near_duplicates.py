import random

import pytest

from riskweave.errors import ConfigError
from riskweave.llm import components, linking
from riskweave.llm.components import connected_components
from riskweave.llm.near_duplicates import (
    SimilaritySettings,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
)


def test_clusters_match_brute_force_on_chains_borderline_pairs_and_skewed_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "CHUNK_MEMBERS", 16)
    template = random_text("template", 100)
    chain = [random_text("chain", 100)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 4))
    texts = [
        *chain,
        *(replace_random_words(template, seed, 1 + seed % 8) for seed in range(120)),
        *[template.upper()] * 30,
    ]
    # A Jaccard similarity of 8/10 exactly meets the threshold; 7/9 is just below it.
    texts += [
        "a b c d e f g h i j k",
        "a b c d e f g h i",
        "l m n o p q r s t u",
        "l m n o p q r s",
    ]
    texts += [
        "one",
        " ONE\n",
        "É",
        "é",
        "x y x y",
        "y x y",
        "",
        "",
        None,
        *(random_text(seed, 30, 8) for seed in range(40)),
    ]
    ids = random.Random(0).sample(range(-1_000, 1_000), len(texts))
    texts_by_id = dict(zip(ids, texts, strict=True))

    rows = cluster_near_duplicates(
        documents(spark, texts_by_id), SimilaritySettings(shingle_words=2)
    ).collect()
    assert len(rows) == len(texts)
    expected = brute_force.near_duplicate_classes(texts_by_id, 2)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_deduplication_preserves_columns_and_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    duplicate_df = docs.filter("doc_id = 6").replace(6, 60, "doc_id")
    deduplicated_df = remove_near_duplicates(docs.union(duplicate_df))
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        *range(1, 9),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(empty_documents(spark)).count() == 0


def test_match_threshold_is_derived_from_false_negative_rate():
    assert SimilaritySettings().match_threshold == 77
    assert SimilaritySettings(similarity=1).match_threshold == 128
    with pytest.raises(ConfigError):
        SimilaritySettings(coordinates=4)


def test_connected_components_when_graph_exceeds_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 150)
    nodes = random.Random(1).sample(range(10**12), 600)
    edges = [
        *zip(nodes[:300], nodes[1:301], strict=True),
        *((nodes[301], leaf) for leaf in nodes[302:500]),
    ]
    edges += zip(nodes[500::2], nodes[501::2], strict=True)
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (5, 5)], "left long, right long")
    )
    assert sorted(components_df.collect()) == sorted(
        brute_force.components(edges).items()
    )
