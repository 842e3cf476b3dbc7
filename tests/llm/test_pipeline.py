import pytest

import corpus_pipeline
from riskweave.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
)

BENCHMARK_ITEM = random_text("item", 30)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_from_edge_case_corpus(spark, tables):
    injected_texts = {
        20: "123 456 ... 789",
        21: "αβγ δεζη θικλ μνξ",
        22: random_text(22, 300),
        23: replace_random_words(random_text(22, 300), 0, 2),
        24: f"{random_text(24, 50)} {BENCHMARK_ITEM.upper()}",
        25: random_text(22, 60),
    }
    docs = edge_case_documents(spark)
    rows = [
        (doc_id, text, None, "c", len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in injected_texts.items()
    ]
    docs, expected_dtypes, dropped_ids = (
        docs.union(spark.createDataFrame(rows, docs.schema)),
        docs.dtypes,
        {},
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_ids, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, tables)
        )
        dropped_ids[name] = input_ids - {row.doc_id for row in docs.collect()}
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == {
        "language_id": {3, 4, 5, 20, 21},
        "near_dedup": {23},
        "substring_dedup": {25},
        "decontamination": {24},
    }
    deduped_doc = docs.filter("doc_id = 2").first()
    assert (deduped_doc.text, deduped_doc.n_chars) == (
        f"{random_text(2, 200)}\n{random_text(3, 9)}",
        len(deduped_doc.text),
    )
    assert {row.doc_id for row in mix_stage(spark, docs, tables).collect()} == {
        1,
        2,
        6,
        7,
        8,
        22,
    }


def test_empty_corpus_produces_empty_mix(spark, tables):
    empty_documents(spark).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
