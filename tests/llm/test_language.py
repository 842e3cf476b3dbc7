import random

import pyarrow as pa
import pytest

from riskweave.llm import language
from riskweave.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_filter,
)
from riskweave.llm.queries import document_languages, read_table
from tests.llm.corpora import empty_documents, edge_case_documents

GREEK = "αβγδεζηθικλμνξοπ"


def synthetic_text(lang, seed, n_words=40, letters="abcdefghijklmnopqrstuvwxyzéñ"):
    """Generate text in a synthetic language with its own set of 40 syllables."""
    syllable_rng = random.Random(lang)
    text_rng = random.Random(f"{lang}{seed}")
    syllables = ["".join(syllable_rng.choices(letters, k=3)) for _ in range(40)]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(n_words))


def make_labelled_documents(spark, doc_counts):
    rows = [
        (0, lang, synthetic_text(lang, seed))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_held_out_accuracy(spark, corpus_dir):
    rows = (
        document_languages(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) == pytest.approx(len(rows) / 5, rel=0.2)
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert all(language.MIN_SCORE < row.score <= 1 for row in rows)


def test_learns_more_than_eight_languages_from_sampled_documents(spark):
    langs = [f"l{i}" for i in range(11)]
    docs = make_labelled_documents(spark, {**dict.fromkeys(langs, 12), "l0": 200})
    model = train_language_filter(docs, docs_per_language=20)
    texts = [synthetic_text(lang, "new", 6).upper() for lang in langs]
    texts += [None, "12 ... 34", synthetic_text("far", 0, letters=GREEK)]
    predictions, scores = model.identify(pa.array(texts))
    assert predictions[:-1].tolist() == [*langs, "und", "und"]
    assert predictions[-1] in langs
    assert max(scores[-3:]) < 0.02
    assert {
        row.lang
        for row in filter_by_language(docs, model, wanted=["l3", "l10"]).collect()
    } == {"l3", "l10"}


def test_false_positives_do_not_favour_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(language, "SLOT_BITS", 13)
    model = train_language_filter(
        make_labelled_documents(spark, {"large": 200, "small": 2})
    )
    assert model.false_positive_rates[0] > 0.5 > 0.05 > model.false_positive_rates[1]
    predictions, scores = model.identify(
        pa.array(
            [synthetic_text("small", "new", 300), synthetic_text("far", 0, 900, GREEK)]
        )
    )
    assert predictions[0] == "small"
    assert scores[1] < 0.2


def test_scores_are_independent_of_chunk_size(spark, monkeypatch):
    model = train_language_filter(make_labelled_documents(spark, {"a": 3, "b": 3}))
    texts = pa.array([synthetic_text("a", 9), "", synthetic_text("b", 9)])
    unchunked_scores = model.identify(texts)[1].tolist()
    monkeypatch.setattr(language, "_PORTION_LETTERS", 7)
    assert model.identify(texts)[1].tolist() == unchunked_scores


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    model = train_language_filter(docs)
    assert (
        sorted(row.lang_pred for row in identify_languages(docs, model).collect())
        == ["en"] * 8 + ["und"] * 4
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        6,
        7,
        7,
        8,
        8,
    ]


def test_handles_empty_training_set(spark):
    model = train_language_filter(empty_documents(spark))
    assert {
        row[1:]
        for row in identify_languages(edge_case_documents(spark), model).collect()
    } == {("und", 0)}
    assert filter_by_language(edge_case_documents(spark), model).count() == 8
