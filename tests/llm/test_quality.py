import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm.quality import (
    estimate_prior_strength,
    score_quality,
    url_host,
    url_section,
)
from riskweave.llm.queries import read_table
from tests.llm.corpora import empty_documents, edge_case_documents, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    scored_df = score_quality(
        docs, labels.filter("doc_id % 3 > 0"), F.col("source"), F.col("lang")
    )
    held_out_df = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97
    assert keep_rate_by_label[0] < 0.15


def test_site_prior_shifts_ambiguous_scores_in_proportion_to_evidence(spark):
    # Synthetic pages. The ambiguous text appears with both labels in training, then is scored on four sites.
    good_text, junk_text, ambiguous_text = (
        (lambda n: f"{random_text(n, 60)}."),
        (lambda n: random_text(n, 60).replace(" ", "### ")),
        "So so",
    )
    pages = [(f"https://www.good.example/news/{n}", good_text(n), 1) for n in range(40)]
    pages += [(f"https://good.example/ads/{n}", junk_text(n), 0) for n in range(20)]
    pages += [
        (f"http://m.spam.example/{n % 4}/{n}", junk_text(n), 0) for n in range(40)
    ]
    pages += [("http://tiny.example/a/1", junk_text(0), 0)]
    pages += [(f"http://other{n}.example/", ambiguous_text, n % 2) for n in range(20)]
    sites = (
        "good.example/news",
        "good.example/ads",
        "spam.example/0",
        "tiny.example/a",
        "new.example/a",
    )
    pages += [(f"http://{site}/x", ambiguous_text, None) for site in sites]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "doc_id long, url string, text string, quality int"
    )

    scored_df = score_quality(
        pages_df, pages_df, url_host(F.col("url")), url_section(F.col("url"))
    )
    news, ads, spam, tiny, unseen = scored_df.orderBy("doc_id").tail(len(sites))
    assert (
        unseen.score == pytest.approx(unseen.text_score) == pytest.approx(0.5, abs=0.05)
    )
    assert news.score > 0.9
    assert spam.score < 0.02 < ads.score < 0.15 < tiny.score < unseen.score


def test_recovers_prior_strength_from_simulated_sites(spark):
    rng = np.random.default_rng(0)
    site_sizes = rng.integers(1, 80, 3_000)
    good_counts = rng.binomial(site_sizes, rng.beta(14, 6, len(site_sizes)))
    rows = [
        ("all", int(n), float(n_good), float(n_good))
        for n, n_good in zip(site_sizes, good_counts, strict=True)
    ]
    site_stats_df = spark.createDataFrame(
        rows, "parent string, n long, good double, squares double"
    )
    assert estimate_prior_strength(site_stats_df) == pytest.approx(20, rel=0.15)


def test_handles_edge_case_rows_with_single_class_labels(spark):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (6, None), (None, 0), (3, 0)], LABEL_SCHEMA
    )
    rows = score_quality(
        edge_case_documents(spark), labels, F.col("source"), F.col("lang")
    ).collect()
    assert sorted(row.text_score for row in rows) == [0] * 4 + [0.75] * 8
    assert all(
        0 < row.score < 1 if row.text_score else (row.score, row.keep) == (0, False)
        for row in rows
    )


def test_handles_empty_inputs(spark):
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert (
        score_quality(
            empty_documents(spark), labels, F.col("source"), F.col("lang")
        ).count()
        == 0
    )
