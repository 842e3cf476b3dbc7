import hashlib
import math
from collections import Counter

import pytest

from riskweave.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.brute_force import alphanumeric_words, deduplicate_bytes

QUERIES_WITH_SQL = [
    name.lower()
    for name in vars(queries_sql)
    if name.isupper() and not name.startswith("_")
]
PLAIN_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def column_by_id(spark, data_dir, column):
    return dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", column)
        .collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        run_sql(sample_dir, getattr(queries_sql, name.upper())),
    )


def test_repeated_bytes_match_brute_force(spark, sample_dir):
    texts = column_by_id(spark, sample_dir, "text")
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert sorted(queries.repeated_byte_removal(spark, sample_dir).collect()) == sorted(
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, n_spans) in deduplicate_bytes(texts, 400).items()
    )


def test_base_license_phrases_match_brute_force(spark, corpus_dir):
    texts = column_by_id(spark, corpus_dir, "text")
    rows = queries.document_licenses(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    assert sum(row.n_base for row in rows) > 5
    for row in rows:
        words = alphanumeric_words(texts[row.doc_id])
        phrases = (
            (i, b" ".join(words[i : i + size]))
            for size in (2, 3)
            for i in range(len(words) - size + 1)
        )
        labels_by_offset = {
            i: PLAIN_PHRASES[phrase] for i, phrase in phrases if phrase in PLAIN_PHRASES
        }
        assert row[1:5] == (
            len(words),
            len(labels_by_offset),
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row.labels.split(","))


def test_default_source_mix_meets_targets(spark, sample_dir):
    sources = column_by_id(spark, sample_dir, "source")
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_counts = Counter()
    targets = {sources[row.doc_id]: row.target for row in rows}
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        assert row.target <= 2 * row.source_size
        sampled_counts[sources[row.doc_id]] += row.taken
    assert sampled_counts == {
        source: math.floor(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
