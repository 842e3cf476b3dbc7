import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm.arrays import ngram_hashes
from riskweave.llm.documents import deduplicate_by_id
from riskweave.llm.texts import ALPHANUMERIC, TokenizedWords, as_bytes, split_batches
from tests.llm.brute_force import alphanumeric_words, windows
from tests.llm.corpora import edge_case_documents

TEXTS = st.lists(
    st.none() | st.text("aB9_é \t\n\x0b\x1c\x00 .", max_size=30), max_size=6
)


@given(TEXTS)
def test_tokenization_matches_naive_split(texts):
    contents = as_bytes(pa.array(texts, pa.string()))
    words = TokenizedWords(contents)
    assert words.counts.tolist() == [len(content.split()) for content in contents]
    assert words.to_arrow().to_pylist() == [
        word for content in contents for word in content.split()
    ]
    expected = [word for text in texts for word in alphanumeric_words(text)]
    assert TokenizedWords(contents, ALPHANUMERIC).to_arrow().to_pylist() == expected


def test_word_hashes_are_consistent_and_unique_across_lengths():
    distinct_words = [
        b"x" * length + suffix
        for length in range(150)
        for suffix in (b"a", b"b", b"\0")
    ]
    hashes = (
        TokenizedWords(
            [b" ".join(distinct_words), b"\n\n".join(reversed(distinct_words))]
        )
        .symbols()
        .tolist()
    )
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(distinct_words)


@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 12))
def test_ngram_hashes_uniquely_identify_ngrams(symbols, width):
    hashes = ngram_hashes(np.array(symbols, np.uint8), width).tolist()
    ngrams = windows(symbols, width)
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_split_batches_keeps_rows_intact():
    texts = ["aaaa", None, "b" * 50, "", "cc", "dddddddd", "e"]
    batches = list(split_batches([pa.record_batch({"text": texts})], "text", 8))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert len(batches) == 4


def test_deduplicate_by_id_keeps_max_text_and_all_null_ids(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        *range(1, 9),
    ]
    assert deduplicated_df.filter("doc_id = 8").first().text == "zzz yyy"
