import numpy as np
import pytest
from pyspark.errors import PythonException

from riskweave.llm.token_files import (
    TokenFormat,
    Vocabulary,
    count_tokens,
    list_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    documents,
    empty_documents,
    edge_case_documents,
    edge_case_rows,
)

# Synthetic vocabulary: all single bytes plus two merges.
VOCABULARY = Vocabulary(
    {**{bytes([byte]): byte for byte in range(256)}, b" w": 256, b"zz": 257}
)


def find_document_spans(tokens, separator):
    """Return each document's start offset, its token count, and whether a separator follows it."""
    ends = [index for index, token in enumerate(tokens) if token == separator]
    starts = [0, *(end + 1 for end in ends)]
    spans = [
        (start, end - start, True) for start, end in zip(starts, ends, strict=False)
    ]
    return spans + [(starts[-1], len(tokens) - starts[-1], False)] * (
        starts[-1] < len(tokens)
    )


@pytest.mark.parametrize(("width", "block_tokens"), [(2, 1), (2, 7), (4, 10**6)])
def test_merges_document_spans_across_blocks(spark, tmp_path, width, block_tokens):
    files = {
        "random": np.random.default_rng(0).integers(0, 9, 300).tolist(),
        "long and unfinished": [1] + [256] * 100 + [1, 1, 1, 7, 7],
        "no separator": [5] * 21,
        "one empty document": [1],
        "empty": [],
    }
    for name, tokens in files.items():
        np.array(tokens, f"<u{width}").tofile(tmp_path / name)
    paths_df = list_token_files(spark, str(tmp_path))
    paths_df = paths_df.union(paths_df).union(
        spark.createDataFrame([(None,)], "path string")
    )
    rows = count_tokens(paths_df, TokenFormat(1, width), block_tokens).collect()
    assert sorted((row.path.rsplit("/", 1)[1], *row[1:]) for row in rows) == sorted(
        (name, index, *span)
        for name, tokens in files.items()
        for index, span in enumerate(find_document_spans(tokens, 1))
    )


def test_token_spans_decode_to_original_edge_case_texts(spark, tmp_path):
    written_df = write_token_files(
        edge_case_documents(spark), str(tmp_path), VOCABULARY
    )
    bytes_by_rank = {rank: token for token, rank in VOCABULARY.ranks.items()}
    decoded = []
    for row in (
        count_tokens(written_df, VOCABULARY.format, 5_000)
        .join(written_df, ["path", "document"])
        .collect()
    ):
        tokens = np.fromfile(row.path.removeprefix("file:"), "<u2")[row.first_token :][
            : row.n_tokens
        ]
        decoded.append(
            (
                row.doc_id or 0,
                b"".join(bytes_by_rank[token] for token in tokens).decode(),
            )
        )
    assert sorted(decoded) == sorted(
        (doc_id or 0, text or "") for doc_id, text, *_ in edge_case_rows()
    )


def test_loads_rank_file_and_treats_special_tokens_as_plain_text(spark, tmp_path):
    (tmp_path / "ranks").write_text("PA== 0\nfA== 1\nPg== 2\nZQ== 70000\n")
    vocabulary = Vocabulary.load(tmp_path / "ranks")
    assert vocabulary.format == TokenFormat(70_001, 4)
    written_df = write_token_files(
        documents(spark, ["<|e|>"]), str(tmp_path / "tokens"), vocabulary
    )
    assert [
        row.n_tokens for row in count_tokens(written_df, vocabulary.format).collect()
    ] == [5]


def test_counts_all_tokens_in_long_words_and_whitespace_runs(spark, tmp_path):
    written_df = write_token_files(
        documents(spark, ["z" * 300_000 + " " * 1_500_000 + "a"]),
        str(tmp_path),
        VOCABULARY,
    )
    assert [
        row.n_tokens for row in count_tokens(written_df, VOCABULARY.format).collect()
    ] == [150_000 + 1_500_001]


def test_handles_empty_table_and_rejects_truncated_file(spark, tmp_path):
    written_df = write_token_files(
        empty_documents(spark), str(tmp_path / "none"), VOCABULARY
    )
    assert count_tokens(written_df, VOCABULARY.format).count() == 0
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(PythonException, match="ends inside a token"):
        count_tokens(list_token_files(spark, str(tmp_path / "cut")), VOCABULARY.format)
