"""Per-document token counts for flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id after each document. Tasks scan blocks of the
files for the separator. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the end offset of the last one, so a document may span any number of blocks.
"""

import base64
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.errors import ConfigError
from riskweave.folders import qualify_path
from riskweave.llm.documents import require_positive
from riskweave.llm.storage import resolve_filesystem
from riskweave.llm.texts import as_bytes
from riskweave.scratch import materialize
from riskweave.session import shuffle_partitions

BLOCK_TOKENS = 4 << 20
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# BPE merge time is quadratic in word length, so longer words and whitespace runs are tokenized in chunks.
LONGEST_RUN = 10_000

_LONG_RUN = re.compile(rf"(?<!\S)\S{{{LONGEST_RUN},}}|(?<!\s)\s{{{LONGEST_RUN},}}")


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the width of a token id in bytes."""

    separator: int
    width: int = 2

    def __post_init__(self) -> None:
        if self.width not in (1, 2, 4, 8) or not 0 <= self.separator < 256**self.width:
            raise ConfigError(
                f"separator {self.separator} is no unsigned integer of {self.width} bytes"
            )


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Read a ``.tiktoken`` rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("name a rank file, or set TOKENIZER_DIR")
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def format(self) -> TokenFormat:
        """The narrowest standard format (2 or 4 bytes), with the next unused id as the separator."""
        separator = max(self.ranks.values()) + 1
        return TokenFormat(separator, 2 if separator < 1 << 16 else 4)


def write_token_files(
    docs_df: DataFrame, output_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize each row's text into flat files and return a manifest of ``doc_id``, ``path`` and ``document``.

    Null text becomes an empty document, and special-token strings are encoded as ordinary text. Retried tasks write
    new files, so take the paths from the manifest rather than from a directory listing.
    """
    spark = docs_df.sparkSession
    separator = vocabulary.format.separator
    dtype = f"<u{vocabulary.format.width}"
    output_dir, broadcast_ranks = qualify_path(
        spark, output_dir
    ), spark.sparkContext.broadcast(vocabulary.ranks)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        file_system, root = resolve_filesystem(output_dir)
        file_system.create_dir(root)
        for batch in batches:
            filename = f"tokens-{uuid.uuid4().hex}.bin"
            with file_system.open_output_stream(
                f"{root}/{filename}", buffer_size=1 << 20
            ) as file:
                for text in as_bytes(batch["text"]):
                    chunks = _split_long_runs(text.decode(errors="replace"))
                    tokens = [
                        encoding.encode_to_numpy(chunk, disallowed_special=())
                        for chunk in chunks
                    ]
                    file.write(
                        np.concatenate([*tokens, [separator]]).astype(dtype).tobytes()
                    )
            paths = pa.repeat(f"{output_dir}/{filename}", batch.num_rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "path": paths,
                    "document": np.arange(batch.num_rows),
                }
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return materialize(
        texts_df.mapInArrow(write_partition, "doc_id long, path string, document long")
    )


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file in a directory or matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def count_tokens(
    files_df: DataFrame, token_format: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count the tokens per document in the files listed in ``path``. Null and duplicate paths are dropped.

    Returns ``path``, ``document`` (the index within the file), ``first_token`` and ``n_tokens`` (excluding the
    separator). Consecutive separators delimit an empty document. Tokens after a file's last separator form a document
    with ``terminated`` set to false. An empty file has no documents, and a file truncated mid-token raises an error.
    """
    require_positive(block_tokens=block_tokens)
    blocks_df = materialize(_separators_by_block(files_df, token_format, block_tokens))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = blocks_df.select(
        "path",
        "start",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    document_spans = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("documents_before") + index).alias("document"),
            (F.coalesce(F.get("ends", index - 1), "end_before") + 1).alias(
                "first_token"
            ),
            end.alias("end"),
        ),
    )
    spans_df = blocks_df.join(prefix_df, ["path", "start"]).select(
        "path", "size", F.inline(document_spans)
    )
    return spans_df.select(
        "path",
        "document",
        "first_token",
        (F.col("end") - F.col("first_token")).alias("n_tokens"),
        (F.col("end") < F.col("size")).alias("terminated"),
    )


def _separators_by_block(
    files_df: DataFrame, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return each block's document end offsets, relative to its file, along with their count and maximum."""
    separator = token_format.separator
    width = token_format.width

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_input_file(path) as file:
                token_count, trailing_bytes = divmod(file.size(), width)
            if trailing_bytes:
                raise ValueError(f"{path} ends inside a token of {width} bytes")
            starts = np.arange(0, token_count, block_tokens)
            columns = {
                "path": pa.repeat(path, len(starts)),
                "size": pa.repeat(token_count, len(starts)),
                "start": starts,
            }
            yield pa.record_batch(columns)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            start = block["start"]
            length = min(block_tokens, block["size"] - block["start"])
            with _open_input_file(block["path"]) as file:
                tokens = np.frombuffer(
                    file.read_at(length * width, start * width), f"<u{width}"
                )
            ends = start + np.flatnonzero(tokens == separator)
            if start + length == block["size"] and tokens[-1] != separator:
                ends = np.append(ends, block["size"])
            yield pa.RecordBatch.from_pylist([block]).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )

    block_schema = "path string, size long, start long"
    blocks_df = (
        files_df.select("path")
        .dropna()
        .distinct()
        .mapInArrow(split_into_blocks, block_schema)
    )
    repartitioned_df = blocks_df.repartition(
        shuffle_partitions(files_df.sparkSession), "path", "start"
    )
    scanned_df = repartitioned_df.mapInArrow(
        scan_blocks, f"{block_schema}, ends array<long>"
    )
    return scanned_df.withColumns(
        {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
    )


def _split_long_runs(text: str) -> list[str]:
    runs = _LONG_RUN.finditer(text) if len(text) > LONGEST_RUN else ()
    split_offsets = (
        offset
        for run in runs
        for offset in range(run.start() + LONGEST_RUN, run.end(), LONGEST_RUN)
    )
    return [text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])]


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, location = resolve_filesystem(path)
    return file_system.open_input_file(location)
