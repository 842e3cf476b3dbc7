"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskweave.llm.arrays import lengths_to_offsets, runs, mix64

BATCH_BYTES = 1 << 20
LONG_WORD_BYTES = 64


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Normalization modes, as byte translation tables that map every separator to a space. Case folding covers only A-Z.
PRESERVE_CASE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to ``target_bytes`` of ``column``. A slice's last value may run over the limit."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(
            *runs(lengths_to_offsets(lengths)[:-1] // target_bytes), strict=True
        ):
            yield batch.slice(start, count)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class TokenizedWords:
    """Word tokens for a batch of texts, indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``offsets[i]``. ``starts`` and ``ends`` are each word's byte
    offsets in ``data``, which holds the normalized texts joined by spaces.
    """

    def __init__(self, texts: Sequence[bytes], spelling: bytes = PRESERVE_CASE) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(spelling)
        self._text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._edges += 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def byte_span(
        self, text_index: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word range ``[start, end)`` of a text to byte offsets within that text."""
        word_offset = self.offsets[text_index]
        byte_offset = self._text_starts[text_index]
        return (
            self.starts[word_offset + start] - byte_offset,
            self.ends[word_offset + end - 1] - byte_offset,
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.filter(np.tile([True, False], len(self.starts)))

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def update_hashes(
            hashes: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            return mix64(hashes ^ (uint64_windows[starts] << excess_bits))

        hashes = update_hashes(mix64(lengths.astype(np.uint64)), self.starts, lengths)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            hashes[pending] = update_hashes(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


class TokenizedBytes:
    """Byte tokens for a batch of texts, with the ``TokenizedWords`` interface so that callers can use either."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        self.counts = np.diff(self.offsets)

    def byte_span(
        self, text_index: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span unchanged, since it is already in bytes."""
        return start, end

    def symbols(self) -> np.ndarray:
        """Return the value of each byte."""
        return np.frombuffer(self.data, np.uint8)
