"""A lossless prefilter that drops text that cannot be part of a repeat before suffix indexing.

A window's anchor is its fingerprint: the minimum hash of the shorter n-grams inside it (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually do too, so counting
anchors is cheap and a window whose anchor occurs once is unique. All other windows are only candidates. Each gets a
partition key, ``home``, derived from one location where its anchor occurs. Identical windows share a partition key,
as do long runs of duplicated text.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import ngram_hashes, segment_indices, run_start_mask, runs
from riskweave.llm.texts import TokenizedBytes, TokenizedWords, as_bytes, split_batches
from riskweave.operators.joins import salted_join
from riskweave.scratch import materialize, stores_result

# Number of windows hashed at a time, so the working set fits in cache regardless of text length.
CHUNK_WINDOWS = 1 << 15


class WinnowingSettings(NamedTuple):
    """Winnowing options. ``window`` and ``anchor`` are token counts; a partition key spans ``home_span`` windows."""

    unit: type[TokenizedWords] | type[TokenizedBytes]
    window: int
    anchor: int
    home_span: int = 1 << 16


@stores_result
def candidate_passages(pieces: DataFrame, sieve: WinnowingSettings) -> DataFrame:
    """Return passages that cover every potentially repeated window in ``pieces`` exactly once.

    A piece is the binary ``content`` at token offset ``start`` of document ``doc_id``. A passage is a piece whose
    windows all share the partition key ``home``.
    """
    with_runs = _find_shared_runs(pieces, sieve).join(pieces, ["doc_id", "start"])
    return with_runs.mapInArrow(
        lambda batches: _extract_passages(batches, sieve),
        "doc_id long, start long, content binary, home long",
    )


def slice_texts(
    texts: list[bytes],
    tokens: TokenizedWords | TokenizedBytes,
    text: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> pa.BinaryArray:
    """Extract the token range ``[first, end)`` from each text indexed by ``text``."""
    starts, ends = tokens.byte_span(text, first, end)
    spans = zip(text.tolist(), starts.tolist(), ends.tolist(), strict=True)
    return pa.array(
        [texts[index][start:stop] for index, start, stop in spans], pa.binary()
    )


@stores_result
def _find_shared_runs(pieces: DataFrame, sieve: WinnowingSettings) -> DataFrame:
    """Collect ``runs`` of windows with a repeated anchor, and their partition keys, for each piece that has any."""
    schema = "doc_id long, start long, first long, windows long, anchor long, uses long"
    anchors = materialize(
        pieces.mapInArrow(lambda batches: _anchor_runs(batches, sieve), schema)
    )
    location_hash = F.xxhash64(
        "doc_id", F.expr(f"(start + first) div {sieve.home_span}")
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.min(location_hash).alias("home"), F.sum("uses").alias("total")
    )
    keyed_runs = salted_join(
        anchors, materialize(anchor_counts.filter("total > 1").drop("total")), "anchor"
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first", "windows", "home")))
    return (
        keyed_runs.filter("home IS NOT NULL")
        .groupBy("doc_id", "start")
        .agg(sorted_runs.alias("runs"))
    )


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], sieve: WinnowingSettings
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing an anchor. ``uses`` is 2 if the anchor may recur in the run, else 1."""
    for batch in split_batches(batches, "content"):
        tokens = sieve.unit(as_bytes(batch["content"]))
        stops = tokens.offsets[:-1] + np.maximum(tokens.counts - sieve.window + 1, 0)
        if tokens.counts.max() < sieve.window:
            continue
        change_points, anchors, repeated_anchors = _winnow(tokens.symbols(), sieve)
        boundaries = np.unique(np.concatenate((change_points, tokens.offsets, stops)))
        piece_idx = segment_indices(tokens.offsets, boundaries[:-1])
        in_bounds = boundaries[:-1] < stops[piece_idx]
        piece_idx = piece_idx[in_bounds]
        first = boundaries[:-1][in_bounds]
        run_anchors = anchors[segment_indices(change_points, first)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(piece_idx),
                "start": batch["start"].take(piece_idx),
                "first": first - tokens.offsets[piece_idx],
                "windows": np.diff(boundaries)[in_bounds],
                "anchor": run_anchors.view(np.int64),
                "uses": 1 + np.isin(run_anchors, repeated_anchors),
            }
        )


def _winnow(
    symbols: np.ndarray, sieve: WinnowingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, their anchors, and the anchors selected twice in a row."""
    ngrams_per_window = sieve.window - sieve.anchor + 1
    change_points, anchors, selected = [], [], []
    for start in range(0, len(symbols) - sieve.window + 1, CHUNK_WINDOWS):
        hashes = ngram_hashes(
            symbols[start : start + CHUNK_WINDOWS + sieve.window - 1], sieve.anchor
        )
        minima = _sliding_extreme(np.minimum, hashes, ngrams_per_window)
        run_starts = np.flatnonzero(run_start_mask(minima))
        change_points.append(start + run_starts)
        anchors.append(minima[run_starts])
        positions = np.flatnonzero(
            hashes
            == _sliding_extreme(
                np.maximum, np.pad(minima, ngrams_per_window - 1), ngrams_per_window
            )
        )
        selected.append((start + positions, hashes[positions]))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    positions, hashes = map(np.concatenate, zip(*selected, strict=True))
    ordered_hashes = hashes[np.unique(positions, return_index=True)[1]]
    run_starts = run_start_mask(anchors)
    return (
        change_points[run_starts],
        anchors[run_starts],
        np.unique(ordered_hashes[~run_start_mask(ordered_hashes)]),
    )


def _sliding_extreme(
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the sliding-window minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passages(
    batches: Iterator[pa.RecordBatch], sieve: WinnowingSettings
) -> Iterator[pa.RecordBatch]:
    """Merge each piece's adjacent runs that share a partition key, and extract their text."""
    for batch in split_batches(batches, "content"):
        texts = as_bytes(batch["content"])
        piece_idx = np.repeat(np.arange(batch.num_rows), batch["runs"].value_lengths())
        first, window_counts, partition_keys = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        windows_skipped = first + window_counts - np.cumsum(window_counts)
        run_starts, run_lengths = runs(piece_idx, partition_keys, windows_skipped)
        ends = (first + window_counts)[run_starts + run_lengths - 1] + sieve.window - 1
        piece_idx = piece_idx[run_starts]
        first = first[run_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(piece_idx),
                "start": batch["start"].to_numpy()[piece_idx] + first,
                "content": slice_texts(
                    texts, sieve.unit(texts), piece_idx, first, ends
                ),
                "home": partition_keys[run_starts],
            }
        )
