"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# ``common_prefix_lengths`` compares this many symbols per step, so its inputs need this much trailing padding.
PADDING = 32

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes unsigned 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hashes(
    hashes: np.ndarray, suffix_hashes: np.ndarray, width: int = 1
) -> np.ndarray:
    """Extend polynomial hashes by appending suffixes of ``width`` symbols, given the hashes of those suffixes."""
    return hashes * pow(_HASH_BASE, width, 1 << 64) + suffix_hashes


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``width`` symbols by repeatedly doubling the window length."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, window_len = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = extend_hashes(hashes[:-window_len], hashes[window_len:], window_len)
        window_len = 2 * window_len
        if bit == "1":
            hashes = extend_hashes(hashes[:-1], symbols[window_len:])
            window_len = window_len + 1
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from its predecessor in any key."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements with equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs longer than one, given the output of ``run_start_mask``."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def refine_ranks(
    rank: np.ndarray, tied: np.ndarray, secondary_key: np.ndarray
) -> np.ndarray:
    """Run one prefix-doubling step: refine ``rank[tied]`` in place by ``secondary_key`` and return still-tied indices.

    A rank is the number of smaller elements, so a tie resolves into the range starting at its shared rank.
    Ranks and keys must be less than 2**31.
    """
    keys = rank[tied] << 32 | secondary_key
    order = np.argsort(keys)
    tied, keys, idx = tied[order], keys[order], np.arange(len(tied))
    is_run_start = run_start_mask(keys)
    old_rank = keys >> 32
    rank[tied] = (
        old_rank
        + np.maximum.accumulate(idx * is_run_start)
        - np.maximum.accumulate(idx * run_start_mask(old_rank))
    )
    return tied[duplicate_mask(is_run_start)]


def common_prefix_lengths(
    symbols: np.ndarray,
    starts: np.ndarray,
    other_symbols: np.ndarray,
    other_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of start offsets, capped at that pair's limit."""
    windows = sliding_window_view(symbols, PADDING)
    other_windows = sliding_window_view(other_symbols, PADDING)
    prefix_lengths = np.zeros(len(starts), np.int64)
    active_pairs = np.flatnonzero(limits > 0)
    offset = 0
    while active_pairs.size:
        mismatches = (
            windows[starts[active_pairs] + offset]
            != other_windows[other_starts[active_pairs] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        prefix_lengths[active_pairs] = offset + np.where(
            has_mismatch, first_mismatch, PADDING
        )
        offset += PADDING
        active_pairs = active_pairs[~has_mismatch & (limits[active_pairs] > offset)]
    return np.minimum(prefix_lengths, limits)


def build_struct_lists(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow array with one list of structs per row. Elements must be sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), structs
    )
