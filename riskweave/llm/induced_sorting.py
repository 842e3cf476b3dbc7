"""Suffix array and longest common prefix (LCP) construction for a shard by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan, 2009) in the external-memory form of Bingmann, Fischer and Osipov (2013). A
suffix is S-type if it sorts before the next one and L-type otherwise; a leftmost S-type (LMS) suffix is an S-type
suffix that follows an L-type one. Once the LMS suffixes are sorted, an ascending pass induces the order of the L-type
suffixes and a descending pass that of the S-type ones. The LMS suffixes are sorted by ranking the LMS substrings and
recursing on the ranks.

The suffix array is never materialized. Tuples of (position, LCP with the previous tuple) are buffered in disk-backed
priority queues, keyed by bands (ranges of first symbols), and are processed in memory one block at a time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

from riskweave.llm.arrays import (
    PADDING,
    refine_ranks,
    common_prefix_lengths,
    duplicate_mask,
    lengths_to_offsets,
    run_start_mask,
)
from riskweave.llm.spilling import BucketQueue, SpillManager

# A block of sorted suffixes: their positions, and the LCP of each with the previous suffix.
Block = tuple[np.ndarray, np.ndarray]

# Approximate memory use per tuple while a block is being processed.
WORKING_BYTES_PER_TUPLE = 128

# Placeholder LCP for a tuple whose neighbour was enqueued from another block. The value is computed on dequeue.
_UNKNOWN = -1
_NO_BAND = -1
_QUEUED, _CHAINED, _SEED = range(3)


def sort_suffixes_descending(
    symbols: np.ndarray, depth: int, spill: SpillManager
) -> Iterator[Block]:
    """Yield blocks of all suffixes in descending order, with LCP values capped at ``depth`` symbols.

    ``symbols`` must hold fewer than 2**31 positive integers, followed by a 0 sentinel and ``PADDING`` more zeros.
    """
    text = _RecursionLevel(symbols, spill)
    if len(text.band_of) == text.size and text.all_distinct:
        return text.by_first_symbol()
    return text.induce(_sort_lms_descending(text, depth), depth)


class _RecursionLevel:
    """One SA-IS recursion level. A band is a range of first symbols covering about one block, or a single symbol."""

    def __init__(self, symbols: np.ndarray, spill: SpillManager) -> None:
        self.symbols = symbols
        self.spill = spill
        self.size = len(symbols) - PADDING
        self.block = max(2, spill.memory_bytes // WORKING_BYTES_PER_TUPLE)
        self.is_small = spill.array(self.size, bool)
        self.is_small[-1] = True
        counts = np.zeros(int(symbols.max()) + 1, np.int64)
        for positions in self.backwards(self.size):
            np.add.at(counts, symbols[positions], 1)
            self._classify(positions[positions < self.size - 1])
        self.all_distinct = counts.max() == 1
        is_heavy = counts > self.block
        is_band_start = (
            run_start_mask(lengths_to_offsets(counts)[:-1] // self.block) | is_heavy
        )
        self.band_of = np.cumsum(is_band_start, dtype=np.int32) - 1
        self.is_heavy = is_heavy[is_band_start]

    def backwards(self, count: int) -> Iterator[np.ndarray]:
        """Yield the indices from ``count - 1`` down to 0, one block at a time."""
        return (
            np.arange(end - 1, max(end - self.block, 0) - 1, -1)
            for end in range(count, 0, -self.block)
        )

    def valleys_among(self, positions: np.ndarray) -> np.ndarray:
        """Filter to the LMS positions, where an S-type suffix follows an L-type one."""
        return positions[self.is_small[positions] & ~self.is_small[positions - 1]]

    def shared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison."""
        return common_prefix_lengths(self.symbols, left, self.symbols, right, limits)

    def by_first_symbol(self) -> Iterator[Block]:
        """Yield the suffixes in descending order for the base case, where every symbol occurs exactly once."""
        position_by_symbol = self.spill.array(self.size, np.int32)
        for positions in self.backwards(self.size):
            position_by_symbol[self.symbols[positions]] = positions
        for symbols in self.backwards(self.size):
            yield position_by_symbol[symbols].astype(np.int64), np.zeros(
                len(symbols), np.int64
            )

    def induce(self, lms_blocks: Iterable[Block], depth: int) -> Iterator[Block]:
        """Induce the descending order of all suffixes from the LMS suffixes in descending order."""

        def select_l_type_or_sentinel(positions: np.ndarray, lcp: np.ndarray) -> Block:
            mask = ~self.is_small[positions] | (positions == self.size - 1)
            return positions[mask], lcp[mask]

        ascending = _InductionPass(self, depth, falling=False).run(lms_blocks)
        return _InductionPass(self, depth, falling=True).run(
            select_l_type_or_sentinel(*block) for block in ascending
        )

    def _classify(self, falling: np.ndarray) -> None:
        """Classify descending positions as S-type or L-type. A run of equal symbols takes its last suffix's type."""
        if falling.size:
            symbols = self.symbols[falling]
            next_symbols = self.symbols[falling + 1]
            is_s_type = np.append(self.is_small[falling[0] + 1], symbols < next_symbols)
            run_ends = np.maximum.accumulate(
                np.arange(1, len(falling) + 1) * (symbols != next_symbols)
            )
            self.is_small[falling] = is_s_type[run_ends]


class _InductionPass:
    """One pass over the sorted suffixes, where each enqueues its predecessor if that has the type being induced.

    Among suffixes with the same first symbol, induced suffixes come first, in FIFO order, followed by the seeds.
    """

    def __init__(self, text: _RecursionLevel, depth: int, falling: bool) -> None:
        self.text = text
        self.depth = depth
        self.falling = falling
        self.induced = BucketQueue(text.spill)
        self.seeds = BucketQueue(text.spill)
        self.previous = text.size - 1

    def run(self, seeds_reversed: Iterable[Block]) -> Iterator[Block]:
        """Yield the seeds and the suffixes they induce. Seeds must be given in the reverse of this pass's order."""
        text = self.text
        for positions, lcp in seeds_reversed:
            next_lcp = np.append(lcp, _UNKNOWN)[1:]
            self.seeds.push(
                text.band_of[text.symbols[positions]], _pack(positions, next_lcp)
            )
        for band in range(len(text.is_heavy))[:: -1 if self.falling else 1]:
            yield from (
                self._one_symbol(band)
                if text.is_heavy[band]
                else self._whole_band(band)
            )

    def _one_symbol(self, band: int) -> Iterator[Block]:
        for queue in (self.induced, self.seeds):
            while (
                tuples := queue.pop(
                    band, self.text.block, newest_first=queue is self.seeds
                )
            ).size:
                yield self._finish(*_unpack(tuples), closed_band=_NO_BAND)

    def _whole_band(self, band: int) -> Iterator[Block]:
        """Process an entire band in memory. Suffixes induced within the same band bypass the queue."""
        queued = self.induced.pop(band, math.inf)
        seeds = self.seeds.pop(band, math.inf, newest_first=True)
        dequeued, dequeued_lcp = _unpack(np.concatenate((queued, seeds)))
        if not dequeued.size:
            return
        positions, successors = self._with_chains(dequeued, band)
        origins = np.repeat(
            [_QUEUED, _SEED, _CHAINED],
            [len(queued), len(seeds), len(positions) - len(dequeued)],
        )
        order = self._order(positions, origins, successors)
        lcp = np.pad(
            dequeued_lcp, (0, len(positions) - len(dequeued)), constant_values=_UNKNOWN
        )[order]
        lcp[run_start_mask(origins[order])] = _UNKNOWN
        yield self._finish(positions[order], lcp, closed_band=band)

    def _with_chains(
        self, positions: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Transitively add the predecessors induced within the band. Also return each position's successor index."""
        text = self.text
        frontiers = [positions]
        successors = [np.arange(len(positions))]
        offset = 0
        while frontiers[-1].size:
            frontier = frontiers[-1]
            inducing = np.flatnonzero(
                self._induces(frontier)
                & (text.band_of[text.symbols[frontier - 1]] == band)
            )
            frontiers.append(frontier[inducing] - 1)
            successors.append(offset + inducing)
            offset += len(frontier)
        return np.concatenate(frontiers), np.concatenate(successors)

    def _order(
        self, positions: np.ndarray, origins: np.ndarray, successors: np.ndarray
    ) -> np.ndarray:
        """Return a band's sort order, using pointer doubling on successors to break ties between chained suffixes."""
        symbols = self.text.symbols[positions].astype(np.int64)
        keys = (
            4 * (symbols.max() - symbols if self.falling else symbols - symbols.min())
            + origins
        )
        order = _stable_argsort(keys)
        indices = np.arange(len(keys))
        is_group_start = run_start_mask(keys[order]) | (origins[order] != _CHAINED)
        rank = np.empty_like(indices)
        rank[order] = np.maximum.accumulate(indices * is_group_start)
        tied = order[duplicate_mask(is_group_start)]
        while tied.size:
            tied = refine_ranks(rank, tied, rank[successors[tied]])
            successors[tied] = successors[successors[tied]]
        order[rank] = indices
        return order

    def _finish(
        self, positions: np.ndarray, lcp: np.ndarray, closed_band: int
    ) -> Block:
        """Compute the missing LCP values of a sorted block and enqueue the suffixes it induces."""
        text = self.text
        if self.depth:
            lcp[1:][run_start_mask(text.symbols[positions])[1:]] = 0
            lcp[0] = _UNKNOWN
            missing = np.flatnonzero(lcp == _UNKNOWN)
            neighbours = np.append(self.previous, positions)[missing]
            limits = np.where(neighbours == positions[missing], 0, self.depth)
            lcp[missing] = text.shared(neighbours, positions[missing], limits)
            self.previous = positions[-1]

        inducing = np.flatnonzero(self._induces(positions))
        symbols = text.symbols[positions[inducing] - 1]
        outside_band = np.flatnonzero(text.band_of[symbols] != closed_band)
        symbol_order = outside_band[_stable_argsort(symbols[outside_band])]
        inducing = inducing[symbol_order]
        symbols = symbols[symbol_order]
        induced_lcp = np.full(len(inducing), _UNKNOWN)
        if self.depth:
            # For two suffixes with the same first symbol, the LCP is 1 plus the range minimum between their successors.
            repeats = np.flatnonzero(~run_start_mask(symbols))
            min_lcp = _range_minima(
                lcp, inducing[repeats - 1] + 1, inducing[repeats] + 1, self.depth
            )
            induced_lcp[repeats] = np.minimum(min_lcp + 1, self.depth)
        self.induced.push(
            text.band_of[symbols], _pack(positions[inducing] - 1, induced_lcp)
        )
        return positions, lcp

    def _induces(self, positions: np.ndarray) -> np.ndarray:
        return (self.text.is_small[positions - 1] == self.falling) & (positions > 0)


def _sort_lms_descending(text: _RecursionLevel, depth: int) -> Iterator[Block]:
    """Sort the LMS suffixes recursively, converting the reduced string's LCP values back to lengths in symbols."""
    lms_positions, ranks = _rank_lms_substrings(text)
    previous = len(lms_positions) - 1
    for indices, reduced_lcp in sort_suffixes_descending(ranks, depth, text.spill):
        neighbours = np.append(previous, indices[:-1])
        tails = lms_positions[indices + reduced_lcp]
        neighbour_tails = lms_positions[neighbours + reduced_lcp]
        base_lcp = np.minimum(tails - lms_positions[indices], depth)
        limits = np.where(neighbours == indices, 0, depth - base_lcp)
        yield lms_positions[indices].astype(np.int64), base_lcp + text.shared(
            tails, neighbour_tails, limits
        )
        previous = indices[-1]


def _rank_lms_substrings(text: _RecursionLevel) -> tuple[np.ndarray, np.ndarray]:
    """Return the LMS positions in text order and the dense rank of each LMS substring.

    An LMS substring spans one LMS position to the next. Inducing from the LMS suffixes in any order sorts them.
    """
    n_lms = sum(
        len(text.valleys_among(positions)) for positions in text.backwards(text.size)
    )
    lms_positions = text.spill.array(n_lms, np.int32)
    ranks = text.spill.array(n_lms + PADDING, np.int32)
    index_by_half_position = text.spill.array(text.size // 2 + 1, np.int32)

    def index_lms_blocks() -> Iterator[Block]:
        remaining = n_lms
        for starts in map(text.valleys_among, text.backwards(text.size)):
            indices = remaining - 1 - np.arange(len(starts))
            remaining = remaining - len(starts)
            lms_positions[indices], index_by_half_position[starts // 2] = (
                starts,
                indices,
            )
            yield starts[_stable_argsort(text.symbols[starts])], np.zeros(
                len(starts), np.int64
            )

    previous, n_distinct = text.size - 1, 0
    for positions, _ in text.induce(index_lms_blocks(), depth=0):
        starts = text.valleys_among(positions[positions < text.size - 1])
        if starts.size:
            indices, neighbours = index_by_half_position[starts // 2], np.append(
                previous, starts[:-1]
            )
            lengths = lms_positions[indices + 1] - starts + 1
            neighbour_ends = lms_positions[
                np.minimum(index_by_half_position[neighbours // 2] + 1, n_lms - 1)
            ]
            limits = lengths * (neighbour_ends - neighbours + 1 == lengths)
            ranks[indices] = n_distinct + np.cumsum(
                text.shared(starts, neighbours, limits) < lengths
            )
            previous = starts[-1]
            n_distinct = int(ranks[indices[-1]])
    np.subtract(n_distinct + 1, ranks[: n_lms - 1], out=ranks[: n_lms - 1])
    return lms_positions, ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_value: int
) -> np.ndarray:
    """Answer range minimum queries using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(max_value)
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    flat = table.ravel()
    row_offsets = levels * len(values)
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + ends - (1 << levels)]
    ).astype(np.int64)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable sort order. NumPy's stable ``argsort`` is only fast for 16-bit keys, so wider keys avoid it."""
    if keys.max(initial=0) < 1 << 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _pack(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    return lcp << 32 | positions


def _unpack(tuples: np.ndarray) -> Block:
    return tuples & 0xFFFFFFFF, tuples >> 32
