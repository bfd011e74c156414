"""An FM-index for a single shard: backward search over its Burrows-Wheeler transform, stored in a wavelet tree.

The tree is stored level by level as in Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Matching statistics
follow Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed full-text
indexes" (2010).
"""

import numpy as np

from floorwright.llm.batches import lengths_to_offsets, find_run_bounds
from floorwright.llm.suffix_array import (
    UNMATCHABLE,
    QueryLanes,
    RankBitVector,
    build_suffix_array,
)


class WaveletTree:
    """A symbol sequence that supports rank queries, using 1.5 bits per symbol per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_one = (symbols >> bit & 1).astype(bool)
            self._levels.append((RankBitVector(is_one), np.count_nonzero(~is_one)))
            symbols = np.concatenate((symbols[~is_one], symbols[is_one]))
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. ``positions`` may have multiple rows."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (level, n_zeros) in enumerate(self._levels):
            n_ones = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """An index that computes match lengths up to ``max_length`` without storing the text or its suffix array."""

    def __init__(self, text: np.ndarray, max_length: int):
        self._size, self._limit = len(text), max_length
        suffix_array = build_suffix_array(text)
        counts = np.bincount(text, minlength=UNMATCHABLE + 1)
        self._first_rows = lengths_to_offsets(counts)[:-1]
        self._transform = WaveletTree(text[suffix_array - 1], len(counts))
        self._index_shared_prefixes(text, suffix_array)

    def matching_statistics(self, query: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each query position, capped at ``max_length``."""
        lanes = QueryLanes(
            np.where(query < len(self._first_rows), query, UNMATCHABLE), self._limit
        )
        match_lengths = np.zeros(lanes.symbols.shape, np.int32)
        n_steps, n_lanes = match_lengths.shape
        active_lanes = np.arange(n_lanes)
        cursors = np.full(n_lanes, n_steps - 1)
        lengths = np.zeros(n_lanes, np.int64)
        intervals = np.repeat([[0], [self._size]], n_lanes, axis=1)
        while len(active_lanes):
            # Each lane either prepends its next symbol to its match, or shortens the match and retries.
            symbols = lanes.symbols[cursors, active_lanes]
            next_intervals = self._first_rows[symbols] + self._transform.rank(
                symbols, intervals
            )
            can_extend = next_intervals[0] < next_intervals[1]
            needs_retry = ~can_extend & (lengths > 0)
            intervals = np.where(can_extend, next_intervals, intervals)
            lengths = lengths + can_extend
            intervals[:, needs_retry], lengths[needs_retry] = self._parents(
                intervals[:, needs_retry]
            )
            match_lengths[cursors, active_lanes] = lengths
            cursors = cursors - ~needs_retry
            if cursors.min() < 0:
                is_active = cursors >= 0
                active_lanes = active_lanes[is_active]
                cursors = cursors[is_active]
                lengths = lengths[is_active]
                intervals = intervals[:, is_active]
        return np.minimum(lanes.join(match_lengths), self._limit)

    def _index_shared_prefixes(
        self, text: np.ndarray, suffix_array: np.ndarray
    ) -> None:
        """Build the longest common prefix (LCP) array and the LCP intervals at each depth, up to ``max_length``."""
        self._shared = np.zeros(self._size + 1, np.min_scalar_type(self._limit))
        interval_keys = [np.array([0])]
        interval_ends = [np.array([self._size])]
        rows = np.arange(1, self._size)
        for depth in range(1, self._limit + 1):
            rows = rows[
                text[suffix_array[rows] + depth - 1]
                == text[suffix_array[rows - 1] + depth - 1]
            ]
            self._shared[rows] = depth
            run_starts, run_ends = find_run_bounds(rows - np.arange(len(rows)))
            interval_keys.append(depth * self._size + rows[run_starts] - 1)
            interval_ends.append(rows[run_ends - 1] + 1)
        self._range_keys, self._range_ends = np.concatenate(
            interval_keys
        ), np.concatenate(interval_ends)

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and depth, which identify its longest prefix with more occurrences."""
        depth = self._shared[intervals].max(axis=0).astype(np.int64)
        parent_indices = (
            np.searchsorted(
                self._range_keys, depth * self._size + intervals[0], "right"
            )
            - 1
        )
        return (
            np.stack(
                (
                    self._range_keys[parent_indices] - depth * self._size,
                    self._range_ends[parent_indices],
                )
            ),
            depth,
        )
