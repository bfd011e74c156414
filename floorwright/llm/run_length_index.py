"""Per-shard r-index: a run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

The index follows Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space" (2020). Matching statistics are streamed in one pass as in Boucher et al., "PHONI" (2021).
"""

import numpy as np

from floorwright.llm.batches import lengths_to_offsets, find_run_bounds
from floorwright.llm.suffix_array import QueryLanes, RankBitVector, build_suffix_array


class RunLengthIndex:
    """An index that stores the text, a bit vector marking BWT run ends, and a few integers per run.

    Match lengths are capped at ``limit`` symbols.
    """

    def __init__(self, text: np.ndarray, limit: int):
        self._size, self._limit = len(text), limit
        text = text.astype(np.min_scalar_type(text.max()))
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts, ends = find_run_bounds(bwt)
        self._starts = starts.astype(np.int32)
        self._symbols = bwt[starts]
        self._last_rows = (ends - 1).astype(np.int32)
        self._run_ends = RankBitVector(bwt[:-1] != bwt[1:])
        self._first_suffixes = suffix_array[starts].astype(np.int32)
        self._last_suffixes = suffix_array[ends - 1].astype(np.int32)

        # Within a run, the LF mapping is a constant shift.
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._shifts = np.empty(len(starts), np.int32)
        self._shifts[self._by_symbol] = (
            lengths_to_offsets((ends - starts)[self._by_symbol])[:-1]
            - starts[self._by_symbol]
        )
        self._keys = (self._symbols.astype(np.int64) * self._size + starts)[
            self._by_symbol
        ]
        self._prefixes = np.lib.stride_tricks.sliding_window_view(
            np.pad(text, (0, limit)), limit + 1
        )

    @property
    def run_count(self) -> int:
        """The number of BWT runs, which scales with the amount of distinct content rather than the text length."""
        return len(self._starts)

    def matching_statistics(self, query: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each query position, capped at the limit."""
        lanes = QueryLanes(query, self._limit)
        match_lengths = np.zeros(lanes.symbols.shape, np.int32)
        n_steps, n_lanes = match_lengths.shape
        row = np.zeros(n_lanes, np.int64)
        suffix = np.full(n_lanes, self._size - 1)
        length = np.zeros(n_lanes, np.int32)
        for step in reversed(range(n_steps)):
            symbols = lanes.symbols[step]
            run = self._run_ends.rank(row)
            misses = np.flatnonzero(self._symbols[run] != symbols)
            if len(misses):
                run[misses], row[misses], suffix[misses], lcp = self._nearest_run_end(
                    symbols[misses], row[misses], suffix[misses]
                )
                length[misses] = np.minimum(length[misses], lcp)
            row += self._shifts[run]
            suffix = np.where(suffix > 0, suffix, self._size) - 1
            length += 1
            match_lengths[step] = length
        return np.minimum(lanes.join(match_lengths), self._limit)

    def _nearest_run_end(
        self, symbols: np.ndarray, row: np.ndarray, suffix: np.ndarray
    ) -> np.ndarray:
        """Find each symbol's nearest run boundaries above and below, and pick the best match for the current suffix.

        Returns its run, row, suffix and longest common prefix (LCP) length, which is -1 if the symbol never occurs.
        """
        insert_idx = np.searchsorted(
            self._keys, symbols.astype(np.int64) * self._size + row
        )
        current_prefix = self._prefixes[suffix]

        def evaluate_boundary(
            run: np.ndarray, rows: np.ndarray, suffixes: np.ndarray
        ) -> np.ndarray:
            differs = self._prefixes[suffixes[run]] != current_prefix
            differs[:, -1] = True
            lcp = np.where(self._symbols[run] == symbols, differs.argmax(axis=1), -1)
            return np.stack((run, rows[run], suffixes[run], lcp))

        above = evaluate_boundary(
            self._by_symbol.take(insert_idx - 1, mode="clip"),
            self._last_rows,
            self._last_suffixes,
        )
        below = evaluate_boundary(
            self._by_symbol.take(insert_idx, mode="clip"),
            self._starts,
            self._first_suffixes,
        )
        return np.where(above[-1] >= below[-1], above, below)
