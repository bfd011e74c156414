"""Building blocks for the per-shard text indexes: suffix arrays, rank bit vectors and vectorized query lanes.

An indexed text is an array of small integers that ends with `END` and doesn't contain `UNMATCHABLE`.
"""

import numpy as np

from floorwright.llm.batches import lengths_to_offsets, find_run_bounds

END, SEPARATOR, UNMATCHABLE, FIRST_SYMBOL = range(4)

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied in each round."""
    size = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_len = 63 // bits_per_symbol
    padded = np.concatenate((text, np.zeros(prefix_len, text.dtype)))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied_rows):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_rows] = suffix_array[tied_rows][sort_order]
        starts, ends = find_run_bounds(keys[sort_order])
        rank[suffixes] = np.repeat(tied_rows[starts], ends - starts)
        still_tied = np.repeat(ends - starts > 1, ends - starts)
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries and 50% space overhead."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )


class QueryLanes:
    """A query split into chunks (lanes) that are searched in lockstep, with one vectorized operation per step.

    Each lane reads ``max_match_len - 1`` symbols past its chunk, so match lengths up to ``max_match_len`` are exact.

    Attributes:
        symbols: The query symbols, with one column per lane.
    """

    def __init__(self, query: np.ndarray, max_match_len: int):
        self._size = len(query)
        # Longer lanes reduce the overlap overhead, while shorter lanes need fewer steps.
        self._own = max(1, int((len(query) * max_match_len) ** 0.5) // 24)
        n_lanes = max(1, -(-len(query) // self._own))
        padded = np.full(
            n_lanes * self._own + max_match_len - 1, UNMATCHABLE, query.dtype
        )
        padded[: len(query)] = query
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, self._own + max_match_len - 1
        )[:: self._own]
        self.symbols = np.ascontiguousarray(lanes.T)

    def join(self, values: np.ndarray) -> np.ndarray:
        """Flatten an array shaped like ``symbols`` back into query order, dropping the overlap and padding."""
        return values[: self._own].T.ravel()[: self._size]
