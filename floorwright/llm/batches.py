"""Vectorized views of the Arrow batches passed to tasks, avoiding per-byte and per-word Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs over which all of the equal-length ``columns`` are constant."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for values in columns:
        is_boundary[1:size] |= values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(keys: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of ``length`` keys by doubling. Only the high bits are well mixed."""
    if length == 1:
        return keys * np.uint64(_HASH_BASE)
    if length % 2:
        return (hash_ngrams(keys, length - 1)[:-1] + keys[length - 1 :]) * np.uint64(
            _HASH_BASE
        )
    half = length // 2
    half_hashes = hash_ngrams(keys, half)
    return (
        half_hashes[:-half] * np.uint64(pow(_HASH_BASE, half, 1 << 64))
        + half_hashes[half:]
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def portions(
        self, max_bytes: int = 1 << 20, max_rows: int = 2048
    ) -> Iterator[slice]:
        """Yield row slices that limit a task's memory use. A text larger than ``max_bytes`` gets its own slice."""
        start = 0
        while start < len(self):
            byte_limit_stop = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_bytes, "right"
                    )
                )
                - 1
            )
            stop = min(max(byte_limit_stop, start + 1), start + max_rows)
            yield slice(start, stop)
            start = stop

    def map_portions(self, func: Callable[["Texts"], pa.Array]) -> pa.Array:
        """Apply ``func`` to each slice from `portions` and concatenate the results."""
        return pa.concat_arrays([func(self[rows]) for rows in self.portions()])

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges from ``data``. Ranges may overlap."""
        return Texts(
            self.data[expand_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges removed. Ranges must be sorted, disjoint and each in one text."""
        bounds = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


class ByteSequences:
    """Texts as sequences of bytes. `WordSequences` has the same interface, with words as the unit.

    Attributes:
        offsets: Start offset of each text, measured in units.
    """

    def __init__(self, texts: Texts):
        self.texts = texts
        self.offsets = texts.offsets

    def symbols(self) -> np.ndarray:
        """Return a small integer ID for each unit. Within these texts, IDs are equal if and only if the units are."""
        return self.texts.data.astype(np.int32)

    def keys(self) -> np.ndarray:
        """Return an unsigned hash of each unit that is stable across tasks."""
        return self.texts.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract the text of the given non-empty unit ranges."""
        return self.texts.excerpts(starts, ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given unit ranges removed. Ranges must be sorted and not touch within a text."""
        return self.texts.without(starts, ends)


class WordSequences:
    """Texts as sequences of words, split on ASCII whitespace. See `ByteSequences` for the interface."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self._in_word = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        continues_word = np.zeros(len(texts.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[texts.offsets] = False
        self._starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, texts.offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        words = Texts(
            self.texts.data[self._in_word],
            lengths_to_offsets(self._ends - self._starts),
        )
        return words.to_arrow().dictionary_encode()

    def symbols(self) -> np.ndarray:
        return self.encoded().indices.to_numpy()

    def keys(self) -> np.ndarray:
        encoded = self.encoded()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        return self.texts.excerpts(self._starts[starts], self._ends[ends - 1])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove each range and its trailing whitespace, or its leading whitespace if it is a text's proper suffix."""
        is_prefix = np.isin(starts, self.offsets)
        is_suffix = np.isin(ends, self.offsets)
        byte_starts = np.where(
            is_suffix & ~is_prefix, self._ends[starts - 1], self._starts[starts]
        )
        byte_ends = np.where(
            is_suffix, self._ends[ends - 1], self._starts.take(ends, mode="clip")
        )
        return self.texts.without(byte_starts, byte_ends)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a binary column."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )
