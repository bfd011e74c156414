"""Minimizer sampling: represent each sliding window by a short substring (its anchor), usually shared with neighbours.

Anchor selection depends only on the window's content, so identical windows have identical anchors at the same offset.
This is the scheme from Groot Koerkamp and Pibiri, "The mod-minimizer" (2024).
"""

from dataclasses import dataclass

import numpy as np

from floorwright.llm.batches import (
    ByteSequences,
    WordSequences,
    hash_ngrams,
    find_run_bounds,
    mix64,
)

# Hash windows in slices small enough to fit in the CPU cache.
_WINDOWS_PER_SLICE = 1 << 15


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor. Positions are unit offsets from the start of the first text.

    Attributes:
        text: Index of the text that contains the run.
        start: Start position of the run's first window.
        end: One past the start position of the run's last window.
        anchor: Start position of the anchor.
        digest: Hash of the anchor's content.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> "AnchorRuns":
        return AnchorRuns(*(column[indexer] for column in vars(self).values()))


def compute_anchor_runs(
    units: ByteSequences | WordSequences, window: int, num_candidates: int
) -> AnchorRuns:
    """Anchor each window at one of its first ``num_candidates`` offsets. With one, the anchor is the whole window."""
    keys = units.keys()
    empty = np.empty(0, np.int64)
    slice_runs = [(empty, empty, empty, empty.astype(np.uint64))]
    for base in range(0, len(keys) - window + 1, _WINDOWS_PER_SLICE):
        slice_keys = keys[base : base + _WINDOWS_PER_SLICE + window - 1].astype(
            np.uint64
        )
        anchors = _compute_anchor_positions(slice_keys, window, num_candidates)
        starts, ends = find_run_bounds(anchors)
        digests = hash_ngrams(slice_keys, window - num_candidates + 1)[anchors[starts]]
        slice_runs.append(
            (
                base + starts,
                base + ends,
                base + anchors[starts].astype(np.int64),
                mix64(digests),
            )
        )
    starts, ends, anchors, digests = map(np.concatenate, zip(*slice_runs))

    # The texts were concatenated for hashing, so drop windows that cross a text boundary.
    text_idx = np.searchsorted(units.offsets, anchors, "right") - 1
    starts = np.maximum(starts, units.offsets[text_idx])
    ends = np.minimum(ends, units.offsets[text_idx + 1] - window + 1)
    return AnchorRuns(text_idx, starts, ends, anchors, digests)[starts < ends]


def _compute_anchor_positions(
    keys: np.ndarray, window: int, num_candidates: int
) -> np.ndarray:
    """Return each window's start plus the offset, modulo ``num_candidates``, of its leftmost minimum-hash n-gram."""
    starts = np.arange(len(keys) - window + 1, dtype=np.uint32)
    if num_candidates == 1:
        return starts
    num_ngrams = 2 * num_candidates
    position_mask = np.uint32((1 << len(keys).bit_length()) - 1)
    min_hashes = (hash_ngrams(keys, window - num_ngrams + 1) >> 32).astype(
        np.uint32
    ) & ~position_mask
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint32)
    span = 1
    while span < num_ngrams:
        step = min(span, num_ngrams - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    offsets = (min_hashes & position_mask) - starts
    return starts + np.minimum(offsets, offsets - np.uint32(num_candidates))
