"""Word shingle sets and their one-permutation MinHash signatures for a batch of texts.

Signatures follow Li, Owen and Zhang, "One permutation hashing" (2012). Empty bins are filled as in Shrivastava,
"Optimal densification for fast and accurate minwise hashing" (2017).
"""

import math
from dataclasses import dataclass

import numpy as np

from floorwright.llm.batches import (
    Texts,
    WordSequences,
    expand_ranges,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_bounds,
    mix64,
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text. The set for text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "ShingleSets":
        """Build shingles of ``shingle_words`` ASCII-lowercased words. A shorter, non-blank text yields one shingle."""
        is_uppercase = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
        words = WordSequences(
            Texts(texts.data | is_uppercase.view(np.uint8) << 5, texts.offsets)
        )
        word_counts = np.diff(words.offsets)
        padding = np.where(
            word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0
        )
        keys = np.insert(words.keys(), np.repeat(words.offsets[1:], padding), 0)
        starts = lengths_to_offsets(word_counts + padding)[:-1]
        shingle_counts = np.maximum(word_counts + padding - shingle_words + 1, 0)
        hashes = mix64(
            hash_ngrams(keys, shingle_words)[
                expand_ranges(starts, starts + shingle_counts)
            ]
        )
        offsets = lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices, _ = find_run_bounds(
            hashes, offsets_to_parent_indices(offsets)
        )
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    def digests(self) -> Texts:
        """Return a 16-byte digest per set, used to detect identical sets."""
        summands = np.column_stack((self.hashes, mix64(self.hashes)))
        prefix_sums = np.concatenate(
            (np.zeros((1, 2), np.uint64), np.cumsum(summands, axis=0))
        )
        return Texts(
            np.diff(prefix_sums[self.offsets], axis=0).view(np.uint8).ravel(),
            16 * np.arange(len(self.offsets)),
        )

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return one signature per set. Two sets match in a bin with probability equal to their Jaccard similarity."""
        set_ids = offsets_to_parent_indices(self.offsets)
        bin_ids = _hash_to_bin(self.hashes, n_bins)
        min_indices, _ = find_run_bounds(set_ids, bin_ids)
        signatures = np.zeros((len(self.offsets) - 1, n_bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        (
            signatures[set_ids[min_indices], bin_ids[min_indices]],
            is_filled[set_ids[min_indices], bin_ids[min_indices]],
        ) = (self.hashes[min_indices], True)

        # Densify: each empty bin copies the first filled bin in its probe sequence, which is the same for all sets.
        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        seeds = np.arange(n_bins, dtype=np.uint64)
        while len(rows):
            seeds += np.uint64(n_bins)
            probed_bins = _hash_to_bin(mix64(seeds), n_bins)[empty_bins]
            hits = is_filled[rows, probed_bins]
            signatures[rows[hits], empty_bins[hits]] = signatures[
                rows[hits], probed_bins[hits]
            ]
            rows, empty_bins = rows[~hits], empty_bins[~hits]
        return signatures


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets share a bucket if their signatures match in all ``rows`` bins of any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = 1e-4, max_bands: int = 32
    ) -> "Banding":
        """Return the most selective banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""

        def build_banding(rows: int) -> "Banding":
            band_miss_rate = max(1 - threshold**rows, miss_rate)
            return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_rate)), rows)

        return next(
            (
                banding
                for banding in map(build_banding, range(16, 1, -1))
                if banding.bands <= max_bands
            ),
            build_banding(1),
        )

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one column per band."""
        signatures = sets.signatures(self.bands * self.rows).reshape(
            -1, self.bands, self.rows
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, :, row])
        return buckets.view(np.int64)


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Map each hash to one of ``n_bins`` equal-width bins of the hash range."""
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
