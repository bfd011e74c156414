"""Executor-side processing of blocks, buckets and shards for the repeat search. See `repeats` for terminology."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorwright.llm.anchors import AnchorRuns, compute_anchor_runs
from floorwright.llm.batches import (
    ByteSequences,
    Texts,
    WordSequences,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_bounds,
    struct_array,
)
from floorwright.llm.fm_index import FmIndex
from floorwright.llm.run_length_index import RunLengthIndex
from floorwright.llm.suffix_array import END, FIRST_SYMBOL, SEPARATOR, UNMATCHABLE

OCCURRENCES_SCHEMA = "bucket long, block long, sightings binary"
PIECES_SCHEMA = "doc_id long, text_key long, start long, text binary, home_id long, home_segment long, is_source boolean"
OUTCOMES_SCHEMA = "doc_id long, text_key long, start long, end long, source_id long, is_repeat boolean, text binary"
REMOVAL_SCHEMA = "n_units long, n_removed long, removed_spans array<struct<start long, end long>>, kept binary"

# An anchor's hash within its bucket and its first occurrence in the block (in the corpus, for `find_homes` output).
# Records are packed into one row per block and bucket: a row per record would cost more than the rest of the search.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u4"), ("position", "<i4"), ("doc_id", "<i8"), ("repeated", "?")]
)


@dataclass(frozen=True)
class TaskSizeLimits:
    """Limits on how much data a task holds in memory at once. They don't affect results.

    Attributes:
        block_bytes: Bytes of text per block, the unit of anchor computation.
        bucket_bytes: Bytes of text per hash bucket, the unit of anchor comparison.
        segment_units: Maximum length of a piece, and of a document segment treated as a single home.
        part_bytes: Bytes of pieces routed to one home before it is split.
        shard_bytes: Bytes of pieces that share an index.
    """

    block_bytes: int = 2 << 20
    bucket_bytes: int = 4 << 20
    segment_units: int = 1 << 12
    part_bytes: int = 1 << 15
    shard_bytes: int = 1 << 20


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeats of at least ``window`` ``units``, using the given ``index`` type.

    Attributes:
        within_documents: Whether an earlier occurrence in the same document counts.
    """

    units: type[ByteSequences | WordSequences]
    index: type[FmIndex | RunLengthIndex]
    window: int
    within_documents: bool
    sizes: TaskSizeLimits

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A repeat must be at least one unit long")

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match `PIECES_SCHEMA` batches sorted by ``group`` and return `OUTCOMES_SCHEMA` batches."""
        return map(self._match_shard, _iter_shards(batches, self.sizes.shard_bytes))

    def cut(self, column: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        """Remove each text's spans and return `REMOVAL_SCHEMA` structs."""
        texts = Texts.of(column)
        return pa.concat_arrays(
            [
                _merge_and_remove_spans(self.units(texts[rows]), spans[rows])
                for rows in texts.portions()
            ]
        )

    def _match_shard(self, pieces: pa.Table) -> pa.RecordBatch:
        """Index the source pieces and split the others into spans of repeated and unmatched windows."""
        pieces = pieces.sort_by([("is_source", "descending")])
        is_source = pieces["is_source"].to_numpy()
        units = self.units(Texts.of(pieces["text"]))
        terminators = np.where(is_source, SEPARATOR, UNMATCHABLE)
        symbols = np.insert(
            units.symbols() + FIRST_SYMBOL, units.offsets[1:], terminators
        )
        terminator_positions = units.offsets[1:] + np.arange(len(pieces))
        query_start = terminator_positions[is_source].max(initial=-1) + 1
        index = self.index(np.append(symbols[:query_start], END), self.window)

        matches = index.matching_statistics(symbols[query_start:]) >= self.window
        misses = ~matches
        misses[
            terminator_positions[~is_source, None]
            - query_start
            - np.arange(self.window)
        ] = False
        repeated = self._covered(matches)
        unmatched = self._covered(misses)
        bounds = query_start + np.hstack((repeated, unmatched))
        piece_idx = np.searchsorted(terminator_positions, bounds[0])
        starts, ends = bounds - piece_idx
        is_repeat = np.arange(len(piece_idx)) < repeated.shape[1]
        shift = pieces["start"].to_numpy()[piece_idx] - units.offsets[piece_idx]
        unmatched_texts = units.excerpts(
            starts[~is_repeat], ends[~is_repeat]
        ).to_arrow()
        return pa.record_batch(
            {
                "doc_id": pieces["doc_id"].to_numpy()[piece_idx],
                "text_key": pieces["text_key"].to_numpy()[piece_idx],
                "start": starts + shift,
                "end": ends + shift,
                "source_id": pieces["home_id"].to_numpy()[piece_idx],
                "is_repeat": is_repeat,
                "text": unmatched_texts.take(
                    pa.array(np.cumsum(~is_repeat) - 1, mask=is_repeat)
                ),
            }
        )

    def _covered(self, is_window_start: np.ndarray) -> np.ndarray:
        """Merge overlapping windows into spans and return their starts and ends."""
        starts, ends = find_run_bounds(is_window_start)
        starts, ends = (
            starts[is_window_start[starts]],
            ends[is_window_start[starts]] + self.window - 1,
        )
        first, last = find_run_bounds(np.cumsum(starts >= np.roll(ends, 1)))
        return np.stack((starts[first], ends[last - 1]))


@dataclass(frozen=True)
class Router:
    """The two per-block stages of a search pass. Both compute the anchors, which is cheaper than persisting them."""

    search: RepeatSearch
    choices: int
    buckets: int

    def sightings(self, block: pa.Table) -> pa.Table:
        """Return the first occurrence of each distinct anchor in the block, grouped by bucket."""
        _, runs, keys, shifts = self._anchor(block)
        doc_ids = block["doc_id"].to_numpy()[runs.text]
        first_seen = _FirstOccurrences(keys, doc_ids, runs.anchor + shifts[runs.text])
        records = np.empty(len(first_seen.keys), _OCCURRENCE_DTYPE)
        records["key"] = first_seen.keys & 0xFFFFFFFF
        records["doc_id"], records["position"] = (
            first_seen.doc_ids,
            first_seen.positions,
        )
        records["repeated"] = (first_seen.counts > 1) & self.search.within_documents
        records["repeated"][
            first_seen.inverse[doc_ids != first_seen.doc_ids[first_seen.inverse]]
        ] = True
        starts, ends = find_run_bounds(first_seen.keys >> 32)
        return _pack_occurrences(
            first_seen.keys[starts] >> 32,
            block["block"][0].as_py(),
            records,
            ends - starts,
        )

    def pieces(self, block: pa.Table, packed_homes: pa.Table) -> pa.Table:
        """Split the block into `PIECES_SCHEMA` rows using its `find_homes` output."""
        units, runs, keys, shifts = self._anchor(block)
        homes, row_idx = _unpack_occurrences(packed_homes)
        repeated_keys = pa.array(
            packed_homes["bucket"].to_numpy()[row_idx] << 32 | homes["key"]
        )
        home_idx = pc.index_in(keys, repeated_keys).fill_null(-1).to_numpy()
        runs = runs[home_idx >= 0]
        homes = homes[home_idx[home_idx >= 0]]

        segment_size = self.search.sizes.segment_units
        shift = shifts[runs.text]
        doc_ids = block["doc_id"].to_numpy()[runs.text]
        is_source = (doc_ids == homes["doc_id"]) & (
            runs.anchor + shift == homes["position"]
        )
        home_segments = homes["position"].astype(np.int64) // segment_size
        windows_skipped = runs.start - lengths_to_offsets(runs.end - runs.start)[:-1]
        first, last = find_run_bounds(
            runs.text,
            windows_skipped,
            (runs.start + shift) // segment_size,
            homes["doc_id"],
            home_segments,
            is_source,
        )
        return pa.table(
            {
                "doc_id": doc_ids[first],
                "text_key": block["text_key"].to_numpy()[runs.text[first]],
                "start": (runs.start + shift)[first],
                "text": units.excerpts(
                    runs.start[first], runs.end[last - 1] + self.search.window - 1
                ).to_arrow(),
                "home_id": homes["doc_id"][first],
                "home_segment": home_segments[first],
                "is_source": is_source[first],
            }
        )

    def _anchor(
        self, block: pa.Table
    ) -> tuple[ByteSequences | WordSequences, AnchorRuns, np.ndarray, np.ndarray]:
        """Return the block's units, anchor runs, run keys, and per-passage shifts from block to document positions.

        The upper 32 bits of a key hold its bucket id.
        """
        units = self.search.units(Texts.of(block["text"]))
        runs = compute_anchor_runs(units, self.search.window, self.choices)
        keys = (runs.digest % np.uint64(self.buckets << 32)).astype(np.int64)
        return units, runs, keys, block["start"].to_numpy() - units.offsets[:-1]


def find_homes(bucket: pa.Table) -> pa.Table:
    """For each block, return the corpus-wide first occurrence of each of its anchors that repeats in the corpus."""
    records, row_idx = _unpack_occurrences(bucket)
    first_seen = _FirstOccurrences(
        records["key"], records["doc_id"], records["position"]
    )
    is_repeated = (first_seen.counts > 1)[first_seen.inverse] | records["repeated"]
    homes = records[is_repeated]
    key_idx = first_seen.inverse[is_repeated]
    homes["doc_id"], homes["position"] = (
        first_seen.doc_ids[key_idx],
        first_seen.positions[key_idx],
    )
    block_rows, counts = np.unique(row_idx[is_repeated], return_counts=True)
    return _pack_occurrences(
        bucket["bucket"][0].as_py(),
        bucket["block"].to_numpy()[block_rows],
        homes,
        counts,
    )


class _FirstOccurrences:
    """Sorted distinct ``keys`` with their ``counts`` and earliest occurrences (``doc_ids`` and ``positions``).

    Attributes:
        inverse: The index into ``keys`` of each input key.
    """

    def __init__(self, keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray):
        self.keys, self.inverse, self.counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self.doc_ids, self.positions = np.full(
            (2, len(self.keys)), np.iinfo(np.int64).max
        )
        np.minimum.at(self.doc_ids, self.inverse, np.ascontiguousarray(doc_ids))
        in_first_doc = doc_ids == self.doc_ids[self.inverse]
        np.minimum.at(
            self.positions,
            self.inverse[in_first_doc],
            positions[in_first_doc].astype(np.int64),
        )


def _pack_occurrences(
    bucket: np.ndarray | int,
    block: np.ndarray | int,
    records: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    packed = Texts(
        records.view(np.uint8), lengths_to_offsets(counts) * _OCCURRENCE_DTYPE.itemsize
    ).to_arrow()
    return pa.table(
        {
            "bucket": np.full(len(counts), bucket),
            "block": np.full(len(counts), block),
            "sightings": packed,
        }
    )


def _unpack_occurrences(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all occurrence records in the table and the row index of each."""
    packed = Texts.of(table["sightings"])
    return packed.data.view(_OCCURRENCE_DTYPE), offsets_to_parent_indices(
        packed.offsets // _OCCURRENCE_DTYPE.itemsize
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch pieces sorted by group into tables of about ``shard_bytes`` of text, without splitting a group."""
    pending = []
    pending_bytes = 0
    previous_group = None
    for batch in batches:
        groups = batch["group"].to_numpy()
        offsets = Texts.of(batch["text"]).offsets
        consumed = 0
        for start in find_run_bounds(groups)[0]:
            if (
                groups[start] != previous_group
                and pending_bytes + offsets[start] - offsets[consumed] >= shard_bytes
            ):
                yield pa.Table.from_batches([*pending, batch[consumed:start]])
                pending, pending_bytes, consumed = [], 0, start
            previous_group = groups[start]
        pending.append(batch[consumed:])
        pending_bytes += offsets[-1] - offsets[consumed]
    if pending_bytes:
        yield pa.Table.from_batches(pending)


def _merge_and_remove_spans(
    units: ByteSequences | WordSequences, spans: pa.ListArray
) -> pa.StructArray:
    """Merge each text's overlapping and adjacent spans, then remove them from the text."""
    text_idx = offsets_to_parent_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        field.to_numpy() + units.offsets[text_idx]
        for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    first, last = find_run_bounds(
        text_idx, np.cumsum(starts > np.roll(running_max_end, 1))
    )
    text_idx, starts, ends = text_idx[first], starts[first], running_max_end[last - 1]
    span_offsets = np.searchsorted(text_idx, np.arange(len(units.offsets)))
    merged = struct_array(
        start=starts - units.offsets[text_idx], end=ends - units.offsets[text_idx]
    )
    return struct_array(
        n_units=np.diff(units.offsets),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        removed_spans=list_array(span_offsets, merged),
        kept=units.without(starts, ends).to_arrow(),
    )
