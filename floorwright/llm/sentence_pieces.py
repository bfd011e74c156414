"""Encode text as SentencePiece token ids and decode it again, without a shuffle.

Token ids match the SentencePiece library, with one exception that makes decoding lossless: a literal U+2581, which
the library converts to a space, is encoded using byte fallback.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.llm.batches import Texts, list_array, lengths_to_offsets, struct_array
from floorwright.llm.columns import pack_rows, unpack_with_fields
from floorwright.llm.piece_model import PieceModel
from floorwright.llm.viterbi import Segmenter

_SPACE = ord(" ")

# Larger chunks reuse more work across shared words and prefixes.
_CHUNK_BYTES = 4 << 20

_MAX_CACHE_BYTES = 24 << 20
_DECODE_BATCH_ROWS = 256


def load_model(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

    The model travels with the tasks, so executors don't need the file.
    """
    return PieceModel.parse(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        ).read_bytes()
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    No BOS or EOS tokens are added. A null or empty text has no tokens, and duplicate rows get identical tokens. Ties
    go to the leftmost merge (BPE) or to the segmentation with the longer last piece (unigram).
    """

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in map(Texts.of, batches):
            for rows in texts.portions(_CHUNK_BYTES, len(texts)):
                ids = encoder.encode(texts[rows])
                round_trip = pc.equal(decoder.decode(ids), texts[rows].to_arrow())
                yield struct_array(
                    token_ids=ids,
                    n_tokens=ids.value_lengths().cast(pa.int64()),
                    round_trip=round_trip,
                )

    return unpack_with_fields(
        pack_rows(docs, text=F.col("text").cast("binary")), encode("text")
    )


def decode_tokens(token_ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. A null array gives an empty string, and null, control and unknown ids are skipped."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(model).decode, batches)

    return decode(token_ids).cast("string")


class _Encoder:
    """Per-task encoder with a bounded word cache. Entries are never evicted, since frequent words appear early."""

    def __init__(self, model: PieceModel):
        self._marks_first_word = model.marks_first_word
        self._segmenter = Segmenter(model)
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Texts) -> pa.ListArray:
        words, first_word_idx = self._marked_words(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(
            ids_per_word.offsets.to_numpy()[first_word_idx], ids_per_word.values
        )

    def _marked_words(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return the words, including their leading spaces, and the index of each text's first word."""
        data, offsets = texts.data, texts.offsets
        if self._marks_first_word:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], _SPACE)
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(data, boundaries), np.searchsorted(boundaries, offsets)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_idx = (
            pc.index_in(words, self._known_words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_misses = cache_misses[
            pc.sort_indices(words.take(cache_misses)).to_numpy()
        ]
        cache_idx[cache_misses] = len(self._known_words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self._segment(new_words)])
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_idx)

    def _segment(self, sorted_words: pa.Array) -> pa.ListArray:
        words = (
            word.decode(errors="surrogateescape")
            for word in sorted_words.to_numpy(zero_copy_only=False)
        )
        ids, offsets = [], [0]
        for word_token_ids in self._segmenter.segment_sorted(words):
            ids += word_token_ids
            offsets.append(len(ids))
        return list_array(np.array(offsets), np.array(ids, np.int32))


class _Decoder:
    def __init__(self, model: PieceModel):
        self._marks_first_word = model.marks_first_word
        self._surfaces = pa.array([*model.surfaces(), b""], pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        chunks = (
            id_lists[start : start + _DECODE_BATCH_ROWS]
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(list(map(self._decode_portion, chunks)))

    def _decode_portion(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        empty_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        pieces = Texts.of(
            self._surfaces.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        texts = Texts(
            pieces.data,
            pieces.offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        added_spaces = starts[(texts.data[starts] == _SPACE) & self._marks_first_word]
        return texts.without(added_spaces, added_spaces + 1).to_arrow()
