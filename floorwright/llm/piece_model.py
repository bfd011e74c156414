"""A SentencePiece vocabulary parsed from a ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BYTE_PAIR = 1, 2

# Protobuf field numbers for the fields read from each message type.
_MODEL_FIELDS = {"piece": 1, "trainer": 2, "normalizer": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "kind": 3}
_TRAINER_FIELDS = {"model_kind": 3, "mark_ends_words": 24}
_NORMALIZER_FIELDS = {"character_map": 2, "marks_first_word": 3, "squeezes_spaces": 4}


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by token id.

    Attributes:
        merges_pairs: True if scores rank BPE merges, False if they are unigram log probabilities.
        marks_first_word: Whether a space (the dummy prefix) is prepended to the text before encoding.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges_pairs: bool
    marks_first_word: bool = True

    def __post_init__(self) -> None:
        if self.kinds.count(BYTE) != 256 or USER_DEFINED in self.kinds:
            raise ValueError(
                "The model must fall back to bytes and have no user-defined pieces"
            )
        if any(SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in self.texts):
            raise ValueError("No piece of the model may span two words")

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model. Models that normalize their input are rejected because they don't round-trip."""
        sections = _read_named_fields(content, _MODEL_FIELDS)
        trainer = _read_named_fields(sections["trainer"], _TRAINER_FIELDS)
        normalizer = _read_named_fields(sections["normalizer"], _NORMALIZER_FIELDS)
        model_kind = trainer.get("model_kind", _UNIGRAM)
        if model_kind not in (_UNIGRAM, _BYTE_PAIR) or trainer.get("mark_ends_words"):
            raise ValueError(
                "Only unigram and byte-pair models that mark the start of a word are supported"
            )
        if normalizer.get("character_map") or normalizer.get("squeezes_spaces", True):
            raise ValueError("The model normalizes its input, which is not supported")
        pieces = [
            _read_named_fields(value, _PIECE_FIELDS)
            for number, value in _fields(content)
            if number == _MODEL_FIELDS["piece"]
        ]
        return cls(
            texts=tuple(piece["text"].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
            ),
            kinds=tuple(piece.get("kind", NORMAL) for piece in pieces),
            merges_pairs=model_kind == _BYTE_PAIR,
            marks_first_word=bool(normalizer.get("marks_first_word", True)),
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id. Control and unknown pieces decode to empty bytes."""

        def decode_piece(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return text.replace(SPACE_MARKER, " ").encode() if kind == NORMAL else b""

        return list(map(decode_piece, self.texts, self.kinds))


def _read_named_fields(message: bytes, field_numbers: dict[str, int]) -> dict:
    values = dict(_fields(message))
    return {
        name: values[number]
        for name, number in field_numbers.items()
        if number in values
    }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    varint_wire_type, fixed_sizes = 0, {1: 8, 5: 4}
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == varint_wire_type:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                (fixed_sizes[tag & 7], pos)
                if tag & 7 in fixed_sizes
                else _read_varint(message, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start + 1
    while message[end - 1] & 0x80:
        end += 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:end])), end
