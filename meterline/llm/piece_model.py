"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_ADD_DUMMY_PREFIX = 3


@dataclass(frozen=True)
class PieceModel:
    """A ``serialized`` model with its ``pieces``, ``scores`` and ``types``, indexed by piece id."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    types: list[int]
    model_type: int
    adds_leading_space: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting models with user-defined or unused pieces."""
        entries = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, payload in _iter_protobuf_fields(serialized):
            if field_number == _PIECES:
                entries.append(dict(_iter_protobuf_fields(payload)))
            elif field_number in settings:
                settings[field_number].update(_iter_protobuf_fields(payload))
        model = cls(
            serialized,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            types=[entry.get(_TYPE, NORMAL) for entry in entries],
            model_type=settings[_TRAINER].get(_MODEL_TYPE, UNIGRAM),
            adds_leading_space=bool(settings[_NORMALIZER].get(_ADD_DUMMY_PREFIX, True)),
        )
        if model.model_type not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
            model.types
        ):
            raise ValueError(
                "Only unigram and BPE models of learned pieces are supported"
            )
        return model

    def ids_of_type(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.types[i] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]
