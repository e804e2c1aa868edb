"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from ferryline.errors import ConfigurationError

# Piece type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer and normalizer messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Lists are indexed by piece id, and pieces use literal spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unknown_text: str = " ⁇ "
    adds_space: bool = True

    def ids_of_kind(self, kind: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its piece id. Byte pieces have the form ``<0x0A>``."""
        return {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id in self.ids_of_kind(BYTE)
        }


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback.

    Raises ``ConfigurationError`` if exact encoding would require an unsupported feature, such as
    Unicode normalization.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    normalizer = dict(_iter_protobuf_fields(dict(fields).get(_NORMALIZER, b"")))
    kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
    error_conditions = {
        "is not of the BPE type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "normalises characters": normalizer.get(_CHARACTER_MAP),
        "removes repeated spaces": normalizer.get(_SQUEEZES_SPACES, True),
        "does not mark spaces": not normalizer.get(_MARKS_SPACES, True),
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if errors := [message for message, applies in error_conditions.items() if applies]:
        raise ConfigurationError(f"the model {path} {' and '.join(errors)}")
    return PieceModel(
        [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
        kinds,
        trainer.get(_UNKNOWN_TEXT, PieceModel.unknown_text.encode()).decode(),
        bool(normalizer.get(_ADDS_SPACE, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
            yield field_number, value
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            yield field_number, message[offset : offset + size]
            offset += size


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
