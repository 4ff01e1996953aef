"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE_SYMBOL = "▁"

# Piece types, the model type and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class VocabPiece(NamedTuple):
    """A vocabulary entry. Merges that produce higher-scoring pieces are applied first."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """Pieces indexed by id, plus settings. ``dummy_prefix`` prepends a space on encode and strips it on decode."""

    pieces: list[VocabPiece]
    begin_id: int = 1
    end_id: int = 2
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for any other kind."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    pieces = [
        VocabPiece(
            entry[_TEXT].decode(),
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
            entry.get(_KIND, NORMAL),
        )
        for entry in entries
    ]
    sections = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(sections.get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    begin_id = trainer.get(_BEGIN_ID, 1)
    end_id = trainer.get(_END_ID, 2)
    unsupported = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "no begin or end id": max(begin_id, end_id) >= len(pieces),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "normalisation rules": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezed or unescaped spaces": normalizer.get(_SQUEEZE_SPACES, 1)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": any(
            piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} is not supported: it has {', '.join(reasons)}.")
    model = PieceModel(pieces, begin_id, end_id, bool(normalizer.get(_DUMMY_PREFIX, 1)))
    return model._replace(
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, model.unknown_surface.encode()
        ).decode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
