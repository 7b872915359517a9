"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceModel:
    """The text, merge score and type of each piece, indexed by token id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_leading_space: bool = True


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model that uses byte fallback and does not normalise its input.

    Raises ``ValueError`` for any other model, since the encoder would produce incorrect ids.
    """
    fields = list(_parse_fields(Path(path).read_bytes()))
    entries = [
        dict(_parse_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(_parse_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    requirements = {
        "merges (BPE)": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "spaces at the start of pieces": not trainer.get(_SPACE_AS_SUFFIX),
        "no character map": not any(
            spec.get(_CHARACTER_MAP) for spec in (normalizer, denormalizer)
        ),
        "all spaces kept": not normalizer.get(_SQUEEZE_SPACES, 1),
        "escaped spaces": normalizer.get(_ESCAPE_SPACES, 1),
        "no user-defined or unused pieces": set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model at {path} must have {', '.join(unmet)}.")
    return PieceModel(
        pieces=tuple(entry[_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        kinds=kinds,
        adds_leading_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
