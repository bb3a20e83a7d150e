"""Parser for the vocabulary and normaliser settings in a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with `pieces` indexed by token id.

    Scores are merge priorities if `by_merges` is set (BPE), otherwise log probabilities (unigram).
    """

    pieces: tuple[Piece, ...]
    by_merges: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    character_map: bytes


def read_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a BPE or unigram model, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR.

    Raises ValueError if the model's encoding cannot be reproduced exactly, for example because it
    has user-defined or unused pieces or marks spaces differently.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    fields = list(_fields(path.read_bytes()))
    pieces = tuple(
        _parse_piece(dict(_fields(value)))
        for field_num, value in fields
        if field_num == _PIECE
    )
    trainer = dict(_fields(dict(fields).get(_TRAINER, b"")))
    normaliser = dict(_fields(dict(fields).get(_NORMALISER, b"")))
    vocab = {piece.text for piece in pieces if piece.kind == NORMAL}
    unsupported_features = {
        "pieces with characters that are no pieces": set("".join(vocab)) - vocab,
        "a type other than BPE or unigram": trainer.get(_MODEL_TYPE, _UNIGRAM) > _BPE,
        "spaces at the ends of pieces": trainer.get(_SPACE_AS_SUFFIX),
        "unmarked spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": {USER_DEFINED, UNUSED}
        & {piece.kind for piece in pieces},
    }
    if reasons := [name for name, present in unsupported_features.items() if present]:
        raise ValueError(
            f"{path.name} is not supported: it has {' and '.join(reasons)}"
        )
    return PieceModel(
        pieces,
        by_merges=trainer.get(_MODEL_TYPE) == _BPE,
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_num, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_num, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
