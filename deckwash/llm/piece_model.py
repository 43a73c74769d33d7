"""Parse SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
MODEL_DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_UNKNOWN_SURFACE = 44
NORMALIZER_CHARACTER_MAP = 2
NORMALIZER_PREFIX = 3
NORMALIZER_SQUEEZE = 4
NORMALIZER_ESCAPE = 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its normaliser options.

    Pieces are indexed by id, with the whitespace marker replaced by a plain space.
    """

    pieces: tuple[str, ...]
    scores: np.ndarray
    kinds: np.ndarray
    algorithm: int
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE or unigram model, raising a ValueError that lists any unsupported features."""
        fields = list(_parse_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_fields(value))
            for field_number, value in fields
            if field_number == MODEL_PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (MODEL_TRAINER, MODEL_NORMALIZER, MODEL_DENORMALIZER)
        )
        kinds = np.array([entry.get(PIECE_KIND, NORMAL) for entry in entries])
        algorithm = trainer.get(TRAINER_ALGORITHM, UNIGRAM)
        symbols = [
            entries[index][PIECE_TEXT]
            for index in np.flatnonzero(kinds == USER_DEFINED)
        ]
        unsupported = {
            "an algorithm other than BPE or unigram": algorithm not in (UNIGRAM, BPE),
            "spaces as suffixes": trainer.get(TRAINER_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(NORMALIZER_ESCAPE, True),
            "a character map for decoding": denormalizer.get(NORMALIZER_CHARACTER_MAP),
            "unused pieces": UNUSED in kinds,
            "user-defined pieces outside a BPE model": symbols and algorithm != BPE,
            "user-defined pieces with a plain space": any(
                b" " in symbol for symbol in symbols
            ),
        }
        if found := [name for name, present in unsupported.items() if present]:
            raise ValueError(
                f"{path} cannot be compiled: it has {' and '.join(found)}."
            )
        scores = [
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        return cls(
            pieces=tuple(
                entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=np.array(scores),
            kinds=kinds,
            algorithm=algorithm,
            character_map=normalizer.get(NORMALIZER_CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer.get(NORMALIZER_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(NORMALIZER_SQUEEZE, True)),
            unknown_surface=trainer.get(TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    @property
    def unknown_id(self) -> int:
        """The id of the unknown (out-of-vocabulary) piece."""
        return int(np.argmax(self.kinds == UNKNOWN))

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given kind."""
        return {
            self.pieces[index]: index
            for index in np.flatnonzero(self.kinds == kind).tolist()
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return {CONTROL: b"", UNKNOWN: self.unknown_surface}.get(kind, piece.encode())


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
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
                else ({1: 8, 5: 4}[wire_type], offset)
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
