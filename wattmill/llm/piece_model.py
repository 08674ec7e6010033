"""Parse a SentencePiece model from its protobuf file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Protobuf enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and normaliser settings. Pieces are indexed by id, with space marks replaced by plain spaces."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    adds_space: bool
    collapses_spaces: bool
    character_map: bytes

    def pieces(self, *kinds: int) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given types."""
        return {
            text: piece_id
            for piece_id, text in enumerate(self.texts)
            if self.kinds[piece_id] in kinds
        }

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a BPE or unigram model. Unsupported features raise ``ValueError`` rather than being approximated."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser, denormaliser = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        model = cls(
            texts=tuple(
                piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
            ),
            scores=tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds=tuple(piece.get(_KIND, NORMAL) for piece in pieces),
            algorithm=trainer.get(_ALGORITHM, UNIGRAM),
            adds_space=bool(normaliser.get(_DUMMY_PREFIX, True)),
            collapses_spaces=bool(normaliser.get(_COLLAPSE_SPACES, True)),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
        )
        unsupported = {
            "an algorithm other than BPE or unigram": model.algorithm
            not in (UNIGRAM, BPE),
            "unused pieces": UNUSED in model.kinds,
            "pieces with a plain space": any(b" " in piece[_TEXT] for piece in pieces),
            "a character map for decoding": denormaliser.get(_CHARACTER_MAP),
            "trailing or unescaped spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, True),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"{path} uses {' and '.join(found)}, which is not supported"
            )
        return model


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
