"""Parse SentencePiece model files, which are serialized as protocol buffers."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

# SentencePiece escapes spaces with this character. Parsed pieces use a plain space instead.
SPACE_MARK = "\u2581"

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, numbered as in the file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with the settings needed for encoding and decoding."""

    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a BPE or unigram model. Raise ``ValueError`` if it uses features the transducer does not support."""
        model = _parse_proto_fields(serialized)
        entries = [_parse_singular_fields(entry) for entry in model[1]]
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(model[field_number]))
            for field_number in (2, 3, 5)
        )
        algorithm = trainer.get(3, _UNIGRAM)
        space_as_suffix = trainer.get(24)
        escapes_spaces = normalizer.get(5, 1)
        piece_types = [PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries]
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or space_as_suffix
            or not escapes_spaces
            or denormalizer.get(2)
        ):
            raise ValueError(
                "Only BPE and unigram models that mark the starts of words are supported"
            )
        if PieceType.UNUSED in piece_types:
            raise ValueError("Models with unused pieces are not supported")
        return cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            is_bpe=algorithm == _BPE,
            byte_fallback=bool(trainer.get(35, 0)),
            unknown_surface=trainer.get(44, " \u2047 ".encode()),
            character_map=normalizer.get(2, b""),
            dummy_prefix=bool(normalizer.get(3, 1)),
            collapse_spaces=bool(normalizer.get(4, 1)),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 127) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 128:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields
