"""Parse a SentencePiece model into a separate normaliser and segmenter."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from signalbox.llm.normaliser import SPACE_MARK, CharacterMap, Normaliser

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE = 2
_CHARSMAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
# Serialised normalizer spec with no character map, dummy prefix or whitespace removal.
_NO_NORMALISATION = bytes(
    [
        _NORMALIZER_SPEC << 3 | 2,
        4,
        _ADD_DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)


class PieceModel:
    """A BPE model with byte fallback whose pieces contain spaces only as a prefix."""

    def __init__(self, model_proto: bytes):
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        fields = list(_iter_fields(model_proto))
        trainer_spec, normaliser_spec = (
            _parse_message(
                b"".join(value for number, value, _ in fields if number == spec_field)
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = [
            _parse_message(value) for number, value, _ in fields if number == _PIECE
        ]
        piece_types = [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces]
        piece_texts = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        self.pieces = {
            text
            for text, piece_type in zip(piece_texts, piece_types, strict=True)
            if piece_type == _NORMAL
        }
        _validate_model(trainer_spec, normaliser_spec, set(piece_types), self.pieces)

        # Length of each piece in bytes of normalised text, indexed by token id.
        self.piece_lengths = np.where(
            np.array(piece_types) == _BYTE, 1, list(map(len, piece_texts))
        )
        self.normaliser = Normaliser(
            (
                CharacterMap(normaliser_spec[_CHARSMAP])
                if normaliser_spec.get(_CHARSMAP)
                else None
            ),
            bool(normaliser_spec.get(_ADD_DUMMY_PREFIX, True)),
            bool(normaliser_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        segmenter_proto = b"".join(
            raw for number, _, raw in fields if number in (_PIECE, _TRAINER_SPEC)
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=segmenter_proto + _NO_NORMALISATION
        )

    def segment(self, normalised: list[str] | list[bytes]) -> list[list[int]]:
        """Encode already normalised strings as token ids."""
        return self._segmenter.encode(normalised, num_threads=1) if normalised else []


@lru_cache(maxsize=2)
def load_piece_model(model_proto: bytes) -> PieceModel:
    """Parse a serialised model, caching the result per process."""
    return PieceModel(model_proto)


def _validate_model(
    trainer_spec: dict, normaliser_spec: dict, piece_types: set[int], pieces: set[bytes]
) -> None:
    if trainer_spec.get(_MODEL_TYPE) != _BPE or not trainer_spec.get(_BYTE_FALLBACK):
        raise ValueError("only BPE models with byte fallback are supported")
    if piece_types & {_USER_DEFINED, _UNUSED}:
        raise ValueError("models with user-defined or unused pieces are not supported")
    uses_space_prefix = normaliser_spec.get(
        _ESCAPE_SPACES, True
    ) and not trainer_spec.get(_SPACE_AS_SUFFIX)
    if (
        not uses_space_prefix
        or b" " not in pieces
        or any(b" " in text.lstrip(b" ") for text in pieces)
    ):
        raise ValueError(
            "only models whose pieces have their spaces in front are supported"
        )


def _parse_message(data: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _iter_fields(data)}


def _iter_fields(data: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the number, value and raw bytes of each field in a protobuf message."""
    pos = 0
    while (start := pos) < len(data):
        tag, pos = _read_varint(data, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(data, pos)
        else:
            size, pos = (
                _read_varint(data, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = data[pos : pos + size], pos + size
        yield tag >> 3, value, data[start:pos]


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1
