"""Convert a byte-level BPE vocabulary to a SentencePiece model without training.

SentencePiece merges the highest-scoring adjacent pair, leftmost first. Mapping each byte to one
character and scoring each token by its negative rank makes this equivalent to byte-level BPE.
"""

import codecs
import struct
from collections.abc import Mapping

# Byte b maps to the letter U+0100 + b, which avoids whitespace and control characters.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}

# Protobuf field numbers and enum values from the SentencePiece model format.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2

# Scores are 32-bit floats, which represent integers exactly up to 2^24.
_MAX_RANK = 1 << 24


def to_piece(token: bytes) -> str:
    """Convert token bytes to a piece string with one character per byte."""
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def to_bytes(piece: str) -> bytes:
    """Convert a piece string back to token bytes."""
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize the vocabulary as a SentencePiece model, using ranks as piece ids.

    Ranks must be contiguous from 0 and cover all single bytes. The format also requires an
    unknown piece, which is appended last and never emitted.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))) or len(
        tokens
    ) > _MAX_RANK:
        raise ValueError(
            f"Ranks must count from 0 without gaps, to at most {_MAX_RANK}"
        )
    if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary has all 256 single bytes and no empty token"
        )

    pieces = [
        _encode_field(_PIECE_TEXT, to_piece(token).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACE, _ESCAPE_WHITESPACE)
    normalizer = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE))
        + _encode_field(_MODEL_NORMALIZER, normalizer)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes([value])
    return bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
