"""Readers for the vocabulary files of public tokenizers.

Each file is read once on the driver, and its contents are serialized with the tasks.
"""

import base64
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor


def load_default_ranks(directory: str | None = None) -> dict[bytes, int]:
    """Load the multilingual byte-level BPE ranks from ``directory`` (default ``TOKENIZER_DIR``)."""
    return read_ranks(
        Path(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )


def load_default_pieces(directory: str | None = None) -> list[bytes]:
    """Load the language identification pieces from ``directory`` (default ``TOKENIZER_DIR``)."""
    return read_pieces(
        Path(directory or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token IDs."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def read_pieces(path: Path | str) -> list[bytes]:
    """Return a SentencePiece model's text pieces as UTF-8, plus all 256 single bytes, sorted.

    The word boundary marker is replaced with a space.
    """
    model = SentencePieceProcessor(model_file=str(path))
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})
