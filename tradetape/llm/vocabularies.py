"""Read the vocabulary files of public tokenizers. Vocabularies are shipped in the task closure."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

from tradetape.errors import require_settings

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Vocabularies used by the built-in queries and the corpus pipeline.
TIKTOKEN_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=tokenizer_dir)
    return os.path.join(tokenizer_dir, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a tiktoken file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class SentencePieceVocab(NamedTuple):
    """A serialized SentencePiece ``model`` and the ``scores`` of pieces that can occur in text."""

    model: bytes
    scores: dict[str, float]
    has_byte_fallback: bool


def read_sentencepiece_vocab(path: str) -> SentencePieceVocab:
    """Load the vocabulary from a SentencePiece model file."""
    model = Path(path).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    return SentencePieceVocab(model, scores, any(map(processor.is_byte, piece_ids)))
