"""Test token counts against SentencePiece's unigram encoder with the same pieces and scores."""

import random
import struct
from itertools import product

import numpy as np
import pytest
import sentencepiece

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
    make_documents_df,
)
from tradetape.llm import queries
from tradetape.llm.token_counts import PieceCounter, count_tokens, with_zipf_scores
from tradetape.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    SentencePieceVocab,
    read_sentencepiece_vocab,
    resolve_tokenizer_path,
)

# Piece types and serialized settings from SentencePiece's protobuf model format.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM_WITH_BYTE_FALLBACK = b"\x12\x05\x18\x01\x98\x02\x01"
PRESERVE_WHITESPACE = b"\x1a\x02\x20\x00"


def build_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Serialize a SentencePiece unigram model with the given pieces and scores."""
    entries = [
        ("<unk>", 0, UNKNOWN),
        *[(piece, score, NORMAL) for piece, score in scores.items()],
    ]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    parts = [PRESERVE_WHITESPACE, UNIGRAM_WITH_BYTE_FALLBACK * byte_fallback]
    for piece, score, piece_type in entries:
        text = piece.encode()
        entry = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        parts.append(bytes([0x0A, len(entry)]) + entry)
    return b"".join(parts)


def reference_token_counts(vocab: SentencePieceVocab, texts: list[str]) -> list[int]:
    model = build_unigram_model(vocab.scores, vocab.has_byte_fallback)
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [len(encoder.encode(text)) for text in texts]


@pytest.fixture(scope="module")
def public():
    return read_sentencepiece_vocab(resolve_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("scores", ["tied", "rounded", "across words"])
def test_small_vocabularies(scores, byte_fallback):
    rng = random.Random(scores)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = ["▁", "▁▁", "éa", *stems, *["▁" + stem for stem in stems[::2]]]
    pieces += ["a▁b"] * (scores == "across words")
    step = 7.1 if scores == "rounded" else 1
    piece_scores = {
        p: float(np.float32(-step * (len(p) + rng.choice([0, 0, 1])))) for p in pieces
    }
    vocab = SentencePieceVocab(
        build_unigram_model(piece_scores, byte_fallback), piece_scores, byte_fallback
    )
    texts = [
        "".join(rng.choices("aaabbbccc  é🐋", k=size)) for size in [*range(200), 40_000]
    ]
    assert list(map(PieceCounter(vocab).count, texts)) == reference_token_counts(
        vocab, texts
    )


def test_large_scores_match_reference_rounding(public, small_dir):
    texts = [row["text"] for row in read_sample_rows(small_dir, "documents")[:30]]
    assert list(map(PieceCounter(public).count, texts)) == reference_token_counts(
        public, texts
    )


def test_edge_case_rows(spark, public):
    vocab = with_zipf_scores(public)
    texts = [*EDGE_CASE_TEXTS * 2, "the" * 20_000]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts = [row.n_tokens for row in count_tokens(df, vocab).collect()]
    assert counts == reference_token_counts(vocab, [text or "" for text in texts])
    assert count_tokens(df.limit(0), vocab).collect() == []


def test_on_sample_data(spark, small_dir, public):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(small_dir, "documents")
    }
    counts = dict(queries.token_counts(spark, small_dir).collect())
    assert counts == dict(
        zip(texts, reference_token_counts(with_zipf_scores(public), texts.values()))
    )
    bpe_encoder = sentencepiece.SentencePieceProcessor(model_proto=public.model)
    bpe_tokens = bpe_encoder.encode(list(texts.values()))
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_tokens)), rel=0.06)
