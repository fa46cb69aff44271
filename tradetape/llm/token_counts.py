"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the pieces that occur in a text. The Viterbi pass then tracks only
the best score and the number of pieces on its path, so no backtracking is needed.
"""

import math
import re
from array import array
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tradetape.llm.batches import chunked_udf
from tradetape.llm.columns import clean_text_column, with_struct_fields
from tradetape.llm.vocabularies import SPACE_MARKER, SentencePieceVocab

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# SentencePiece accumulates scores in float32 and recenters them to zero beyond this magnitude.
SCORE_RECENTER_THRESHOLD = 100_000.0
# Up to that threshold, float32 sums of multiples of this step are exact.
EXACT_SCORE_STEP = 1 / 64

# Limits of the per-task token count cache: number of words, and characters per word.
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 40
# Matches are collected and sorted by start offset in chunks of this many characters.
CHUNK_CHARS = 10_000

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+")


def with_zipf_scores(vocab: SentencePieceVocab) -> SentencePieceVocab:
    """Convert a BPE vocabulary to a unigram one, with probabilities proportional to 1/rank.

    BPE scores only encode the merge order, so their sums are meaningless.
    """
    harmonic_sum = sum(1 / rank for rank in range(1, len(vocab.scores) + 1))
    scores = {
        piece: -round(math.log(rank * harmonic_sum) / EXACT_SCORE_STEP)
        * EXACT_SCORE_STEP
        for rank, piece in enumerate(vocab.scores, 1)
    }
    return vocab._replace(scores=scores)


class PieceCounter:
    """Token counter that matches SentencePiece's unigram encoder, including its rounding.

    Score ties go to the path whose last piece starts earliest. An out-of-vocabulary character
    counts as one token per byte; without byte fallback, a run of them counts as a single token.
    """

    def __init__(self, vocab: SentencePieceVocab):
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=vocab.model)
        self._has_byte_fallback = vocab.has_byte_fallback
        self._unknown_score = array(
            "f", [min(vocab.scores.values()) - UNKNOWN_PENALTY]
        )[0]
        self._characters = {piece for piece in vocab.scores if len(piece) == 1}
        self._longest = max(map(len, vocab.scores))
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocab.scores.items():
            self._automaton.add_word(piece, (len(piece) - 1, score))
        self._automaton.make_automaton()
        self._by_word = _words_are_independent(vocab.scores)
        self._remembered: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        normalized = self._normalizer.normalize(text)
        if not self._by_word:
            return self._viterbi(normalized)
        get_cached = self._remembered.get
        return sum(
            [
                get_cached(word) or self._count_new(word)
                for word in _WORD_PATTERN.findall(normalized)
            ]
        )

    def _count_new(self, word: str) -> int:
        if len(word) > MAX_CACHED_WORD_LENGTH:
            return self._viterbi(word)
        all_chars_known = self._characters.issuperset(word)
        count = self._count_plain(word) if all_chars_known else self._viterbi(word)
        if len(self._remembered) < WORD_CACHE_SIZE:
            self._remembered[word] = count
        return count

    def _count_plain(self, word: str) -> int:
        """Run the Viterbi fast path, which assumes exact score sums and no unknown characters.

        Matches are ordered by end offset, then longest first, so the first match wins a tie.
        """
        scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        for last, (lookback, score) in self._automaton.iter(word):
            score += scores[last - lookback]
            if score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[last - lookback] + 1
        return counts[-1]

    def _viterbi(self, text: str) -> int:
        scores = array("f", [0.0] + [-math.inf] * len(text))
        counts = [0] * len(scores)
        ends_unknown = [False] * len(scores)
        chunk_matches = (
            self._matches(text, offset) for offset in range(0, len(text), CHUNK_CHARS)
        )
        for start, end, score, num_tokens in chain.from_iterable(chunk_matches):
            if abs(base := scores[start]) > SCORE_RECENTER_THRESHOLD:
                for pos in range(start, min(start + self._longest + 1, len(scores))):
                    scores[pos] -= base
                base = 0.0
            if base + score > (best := scores[end]):
                # Storing rounds the sum to float32, which may turn an improvement into a tie.
                scores[end] = base + score
                if scores[end] > best:
                    counts[end] = counts[start] + (
                        num_tokens or not ends_unknown[start]
                    )
                    ends_unknown[end] = not num_tokens
        return counts[-1]

    def _matches(
        self, text: str, chunk_start: int
    ) -> list[tuple[int, int, float, int]]:
        """Return (start, end, score, token count) for a chunk's pieces and unknown characters."""
        chunk_end = chunk_start + CHUNK_CHARS
        raw_matches = self._automaton.iter(
            text[chunk_start : chunk_end + self._longest]
        )
        matches = [
            (chunk_start + last - lookback, chunk_start + last + 1, score, 1)
            for last, (lookback, score) in raw_matches
            if last - lookback < CHUNK_CHARS
        ]
        if not self._characters.issuperset(chunk := text[chunk_start:chunk_end]):
            matches += [
                (
                    pos,
                    pos + 1,
                    self._unknown_score,
                    len(char.encode()) * self._has_byte_fallback,
                )
                for pos, char in enumerate(chunk, chunk_start)
                if char not in self._characters
            ]
        matches.sort()
        return matches


def _words_are_independent(scores: dict[str, float]) -> bool:
    """Return whether a word's token count is independent of its context.

    This holds if no piece crosses a word boundary and all score sums are exact.
    """
    return SPACE_MARKER in scores and all(
        SPACE_MARKER not in piece.lstrip(SPACE_MARKER)
        and score % EXACT_SCORE_STEP == 0
        and abs(score) < SCORE_RECENTER_THRESHOLD / 100
        for piece, score in scores.items()
    )


def count_tokens(documents: DataFrame, vocab: SentencePieceVocab) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of the full ``text``.

    Rows, including duplicates, are counted independently during the scan. Null or empty text has
    zero tokens.
    """
    counter = PieceCounter(vocab)

    def count_batch(texts: pa.Array) -> tuple:
        return ([counter.count(text) for text in texts.to_pylist()],)

    return with_struct_fields(
        documents, chunked_udf("n_tokens long", count_batch)(clean_text_column())
    )
