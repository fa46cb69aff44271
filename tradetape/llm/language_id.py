"""Language identification with one unigram model per language over a shared, fixed vocabulary.

The likelihood of a text is summed over all of its segmentations using the forward algorithm.
Pieces do not cross whitespace, so each distinct word in a chunk of texts is scored only once.
Piece probabilities are fitted by expectation maximisation (EM), with one Spark job per iteration.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.errors import SettingsError
from tradetape.llm.batches import (
    WordCache,
    chunked_udf,
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
)
from tradetape.llm.columns import (
    clean_text_column,
    temp_column_name,
    with_struct_fields,
)
from tradetape.llm.vocabularies import SPACE_MARKER
from tradetape.workspace import write_step

UNDETERMINED = "und"

# The model stores one value per piece and language, and is copied to every task.
MAX_LANGUAGES = 500
# Limit the languages and the bytes of words scored per batch to bound task memory.
LANGUAGE_BATCH_SIZE = 8
LATTICE_BYTES = 1 << 17
# Longer runs without whitespace are split into several words so that scoring stays vectorised.
MAX_WORD_CHARS = 1_000
# The fraction of a language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 0.001

_NUM_CODE_POINTS = 0x110000
_WORD_PATTERN = re.compile(rf"\S{{1,{MAX_WORD_CHARS}}}", re.ASCII)


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of words: nodes are character boundaries, edges are pieces.

    Word ``i`` spans nodes ``offsets[i]`` to ``offsets[i + 1] - 1``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def word_likelihoods(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each word, marginalised over its segmentations."""
        return self._forward(edge_scores)[self.offsets[1:] - 1]

    def edge_words(self) -> np.ndarray:
        """Return the index of the word that each edge belongs to."""
        return np.searchsorted(self.offsets, self.starts, "right") - 1

    def edge_posteriors(self, edge_scores: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each edge with the forward-backward algorithm."""
        sizes = np.diff(self.offsets)
        reverse_depths = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
        backward = _compute_log_path_sums(
            self.ends, self.starts, reverse_depths, edge_scores
        )
        log_joint = (
            self._forward(edge_scores)[self.starts] + edge_scores + backward[self.ends]
        )
        return np.exp(log_joint - backward[self.offsets[self.edge_words()]])

    def _forward(self, edge_scores: np.ndarray) -> np.ndarray:
        return _compute_log_path_sums(
            self.starts, self.ends, concat_ranges(0, np.diff(self.offsets)), edge_scores
        )


def _compute_log_path_sums(
    sources: np.ndarray, targets: np.ndarray, depths: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute the log of the total path probability to each node, one depth level at a time."""
    order = np.argsort(depths[targets] * len(depths) + targets)
    sources = sources[order]
    targets = targets[order]
    scores = scores.take(order, axis=0)
    edge_offsets = np.append(find_run_starts(targets), len(targets))
    nodes = targets[edge_offsets[:-1]]
    log_sums = np.zeros((len(depths), *scores.shape[1:]))
    for start, end in pairwise([*find_run_starts(depths[nodes]), len(nodes)]):
        edges = slice(edge_offsets[start], edge_offsets[end])
        path_scores = log_sums.take(sources[edges], axis=0) + scores[edges]
        local_offsets = edge_offsets[start:end] - edges.start
        log_sums[nodes[start:end]] = np.logaddexp.reduceat(path_scores, local_offsets)
    return log_sums


class PieceTrie:
    """Array-backed vocabulary trie. The last piece id is reserved for unknown characters."""

    def __init__(self, pieces: Iterable[str]):
        pieces = list(pieces)
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for character in piece:
                node = children.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(children) + 1
                )
            terminal_nodes.append(node)
        self.size = len(pieces) + 1
        self._steps = pa.array(list(children), pa.int64())
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of the lowercased words, walking the trie from all positions at once."""
        words = pc.utf8_lower(words)
        # The trailing space matches no piece and serves as the word's end node.
        joined_text = "".join(
            [f"{SPACE_MARKER}{word} " for word in words.to_numpy(zero_copy_only=False)]
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        starts = np.flatnonzero(code_points != ord(" "))
        nodes = self._step(np.zeros_like(starts), code_points[starts])
        char_piece_ids = self._piece_at[nodes]
        edges = [
            (
                starts,
                starts + 1,
                np.where(char_piece_ids < 0, self.size - 1, char_piece_ids),
            )
        ]
        while nodes.any():
            length = len(edges) + 1
            starts = starts[nodes > 0]
            nodes = self._step(nodes[nodes > 0], code_points[starts + length - 1])
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            edges.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        return Lattice(offsets, *map(np.concatenate, zip(*edges)))

    def _step(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code point, or 0 if there is none."""
        transition_keys = pa.array(
            nodes.astype(np.int64) * _NUM_CODE_POINTS + code_points
        )
        return pc.index_in(transition_keys, self._steps).fill_null(-1).to_numpy() + 1


class LanguageModel(NamedTuple):
    """Unigram log probabilities, with one row per piece and one column per entry in ``languages``.

    ``alphabet`` holds the characters seen in the training texts.
    """

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray
    alphabet: str = ""

    def word_figures(self, words: pa.Array) -> pa.StructArray:
        """Return each word's length, unseen letter count and log likelihood per language."""
        chunks = [words[rows] for rows in iter_chunk_slices(words, LATTICE_BYTES)] or [
            words
        ]
        return pa.concat_arrays(list(map(self._figures, chunks)))

    def _figures(self, words: pa.Array) -> pa.StructArray:
        escaped_alphabet = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.alphabet
        )
        columns = [
            pc.utf8_length(words),
            pc.count_substring_regex(words, rf"(?i)[^\PL{escaped_alphabet}]"),
        ]
        lattice = self.trie.lattice(words)
        for start in range(0, len(self.languages), LANGUAGE_BATCH_SIZE):
            scores = self.log_probabilities[:, start : start + LANGUAGE_BATCH_SIZE]
            columns.extend(
                lattice.word_likelihoods(scores.take(lattice.pieces, axis=0)).T
            )
        return pa.StructArray.from_arrays(columns, list(map(str, range(len(columns)))))


def fit_language_model(
    labelled_documents: DataFrame,
    pieces: Iterable[str],
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns; no other column is read.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages.

    :param documents_per_language: expected sample size for languages with more distinct texts
        than this. Texts are sampled by hash and deduplicated.
    :param iterations: number of EM iterations, starting from a uniform distribution.
    """
    trie = PieceTrie(pieces)
    examples = labelled_documents.select(
        F.col("lang").cast("string"), clean_text_column().alias("text")
    ).filter(F.col("lang").isNotNull() & _has_letter())
    text_counts = examples.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = text_counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(text_counts) > MAX_LANGUAGES:
        raise SettingsError(f"The labels name more than {MAX_LANGUAGES} languages")
    uniform = np.full((trie.size, len(text_counts)), -np.log(trie.size))
    model = LanguageModel(trie, [language for language, _ in text_counts], uniform)
    if not text_counts:
        return model

    language_index = (F.array_position(F.lit(model.languages), F.col("lang")) - 1).cast(
        "int"
    )
    sample_fractions = F.lit(
        [documents_per_language / n_texts for _, n_texts in text_counts]
    )
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN.pattern), 0)
    word_counts = write_step(
        examples.select(language_index.alias("language"), "text")
        .filter(
            F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
            < sample_fractions[F.col("language")]
        )
        .distinct()
        .select("language", F.explode(words).alias("word"))
        .groupBy("language", "word")
        .count()
    )
    characters = word_counts.select(F.explode(F.split("word", ""))).distinct().collect()
    model = model._replace(alphabet="".join(character for (character,) in characters))
    for _ in range(iterations):
        counts = _expected_counts(word_counts, model)
        probabilities = counts / np.maximum(counts.sum(axis=0), 1)
        smoothed = (1 - SMOOTHING) * probabilities + SMOOTHING / trie.size
        model = model._replace(log_probabilities=np.log(smoothed))
    return model


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (the E-step)."""
    shape = model.log_probabilities.shape
    size = model.log_probabilities.size

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["word"], LATTICE_BYTES)
        )
        for chunk in chunks:
            lattice = model.trie.lattice(chunk["word"])
            word_indices = lattice.edge_words()
            language_indices = chunk["language"].to_numpy()[word_indices]
            cells = np.ravel_multi_index((lattice.pieces, language_indices), shape)
            posteriors = lattice.edge_posteriors(model.log_probabilities.ravel()[cells])
            counts += np.bincount(
                cells, posteriors * chunk["count"].to_numpy()[word_indices], size
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "uses": counts[nonzero_cells]})

    partial_counts = word_counts.mapInArrow(count_partition, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), size
    ).reshape(shape)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with its ``score``.

    The score is the language's posterior probability under a uniform prior, multiplied by one
    minus the fraction of characters that are letters unseen in training. Text in an unseen script
    therefore scores near 0. Ties go to the language whose name sorts first.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Rows are scored independently during the scan, including duplicates.
    """
    return with_struct_fields(documents, _predict_language(model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text has a letter and scores at least ``min_score``.

    A model with no languages cannot score texts, so all rows that have a letter are kept.
    """
    with_letters = documents.filter(_has_letter())
    if not model.languages:
        return with_letters
    score_col = temp_column_name()
    scored = with_struct_fields(
        with_letters, F.struct(_predict_language(model)["score"].alias(score_col))
    )
    return scored.filter(F.col(score_col) >= min_score).drop(score_col)


def _has_letter() -> Column:
    return clean_text_column().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    cached_word_stats = WordCache(model.word_figures)

    def predict_chunk(texts: pa.Array) -> tuple:
        words = split_words(texts)
        if pc.utf8_length(words.distinct).to_numpy().max(initial=0) > MAX_WORD_CHARS:
            words = split_words(
                pa.array(
                    [" ".join(_WORD_PATTERN.findall(t)) for t in texts.to_pylist()]
                )
            )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        char_counts, unseen_counts, *log_likelihoods = (
            np.bincount(text_indices, word_stat.to_numpy()[words.codes], len(texts))
            for word_stat in cached_word_stats(words.distinct).flatten()
        )
        posteriors = 1 / np.exp(log_likelihoods - np.max(log_likelihoods, axis=0)).sum(
            axis=0
        )
        predictions = pa.array(model.languages).take(np.argmax(log_likelihoods, axis=0))
        return predictions, posteriors * (
            1 - unseen_counts / np.maximum(char_counts, 1)
        )

    predict_udf = chunked_udf("lang_pred string, score double", predict_chunk)
    return F.when(_has_letter(), predict_udf(clean_text_column())).otherwise(
        undetermined
    )
