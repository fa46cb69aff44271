"""Test language identification and check the forward algorithm against brute-force enumeration."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tradetape.llm import queries
from tradetape.llm.language_id import (
    LanguageModel,
    PieceTrie,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

PIECES = ["▁", "a", "b", "ab", "ba", "▁a", "abab", "xb"]
WORDS = ["a", "ABab", "babxba", "?", "x", "abababab"]


def enumerate_segmentations(text: str) -> Iterator[list[int]]:
    if not text:
        yield []
        return
    prefix_matches = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    for piece_id, length in prefix_matches + [(len(PIECES), 1)] * (
        text[0] not in PIECES
    ):
        yield from (
            [piece_id, *rest] for rest in enumerate_segmentations(text[length:])
        )


def test_likelihoods_and_expected_counts_match_brute_force():
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES) + 1)))
    log_likelihoods, expected_counts = [], Counter()
    for word in WORDS:
        paths = [
            (path, math.exp(log_probs[path].sum()))
            for path in enumerate_segmentations("▁" + word.lower())
        ]
        total_prob = sum(prob for _, prob in paths)
        log_likelihoods.append(math.log(total_prob))
        for path, prob in paths:
            for piece_id in path:
                expected_counts[piece_id] += prob / total_prob

    lattice = PieceTrie(PIECES).lattice(pa.array(WORDS))
    assert lattice.word_likelihoods(log_probs[lattice.pieces]) == pytest.approx(
        log_likelihoods
    )
    actual_counts = np.bincount(
        lattice.pieces, lattice.edge_posteriors(log_probs[lattice.pieces])
    )
    assert dict(enumerate(actual_counts)) == pytest.approx(expected_counts)


def test_handles_edge_case_rows(spark):
    # Both languages are synthetic.
    examples = [
        ("a aa aaa", "aa"),
        ("a aa aaa", "aa"),
        ("b bb", "bb"),
        (None, "cc"),
        ("b", None),
    ]
    model = fit_language_model(
        table(spark, examples, "text string, lang string"), PIECES, iterations=2
    )
    assert model.languages == ["aa", "bb"]

    texts = [None, "", "12 !", "AAAA a", "AAAA a", "b" * 20_000]
    docs_df = with_conflicting_columns(documents(spark, texts), "score")
    result = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in result] == ["und"] * 3 + ["aa", "aa", "bb"]
    assert [row.score for row in result] == pytest.approx([0, 0, 0, 1, 1, 1])
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[3:]
    assert identify_languages(docs_df.limit(0), model).collect() == []
    mostly_unknown_df = identify_languages(
        documents(spark, ["aaaa 1 жжжжж漢漢漢漢漢ЖЖЖЖЖ"]), model
    )
    assert mostly_unknown_df.first().score == pytest.approx(0.25)


def test_tie_resolves_to_first_language_and_is_filtered_as_low_confidence(spark):
    trie = PieceTrie(PIECES)
    uniform_scores = np.full((trie.size, 10), -2.0)
    model = LanguageModel(trie, [f"l{n}" for n in range(10)], uniform_scores, "ab")
    docs_df = documents(spark, ["ab"])
    assert identify_languages(docs_df, model).first()[2:] == ("l0", pytest.approx(0.1))
    assert filter_by_language_score(docs_df, model).collect() == []


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    model = fit_language_model(
        table(spark, [("ab", None)], "text string, lang string"), PIECES
    )
    docs_df = documents(spark, ["ab", "12"])
    assert [row[2:] for row in identify_languages(docs_df, model).collect()] == [
        ("und", 0)
    ] * 2
    assert filter_by_language_score(docs_df, model).collect() == [(0, "ab")]


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir, "documents")
    }
    result = queries.predicted_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
