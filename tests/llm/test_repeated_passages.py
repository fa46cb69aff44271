"""Test chaining against a quadratic reference, exact duplicate coverage and false positives."""

import random
import time
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    words,
)
from tradetape.llm import queries
from tradetape.llm.batches import hash_ngrams, rebatch_by_key
from tradetape.llm.chaining import (
    Aligner,
    score_chains,
    build_chains,
    merge_anchors,
    may_align,
    find_minimizers,
)
from tradetape.workspace import write_step


def edit_distance(first: list, second: list) -> int:
    indices = np.arange(len(second) + 1)
    second_array = np.array(second)
    row = indices
    for word in first:
        best = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second_array != word))
        )
        row = np.minimum.accumulate(best - indices) + indices
    return row[-1]


def assert_sound_and_complete(texts: dict[int, list], passages: list) -> None:
    covered = set()
    for doc_id, start, end, source_id, source_start, source_end, edits in passages:
        assert source_id < doc_id and end - start >= 50 and 5 * edits <= end - start
        assert end <= len(texts[doc_id]) and source_end <= len(texts[source_id])
        assert (
            edit_distance(
                texts[doc_id][start:end], texts[source_id][source_start:source_end]
            )
            <= edits
        )
        covered.update((doc_id, pos) for pos in range(start, end))
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(texts.items()):
        for start in range(len(tokens) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(tokens[start : start + 50]), doc_id)
                < doc_id
            ):
                assert covered.issuperset(
                    (doc_id, pos) for pos in range(start, start + 50)
                )


@pytest.mark.parametrize("window", [1, 2, 5, 20])
def test_minimizers_match_brute_force(window):
    offsets = np.array([0, 0, 3, 23, 90, 94, 200])
    hashes = np.random.default_rng(0).integers(0, 30, 200).astype(np.uint64)
    starts = [
        start
        for first, end in pairwise(offsets)
        for start in range(first, end - window + 1)
    ]
    expected = sorted(
        {start + hashes[start : start + window].argmin() for start in starts}
    )
    assert find_minimizers(offsets, hashes, window).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_chain_scores_match_quadratic_reference(seed):
    rng = random.Random(seed)
    anchors = merge_anchors(
        {(rng.randrange(150), rng.randrange(150)) for _ in range(300)}, 4
    )
    expected_scores = []
    for anchor in anchors:
        predecessor_scores = [
            score
            - 0.25 * (anchor.start - prev.end + anchor.source_start - prev.source_end)
            for prev, score in zip(anchors, expected_scores)
            if prev.end <= anchor.start and prev.source_end <= anchor.source_start
        ]
        expected_scores.append(
            anchor.end - anchor.start + max([0, *predecessor_scores])
        )
    assert [score for score, _ in score_chains(anchors, 0.25)] == expected_scores
    assert (
        sorted(anchor for chain in build_chains(anchors, 0.25) for anchor in chain)
        == anchors
    )


def test_alignment_spans_insertion_and_stops_at_unrelated_words():
    source = list(range(400))
    text = (
        [-1] * 30
        + source[20:200]
        + [-2] * 12
        + source[200:300]
        + source[301:380]
        + [-3] * 30
    )
    aligner = Aligner(text, source, edit_cost=5, drop=25)
    runs = aligner.exact_runs([(40, 30), (50, 40), (232, 210)])
    assert [run[:2] for run in runs] == [(30, 210), (222, 322)]
    assert aligner.align(runs) == [(30, 401, 20, 380, 13)]


def generate_fuzzy_pairs(
    rng: random.Random, length: int, identity: int
) -> list[tuple[list, list]]:
    """Generate (source, copy) pairs with the maximum allowed edits, leaving the end words intact."""
    num_edits = length * (100 - identity) // 100
    pairs = []
    for edit_type in ["even", "changed", "added", "dropped"] * 5:
        copy = words(rng, length)
        positions = rng.sample(range(1, length - 1), num_edits)
        if edit_type == "even":
            positions = [length * (i + 1) // (num_edits + 1) for i in range(num_edits)]
        source = list(copy)
        for pos in sorted(positions, reverse=True):
            source[pos : pos + (edit_type != "dropped")] = words(
                rng, edit_type != "added"
            )
        pairs.append((source, copy))
    return pairs


@pytest.mark.parametrize(
    "min_words, edit_cost", [(1, 5), (10, 100 / 30), (20, 5), (20, 20)]
)
def test_sketch_prefilter_has_no_false_negatives(min_words, edit_cost):
    rng = random.Random(0)

    def generate_repetitive_sketch() -> bytes:
        return b"".join(
            bytes([rng.randrange(6)]) * rng.randint(1, 15) for _ in range(4)
        )

    def has_alignment(text: bytes, source: bytes) -> bool:
        aligner = Aligner(text, source, edit_cost, 5 * edit_cost)
        matches = [
            (a, b)
            for (a, x), (b, y) in product(enumerate(text), enumerate(source))
            if x == y
        ]
        return any(
            aligner.passages([run], min_words) for run in merge_anchors(matches, 1)
        )

    texts, sources = ([generate_repetitive_sketch() for _ in range(200)] for _ in "ab")
    is_candidate = may_align(pa.array(texts), pa.array(sources), min_words, edit_cost)
    assert 0 < is_candidate.sum() < len(texts)
    assert not any(
        has_alignment(texts[row], sources[row]) for row in np.flatnonzero(~is_candidate)
    )


@pytest.mark.parametrize("width", [1, 3, 4, 50])
def test_ngram_hashes_are_equal_iff_words_are_equal(width):
    rng = random.Random(0)
    similar_words = [
        "x" * size + suffix for size in range(70) for suffix in ("x", "y", "\x00", "é")
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " ".join(similar_words),
        "\t\n".join(similar_words[20:]),
        "x",
        "x",
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    tokenized = [text.encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokenized
    ]
    offsets, hashes = hash_ngrams(pa.array(["left out", *texts])[1:], width)
    assert np.diff(offsets).tolist() == list(map(len, ngrams_by_doc))
    ngrams = [ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams]
    for hash_values in (hashes, hashes.astype(np.uint32)):
        assert (
            len(set(zip(ngrams, hash_values)))
            == len(set(ngrams))
            == len(set(hash_values))
        )
    assert hash_ngrams(pa.array([""]), width)[0].tolist() == [0, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_rebatch_keeps_groups_intact_and_bounds_keys_per_batch(size):
    rows = pa.record_batch({"key": [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 6, 6]})
    batches = [rows[start : start + size] for start in range(0, len(rows), size)]
    keys_by_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert [key for keys in keys_by_batch for key in keys] == rows["key"].to_pylist()
    assert all(keys[-1] != next_keys[0] for keys, next_keys in pairwise(keys_by_batch))
    assert all(len(set(keys)) <= size for keys in keys_by_batch)


def get_covered_positions(passages: list, doc_id: int) -> set[int]:
    return {pos for row in passages if row.doc_id == doc_id for pos in range(*row[1:3])}


def generate_planted_duplicates(
    rng: random.Random, segments: list, num_passes: int
) -> tuple[list, list]:
    """Return texts embedding the segments and one near-duplicate per pass, with expected matches."""
    segments, expected = list(segments), []
    for num_fragment_copies in range(1, num_passes + 1):
        passage = words(rng, 60)
        segments += [passage[:30], passage[31:]] * num_fragment_copies
        segments += [passage, [*passage[:30], "changed", *passage[31:]]]
        expected.append((len(segments) - 1, 40, 100, len(segments) - 2, 40, 100, 1))
    return [
        words(rng, 40) + segment + words(rng, 600) for segment in segments
    ], expected
