"""Test near-duplicate groups against an all-pairs comparison, including skewed LSH buckets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    read_sample_rows,
    with_conflicting_columns,
    make_documents_df,
    words,
)
from tradetape.llm import near_duplicates, queries
from tradetape.llm.minmax_hash import SimilarityConfig, compute_signatures
from tradetape.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def reference_duplicate_groups(
    texts: dict[int, str | None], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(tokens[n : n + 5])
            for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        num_shared = len(shingles[a] & shingles[b])
        if num_shared and 100 * num_shared >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - num_shared
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (k, len(shingles[k]), min(group), k == min(group))
        for k, group in groups.items()
    )


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(0), []
    for _ in range(1500):
        union = rng.integers(-(2**63), 2**63, 4)
        signature_a, signature_b = compute_signatures([union[:3], union[1:]], 8)
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * 0.25 / 16


@pytest.mark.parametrize("is_large", [False, True])
def test_dense_clusters_match_brute_force(spark, request, monkeypatch, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(0)
    base = words(rng, 200)
    boilerplate = words(rng, 60)
    short_doc = words(rng, 24)
    cluster = [edited(rng, base, rng.choice([1, 2, 3, 4])) for _ in range(70)]
    variants = [edited(rng, member, 3) for member in cluster[::3]]
    chain = [words(rng, 200)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 3))
    boilerplate_docs = [boilerplate + words(rng, rng.randint(3, 15)) for _ in range(40)]
    boundary_docs = [short_doc, short_doc[:21], short_doc[4:]]
    word_lists = cluster + variants + chain + boilerplate_docs + boundary_docs
    texts = [" ".join(doc_words) for doc_words in word_lists]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        texts[0].upper(),
        "ONE",
        "É",
        "é",
        "a " * 9,
        "a " * 50_000,
    ]
    rng.shuffle(texts)
    # Single-value bands put whole clusters in one bucket, whose first document matches few members.
    config = SimilarityConfig(85, band_values=1) if is_large else SimilarityConfig(85)
    groups_df = near_duplicate_groups(documents(spark, texts), config)
    assert sorted(groups_df.collect()) == reference_duplicate_groups(
        dict(enumerate(texts)), 85
    )


def test_near_copies_and_boilerplate_skip_block_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_compare_blocks")
    rng = random.Random(1)
    base = words(rng, 200)
    boilerplate = words(rng, 60)
    texts = [edited(rng, base, 1) for _ in range(500)]
    texts += [boilerplate + words(rng, 20) for _ in range(500)]
    assert near_duplicate_groups(documents(spark, texts)).filter("kept").count() == 501


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (1, "a")] * 2 + [(1, "bb"), (2, "BB"), (3, None), (4, None)]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "kept"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(1, "bb"), (3, None), (4, None), (None, "a"), (None, "a")]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == expected


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(small_dir, "documents")
    }
    assert sorted(
        queries.near_duplicates(spark, small_dir).collect()
    ) == reference_duplicate_groups(texts, 85)
