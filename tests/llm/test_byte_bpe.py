"""Test that BPE token IDs match tiktoken's and that decoding restores the original text."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
    make_documents_df,
)
from tradetape.errors import SettingsError
from tradetape.llm import batches, queries
from tradetape.llm.byte_bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    BytePairVocabulary,
    decode,
    encode,
)
from tradetape.llm.vocabularies import TIKTOKEN_FILE, read_ranks, resolve_tokenizer_path


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def both():
    ranks = read_ranks(resolve_tokenizer_path(TIKTOKEN_FILE))
    return BytePairVocabulary(ranks), make_tiktoken_encoding(ranks)


def assert_encodings_match(
    vocabulary: BytePairVocabulary, reference: tiktoken.Encoding, texts: list[str]
):
    offsets, ids = vocabulary.encode(pa.array(texts))
    ids_per_text = batches.make_list_array(offsets, ids).to_pylist()
    assert ids_per_text == list(map(reference.encode_ordinary, texts))
    assert vocabulary.decode(offsets, ids).to_pylist() == [
        text.encode() for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1, max_size=5
    )
)
def test_matches_tiktoken_on_arbitrary_text(both, texts):
    assert_encodings_match(*both, texts)


def test_matches_tiktoken_at_bucket_boundaries_and_on_long_pieces(both):
    rng = random.Random(0)
    lengths = [width + excess for width in BUCKET_WIDTHS for excess in (0, 1)] + [
        30_001
    ]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "theo", " ")
    ]
    assert_encodings_match(*both, texts)


def test_merges_leftmost_pair_and_skips_merges_for_in_vocabulary_pieces():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    _, ids = BytePairVocabulary(ranks).encode(pa.array(["aaa", "xyz", "xyzx"]))
    assert ids.tolist() == [256, 97, 257, *b"xyzx"]


def test_full_cache_does_not_affect_encoding(both, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 0)
    for text in ("never seen qzx", "qzx again, never seen"):
        assert_encodings_match(*both, [text])


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(SettingsError, match="256 bytes"):
        BytePairVocabulary({b"a": 0})
    sparse_vocabulary = BytePairVocabulary(
        {bytes([byte]): 2 * byte for byte in range(256)}
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        sparse_vocabulary.decode(batches.lengths_to_offsets([1]), pa.array([1]))


def test_round_trips_edge_case_rows(spark, both):
    vocabulary, reference = both
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "token_ids",
    )
    result = decode(encode(df, vocabulary), vocabulary).collect()
    assert [row.text for row in result] == EDGE_CASE_TEXTS * 2
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
        assert row["with.dot"] == "mine"
    packed_result = decode(encode(df, vocabulary, packed=True), vocabulary).collect()
    assert [row.decoded for row in packed_result] == [row.decoded for row in result]
    assert decode(encode(df.limit(0), vocabulary), vocabulary).collect() == []


def test_matches_tiktoken_on_sample_data(spark, small_dir, both):
    expected = []
    for row in read_sample_rows(small_dir, "documents"):
        ids = both[1].encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
