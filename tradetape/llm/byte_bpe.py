"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken.

Each chunk of texts is pre-tokenized, and its distinct pieces are bucketed by length into padded
token matrices. Each pass merges the leftmost lowest-rank pair in every row and shifts the following
tokens left; rows with no merges remaining are removed from the matrix. Encoding and decoding both
run in the scan stage and require no shuffle.
"""

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tradetape.errors import SettingsError
from tradetape.llm.batches import (
    HASH_MULTIPLIER,
    WordCache,
    make_binary_array,
    get_string_buffers,
    chunked_udf,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tradetape.llm.columns import clean_text_column, with_struct_fields

# GPT-2 pre-tokenization pattern. Splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token matrix widths. The cost per row is quadratic in its width, so longer pieces use a heap.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max
PACKED_ID_DTYPE = np.dtype("<u4")


class PairRankTable:
    """Linear-probing hash table that maps a token pair to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, pair_ranks = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_TOKEN, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = pair_ranks[inserted]
            keys = keys[~inserted]
            pair_ranks = pair_ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, returning ``NO_TOKEN`` for pairs that cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).astype(np.int64)


class BytePairVocabulary:
    """BPE token ranks and their pre-tokenization pattern. Special tokens are not supported."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise SettingsError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRankTable(ranks)
        self._pattern = regex.compile(pattern)
        self._ids_of_pieces = WordCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return per-text offsets and the flattened token ids."""
        matches = map(self._pattern.findall, texts.to_pylist())
        piece_lists = pa.concat_arrays(
            [pa.array([pieces], pa.list_(pa.binary())) for pieces in matches]
        )
        pieces = piece_lists.flatten().dictionary_encode()
        ids = self._ids_of_pieces(pieces.dictionary).take(pieces.indices)
        return (
            ids.offsets.to_numpy()[piece_lists.offsets.to_numpy()],
            ids.flatten().to_numpy(),
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray | pa.Array) -> pa.Array:
        """Decode the token ids between each pair of consecutive offsets into a byte string."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        token_offsets, token_bytes = get_string_buffers(tokens)
        return make_binary_array(token_offsets[offsets], token_bytes)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece.

        Ids are first written at the piece's byte offset, as it never has more tokens than bytes.
        """
        offsets, piece_bytes = get_string_buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(piece_bytes), NO_TOKEN, np.int32)

        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        )
        is_token = exact_match_ids != NO_TOKEN
        ids[starts[is_token]] = exact_match_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 1), NO_TOKEN, np.int32)
            is_filled = np.arange(width + 1) < lengths[indices, None]
            matrix[is_filled] = self._byte_ranks[
                piece_bytes[concat_ranges(starts[indices], lengths[indices])]
            ]
            for rows, merged in self._merge_rows(matrix):
                is_filled = merged != NO_TOKEN
                ids[concat_ranges(starts[indices[rows]], is_filled.sum(axis=1))] = (
                    merged[is_filled]
                )
        for piece_idx in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_idx].as_py())
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged

        is_id = ids != NO_TOKEN
        return make_list_array(lengths_to_offsets(is_id)[offsets], ids[is_id])

    def _merge_rows(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to rows ending in padding, yielding indices and tokens as rows finish."""
        rows = np.arange(len(tokens))
        ranks = self._pairs.of(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged != NO_TOKEN
            if not can_merge.all():
                yield rows[~can_merge], tokens[~can_merge]
                rows, tokens, ranks, merge_pos, merged = (
                    values[can_merge]
                    for values in (rows, tokens, ranks, merge_pos, merged)
                )
            is_prefix = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            tokens = np.where(is_prefix, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            all_rows = np.arange(len(rows))
            rows_with_prev = np.flatnonzero(merge_pos)
            tokens[all_rows, merge_pos] = merged
            ranks[all_rows, merge_pos] = self._pairs.of(
                merged, tokens[all_rows, merge_pos + 1]
            )
            prev_idx = (rows_with_prev, merge_pos[rows_with_prev] - 1)
            ranks[prev_idx] = self._pairs.of(tokens[prev_idx], merged[rows_with_prev])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one piece of any length using a heap, in the merge order of ``_merge_rows``."""
        size = len(piece)
        # Indexed by each token's start offset: its end offset, the previous token's start offset,
        # and the rank of merging it with the next token.
        ends = array("i", range(1, size + 1))
        prev_starts = array("i", range(-1, size))
        pair_ranks = array("i", [NO_TOKEN]) * size
        heap = []

        def enqueue_pair(start: int) -> None:
            pair = piece[start : ends[ends[start]]] if ends[start] < size else None
            pair_ranks[start] = rank = self._ranks.get(pair, NO_TOKEN)
            if rank != NO_TOKEN:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            enqueue_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                next_start = ends[start]
                ends[start], ends[next_start], pair_ranks[next_start] = (
                    ends[next_start],
                    0,
                    NO_TOKEN,
                )
                prev_starts[ends[start]] = start
                enqueue_pair(start)
                if start:
                    enqueue_pair(prev_starts[start])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(
    documents_df: DataFrame,
    vocabulary: BytePairVocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` of each row and add ``token_ids`` and ``n_tokens`` columns.

    Rows are encoded independently and are not deduplicated. Null or empty text produces no ids.

    :param packed: return the ids as one binary value of little-endian unsigned 32-bit integers, the
        format training jobs read, instead of as an array.
    :param round_trip: also add the ``decoded`` column that :func:`decode` would produce, avoiding a
        second Python worker per task.
    """

    def encode_chunk(texts: pa.Array) -> tuple:
        offsets, ids = vocabulary.encode(texts)
        token_ids = (
            make_binary_array(offsets, ids.astype(PACKED_ID_DTYPE))
            if packed
            else make_list_array(offsets, ids)
        )
        decoded = [vocabulary.decode(offsets, ids)] if round_trip else []
        return token_ids, np.diff(offsets), *decoded

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if round_trip:
        schema += ", decoded binary"
    return with_struct_fields(
        documents_df, chunked_udf(schema, encode_chunk)(clean_text_column())
    )


def decode(encoded_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode packed or array ``token_ids`` into a binary ``decoded`` column.

    Null or empty ``token_ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    packed = encoded_df.schema["token_ids"].dataType == BinaryType()

    def decode_chunk(token_ids: pa.Array) -> tuple:
        if packed:
            offsets, data = get_string_buffers(token_ids)
            return (
                vocabulary.decode(
                    offsets // PACKED_ID_DTYPE.itemsize, data.view(PACKED_ID_DTYPE)
                ),
            )
        return (
            vocabulary.decode(
                lengths_to_offsets(token_ids.value_lengths().to_numpy()),
                token_ids.flatten(),
            ),
        )

    ids_col = F.coalesce("token_ids", F.lit(b"") if packed else F.array())
    return with_struct_fields(
        encoded_df, chunked_udf("decoded binary", decode_chunk)(ids_col)
    )
