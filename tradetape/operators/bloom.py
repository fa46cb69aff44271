"""A join-based Bloom filter for dropping rows before a shuffle."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.session import Threshold
from tradetape.workspace import row_count

# Maximum broadcast size in bytes for a Bloom filter or for variable-width rows.
MAX_BROADCAST_BYTES = Threshold("spark.tradetape.maxBroadcastBytes", 16 << 20)
# Above this many keys per word, the false positive rate is roughly 50% or higher.
MAX_KEYS_PER_WORD = 40


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, key: str, keys_per_word: int | None = None
) -> DataFrame:
    """Filter ``probe_df`` to rows whose key may be in the materialized ``build_df``.

    False positives are possible. If ``build_df`` has too many keys, all rows are returned.

    :param keys_per_word: target load, used to shrink the filter below its maximum size.
    """
    num_keys = row_count(build_df)
    num_words = MAX_BROADCAST_BYTES.get(probe_df.sparkSession) // 16
    if num_keys > MAX_KEYS_PER_WORD * num_words or not num_words:
        return probe_df
    if keys_per_word:
        num_words = min(num_words, num_keys // keys_per_word + 1)
    word_index, mask = _bloom_word_and_mask(F.xxhash64(key), num_words)
    index_col, bits_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    bloom_filter = build_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    may_match = (word_index == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(bloom_filter), may_match, "semi")


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word and the mask of the two bits it sets there."""
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(F.shiftright(key_hash, 12), F.lit(num_words)), first_bit.bitwiseOR(
        second_bit
    )
