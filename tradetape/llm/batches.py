"""Vectorized NumPy UDF helpers with bounded chunk sizes, plus word tokenization and hashing."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradetape.session import shuffle_parallelism

# Memory usage scales with the chunk size or the largest single value, since values are never split.
CHUNK_SIZE = 1 << 20
# Spark holds several off-heap copies of each Arrow batch, and the default batch limit is 64 MB.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-task cache limit, measured as the total bytes of the distinct words cached.
MEMO_BYTES = 3 << 20

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words up to this length use vectorized hashing in 8-byte blocks; longer ones are hashed in a loop.
SHORT_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def chunked_udf(schema: str, func: Callable[..., Sequence]) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk and returns a struct of ``schema``.

    The first input column determines the chunk boundaries and must contain non-null strings, binary
    values or lists. If the session has no Arrow batch byte limit set, it is set to ``CHUNK_SIZE``.

    :param func: takes a chunk of each input column and returns one array per output field.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_SIZE)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(return_type)
    def process_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in iter_chunk_slices(columns[0]):
                yield to_struct_array(
                    func(*(column[chunk_slice] for column in columns))
                )
            # Python workers are reused across tasks, and Arrow's pool would retain freed memory.
            pa.default_memory_pool().release_unused()

    return process_chunks


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return consecutive slices that each cover about ``size`` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = lengths_to_offsets(length_func(values).to_numpy())[:-1] // size
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(chunk_ids).tolist(), len(values)])
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    schema: str,
    func: Callable[[pa.RecordBatch], Sequence],
) -> DataFrame:
    """Apply ``func`` to many small groups, a batch at a time, and return rows of ``schema``.

    :param func: takes a batch of complete groups, with rows in any order, and returns one array per
        output field, or nothing if the batch has no output.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            if columns := func(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    # Use an explicit partition count, since AQE coalesces by data size rather than compute cost.
    partitioned_df = rows.repartition(shuffle_parallelism(rows.sparkSession), *keys)
    # Sorting by one hash is much faster than by several keys, and still keeps each group in one run.
    sorted_df = partitioned_df.withColumn("group", F.hash(*keys)).sortWithinPartitions(
        "group"
    )
    return sorted_df.mapInArrow(process_groups, schema)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


class WordCache:
    """Per-task cache that returns one result per distinct word, computing only the cache misses.

    Entries are never evicted: a full cache keeps the earliest words, which tend to be frequent.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._compute = func
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        num_cached = sum(map(len, self._words))
        encoded = pa.concat_arrays([*self._words, distinct_words]).dictionary_encode()
        words = encoded.dictionary
        results = pa.concat_arrays([*self._results, self._compute(words[num_cached:])])
        if words.nbytes <= MEMO_BYTES:
            self._words, self._results = [words], [results]
        return results.take(encoded.indices[num_cached:])


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array over the raw bytes of ``values``, split at element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data bytes of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word, in text order."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the 64-bit hashes of all ``width``-word shingles.

        A text with fewer words produces a single shingle; a text with no words produces none.
        """
        lengths = np.diff(self.offsets)
        starts = lengths_to_offsets(lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = self.hashes()
        hashes = combine_hashes(
            [padded[shift : shift + starts[-1]] for shift in range(width)]
        )
        counts = np.maximum(lengths - width + 1, lengths > 0)
        return lengths_to_offsets(counts), hashes[concat_ranges(starts[:-1], counts)]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a 64-bit hash of each word, without materializing the words.

    Word boundaries match those of :func:`split_words`.
    """
    text_offsets, data = get_string_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

    hashes = combine_hashes([read_blocks(starts, lengths), lengths.astype(np.uint64)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            [read_blocks(starts[pending] + offset, remaining), hashes[pending]]
        )
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return np.searchsorted(starts, text_offsets), hashes


def hash_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the 64-bit hashes of all n-grams of exactly ``width`` words."""
    (offsets, hashes), current_width = hash_words(texts), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes([hashes[:-step], hashes[step:]])
        current_width += step
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return lengths_to_offsets(counts), hashes[concat_ranges(offsets[:-1], counts)]


def combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length unsigned integer arrays into an element-wise, order-sensitive hash."""
    combined = np.zeros(arrays[0].shape, np.uint64)
    for values in arrays:
        combined += values
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
