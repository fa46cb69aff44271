"""Shingle sets and banded min-max hash signatures for locality-sensitive hashing (LSH).

Under a random permutation, the minima of two sets match with a probability equal to their Jaccard
similarity, as do the maxima. Using both halves the number of permutations, and their negative
correlation lowers the variance of the estimate. (Ji, Li, Yan, Tian and Zhang, ICDM 2013.)
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradetape.errors import SettingsError
from tradetape.llm.batches import (
    combine_hashes,
    lengths_to_offsets,
    find_run_starts,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    :param percent: minimum Jaccard similarity of two shingle sets, as a percentage.
    :param shingle_words: words per shingle. A shorter text forms one shingle from all its words.
    :param band_values: signature values per band; all must match for two sets to share a bucket.
    :param miss_rate: allowed false negative rate for pairs exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    band_values: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        has_valid_sizes = min(self.shingle_words, self.band_values) >= 1
        if not (has_valid_sizes and 0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise SettingsError(f"Not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        """Number of bands needed to satisfy ``miss_rate``, rounded up to an even number."""
        band_miss_rate = max(
            1 - (self.percent / 100) ** self.band_values, self.miss_rate
        )
        return 2 * math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate) / 2)

    def is_reached(self, intersection_size, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
        offsets, hashes = split_words(pc.ascii_lower(texts)).shingles(
            self.shingle_words
        )
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
        return [
            values[find_run_starts(values)].view(np.int64) for values in sorted_hashes
        ]

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set. Minima and maxima go in separate bands."""
        signatures = compute_signatures(
            shingle_sets, self.bands * self.band_values // 2
        )
        banded = signatures.reshape(len(shingle_sets), self.bands, self.band_values)
        band_indices = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), banded.shape[:2]
        )
        return combine_hashes([band_indices, *np.moveaxis(banded, 2, 0)]).view(np.int64)


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's per-permutation minima followed by its maxima, or zeros if it is empty."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    # An affine map with an odd multiplier is a permutation of the 32-bit integers.
    seeds = np.arange(1, 2 * n_permutations + 1, dtype=np.uint64)
    multipliers, increments = (
        combine_hashes([seeds, seeds]).astype(np.uint32).reshape(2, -1)
    )
    signatures = np.zeros((2 * n_permutations, len(shingle_sets)), np.uint32)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        permuted = hashes * multiplier
        permuted += increment
        signatures[i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[n_permutations + i, non_empty] = np.maximum.reduceat(
            permuted, starts
        )
    return signatures.T
