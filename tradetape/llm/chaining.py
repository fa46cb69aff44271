"""Word-level seeding, chaining and alignment of two sequences, modelled on DNA read mappers."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, compress, product, starmap
from operator import ge
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tradetape.llm.batches import (
    HASH_MULTIPLIER,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Hash slots per source word when indexing a source's bigrams, sized to keep false positives rare.
SLOTS_PER_WORD = 16


class Match(NamedTuple):
    """Words ``start`` to ``end`` of a text, aligned to a span of its source with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    def score(self, edit_cost: float) -> float:
        """Return the match length in words minus the edit penalty."""
        return self.end - self.start - edit_cost * self.edits


def find_minimizers(offsets: np.ndarray, hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each ``window`` consecutive hashes of a text.

    Two texts that share a full window of hashes are guaranteed to select the same minimizer.
    """
    minima = hashes
    indices = np.arange(len(hashes))
    span = 1
    while span < window:
        step = min(span, window - span)
        indices = np.where(
            minima[step:] < minima[:-step], indices[step:], indices[:-step]
        )
        minima = np.minimum(minima[step:], minima[:-step])
        span += step
    selected = indices[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    ]
    return selected[find_run_starts(selected)]


def find_next_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices whose hash occurs again, and the index of each next occurrence."""
    # Sorting values is much faster than argsort, so only argsort the candidate duplicates.
    sorted_hashes = np.sort(hashes)
    may_repeat = np.zeros(1 << 16, bool)
    may_repeat[
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]].astype(np.uint16)
    ] = True
    indices = np.flatnonzero(may_repeat[hashes.astype(np.uint16)])
    indices = indices[np.argsort(hashes[indices], kind="stable")]
    repeats = np.flatnonzero(np.diff(hashes[indices]) == 0)
    return indices[repeats], indices[repeats + 1]


def flag_periodic_repeats(
    keys: np.ndarray, positions: np.ndarray, radius: int
) -> np.ndarray:
    """Flag seeds that repeat with a period that is constant for ``radius`` words on both sides.

    The first period in every ``radius // 2`` words is not flagged, so every part of a repetitive
    region retains some seeds.

    :param keys: seed keys, equal for identical seeds within the same text.
    """
    earlier, later = find_next_occurrences(keys)
    periods = np.zeros(len(keys), np.int64)
    periods[later] = positions[later] - positions[earlier]
    starts = find_run_starts(periods)
    lengths = np.diff(starts, append=len(keys))
    first, last = (
        np.repeat(positions[idx], lengths) for idx in (starts, starts + lengths - 1)
    )
    is_interior = (positions - first >= radius) & (last - positions >= radius)
    return is_interior & (periods > 0) & (positions % max(radius // 2, 1) >= periods)


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value):
        self._lowest = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        """Record a value at a 1-based index, keeping the maximum."""
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def up_to(self, index: int):
        """Return the maximum value at indices 1 through ``index``."""
        best = self._lowest
        while index:
            best = max(best, self._nodes[index])
            index &= index - 1
        return best


def merge_anchors(anchors: Iterable[tuple[int, int]], width: int) -> list[Match]:
    """Merge overlapping ``(start, source_start)`` anchors of ``width`` words into fragments."""
    starts, source_starts = np.array(sorted(anchors), np.int64).reshape(-1, 2).T
    _, bounds = merge_anchors_by_pair(
        np.zeros_like(starts), starts, source_starts, width
    )
    return list(starmap(Match, bounds.tolist()))


def merge_anchors_by_pair(
    pair_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    width: int | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Batched :func:`merge_anchors`: return the pair ID and four bounds of each fragment, sorted.

    :param pair_ids: the text pair of each anchor. Within a pair, ``starts`` must be non-decreasing.
    :param width: the length of each anchor in words.
    """
    ends = starts + width
    source_ends = source_starts + width
    diagonals = (pair_ids.astype(np.int64) << 32) + source_starts - starts
    order = np.argsort(diagonals, kind="stable")
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(diagonals[order]) != 0) | (
        starts[order[1:]] > ends[order[:-1]]
    )
    first = order[is_first]
    last = order[np.roll(is_first, -1)]
    bounds = [starts[first], ends[last], source_starts[first], source_ends[last]]
    order = np.lexsort([*bounds[2::-1], pair_ids[first]])
    return pair_ids[first][order], np.column_stack(bounds)[order]


def drop_isolated_fragments(
    fragments: Sequence[Match], min_words: int, max_gap: int
) -> list[Match]:
    """Keep sorted fragments that have ``min_words``, or a neighbour within ``max_gap``.

    The neighbour must be within that distance in both the text and the source.
    """
    keep = [fragment.end - fragment.start >= min_words for fragment in fragments]
    next_pending = 0
    for index, fragment in enumerate(fragments):
        while next_pending < len(fragments) and (
            next_pending <= index or keep[next_pending]
        ):
            next_pending += 1
        for other_index in range(
            next_pending if keep[index] else index + 1, len(fragments)
        ):
            other = fragments[other_index]
            if other.start > fragment.end + max_gap:
                break
            gap = max(
                other.source_start - fragment.source_end,
                fragment.source_start - other.source_end,
            )
            if gap <= max_gap:
                keep[index] = keep[other_index] = True
    return list(compress(fragments, keep))


def score_chains(
    fragments: Sequence[Match], gap_cost: float
) -> list[tuple[float, int]]:
    """Return the best chain score ending at each sorted fragment, and its predecessor's index.

    A chain scores the total length of its fragments, minus ``gap_cost`` per word skipped in either
    sequence. The penalty separates into one term for each end of the gap, so a sweep line finds the
    best predecessor as a prefix maximum over the source positions of earlier fragments: O(n log n)
    total. (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005.)
    """
    source_ends = sorted({fragment.source_end for fragment in fragments})
    tree = PrefixMaxTree(len(source_ends), (-np.inf, -1))
    pending = sorted(range(len(fragments)), key=lambda index: -fragments[index].end)
    scores = []
    for fragment in fragments:
        while fragments[pending[-1]].end <= fragment.start:
            index = pending.pop()
            priority = scores[index][0] + gap_cost * (
                fragments[index].end + fragments[index].source_end
            )
            tree.offer(
                bisect_right(source_ends, fragments[index].source_end),
                (priority, index),
            )
        priority, predecessor = tree.up_to(
            bisect_right(source_ends, fragment.source_start)
        )
        prefix_score = priority - gap_cost * (fragment.start + fragment.source_start)
        length = fragment.end - fragment.start
        scores.append(
            (length + prefix_score, predecessor) if prefix_score > 0 else (length, -1)
        )
    return scores


def build_chains(fragments: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition sorted fragments into collinear chains, highest-scoring first."""
    if len(fragments) < 2:
        return [[fragment] for fragment in fragments]
    scores = score_chains(fragments, gap_cost)
    unused, chains = set(range(len(fragments))), []
    for index in sorted(unused, key=lambda index: (-scores[index][0], index)):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(fragments[index])
            index = scores[index][1]
        if chain:
            chains.append(chain[::-1])
    return chains


def select_covering_spans(
    starts: np.ndarray, ends: np.ndarray, covered: Iterable[Sequence[int]]
) -> list[int]:
    """Return the indices of a minimum cover of spans whose starts and ends are both ascending.

    :param covered: spans that are already covered, whose positions can be ignored.
    """
    needs_cover = np.zeros(ends[-1], bool)
    for start, end in zip(starts, ends):
        needs_cover[start:end] = True
    for start, end in covered:
        needs_cover[start:end] = False
    positions = np.flatnonzero(needs_cover)
    selected = []
    cursor = 0
    while cursor < len(positions):
        selected.append(np.searchsorted(starts, positions[cursor], "right") - 1)
        cursor = np.searchsorted(positions, ends[selected[-1]])
    return selected


def select_covering_matches(matches: Iterable[Match]) -> list[Match]:
    """Return the smallest subset of the matches that covers the same words of the text."""
    selected: list[Match] = []
    for match in sorted(matches, key=lambda m: (m.start, -m.end, m.edits, m)):
        if selected and match.end <= selected[-1].end:
            continue
        if len(selected) > 1 and match.start <= selected[-2].end:
            selected.pop()
        selected.append(match)
    return selected


def may_align(
    texts: pa.Array, sources: pa.Array, min_words: int, edit_cost: float
) -> np.ndarray:
    """Return False for texts that cannot align with their source over ``min_words`` or more.

    An alignment starts and ends on source words, and uses each source word at most once. An edit
    breaks at most two bigrams, so the edit count is at least half the number of bigrams missing
    from the source. Both inputs encode each word as one byte. Collisions only cause false
    positives, so a valid alignment is never rejected.
    """
    (offsets, codes), (source_offsets, source_codes) = get_string_buffers(
        texts
    ), get_string_buffers(sources)

    def compute_slots(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each source's slot offset, and the slot of each word or bigram in both inputs."""
        sizes = np.minimum(SLOTS_PER_WORD * np.diff(source_offsets) + 1, 256**width)
        result = [lengths_to_offsets(sizes)]
        for bounds, values in ((offsets, codes), (source_offsets, source_codes)):
            keys = (
                values.astype(np.int32) << 8 | np.roll(values, -1)
                if width == 2
                else values
            )
            lengths = np.diff(bounds)
            result.append(
                np.repeat(result[0][:-1], lengths) + keys % np.repeat(sizes, lengths)
            )
        return tuple(result)

    bases, words, source_words = compute_slots(1)
    text_counts, source_counts = (
        np.bincount(slots, minlength=bases[-1]) for slots in (words, source_words)
    )
    n_missing = min_words - np.add.reduceat(
        np.minimum(text_counts, source_counts), bases[:-1]
    )
    is_shared = source_counts[words] > 0

    bases, bigrams, source_bigrams = compute_slots(2)
    in_source = np.zeros(bases[-1], bool)
    in_source[source_bigrams] = True
    # Scores are in hundredths of a word, and rounded in favour of the alignment.
    scaled_cost = int(100 * edit_cost)
    gains = np.where(in_source[bigrams], 100, 100 - scaled_cost // 2)
    # Apply a prohibitive penalty at text boundaries so that no alignment crosses them.
    gains[offsets[offsets > 0] - 1] = -100 * (len(gains) + 1)
    prefix_sums = lengths_to_offsets(gains)[:-1]
    prefix_min = np.minimum.accumulate(
        np.where(is_shared, prefix_sums, np.iinfo(np.int64).max)
    )
    starts = np.flatnonzero(is_shared[min_words - 1 :])
    starts = starts[prefix_sums[starts + min_words - 1] + 100 >= prefix_min[starts]]
    return (np.diff(np.searchsorted(starts, offsets)) > 0) & (
        n_missing * scaled_cost <= 100 * min_words
    )


def has_min_seed_density(
    text_ids: np.ndarray,
    starts: np.ndarray,
    seed_counts: np.ndarray,
    width: int,
    min_words: int,
    edit_cost: float,
) -> np.ndarray:
    """Return False for runs of shared seeds that cannot be part of an alignment of ``min_words``.

    Every unshared seed contains an edit costing ``edit_cost``, and one edit affects ``width``
    seeds. The runs must be sorted by text and start, and must include every shared seed.
    """
    penalty = int(100 * edit_cost) // width - 100
    end_bonus = 100 * (width - 1)
    gains = 100 * seed_counts.astype(np.int64)
    gap_costs = penalty * (np.diff(starts) - seed_counts[:-1]).astype(np.int64)
    gap_costs[text_ids[1:] != text_ids[:-1]] = gains.sum() + end_bonus + 1
    prefix_sums = lengths_to_offsets(gains[:-1] - gap_costs)
    suffix_max = np.maximum.accumulate((prefix_sums + gains)[::-1])[::-1]
    # Cluster the runs by splitting at gaps that are too costly for any alignment to cross.
    cluster_ids = lengths_to_offsets(
        suffix_max[1:] + end_bonus < np.minimum.accumulate(prefix_sums)[:-1]
    )
    n_shared = np.bincount(cluster_ids, seed_counts)[cluster_ids] + width - 1
    return 100 * n_shared >= penalty * (min_words - n_shared)


def count_shared_words(texts: pa.Array, sources: pa.Array) -> np.ndarray:
    """Return the size of the multiset intersection of each sketch's words with its source's."""

    def count_codes(sketches: pa.Array) -> np.ndarray:
        offsets, codes = get_string_buffers(sketches)
        slots = np.repeat(256 * np.arange(len(sketches)), np.diff(offsets)) + codes
        return np.bincount(slots, minlength=256 * len(sketches)).reshape(-1, 256)

    return np.minimum(count_codes(texts), count_codes(sources)).sum(axis=1)


class PooledNgramFilter:
    """A membership filter for the ``width``-grams in each pool of sketches, with false positives.

    :param pool_ids: the pool of each sketch, out of ``n_pools`` in total.
    """

    def __init__(
        self, sketches: pa.Array, pool_ids: np.ndarray, n_pools: int, width: int
    ):
        word_counts = np.bincount(
            pool_ids, np.diff(get_string_buffers(sketches)[0]), n_pools
        ).astype(np.int64)
        self._width = width
        self._bases = lengths_to_offsets(
            np.minimum(2 * SLOTS_PER_WORD * word_counts + 1, 256**3)
        )
        self._is_known = np.zeros(self._bases[-1], bool)
        self._is_known[self._slots(sketches, pool_ids)] = True

    def _slots(self, sketches: pa.Array, pool_ids: np.ndarray) -> np.ndarray:
        offsets, codes = get_string_buffers(sketches)
        keys = codes.astype(np.uint32)
        lengths = np.diff(offsets)
        for shift in range(1, self._width):
            keys = keys << 8 | np.roll(codes, -shift)
        slots = np.repeat(np.diff(self._bases)[pool_ids], lengths)
        slots *= keys * np.uint32(HASH_MULTIPLIER >> 32)
        slots >>= 32
        slots += np.repeat(self._bases[pool_ids], lengths)
        return slots

    def may_extend(
        self,
        sketches: pa.Array,
        pool_ids: np.ndarray,
        seed_bounds: tuple[np.ndarray, np.ndarray],
        min_words: int,
        costs: tuple[float, float],
    ) -> np.ndarray:
        """Return False for sketches whose seeds extend to no passage of any source in their pool.

        An edit breaks at most ``width`` n-grams. Only ``2 * min_words`` on each side of a seed are
        needed: an :class:`Aligner` passage that extends further scores at least ``-drop`` there.

        :param seed_bounds: the start positions of the first and last seed of each sketch.
        :param costs: the aligner's ``edit_cost`` and ``drop``.
        """
        offsets = get_string_buffers(sketches)[0]
        lengths, radius = np.diff(offsets), 2 * min_words
        # Scores are in hundredths of a word, and rounded in favour of the alignment.
        penalty = int(100 * costs[0]) // self._width - 100
        max_drop = int(100 * costs[1]) + 1
        gains = np.where(self._is_known[self._slots(sketches, pool_ids)], 100, -penalty)
        prefix_sums = np.concatenate(
            [np.zeros(self._width - 1, np.int64), np.cumsum(gains)]
        )
        sentinel = (abs(penalty) + 100) * (len(gains) + self._width) + 2 * max_drop + 1
        # Offset each sketch's scores so far down that no alignment can start in an earlier sketch.
        baselines = -2 * sentinel * np.arange(len(lengths))[:, None]

        def fill_segments(cuts: list[np.ndarray], values: list[int]) -> np.ndarray:
            bounds = np.column_stack([0 * lengths, *np.clip(cuts, 0, lengths), lengths])
            return np.repeat(baselines + values, np.diff(bounds).ravel())

        first, last = seed_bounds
        start_scores = fill_segments(
            [last - radius + 1, last + 1], [-max_drop, 0, sentinel]
        )
        start_scores += prefix_sums[self._width - 2 : -1]
        end_scores = (
            fill_segments([first, first + radius], [-sentinel, 0, max_drop])
            + prefix_sums[: len(gains)]
        )
        end_scores = end_scores[min_words - 1 :] + 100 * (self._width - 1)
        starts = np.flatnonzero(
            end_scores >= np.minimum.accumulate(start_scores)[: len(end_scores)]
        )
        return np.diff(np.searchsorted(starts, offsets)) > 0


def _furthest_extensions(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return the furthest extension ending on a match, for each edit count that gets further."""
    extensions, frontier = [(0, 0, 0)], [0]
    if set(words[: max_edits + 1]).isdisjoint(source[: max_edits + 1]):
        return extensions
    size = len(words)
    source_size = len(source)
    unreachable = -2
    for edits in range(max_edits + 1):
        furthest, next_frontier = extensions[-1], []
        deletion_pos = substitution_pos = unreachable
        for diagonal, pos in enumerate([*frontier, unreachable, unreachable], -edits):
            source_pos = pos + diagonal
            if 0 <= pos <= size and source_pos <= source_size:
                while (
                    pos < size
                    and source_pos < source_size
                    and words[pos] == source[source_pos]
                ):
                    pos, source_pos = pos + 1, source_pos + 1
                if (
                    pos > furthest[0]
                    and source_pos
                    and words[pos - 1] == source[source_pos - 1]
                ):
                    furthest = (pos, source_pos, edits)
            else:
                pos = unreachable
            # One more edit reaches the previous diagonal from itself or from either neighbour.
            next_pos = (pos if pos > substitution_pos else substitution_pos) + 1
            next_frontier.append(next_pos if next_pos > deletion_pos else deletion_pos)
            deletion_pos = substitution_pos
            substitution_pos = pos
        if furthest != extensions[-1]:
            extensions.append(furthest)
        if furthest[0] == size or max(next_frontier) < 0:
            break
        frontier = next_frontier
    return extensions


def _directional_slice(
    words: Sequence[int], origin: int, step: int, start: int, stop: int
) -> Sequence[int]:
    """Return the words at distances ``[start, stop)`` from ``origin`` in the ``step`` direction."""
    return (
        words[origin + start : origin + stop]
        if step > 0
        else words[origin - stop + 1 : origin - start + 1]
    )


class Aligner(NamedTuple):
    """Aligns the ``words`` of a text with those of its ``source`` along a chain.

    :param edit_cost: the penalty for a substitution, insertion or deletion, where each word of the
        text scores 1. Alignments never have a negative score.
    :param drop: the X-drop threshold. An extension stops once it is this far below its best score.
    """

    words: Sequence[int]
    source: Sequence[int]
    edit_cost: float
    drop: float

    def exact_runs(self, chain: Iterable[tuple[int, int]]) -> list[Match]:
        """Return the distinct maximal exact matches that pass through the anchors."""
        runs: list[Match] = []
        exact_aligner = self._replace(drop=0)
        for start, source_start in chain:
            last = runs[-1] if runs else Match(0, 0, 0, 0)
            if start >= last.end or source_start - start != last.source_end - last.end:
                runs.append(
                    exact_aligner._widen(
                        Match(start, start, source_start, source_start)
                    )
                )
        return runs

    def align(self, runs: Iterable[Match]) -> list[Match]:
        """Extend each exact run not yet aligned, merging across gaps unless the score drops."""
        aligned: list[Match] = []
        for run in runs:
            last = aligned[-1] if aligned else None
            if last and last.start <= run.start and run.end <= last.end:
                continue
            if last and (merged := self._bridge(last, run)):
                aligned[-1] = merged
            else:
                aligned.append(self._widen(run))
        return aligned

    def passages(self, runs: Sequence[Match], min_words: int) -> list[Match]:
        """Return the alignments of at least ``min_words`` along the runs.

        The best-scoring alignment trims edit-heavy ends, which can make it too short. Any run left
        uncovered therefore falls back to its best alignment of sufficient length, if it has one.
        """
        matches = [m for m in self.align(runs) if m.end - m.start >= min_words]
        if not matches and not self._shares_enough(min_words):
            return []
        for run in runs:
            is_covered = any(m.start <= run.start and run.end <= m.end for m in matches)
            if not is_covered and (match := self._lengthen(run, min_words)):
                matches.append(match)
        return matches

    def _shares_enough(self, min_words: int) -> bool:
        """Check if ``min_words`` could align, counting only words not in the source as edits."""
        source_vocab = set(self.source)
        mismatch_score = 1 - self.edit_cost
        prefix_sums = [
            0,
            *accumulate(
                [1 if word in source_vocab else mismatch_score for word in self.words]
            ),
        ]
        return any(map(ge, prefix_sums[min_words:], accumulate(prefix_sums, min)))

    def _lengthen(self, run: Match, min_words: int) -> Match | None:
        """Return the best alignment of ``min_words`` or more around a run, with matching end words.

        The search allows as many edits as a passage of twice that length may contain.
        """
        start, end, source_start, source_end, _ = run
        max_edits = int(2 * min_words / self.edit_cost)
        backward = _furthest_extensions(
            self.words[:start][::-1], self.source[:source_start][::-1], max_edits
        )
        forward = _furthest_extensions(
            self.words[end:], self.source[source_end:], max_edits
        )
        candidates = [
            Match(
                start - left,
                end + right,
                source_start - source_left,
                source_end + source_right,
                a + b,
            )
            for (left, source_left, a), (right, source_right, b) in product(
                backward, forward
            )
            if left + end - start + right >= max(min_words, self.edit_cost * (a + b))
        ]
        return max(candidates, key=lambda m: m.score(self.edit_cost), default=None)

    def _bridge(self, last: Match, run: Match) -> Match | None:
        """Merge two matches, counting the whole gap as edits, unless either scores higher alone."""
        if run.start < last.end or run.source_start < last.source_end:
            return None
        match = self._widen(run, last.end, last.source_end)
        gap = max(match.start - last.end, match.source_start - last.source_end)
        edits = last.edits + gap + match.edits
        merged = Match(
            last.start, match.end, last.source_start, match.source_end, edits
        )
        unmerged_score = max(last.score(self.edit_cost), match.score(self.edit_cost))
        return merged if merged.score(self.edit_cost) >= unmerged_score else None

    def _widen(
        self, run: Match, min_start: int = 0, min_source_start: int = 0
    ) -> Match:
        """Return the best alignment containing an exact run, bounded by the minimum starts."""
        start, end, source_start, source_end, _ = run
        limits = start - min_start, source_start - min_source_start
        left, source_left, left_edits = self._extend(
            start - 1, source_start - 1, -1, *limits
        )
        limits = len(self.words) - end, len(self.source) - source_end
        right, source_right, right_edits = self._extend(end, source_end, 1, *limits)
        source_span = source_start - source_left, source_end + source_right
        return Match(start - left, end + right, *source_span, left_edits + right_edits)

    def _extend(
        self,
        origin: int,
        source_origin: int,
        step: int,
        max_len: int,
        max_source_len: int,
    ) -> tuple[int, int, int]:
        """Return the text length, source length and edits of the best extension in one direction.

        Tracks the furthest point on each diagonal per edit count, so the cost scales with the edits
        rather than the length. (Zhang, Schwartz, Wagner and Miller, "A greedy algorithm for
        aligning DNA sequences", 2000.)
        """
        words, source = self.words, self.source
        n_equal, limit = 0, min(max_len, max_source_len)
        while (
            n_equal < limit
            and words[origin + step * n_equal] == source[source_origin + step * n_equal]
        ):
            n_equal += 1
        # Edits only help if they reach a matching word before the X-drop cutoff.
        horizon = n_equal + int(self.drop / (self.edit_cost - 1)) + 1
        lookahead = _directional_slice(
            words, origin, step, n_equal, min(horizon, max_len)
        )
        if set(lookahead).isdisjoint(
            _directional_slice(
                source, source_origin, step, n_equal, min(horizon, max_source_len)
            )
        ):
            return n_equal, n_equal, 0
        best = (0, 0, 0)
        best_score = 0.0
        edits = 0
        frontier = {0: n_equal}
        while frontier:
            next_frontier: dict[int, int] = {}
            for diagonal, pos in frontier.items():
                limit = min(max_len, max_source_len - diagonal)
                if pos > limit:
                    continue
                source_base = source_origin + step * diagonal
                while (
                    pos < limit
                    and words[origin + step * pos] == source[source_base + step * pos]
                ):
                    pos += 1
                score = pos - self.edit_cost * edits
                if score > best_score:
                    best = (pos, pos + diagonal, edits)
                    best_score = score
                if score - self.edit_cost >= best_score - self.drop:
                    for shift, next_pos in ((-1, pos + 1), (0, pos + 1), (1, pos)):
                        if next_frontier.get(diagonal + shift, -1) < next_pos:
                            next_frontier[diagonal + shift] = next_pos
            frontier, edits = next_frontier, edits + 1
        return best
