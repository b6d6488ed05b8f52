"""Verify candidate pairs by finding the spans where two excerpts have similar shingle sets."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tallframe.linalg.arrays import expand_runs
from tallframe.llm.compact_windows import find_previous_occurrences

PASSAGE_SCHEMA = (
    "doc_id long, start long, stop long, "
    "source_doc_id long, source_start long, source_stop long, similarity double"
)

_PAIRS_PER_BATCH = 2**20
_LOOKAHEAD_CACHE_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-6


class Match(NamedTuple):
    """Two half-open shingle ranges and the Jaccard similarity of their shingle sets."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    similarity: float

    def as_passage(
        self, own: tuple[int, int], source: tuple[int, int], shingle_size: int
    ) -> tuple:
        """Build a ``PASSAGE_SCHEMA`` row, given each excerpt's document id and word offset."""
        (doc_id, offset), (source_id, source_offset) = own, source
        return (
            doc_id,
            offset + self.start,
            offset + self.stop + shingle_size - 1,
            source_id,
            source_offset + self.source_start,
            source_offset + self.source_stop + shingle_size - 1,
            self.similarity,
        )


def similar_stretches(
    own: np.ndarray,
    source: np.ndarray,
    shift: int,
    min_length: int,
    min_similarity: float,
    required_stops: np.ndarray | int = 0,
) -> Iterator[Match]:
    """Yield possibly overlapping spans of ``own`` that are similar to a span of ``source``.

    Together they cover every range that is similar to one with the same first and last shingle.
    The range spanning all shared shingles is tried first, offset by about ``shift`` in the source.
    ``required_stops`` is indexed by start position and must be non-decreasing. A span that ends
    before the required stop for its start may be omitted.
    """
    order = source.argsort(kind="stable")
    sorted_source = source[order]
    low = sorted_source.searchsorted(own)
    high = sorted_source.searchsorted(own, "right")
    positions = (low < high).nonzero()[0]
    if not len(positions) or positions[-1] + 1 - positions[0] < min_length:
        return
    start, stop = positions[0], positions[-1] + 1
    if start + shift >= 0 and np.array_equal(
        own[start:stop], source[start + shift : stop + shift]
    ):
        yield Match(start, stop, start + shift, stop + shift, 1.0)
        return
    low = low[positions]
    high = high[positions]
    is_new = find_previous_occurrences(own) < 0
    max_stops = _max_stops_by_source(
        is_new, positions, order, sorted_source, low, high, min_similarity
    )
    min_stops = np.maximum(np.arange(min_length, min_length + len(own)), required_stops)
    if not (max_stops >= min_stops).any():
        return
    max_stops = np.minimum(
        max_stops, max_stops_by_overlap(is_new, positions, min_similarity)[:-1]
    )
    source_positions = _find_nearest_occurrences(
        order, sorted_source, low, high, positions + shift
    )
    thresholds = min_length, min_similarity
    matches = list(
        _match_by_splitting(
            own, source, positions, source_positions, min_stops, max_stops, *thresholds
        )
    )
    yield from matches
    for match in matches:
        covered_stops = min_stops[match.start : match.stop]
        np.maximum(covered_stops, match.stop + 1, out=covered_stops)
    if (max_stops >= min_stops).any():
        yield from _match_by_endpoints(
            _RunLengthExcerpt.of(own),
            _RunLengthExcerpt.of(source),
            min_stops,
            max_stops,
            *thresholds,
        )


def compute_prefix_scores(
    is_new: np.ndarray,
    distinct_before: np.ndarray,
    distinct_through: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a start score and an end score for each position, used to prune ranges.

    A similar range never has an end score below its start score. Shared shingles raise the score,
    and each shingle that must be in the union lowers it by ``min_similarity``. The count arrays
    may have one row per source.

    Args:
        is_new: Whether each position is the first occurrence of its shingle.
        distinct_before: Number of distinct source shingles before this shingle's last occurrence
            in the source.
        distinct_through: Number of distinct source shingles up to and including this shingle's
            first occurrence in the source, or 0 if it is absent.
    """
    is_shared = distinct_through > 0
    gains = np.where(is_shared, 1 + _ROUNDING_TOLERANCE, is_new * -min_similarity)
    prefix_sums = gains.cumsum(axis=-1)
    start_scores = np.where(
        is_shared, prefix_sums - gains - min_similarity * distinct_before, np.inf
    )
    return start_scores, np.where(
        is_shared, prefix_sums - min_similarity * distinct_through, -np.inf
    )


def max_stops_by_overlap(
    is_new: np.ndarray, shared: np.ndarray, min_similarity: float
) -> np.ndarray:
    """For each start, return the last stop at which enough distinct shingles could be shared."""
    gains = is_new * -float(min_similarity)
    gains[shared] = 1 - min_similarity + _ROUNDING_TOLERANCE
    prefix_sums = np.concatenate([[0.0], gains.cumsum()])
    return len(gains) - np.maximum.accumulate(prefix_sums[::-1]).searchsorted(
        prefix_sums
    )


def _max_stops_by_source(
    is_new: np.ndarray,
    positions: np.ndarray,
    order: np.ndarray,
    sorted_source: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """For each start, return the last stop allowed by :func:`compute_prefix_scores`.

    The shingles at ``positions`` occupy the ranges ``[low, high)`` of ``sorted_source``.
    """
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = sorted_source[1:] != sorted_source[:-1]
    num_distinct = is_first.cumsum()
    last = order[high - 1]
    before, through = np.zeros((2, len(is_new)), np.int64)
    before[positions], through[positions] = (
        num_distinct[last] - is_first[last],
        num_distinct[order[low]],
    )
    start_scores, end_scores = compute_prefix_scores(
        is_new, before, through, min_similarity
    )
    return len(is_new) - np.maximum.accumulate(end_scores[::-1]).searchsorted(
        start_scores
    )


class _RunLengthExcerpt(NamedTuple):
    """A run-length encoded excerpt. ``starts`` and ``stops`` delimit each run of equal shingles."""

    shingles: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    previous: np.ndarray

    @staticmethod
    def of(shingles: np.ndarray) -> _RunLengthExcerpt:
        offsets = np.flatnonzero(
            np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        )
        starts, stops = offsets[:-1], offsets[1:]
        return _RunLengthExcerpt(
            shingles[starts], starts, stops, find_previous_occurrences(shingles[starts])
        )

    def outlook(self, is_shared: np.ndarray, min_shared_ratio: float) -> Callable:
        """Return a cached lookahead function.

        Given a start position, it returns the first position of each distinct shingle from there
        on, a mask of those that are shared, and an exclusive upper bound for any match.
        """

        @lru_cache(_LOOKAHEAD_CACHE_SIZE)
        def look_ahead(first: int) -> tuple[np.ndarray, bytes, int]:
            positions = first + np.flatnonzero(self.previous[first:] < first)
            shared_ratios = is_shared[positions].cumsum() / np.arange(
                1, len(positions) + 1
            )
            count = np.flatnonzero(shared_ratios >= min_shared_ratio)[-1] + 1
            limit = positions[count] if count < len(positions) else len(self.shingles)
            return positions[:count], is_shared[positions[:count]].tobytes(), limit

        return look_ahead


def _match_by_endpoints(
    own: _RunLengthExcerpt,
    source: _RunLengthExcerpt,
    min_stops: np.ndarray,
    max_stops: np.ndarray,
    min_length: int,
    min_similarity: float,
) -> Iterator[Match]:
    """Yield the longest similar range from each common run's start, unless another contains it.

    Adding the same shingle to both sides never lowers the similarity, so only the boundaries of
    common runs need to be tested.
    """
    firsts, lasts = _common_run_boundaries(own.shingles, source.shingles)
    vocab, codes = np.unique(
        np.append(own.shingles, source.shingles), return_inverse=True
    )
    own_codes = codes[: len(own.shingles)]
    source_codes = codes[len(own.shingles) :]
    in_own, in_source = (
        np.bincount(c, None, len(vocab)) > 0 for c in (own_codes, source_codes)
    )
    own_lookahead = own.outlook(in_source[own_codes], min_similarity)
    source_lookahead = source.outlook(in_own[source_codes], min_similarity)
    stops = own.stops[lasts[0]].tolist()
    min_stops = min_stops[own.starts]
    matched_stop = 0
    run_max_stops = max_stops[own.starts].tolist()
    min_source_lasts = source.stops.searchsorted(source.starts + min_length)
    cached_upper_bound = lru_cache(_LOOKAHEAD_CACHE_SIZE)(_similarity_upper_bound)

    for first, source_first, min_stop in zip(
        *firsts.tolist(), min_stops[firsts[0]].tolist()
    ):
        nearest_end = bisect_left(stops, max(min_stop, matched_stop + 1))
        if nearest_end == len(stops):
            return
        if stops[nearest_end] > run_max_stops[first]:
            continue
        positions, own_mask, limit = own_lookahead(first)
        if lasts[0, nearest_end] >= limit:
            continue
        start = own.starts[first]
        source_start = source.starts[source_first]
        source_positions, source_mask, source_limit = source_lookahead(source_first)
        # Periodic texts have many candidate ends per start, but few distinct lookahead masks.
        min_size = positions.searchsorted(lasts[0, nearest_end], "right")
        source_min_size = source_positions.searchsorted(
            min_source_lasts[source_first], "right"
        )
        if (
            cached_upper_bound(own_mask, min_size, source_mask, source_min_size)
            < min_similarity
        ):
            continue
        ends = lasts[:, nearest_end : lasts[0].searchsorted(limit)]
        is_valid = (ends[1] < source_limit) & (
            source.stops[ends[1]] >= source_start + min_length
        )
        if not is_valid.any():
            continue
        last, source_last = ends[:, is_valid]
        sizes = positions.searchsorted(last, "right") + source_positions.searchsorted(
            source_last, "right"
        )
        source_position_by_code = np.full(len(vocab), -1)
        source_position_by_code[source_codes[source_positions]] = source_positions
        source_matches = source_position_by_code[own_codes[positions]]
        positions = positions[source_matches >= 0]
        source_matches = source_matches[source_matches >= 0]

        shared_counts = positions.searchsorted(last, "right")
        max_overlap = np.minimum(
            shared_counts, np.sort(source_matches).searchsorted(source_last, "right")
        )
        for end in np.flatnonzero(
            max_overlap / (sizes - max_overlap) >= min_similarity
        )[::-1]:
            overlap = np.count_nonzero(
                source_matches[: shared_counts[end]] <= source_last[end]
            )
            if (similarity := overlap / (sizes[end] - overlap)) >= min_similarity:
                matched_stop = own.stops[last[end]]
                source_stop = source.stops[source_last[end]]
                yield Match(start, matched_stop, source_start, source_stop, similarity)
                break


def _similarity_upper_bound(
    own: bytes, fewest: int, source: bytes, source_fewest: int
) -> float:
    """Return an upper bound on the Jaccard similarity of two ranges.

    ``own`` and ``source`` are masks of which distinct shingles are shared. The ranges contain at
    least ``fewest`` and ``source_fewest`` distinct shingles, respectively.
    """
    ranks = [np.frombuffer(mask, bool).nonzero()[0] + 1 for mask in (own, source)]
    overlaps = np.arange(1, min(map(len, ranks)) + 1)
    sizes = np.maximum(ranks[0][: len(overlaps)], fewest)
    source_sizes = np.maximum(ranks[1][: len(overlaps)], source_fewest)
    return (overlaps / (sizes + source_sizes - overlaps)).max()


def _common_run_boundaries(
    own: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last (own, source) positions of the common runs, one pair per column."""
    order = source.argsort(kind="stable")
    low, high = (source.searchsorted(own, side, order) for side in ("left", "right"))
    firsts, lasts, counts = [], [], high - low
    batch_size = max(1, _PAIRS_PER_BATCH // counts.max())
    for batch_start in range(0, len(own), batch_size):
        batch = np.arange(batch_start, min(batch_start + batch_size, len(own)))
        own_pos = batch.repeat(counts[batch])
        source_pos = order[expand_runs(low[batch], counts[batch])]
        is_start = (
            (own_pos == 0)
            | (source_pos == 0)
            | (own[own_pos - 1] != source[source_pos - 1])
        )
        is_end = (own_pos == len(own) - 1) | (source_pos == len(source) - 1)
        is_end |= own.take(own_pos + 1, mode="clip") != source.take(
            source_pos + 1, mode="clip"
        )
        firsts.append([own_pos[is_start], source_pos[is_start]])
        lasts.append([own_pos[is_end], source_pos[is_end]])
    return np.hstack(firsts), np.hstack(lasts)


def _match_by_splitting(
    own: np.ndarray,
    source: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    min_stops: np.ndarray,
    max_stops: np.ndarray,
    min_length: int,
    min_similarity: float,
) -> Iterator[Match]:
    """Find matches, including reordered text, by splitting dissimilar ranges at the widest gap."""
    gaps = np.maximum(np.diff(positions) - 1, np.abs(np.diff(source_positions) - 1))
    candidate_counts = np.concatenate(
        [[0], (max_stops >= min_stops)[positions].cumsum()]
    )
    pending = [(0, len(positions))]
    while pending:
        first, end = pending.pop()
        start = positions[first]
        stop = positions[end - 1] + 1
        if (
            stop - start < min_length
            or candidate_counts[first] == candidate_counts[end]
        ):
            continue
        source_start = source_positions[first:end].min()
        source_stop = source_positions[first:end].max() + 1
        if source_stop - source_start < min_length:
            continue
        spans = own[start:stop], source[source_start:source_stop]
        if (
            stop <= max_stops[start]
            and (similarity := _jaccard(*spans)) >= min_similarity
        ):
            yield Match(start, stop, source_start, source_stop, similarity)
        else:
            inner_gaps = gaps[first : end - 1]
            widest = np.flatnonzero(inner_gaps == inner_gaps.max())
            split_index = first + 1 + widest[len(widest) // 2]
            pending += [(first, split_index), (split_index, end)]


def _find_nearest_occurrences(
    order: np.ndarray,
    sorted_source: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the source position in ``order[low:high]`` that is nearest to each of ``targets``."""
    if (high - low).max() == 1:
        return order[low]
    expected = targets.clip(0, len(order) - 1)
    shingle_position_keys = (
        sorted_source.searchsorted(sorted_source) * len(order) + order
    )
    indices = shingle_position_keys.searchsorted(low * len(order) + expected)
    before = order[np.maximum(indices - 1, low)]
    after = order[np.minimum(indices, high - 1)]
    return np.where(abs(before - expected) < abs(after - expected), before, after)


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    arrays = (left, right, np.concatenate([left, right]))
    left_size, right_size, union_size = (
        1 + np.count_nonzero(np.diff(np.sort(a))) for a in arrays
    )
    return (left_size + right_size - union_size) / union_size
