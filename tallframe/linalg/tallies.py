"""Task-local aggregation and ranking, vectorized over many groups such as columns or users."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise, starmap

import numpy as np

from tallframe.linalg.arrays import starts_of

# Round scores to this many decimals before ranking so floating-point noise cannot break ties.
RANK_DECIMALS = 9
# Scores that differ by more than this cannot tie.
RANK_SLACK = 2 * 10.0**-RANK_DECIMALS

_TERMS_PER_BATCH = 2**17
# When keys are sparse, sorting is cheaper than counting in a dense array indexed by key.
_SLOTS_PER_TERM = 4


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def positions_within_runs(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal ``group_ids``."""
    return np.arange(len(group_ids)) - np.repeat(*find_equal_runs(group_ids))


def portions(group_ids: np.ndarray, term_counts: np.ndarray) -> Iterator[slice]:
    """Return batch slices sized by ``term_counts``, never splitting a run of ``group_ids``."""
    group_starts, _ = find_equal_runs(group_ids)
    batch_starts, _ = find_equal_runs(
        starts_of(term_counts)[group_starts] // _TERMS_PER_BATCH
    )
    return starmap(slice, pairwise([*group_starts[batch_starts], len(group_ids)]))


def sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ``values`` by non-negative ``keys`` and return the sorted keys, counts and sums."""
    num_slots = int(keys.max(initial=0)) + 1
    index_bits = len(keys).bit_length()
    if num_slots <= _SLOTS_PER_TERM * len(keys):
        counts = np.bincount(keys)
        distinct_keys = np.flatnonzero(counts > 0)
        return (
            distinct_keys,
            counts[distinct_keys],
            np.bincount(keys, values)[distinct_keys],
        )
    if num_slots << index_bits < 2**63:
        # Sorting keys with their indices in the low bits is several times faster than argsort.
        order = np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)
    else:
        order = keys.argsort(kind="stable")
    keys = keys[order]
    starts, counts = find_equal_runs(keys)
    return keys[starts], counts, np.add.reduceat(values[order], starts)


def contenders(group_ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return candidate indices that include each group's top ``count`` scores and their ties.

    Each run of ``group_ids`` is split into ``count`` slices. The smallest slice maximum is a safe
    pruning threshold because every slice has a score at least that high.
    """
    starts, lengths = find_equal_runs(group_ids)
    thresholds = np.full(len(starts), -np.inf)
    is_long = lengths > count
    bounds = starts[is_long, None] + lengths[is_long, None] * np.arange(
        count + 1
    ) // max(count, 1)
    maxima = np.maximum.reduceat(np.append(scores, 0.0), bounds.ravel()).reshape(
        bounds.shape
    )
    thresholds[is_long] = maxima[:, :-1].min(axis=1, initial=np.inf) - RANK_SLACK
    return np.flatnonzero(~(scores < thresholds.repeat(lengths)))


def rank_within_groups(
    group_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return indices sorted by group, descending score and ascending id, and their 1-based ranks."""
    order = np.lexsort((ids, -_round_like_spark(scores), group_ids))
    return order, positions_within_runs(group_ids[order]).astype(np.int32) + 1


def _round_like_spark(scores: np.ndarray) -> np.ndarray:
    """Round like Spark's ``round``. NumPy differs on halfway values and very large numbers."""
    with np.errstate(over="ignore", invalid="ignore"):
        rounded = scores.round(RANK_DECIMALS)
        scaled = np.abs(scores) * 10.0**RANK_DECIMALS
        is_unambiguous = np.abs(scaled % 1 - 0.5) > 4 * np.spacing(scaled)
    for i in np.flatnonzero(~is_unambiguous):
        exact = Decimal(str(scores[i])).scaleb(RANK_DECIMALS)
        rounded[i] = exact.to_integral_value(ROUND_HALF_UP).scaleb(-RANK_DECIMALS)
    return rounded
