"""Bin packing of pieces into sequences, using only the histogram of piece lengths.

A pattern lists the piece lengths in one sequence. The configuration linear program (LP) minimizes
the number of pattern copies needed to cover every piece. Its size depends on the sequence capacity,
not on the size of the corpus.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

_PRICING_ROUNDS = 24
_UPDATES_PER_PRICING = 40
# New patterns perturb the solution, so their initial weights decay each round, and the last round
# runs extra updates to let all weights converge.
_FIRST_ENTRY_SHARE, _LAST_ENTRY_SHARE = 3e-2, 1e-3
_FINAL_UPDATES = 400
# Step size for a pattern's weight, applied to its total price minus the cost of one sequence.
_WEIGHT_UPDATE_RATE = 8.0
# Step size for a price, applied to unmet demand. The product of the two rates must be small to
# avoid oscillation.
_PRICE_UPDATE_RATE = 0.03
_NEGLIGIBLE_WEIGHT = 1e-7


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of sequences per pattern needed to pack exactly the given pieces."""
    weights = solve_lp_relaxation(histogram, capacity)
    candidate_plans = (
        _round_fractional_plan(weights, histogram, capacity, slack)
        for slack in (-0.5, 0, 1, 4)
    )
    return min(candidate_plans, key=lambda plan: sum(plan.values()))


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Solve the LP relaxation using multiplicative weights and column generation.

    Each length has a dual price, measured in sequences. A pattern's weight grows if the total price
    of its pieces exceeds one sequence, and shrinks if it is lower. A length left with too few slots
    then has its price and its patterns' weights increased; one with too many has them decreased.
    """
    if not histogram:
        return {}
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(demand)
    capacity_fractions = np.arange(capacity + 1) / capacity
    prices = capacity_fractions.copy()
    singleton_weights = {
        ((length, 1),): _NEGLIGIBLE_WEIGHT for length in lengths.tolist()
    }
    weights: dict[Pattern, float] = dict(best_fit_decreasing({}, histogram, capacity))

    entry_fractions = np.geomspace(
        _FIRST_ENTRY_SHARE, _LAST_ENTRY_SHARE, _PRICING_ROUNDS
    )
    update_counts = [_UPDATES_PER_PRICING] * (_PRICING_ROUNDS - 1) + [_FINAL_UPDATES]
    for entry_fraction, num_updates in zip(entry_fractions, update_counts):
        for pattern in find_max_price_patterns(lengths, prices):
            max_copies = min(demand[length] / count for length, count in pattern)
            weights[pattern] = max(
                weights.get(pattern, 0.0), entry_fraction * max_copies
            )
        weights = singleton_weights | weights
        entries = [
            (i, *entry) for i, pattern in enumerate(weights) for entry in pattern
        ]
        pattern_index, length, count = np.array(entries).T.copy()
        copies = np.array(list(weights.values()))
        for _ in range(num_updates):
            surplus = np.bincount(pattern_index, count * prices[length]) - 1
            copies = np.maximum(
                copies * np.exp((_WEIGHT_UPDATE_RATE * surplus).clip(-2, 2)), 1e-12
            )
            supply = np.bincount(length, count * copies[pattern_index])
            # Step sizes proportional to length sum to at most 1 per pattern, avoiding overshoot.
            steps = np.zeros(capacity + 1)
            steps[lengths] = capacity_fractions[lengths] * np.log(
                demand[lengths] / supply[lengths]
            )
            copies *= np.exp(np.bincount(pattern_index, count * steps[length]))
            prices += _PRICE_UPDATE_RATE * steps
        weights = {
            p: w for p, w in zip(weights, copies.tolist()) if w > _NEGLIGIBLE_WEIGHT
        }
    return weights


def find_max_price_patterns(lengths: np.ndarray, prices: np.ndarray) -> list[Pattern]:
    """Return the highest-priced pattern containing each length by solving an unbounded knapsack."""
    capacity = len(prices) - 1
    max_price = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for free_capacity in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: lengths.searchsorted(free_capacity, "right")]
        candidate_prices = (
            max_price[free_capacity - feasible_lengths] + prices[feasible_lengths]
        )
        if candidate_prices[best := candidate_prices.argmax()] > 0:
            max_price[free_capacity], last_length[free_capacity] = candidate_prices[
                best
            ], int(feasible_lengths[best])

    patterns = []
    for required_length in lengths.tolist():
        counts = Counter([required_length])
        free_capacity = capacity - required_length
        while last_length[free_capacity]:
            counts[last_length[free_capacity]] += 1
            free_capacity -= last_length[free_capacity]
        patterns.append(_pattern(counts.items()))
    return patterns


def best_fit_decreasing(
    initial_plan: Mapping[Pattern, int], histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, int]:
    """Add pieces, longest first, to the fullest sequence they fit, batching identical placements."""

    def get_free_capacity(pattern: Pattern) -> int:
        return capacity - sum(length * count for length, count in pattern)

    groups = sorted(
        (get_free_capacity(pattern), pattern, copies)
        for pattern, copies in initial_plan.items()
    )
    groups.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_capacity, pattern, copies = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            per_sequence = min(free_capacity // length, remaining)
            filled = min(copies, remaining // per_sequence)
            remaining -= filled * per_sequence
            bisect.insort(
                groups,
                (
                    free_capacity - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    filled,
                ),
            )
            if filled < copies:
                bisect.insort(groups, (free_capacity, pattern, copies - filled))

    plan: dict[Pattern, int] = defaultdict(int)
    for _, pattern, copies in groups:
        plan[_pattern(pattern)] += copies
    return {pattern: copies for pattern, copies in plan.items() if pattern}


def _round_fractional_plan(
    weights: Mapping[Pattern, float],
    histogram: Mapping[int, int],
    capacity: int,
    slack: float,
) -> dict[Pattern, int]:
    """Subtract ``slack`` from each weight, round down, and pack the remaining pieces by best fit."""
    remaining, integer_plan = dict(histogram), {}
    for pattern, weight in sorted(weights.items(), key=lambda item: -item[1]):
        copies = min(
            int(weight - slack),
            *(remaining[length] // count for length, count in pattern),
        )
        if copies > 0:
            integer_plan[pattern] = copies
            for length, count in pattern:
                remaining[length] -= copies * count
    return best_fit_decreasing(integer_plan, remaining, capacity)


def _pattern(entries: Iterable[tuple[int, int]]) -> Pattern:
    totals: dict[int, int] = defaultdict(int)
    for length, count in entries:
        totals[length] += count
    return tuple(sorted(totals.items(), reverse=True))
