"""Bin packing of pieces into sequences, using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The cutting-stock linear program (Gilmore and
Gomory, 1961) minimizes the number of sequences needed to cover every length's count. It is solved by
multiplicative weights, with a knapsack pricing step to find the highest-value configurations, and then rounded.
Time and memory depend only on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

# A length's price decays by a factor of exp(-LEARNING_RATE) as its count is covered.
LEARNING_RATE = 0.7
# Maximum fraction of any length's count that a configuration covers in one step.
STEP_SIZE = 0.07
# Configurations within this fraction of the best value are also used before the knapsack is solved again.
SLACK = 0.05
# Number of passes over all counts, and the rate of the price correction after each pass.
PASSES, CORRECTION_RATE = 8, 2.5
# Rounding discards configurations with more than this fraction of unused capacity. Each limit is tried; the last
# discards all configurations, so the result is never worse than plain best-fit decreasing.
WASTE_LIMITS = (1.0, 1 / 16, 1 / 64, 1 / 256, 0.0, -1.0)


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning each capacity's best value and one length from its solution."""
    best_values = np.zeros(len(prices))
    choices = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + best_values[:capacity]
        remaining = int(candidates.argmax())
        best_values[capacity], choices[capacity] = (
            candidates[remaining],
            capacity - remaining,
        )
    return best_values, choices


def _approximate_cover(
    counts: np.ndarray, prices: np.ndarray
) -> Counter[Configuration]:
    """Cover all counts incrementally with near-optimal configurations, decaying the prices of covered lengths."""
    capacity = len(counts) - 1
    uncovered = counts.astype(float)
    solution = Counter()
    prices = np.where(counts > 0, prices, 0.0)
    while prices.any():
        best_values, choices = _solve_knapsack(prices)
        values = np.where(prices > 0, prices + best_values[::-1], 0)
        threshold = (1 - SLACK) * best_values[capacity]
        for first_length in np.flatnonzero(values >= threshold)[::-1].tolist():
            lengths, remaining = [first_length], capacity - first_length
            while best_values[remaining] > 0:
                lengths.append(choices[remaining])
                remaining -= choices[remaining]
            lengths = [length for length in lengths if prices[length] > 0]
            if prices[lengths].sum() < threshold:
                continue
            usage = Counter(lengths)
            amount = min(
                min(max(STEP_SIZE * counts[length], n), uncovered[length]) / n
                for length, n in usage.items()
            )
            solution[tuple(sorted(lengths, reverse=True))] += amount
            for length, n in usage.items():
                uncovered[length] -= amount * n
                is_covered = uncovered[length] <= 1e-9 * counts[length]
                prices[length] *= (
                    0
                    if is_covered
                    else np.exp(-LEARNING_RATE * amount * n / counts[length])
                )
    return solution


def solve_lp_relaxation(counts: np.ndarray) -> Iterator[Counter[Configuration]]:
    """Yield successively refined solutions: fractional configuration counts that cover every `counts[length]`.

    At the optimum, all configurations in use have the same value. Each pass therefore scales up the prices of
    lengths that ended up in low-value configurations, so that the next pass covers them earlier.
    """
    prices = np.arange(len(counts)) / (len(counts) - 1)
    for _ in range(PASSES):
        solution = _approximate_cover(counts, prices)
        yield solution
        shortfall = np.zeros(len(counts))
        for config, amount in solution.items():
            lengths = list(config)
            np.add.at(shortfall, lengths, amount * (1 - prices[lengths].sum()))
        prices *= np.exp(CORRECTION_RATE * shortfall / np.maximum(counts, 1))


def _round_solution(
    solution: dict[Configuration, float], counts: np.ndarray, waste_limit: float
) -> Counter[Configuration]:
    """Round low-waste configurations to integer counts, then pack the remaining pieces by best-fit decreasing."""
    capacity = len(counts) - 1
    remaining = counts.tolist()
    eligible = {
        config: amount
        for config, amount in solution.items()
        if capacity - sum(config) <= waste_limit * capacity
    }
    rounded_down = [(config, int(amount)) for config, amount in eligible.items()]
    rounded_up = [
        (config, 1)
        for config in sorted(eligible, key=lambda config: -(eligible[config] % 1))
    ]
    # Identical sequences are grouped as (free space, configuration, count), sorted by free space.
    sequences = []
    for config, requested in rounded_down + rounded_up:
        count = min(
            requested,
            *(remaining[length] // n for length, n in Counter(config).items())
        )
        if count:
            insort(sequences, (capacity - sum(config), config, count))
            for length in config:
                remaining[length] -= count

    sequences.append((capacity, (), sum(remaining)))
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, config, count = sequences.pop(bisect_left(sequences, (length,)))
            per_sequence = min(free_space // length, remaining[length])
            filled = min(count, remaining[length] // per_sequence)
            remaining[length] -= filled * per_sequence
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    config + (length,) * per_sequence,
                    filled,
                ),
            )
            if filled < count:
                insort(sequences, (free_space, config, count - filled))

    plan = Counter()
    for _, config, count in sequences:
        plan[tuple(sorted(config, reverse=True))] += count
    del plan[()]
    return plan


def choose_configurations(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly `counts[length]` pieces of each length.

    The last index of `counts` is the sequence capacity.
    """
    solution = min(solve_lp_relaxation(counts), key=Counter.total)
    return min(
        (_round_solution(solution, counts, limit) for limit in WASTE_LIMITS),
        key=Counter.total,
    )
