"""Plan sequence packing by solving the configuration LP for bin packing.

The linear program (Gilmore and Gomory, 1961) has a variable for each pattern of chunk lengths that
fits in a sequence, and a constraint for each length. Its input is the length histogram, so its size
depends on the sequence capacity and not on the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np

# The (length, count) pairs in one sequence, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

# A pattern's usage scales with exp((price - 1) / temperature), where 1 is the cost of a sequence.
_COOLING_SCHEDULE = np.geomspace(0.03, 0.0005, 30)
_REHEATING_SCHEDULE = np.geomspace(0.002, 0.0005, 4)
_UPDATES_PER_PRICING = 40
# Patterns that cover less than this share of each of their lengths are pruned.
_NEGLIGIBLE_SHARE = 1e-3
# Each rounding step fixes at least this share of the sequences that are still fractional.
_FIXED_SHARE = 0.3
_MAX_EXPONENT = 300


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, covering exactly the chunks in the histogram.

    The LP solution is rounded iteratively: its integer parts and largest fractions are fixed, and
    the LP is re-solved for the remaining chunks. After each step, best-fit decreasing completes a
    copy of the plan. The completed plan with the fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = sequence_count_lower_bound(histogram, capacity)

    program = ConfigurationProgram(capacity, best_fit_decreasing(demand, Counter()))
    fixed = Counter()
    best = None
    temperatures = _COOLING_SCHEDULE
    while demand.any() and (best is None or best.total() > lower_bound):
        _fix_sequences(program.solve(demand, temperatures), demand, fixed)
        completed = best_fit_decreasing(demand, fixed)
        if best is None or completed.total() < best.total():
            best = completed
        temperatures = _REHEATING_SCHEDULE
    return best or Counter()


def sequence_count_lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the number of sequences.

    All tokens must fit, and no two chunks longer than half the capacity can share a sequence.
    """
    num_tokens = sum(length * count for length, count in histogram.items())
    num_large_chunks = sum(
        count for length, count in histogram.items() if 2 * length > capacity
    )
    return max(-(-num_tokens // capacity), num_large_chunks)


class ConfigurationProgram:
    """Configuration LP solver using multiplicative weights and column generation.

    Each length has the weight exp(price / temperature), and a pattern's usage is proportional to
    the product of its chunks' weights. An update multiplies each weight by a power of the length's
    demand-to-coverage ratio. As the temperature falls, the prices approach the LP's dual solution
    and the usage approaches its primal solution.
    """

    def __init__(self, capacity: int, start: Iterable[Pattern]):
        self._prices = np.arange(capacity + 1) / capacity
        self._patterns = list(start)

    def solve(
        self, demand: np.ndarray, temperatures: Iterable[float]
    ) -> dict[Pattern, float]:
        """Return the fractional sequence count per pattern, given the chunk count per length."""
        singletons = [((length, 1),) for length in np.flatnonzero(demand).tolist()]
        active = [_clip_to_demand(pattern, demand) for pattern in self._patterns]
        for temperature in temperatures:
            generated = max_price_patterns(self._prices, demand)
            patterns = list(
                dict.fromkeys(filter(None, [*active, *generated, *singletons]))
            )
            active = self._balance(patterns, demand, temperature)
        self._patterns = list(active)
        return active

    def _balance(
        self, patterns: list[Pattern], demand: np.ndarray, temperature: float
    ) -> dict[Pattern, float]:
        """Update weights to match coverage to demand; return usage for non-negligible patterns."""
        pattern_idx = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        length, count = np.array([entry for pattern in patterns for entry in pattern]).T
        num_chunks = np.bincount(pattern_idx, count)[pattern_idx]
        active_lengths = np.flatnonzero(demand)
        mean_demand = demand[active_lengths].mean()
        for _ in range(_UPDATES_PER_PRICING):
            surplus = (
                np.bincount(pattern_idx, count * self._prices[length]) - 1
            ) / temperature
            usage = mean_demand * np.exp(surplus.clip(-_MAX_EXPONENT, _MAX_EXPONENT))
            contributions = count * usage[pattern_idx]
            coverage = np.bincount(length, contributions)[active_lengths]
            # A pattern's weights all update at once, so damp the step by the mean chunk count.
            damping = (
                np.bincount(length, contributions * num_chunks)[active_lengths]
                / coverage
            )
            self._prices[active_lengths] += (
                temperature * np.log(demand[active_lengths] / coverage) / damping
            )
        is_significant = (
            contributions
            >= _NEGLIGIBLE_SHARE * np.bincount(length, contributions)[length]
        )
        return {patterns[i]: usage[i] for i in np.unique(pattern_idx[is_significant])}


def max_price_patterns(prices: np.ndarray, demand: np.ndarray) -> list[Pattern]:
    """For each length in demand, return the highest-priced pattern with a chunk of that length.

    A single bounded knapsack table serves all lengths. It uses binary splitting: chunks of each
    length are added in bundles of 1, 2, 4 and so on, which can be combined into any count.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(demand)
    best_value, bundles = np.zeros(capacity + 1), []
    for length in lengths.tolist():
        remaining = min(int(demand[length]), capacity // length)
        count = 1
        while remaining:
            count = min(count, remaining)
            size = count * length
            with_bundle = best_value[: capacity + 1 - size] + count * prices[length]
            improves = np.concatenate(
                [np.zeros(size, bool), with_bundle > best_value[size:]]
            )
            np.maximum(best_value[size:], with_bundle, out=best_value[size:])
            bundles.append((length, count, improves))
            remaining, count = remaining - count, 2 * count

    free_space = capacity - lengths
    patterns = [{length: 1} for length in lengths.tolist()]
    for length, count, improves in reversed(bundles):
        selected = improves[free_space].nonzero()[0]
        free_space[selected] -= count * length
        for i in selected.tolist():
            patterns[i][length] = patterns[i].get(length, 0) + count
    return [
        _clip_to_demand(sorted(pattern.items(), reverse=True), demand)
        for pattern in patterns
    ]


def best_fit_decreasing(
    demand: np.ndarray, partial_plan: Counter[Pattern]
) -> Counter[Pattern]:
    """Complete a plan by placing each chunk, longest first, where it leaves the least free space.

    Sequences with the same pattern are filled together, so runtime does not depend on the counts.
    """
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - _count_tokens(pattern), pattern, n)
        for pattern, n in partial_plan.items()
    )
    groups.append((capacity, (), int(demand.sum())))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            new_counts = Counter(dict(pattern)) + Counter({length: per_sequence})
            new_pattern = tuple(sorted(new_counts.items(), reverse=True))
            insort(
                groups, (free_space - per_sequence * length, new_pattern, num_filled)
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pattern, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    plan = Counter()
    for _, pattern, num_sequences in groups:
        if pattern:
            plan[pattern] += num_sequences
    return plan


def _fix_sequences(
    usage: dict[Pattern, float], demand: np.ndarray, fixed: Counter
) -> None:
    """Move chunks from `demand` to `fixed` in place: integer parts, then the largest fractions."""

    def fix_pattern(pattern: Pattern, max_sequences: int) -> None:
        if num_sequences := min(
            max_sequences, *(int(demand[length]) // count for length, count in pattern)
        ):
            fixed[pattern] += num_sequences
            for length, count in pattern:
                demand[length] -= num_sequences * count

    for pattern in sorted(usage, key=_count_tokens, reverse=True):
        fix_pattern(pattern, int(usage[pattern]))
    target_count = fixed.total() + _FIXED_SHARE * sum(
        amount % 1 for amount in usage.values()
    )
    for pattern in sorted(usage, key=lambda pattern: usage[pattern] % 1, reverse=True):
        fix_pattern(pattern, 1)
        if fixed.total() > target_count:
            break


def _clip_to_demand(pattern: Iterable[tuple[int, int]], demand: np.ndarray) -> Pattern:
    """Cap the pattern's counts at the demand, dropping lengths with no demand."""
    return tuple((n, min(count, int(demand[n]))) for n, count in pattern if demand[n])


def _count_tokens(pattern: Pattern) -> int:
    return sum(length * count for length, count in pattern)
