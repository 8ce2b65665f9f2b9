"""Bin packing of a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a list of lengths that fit into one bin. The LP assigns a fractional bin count to each
configuration, minimizing the total while covering the demand for every length. The `demand` histogram
has one entry for each length from 0 to the capacity, so the cost does not grow with the size of the data.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# A length's price decays by a total factor of exp(-_LEARNING_RATE) as its full demand is covered.
_LEARNING_RATE = 1.0

# Maximum fraction of any length's demand covered in one step.
_STEP_SIZE = 0.25

# Candidate fractions of the LP solution to retain when rounding. The remaining items are packed by best fit.
_RETAINED_FRACTIONS = (1.0, 0.95, 0.9, 0.8, 0.6, 0.4, 0.2)


def pack_histogram(demand: np.ndarray) -> Counter[Configuration]:
    """Return the bin count per configuration for a packing that matches `demand` exactly."""
    return round_solution(solve_relaxation(demand), demand)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximate the LP relaxation by multiplicative weights (Plotkin, Shmoys and Tardos, 1995; Young, 2001).

    Prices are initialized to the lengths, which is the dual solution of a zero-waste packing. Each step adds
    the configuration with the highest total price, then scales down the prices of its lengths
    by the fraction of their demand it covered. A fully covered length has its price set to zero.
    """
    prices = np.where(demand > 0, np.arange(len(demand)), 0.0)
    uncovered = demand.astype(float)
    bin_counts: dict[Configuration, float] = defaultdict(float)
    while prices.any():
        configuration = best_configuration(prices)
        lengths, copies = np.unique(configuration, return_counts=True)
        num_bins = (
            np.minimum(np.ceil(_STEP_SIZE * demand[lengths]), uncovered[lengths])
            / copies
        ).min()
        bin_counts[configuration] += num_bins
        uncovered[lengths] -= num_bins * copies
        prices[lengths] *= np.exp(-_LEARNING_RATE * num_bins * copies / demand[lengths])
        prices[lengths[uncovered[lengths] <= 1e-12 * demand[lengths]]] = 0
    return bin_counts


def best_configuration(prices: np.ndarray) -> Configuration:
    """Find the configuration with the highest total price by dynamic programming (unbounded knapsack).

    `best_value[space]` is the highest total price that fits in `space`. The table doubles in each pass: a larger
    capacity splits into a solved subproblem, one item that crosses the solved range, and another solved subproblem.
    """
    capacity = len(prices) - 1
    padded = np.concatenate([prices, np.zeros(capacity)])
    best_value = np.zeros(1)
    while (num_solved := len(best_value)) <= capacity:
        num_new = min(num_solved, capacity + 1 - num_solved)
        crossing = (
            sliding_window_view(padded[1 : num_solved + num_new], num_solved)
            + best_value[::-1].copy()
        ).max(axis=1)
        windows = sliding_window_view(
            np.concatenate([np.zeros(num_new - 1), crossing]), num_new
        )
        best_value = np.concatenate(
            [best_value, (windows + best_value[:num_new][::-1].copy()).max(axis=1)]
        )

    selected = []
    space = capacity
    candidates = np.flatnonzero(prices)[::-1]
    while len(candidates := candidates[candidates <= space]):
        selected.append(
            int(
                candidates[
                    np.argmax(prices[candidates] + best_value[space - candidates])
                ]
            )
        )
        space -= selected[-1]
    return tuple(sorted(selected, reverse=True))


def round_solution(
    bin_counts: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution down and pack the remaining items by best fit.

    Best fit can improve on wasteful configurations if it also has small items to fill the gaps. Configurations
    are therefore ranked by least waste, then fewest items, and several prefixes of that ranking are tried.
    """
    total_bins = sum(bin_counts.values())
    ranked = sorted(
        bin_counts, key=lambda configuration: (-sum(configuration), len(configuration))
    )

    def take_top_fraction(fraction: float) -> Counter[Configuration]:
        bins, remaining = Counter(), fraction * total_bins
        for configuration in ranked:
            bins[configuration] = math.floor(min(bin_counts[configuration], remaining))
            remaining -= bin_counts[configuration]
        return +bins

    return min(
        (
            _pack_remaining_items(take_top_fraction(fraction), demand)
            for fraction in _RETAINED_FRACTIONS
        ),
        key=Counter.total,
    )


def _pack_remaining_items(
    bins: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Pack the `demand` not yet covered by `bins` using best-fit decreasing."""
    capacity = len(demand) - 1
    uncovered = demand.tolist()
    bins_by_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(configuration: Configuration, count: int) -> None:
        if count:
            space = capacity - sum(configuration)
            if not bins_by_space[space]:
                insort(free_spaces, space)
            bins_by_space[space].append((configuration, count))

    add_bins((), sum(uncovered))
    for configuration, count in bins.items():
        add_bins(configuration, count)
        for length in configuration:
            uncovered[length] -= count
    for length in range(capacity, 0, -1):
        while uncovered[length] > 0:
            space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = bins_by_space[space].pop()
            if not bins_by_space[space]:
                free_spaces.remove(space)
            items_per_bin = min(space // length, uncovered[length])
            num_filled = min(count, uncovered[length] // items_per_bin)
            uncovered[length] -= num_filled * items_per_bin
            add_bins(configuration, count - num_filled)
            add_bins(configuration + (length,) * items_per_bin, num_filled)

    packing: Counter[Configuration] = Counter()
    for space in free_spaces:
        for configuration, count in bins_by_space[space]:
            packing[configuration] += count
    del packing[()]
    return packing
