"""Patterns that fill bins of one capacity, by column generation.

The linear program asks for the fewest bins such that every size is packed as
often as demanded; a pattern (how often each size occurs in one bin) is a
column.  A knapsack by dynamic programming prices the columns: the pattern of
the highest value under the program's dual prices enters, until none is worth
clearly more than a bin.  The work depends on the capacity and the number of
distinct sizes only, not on how many pieces there are.
"""

from __future__ import annotations

import numpy as np

# The program stops when its bins are proven to be within this share of the fewest.
GAP = 1e-3

# The basis is inverted afresh after so many cheap updates, against rounding errors.
REFRESH = 64

# Pivots per size after which the plan is used as it is; any basis packs every piece.
PIVOTS = 40


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, and its value."""
    value = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fitting = np.searchsorted(sizes, room, side="right")
        if fitting:
            worth = value[room - sizes[:fitting]] + prices[:fitting]
            k = int(worth.argmax())
            if worth[k] > value[room]:
                value[room], taken[room] = worth[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return value[capacity], pattern


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by row operations.

    The matrices are small, and this module runs beside a JVM, where numpy's
    threaded linear algebra can hang; so there is none of it here.
    """
    size = len(matrix)
    work = np.hstack([matrix, np.eye(size)])
    for k in range(size):
        pivot = k + int(np.abs(work[k:, k]).argmax())
        work[[k, pivot]] = work[[pivot, k]]
        work[k] /= work[k, k]
        others = work[:, k].copy()
        others[k] = 0
        work -= others[:, None] * work[k]
    return work[:, size:]


def times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (matrix * vector).sum(axis=1)


def fractional_bins(sizes: np.ndarray, demand: np.ndarray,
                    capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how many bins of each the linear program uses."""
    patterns = np.diag((capacity // sizes).astype(float))
    # Slightly unequal demands keep the simplex method from turning in circles.
    shifted = demand + np.random.default_rng(3).uniform(0.001, 0.01, len(sizes))
    for turn in range(PIVOTS * len(sizes)):
        if turn % REFRESH == 0:
            inverse = inverted(patterns)
            bins = times(inverse, shifted)
        value, column = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + GAP:
            break
        change = times(inverse, column)
        ratios = np.full(len(sizes), np.inf)
        up = change > 1e-9
        ratios[up] = np.maximum(bins[up], 0) / change[up]
        out = int(ratios.argmin())
        step = ratios[out]
        bins = bins - step * change
        bins[out], patterns[:, out] = step, column
        row = inverse[out] / change[out]
        inverse -= change[:, None] * row
        inverse[out] = row
    return patterns, times(inverted(patterns), demand)


def plan_bins(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of bins, {size: pieces in each}) that hold every demanded piece once.

    Bins of the linear program are rounded down; what is then left, fewer bins
    than there are sizes, is packed by best fit, largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    patterns, bins = fractional_bins(sizes, wanted, capacity)
    whole = np.floor(np.maximum(bins, 0) + 1e-6)
    while (times(patterns, whole) > wanted + 0.5).any():  # only by rounding errors
        short = int((times(patterns, whole) - wanted).argmax())
        whole[int((patterns[short] * (whole > 0)).argmax())] -= 1
    left = np.rint(wanted - times(patterns, whole)).astype(int)
    out = [(int(n), {int(s): int(c) for s, c in zip(sizes, column) if c})
           for n, column in zip(whole, patterns.T) if n]
    open_bins: list[list] = []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            room, one = min(((b[0], k) for k, b in enumerate(open_bins) if b[0] >= size),
                            default=(capacity, -1))
            if one < 0:
                open_bins.append([capacity, {}])
            open_bins[one][0] = room - size
            open_bins[one][1][size] = open_bins[one][1].get(size, 0) + 1
    return out + [(1, pattern) for _, pattern in open_bins]
