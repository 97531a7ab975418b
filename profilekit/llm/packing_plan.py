"""Plans how many sequences of each composition hold all pieces, from the count of every length alone.

This is the configuration linear program of bin packing: a pattern is a set of
lengths that fit one sequence together, and the patterns used must cover the
count of every length with as few sequences as possible. Multiplicative weights
solve it approximately: each length has a price that falls as it is covered, and
a knapsack over the prices finds the patterns worth using next. The fractional
solution is rounded down, and best fit places what is left.

The work depends on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np

#: One pattern: how many of each length, and how many sequences use it.
Pattern = tuple[dict[int, int], int]

ROUNDS = 150
TOLERANCE = 0.02


def plan_sequences(counts: np.ndarray, rounds: int = ROUNDS) -> list[Pattern]:
    """Patterns for ``counts[length]`` pieces of each length; the last length is the size of a sequence."""
    counts = np.asarray(counts, np.int64).copy()
    capacity = len(counts) - 1
    patterns: list[Pattern] = []
    fractional = _fractional_patterns(counts, capacity, rounds)
    for pattern, share in sorted(fractional.items(), key=lambda p: -p[1]):
        lengths = dict(pattern)
        times = int(min([share, *(counts[size] // n for size, n in lengths.items())]))
        if times:
            patterns.append((lengths, times))
            for size, n in lengths.items():
                counts[size] -= n * times
    return patterns + _best_fit(counts, capacity)


def _fractional_patterns(counts: np.ndarray, capacity: int, rounds: int) -> dict[tuple, float]:
    """Patterns and how many sequences should use each, so that every length is covered about once."""
    sizes = np.flatnonzero(counts)
    # A length with fewer pieces than this rounds down to nothing.
    sizes = sizes[counts[sizes] >= 4]
    if not len(sizes):
        return {}
    demand = np.zeros(capacity + 1)
    demand[sizes] = counts[sizes]
    covered, used = np.zeros(capacity + 1), {}
    for _ in range(rounds):
        # Prices fall exponentially with the share of the pieces that patterns cover already.
        share = covered[sizes] / demand[sizes]
        price = np.zeros(capacity + 1)
        price[sizes] = sizes * np.exp(-(share - share.min()) * 4)
        best, choice = _knapsack(sizes, price, capacity)
        worth = price[sizes] + best[capacity - sizes]
        for size in sizes[worth >= (1 - TOLERANCE) * best[capacity]]:
            pattern, left = {int(size): 1}, capacity - int(size)
            while choice[left]:
                taken = int(choice[left])
                pattern[taken] = pattern.get(taken, 0) + 1
                left -= taken
            step = 0.1 * min(demand[s] / n for s, n in pattern.items())
            key = tuple(sorted(pattern.items()))
            used[key] = used.get(key, 0.0) + step
            for s, n in pattern.items():
                covered[s] += n * step
    # No length may be covered more than once, on average over the patterns it is in.
    over = np.maximum(covered / np.maximum(demand, 1), 1e-9)
    return {p: x / max(over[s] for s, _ in p) for p, x in used.items()}


def _knapsack(sizes: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best total price for every capacity, and the length to take there (0: none)."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    prices, until = price[sizes], np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(int(sizes[0]), capacity + 1):
        fitting = until[room]
        totals = prices[:fitting] + best[room - sizes[:fitting]]
        top = int(totals.argmax())
        best[room], choice[room] = totals[top], sizes[top]
    return best, choice


def _best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the sequence with the least room that holds it; equal sequences move together."""
    open_by_room: list[list[tuple[tuple, int]]] = [[] for _ in range(capacity + 1)]
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        for room in range(size, capacity + 1):
            if not left:
                break
            fit, stay = room // size, []
            for held, times in open_by_room[room]:
                filled = min(times, left // fit)
                if filled:
                    open_by_room[room - fit * size].append(((*held, (size, fit)), filled))
                    left -= filled * fit
                if left and filled < times:
                    open_by_room[room - left * size].append(((*held, (size, left)), 1))
                    filled, left = filled + 1, 0
                if filled < times:
                    stay.append((held, times - filled))
            open_by_room[room] = stay
        fit = capacity // size
        if left >= fit:
            open_by_room[capacity - fit * size].append((((size, fit),), left // fit))
        if left % fit:
            open_by_room[capacity - left % fit * size].append((((size, left % fit),), 1))
    return [(dict(held), times) for groups in open_by_room for held, times in groups]
