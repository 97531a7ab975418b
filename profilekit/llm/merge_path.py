"""Merges two ascending sequences in pieces of equal work.

Merging two sequences walks a path through the grid of their positions. The
diagonal ``i + j = k`` crosses this path where ``k`` elements have been taken, and a
binary search finds that place without walking there. So the path can be cut into
pieces of equal length, however the two sequences are spread, and all pieces
can be walked side by side.
"""

from __future__ import annotations

import numpy as np

#: Elements that each piece merges.
WORK = 256

_LAST = np.iinfo(np.int64).max


def cut_path(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece starts in ``a`` and in ``b``. Of equal elements, that of ``a`` comes first."""
    diagonal = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = a[np.minimum(middle, len(a) - 1)] <= b[diagonal - middle - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, diagonal - low


def common_groups(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """The group of every element of ``a`` and ``b``, both strictly ascending with a common last element.

    A group ends with each element that both have. Every piece numbers its groups
    from 0; a group that a piece leaves open goes on in the next, so the groups
    closed in earlier pieces are all that is added.
    """
    i, j = cut_path(a, b, work)
    # What lies behind both ends is taken from ``a``, so that the last piece is as long as the others.
    ends_a, ends_b = np.append(a, np.full(work + 1, _LAST)), np.append(b, _LAST)
    group_a, group_b = np.empty(len(ends_a), np.int64), np.empty(len(ends_b), np.int64)
    first = np.arange(len(i)) * (work + 1)
    place = first.copy()
    for _ in range(work):
        end = ends_b[j]
        from_a = ends_a[i] <= end
        from_b = ~from_a
        group_a[i[from_a]] = place[from_a]
        group_b[j[from_b]] = place[from_b]
        place += from_b & (ends_a[i - 1] == end)
        i, j = i + from_a, j + from_b
    closed = place - first
    stitched = ((np.cumsum(closed) - closed)[:, None] + np.arange(work + 1)).ravel()
    return stitched[group_a[: len(a)]], stitched[group_b[: len(b)]]
