"""Suffix arrays in linear time by grouping, without recursion or renaming."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    First the suffixes are grouped by their longest Lyndon prefix: groups are
    taken in descending order, every member points to the nearest earlier
    suffix of a smaller group, and the suffixes pointed at, those pointed at
    most often first, are set apart at the upper end of their groups.  Then one
    scan from the smallest suffix up puts each group's members in their order.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    ordered = np.argsort(symbols, kind="stable")
    new = np.append(True, np.diff(symbols[ordered]) != 0)
    starts = np.flatnonzero(new)
    own = np.empty(n, dtype=np.int64)
    own[ordered] = np.repeat(starts, np.diff(np.append(starts, n)))
    place = np.empty(n, dtype=np.int64)
    place[ordered] = np.arange(n)
    last = np.zeros(n, dtype=np.int64)
    last[starts] = np.append(starts[1:], n) - 1

    row, group, at, end = ordered.tolist(), own.tolist(), place.tolist(), last.tolist()
    smaller = [-1] * n
    # left[i + 1] leads to the nearest position up to i whose group is still to come; 0 is none.
    left = list(range(n + 1))
    high = n - 1
    while high >= 0:
        low = group[row[high]]
        members = row[low : high + 1]
        for i in members:
            left[i + 1] = i
        pointed: dict[int, int] = {}
        for i in members:
            j = i
            while left[j] != j:
                left[j] = left[left[j]]
                j = left[j]
            smaller[i] = j - 1
            if j:
                pointed[j - 1] = pointed.get(j - 1, 0) + 1
        if len(pointed) == 1:
            sets = [list(pointed)]
        else:
            by: dict[tuple[int, int], list[int]] = {}
            for j, times in pointed.items():
                by.setdefault((-times, group[j]), []).append(j)
            sets = [by[key] for key in sorted(by)]
        for chosen in sets:
            home = group[chosen[0]]
            top = free = end[home]
            if top - home + 1 == len(chosen):
                continue
            for j in chosen:
                other, spot = row[free], at[j]
                row[spot], at[other] = other, spot
                row[free], at[j] = j, free
                free -= 1
            end[home] = free
            end[free + 1] = top
            for j in chosen:
                group[j] = free + 1
        high = low - 1

    result, done = [0] * n, [False] * n
    front = list(range(n))
    # The empty suffix is the smallest and follows the last symbol.
    for rank in range(-1, n):
        j = n - 1 if rank < 0 else result[rank] - 1
        while j >= 0 and not done[j]:
            spot = front[group[j]]
            front[group[j]] = spot + 1
            result[spot], done[j] = j, True
            j = smaller[j]
    return np.array(result, dtype=np.int64)
