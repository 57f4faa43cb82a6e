"""Bin packing of item counts per length, by bin completion.

Bins are filled one by one around the largest item left.  Because only the
number of items of each length matters, one filling is applied to as many
bins as the items allow, and the work does not depend on how many items there
are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound of the number of bins: volume, plus what large items keep others from using."""
    lengths = np.arange(len(counts))
    volume = counts * lengths
    best = -(-int(volume.sum()) // capacity)
    half = capacity // 2
    for small in range(1, half + 1):
        alone = int(counts[capacity - small + 1:].sum())
        large = slice(half + 1, capacity - small + 1)
        shared = int(counts[large].sum())
        room = shared * capacity - int(volume[large].sum())
        over = int(volume[small:half + 1].sum()) - room
        best = max(best, alone + shared + max(0, -(-over // capacity)))
    return best


def fillings(counts: np.ndarray, room: int, waste: int, most: int = 6, looks: int = 300) -> list[tuple[int, ...]]:
    """Up to ``most`` ways to fill ``room`` with items so that at most ``waste`` stays free, fullest first.

    A filling has any number of items.  It is left out if one spare item could
    take the place of two of its items without using less room: whatever
    packing it allows, the other filling allows too.  ``looks`` bounds the
    partial fillings that are tried for each size.
    """
    number = counts.tolist()
    lengths = [x for x in np.flatnonzero(counts[:room + 1]).tolist() if x]
    # Bit s of sums[i] tells whether some items of the i least lengths fill s exactly.
    sums = [1]
    for length in lengths:
        reached, left, step = sums[-1], min(number[length], room // length), 1
        while left:
            taken = min(step, left)
            reached |= reached << taken * length
            left, step = left - taken, 2 * step
        sums.append(reached & (2 << room) - 1)

    found: list[tuple[int, ...]] = []
    for free in range(min(waste, room) + 1):
        full = room - free
        if full == 0:
            return found + [()]
        if full < len(number) and number[full]:
            # One item that fills the room dominates every other filling of the same size.
            return found + [(full,)]
        tried = 0

        def complete(upto: int, rest: int, items: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
            """Add items of the ``upto`` least lengths that fill ``rest``, the largest first."""
            nonlocal tried
            if not rest:
                yield items
                return
            for i in range(bisect_right(lengths, rest, 0, upto) - 1, -1, -1):
                if not sums[i + 1] >> rest & 1 or tried >= looks:
                    return
                length = lengths[i]
                for times in range(min(number[length], rest // length), 0, -1):
                    if sums[i] >> rest - times * length & 1:
                        tried += 1
                        more = items + (length,) * times
                        if not _dominated(number, more, len(items), free):
                            ways = complete(i, rest - times * length, more)
                            # One way for each largest item: ways that differ in small items lead to like packings.
                            yield from ways if items else islice(ways, 1)

        found += islice(complete(len(lengths), full, ()), most - len(found))
        if len(found) >= most:
            return found
    return found


def _dominated(number: list[int], items: tuple[int, ...], known: int, free: int) -> bool:
    """Whether a spare item could replace two of ``items``, at least one of them after the first ``known``."""
    last = items[-1]
    pairs = {last + x for x in items[:known]} | ({2 * last} if len(items) - known > 1 else set())
    return any(number[x] > items.count(x) for pair in pairs for x in range(pair, min(pair + free + 1, len(number))))


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill each bin with the largest items that fit."""
    counts, plan = counts.copy(), []
    while counts.any():
        items, room = [], capacity
        left = counts.copy()
        while room and left[:room + 1].any():
            item = int(np.flatnonzero(left[:room + 1])[-1])
            items.append(item)
            left[item] -= 1
            room -= item
        times = min(int(counts[x]) // items.count(x) for x in set(items))
        for item in items:
            counts[item] -= times
        plan.append((tuple(items), times))
    return plan


def _search(counts: np.ndarray, capacity: int, bins: int, steps: int) -> list[tuple[tuple[int, ...], int]] | None:
    """A packing into at most ``bins`` bins, or None if none was found within ``steps`` fillings."""
    waste = bins * capacity - int((counts * np.arange(len(counts))).sum())
    # Each entry: what is left, waste left, the filling that led here, the entry before.
    stack = [(counts, waste, None, None)]
    while stack and steps:
        steps -= 1
        entry = stack.pop()
        counts, waste = entry[0], entry[1]
        if not counts.any():
            plan = []
            while entry[2]:
                plan.append(entry[2])
                entry = entry[3]
            return plan[::-1]
        largest = int(np.flatnonzero(counts)[-1])
        others = counts.copy()
        others[largest] -= 1
        options = fillings(others, capacity - largest, waste)
        total = int((counts * np.arange(len(counts))).sum())
        if total <= capacity and capacity - total <= waste:
            options = [tuple(np.repeat(np.arange(len(others)), others).tolist())]
        for filling in reversed(options):
            items = (largest, *filling)
            free = capacity - sum(items)
            times = min(int(counts[x]) // items.count(x) for x in set(items))
            if free:
                times = min(times, waste // free)
            if times:
                after = counts.copy()
                for item in items:
                    after[item] -= times
                stack.append((after, waste - free * times, (items, times), entry))
    return None


def complete_bins(counts: np.ndarray, capacity: int, steps: int = 4000) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` items of each length into few bins of ``capacity``.

    Returns fillings with the number of bins that take them.  The search tries
    for the lower bound first, then for one bin more, and so on while that
    would beat the best-fit packing; each try looks at up to ``steps``
    fillings.  The packing always holds every item.
    """
    counts = np.asarray(counts, np.int64)
    best = _best_fit(counts, capacity)
    used, bound = sum(times for _, times in best), least_bins(counts, capacity)
    target, step = bound, 1
    while target < used:
        plan = _search(counts, capacity, target, steps)
        if plan is not None:
            return plan
        target, step = target + step, step * 2
    return best
