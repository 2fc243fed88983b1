"""Choose which lengths share a sequence, so that all pieces fit into as few sequences as possible.

A pattern is a set of lengths that fit together.  How often to use each pattern is a linear program
over the histogram of lengths: use as few patterns as possible while every length is covered as
often as it occurs.  It is solved by multiplicative weights: lengths that patterns cover too often
become cheaper and scarce ones dearer, and at each set of prices a knapsack program finds the most
valuable pattern around every length.  The driver only ever sees one count for each length.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: Share of the pieces that the first prices cover, its growth each time that prices are set anew, and how
#: strongly prices follow the covering.  Slower growth gives better patterns in more time.
FIRST_GOAL = 0.001
GROWTH = 1.02
RATE = 1.0

Pattern = tuple[int, ...]


def best_fillings(prices: np.ndarray) -> np.ndarray:
    """For each room, a length of the most valuable set that fits into it; 0 where none does.

    ``prices`` has the value of every length from 0 on, which is 0 for lengths that don't occur.
    """
    value, chosen = np.zeros(len(prices)), np.zeros(len(prices), dtype=np.int64)
    for room in range(1, len(prices)):
        # The last length of the set, and the best set for the room that it leaves.
        values = prices[1 : room + 1] + value[room - 1 :: -1]
        best = int(values.argmax())
        if values[best] > value[room - 1]:
            value[room], chosen[room] = values[best], best + 1
        else:
            value[room], chosen[room] = value[room - 1], chosen[room - 1]
    return chosen


def pattern_around(length: int, chosen: np.ndarray) -> Pattern:
    """The most valuable pattern that holds ``length``, longest first."""
    pattern, room = [length], len(chosen) - 1 - length
    while chosen[room]:
        pattern.append(int(chosen[room]))
        room -= pattern[-1]
    return tuple(sorted(pattern, reverse=True))


def fractional_patterns(counts: np.ndarray) -> dict[Pattern, float]:
    """Patterns and how often to use each, in fractions, so that every length is covered.

    ``counts`` has the number of pieces of each length from 0 to that of a sequence.  Prices start
    in proportion to the lengths.  At each set of prices the covering grows by a small part, so that
    a length covered too often early on is passed over until the others have caught up.
    """
    lengths = np.flatnonzero(counts)
    at_first = np.where(counts > 0, np.arange(len(counts)) / len(counts), 0.0)
    # Slightly uneven prices decide between sets of equal value, each time differently.
    uneven = np.random.default_rng(0)
    covered, found = np.zeros(len(counts)), defaultdict(float)
    share = FIRST_GOAL
    while len(lengths):
        share = min(1.0, share * GROWTH)
        excess = np.zeros(len(counts))
        excess[lengths] = np.maximum(covered[lengths] / (share * counts[lengths]) - 1, 0)
        prices = at_first * np.exp(-RATE * np.minimum(excess, 50)) * (1 + 0.001 * uneven.random(len(counts)))
        chosen = best_fillings(prices)
        for length in lengths[::-1].tolist():
            missing = share * counts[length] - covered[length]
            if missing > 0:
                pattern = pattern_around(length, chosen)
                times = missing / pattern.count(length)
                found[pattern] += times
                for other in pattern:
                    covered[other] += times
        if share == 1.0:
            break
    return found


def best_fit(counts: np.ndarray, started: Counter[Pattern]) -> Counter[Pattern]:
    """Put each length, longest first, where it leaves the least room; ``started`` sequences come first."""
    size = len(counts) - 1
    packs: list[Counter[Pattern]] = [Counter() for _ in counts]  # by room
    for pattern, count in started.items():
        packs[size - sum(pattern)][pattern] += count
    some = bytearray(map(bool, packs))
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = some.find(1, length)
            # Without room anywhere, pieces go into new sequences.
            pattern, count = packs[room].popitem() if room >= 0 else ((), left)
            room = room if room >= 0 else size
            each = min(room // length, left)
            used = min(count, left // each)
            if pattern and count > used:
                packs[room][pattern] = count - used
            packs[room - each * length][pattern + (length,) * each] += used
            some[room], some[room - each * length] = bool(packs[room]), True
            left -= used * each
    found: Counter[Pattern] = Counter()
    for pack in packs:
        found.update(pack)
    return found


def choose_patterns(histogram: dict[int, int], size: int) -> Counter[Pattern]:
    """Patterns of lengths that share a sequence, and how many sequences use each.

    ``histogram`` has the number of pieces by length, from 1 to ``size``.  Where the fractional
    solution covers a length more than once, its patterns are used less.  Fractions of patterns that
    start with the same lengths are added up and rounded together.  Best fit places what is left.
    """
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    fractions = fractional_patterns(counts)
    covered = np.zeros(size + 1)
    for pattern, times in fractions.items():
        for length in pattern:
            covered[length] += times
    found: Counter[Pattern] = Counter()
    left, due = counts.copy(), 0.0
    for pattern, times in sorted(fractions.items(), reverse=True):
        parts = Counter(pattern)
        due += times * min(counts[length] / covered[length] for length in parts)
        used = min(int(due), *(int(left[length]) // each for length, each in parts.items()))
        if used:
            found[pattern] = used
            due -= used
            for length, each in parts.items():
                left[length] -= used * each
    return best_fit(left, found)
