"""A run-length index of short, repetitive texts: a compressed Burrows-Wheeler transform.

The transform of a repetitive collection has long runs of one letter, so it is kept as run
heads with their places.  Suffixes that agree in their first ``length`` bytes are neighbours
in its order; the end of each such stretch is sampled with the earliest place where it occurs.
"""

from __future__ import annotations

import numpy as np

SEPARATORS = 256


def suffix_ranks(letters: np.ndarray, longest: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every suffix, and whether its first ``length`` letters equal those of the suffix before it in order.

    The compared length doubles until no two suffixes can be equal.
    """
    n, base = len(letters), int(letters.max(initial=0)) + 2
    reach, keys = 1, letters + 1
    while reach < length // 2 and base ** (2 * reach) < 1 << 62:
        after = np.zeros(n, np.int64)
        after[:-reach] = keys[reach:]
        keys, reach = keys * base**reach + after, 2 * reach
    ranks, part = None, None
    while True:
        if ranks is not None:
            after = np.zeros(n, np.int64)
            after[:-reach] = ranks[reach:] + 1
            keys, reach = ranks * (n + 1) + after, 2 * reach
        order = np.argsort(keys)
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if reach <= length:
            # Two stretches of this reach, the second ending where the string does, cover it.
            part, shift = ranks, length - reach
        if reach > longest or reach >= n or ranks[order[-1]] == n - 1:
            break
    left, right = order[:-1], order[1:]
    same = np.zeros(n, bool)
    close = np.flatnonzero((part[left] == part[right]) & (np.maximum(left, right) + length <= n))
    same[close + 1] = part[left[close] + shift] == part[right[close] + shift]
    return ranks, same


class RunIndex:
    """Index of ``texts`` (in order of precedence) for matches of at least ``length`` bytes."""

    def __init__(self, texts: list[bytes], length: int):
        self.sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(self.sizes + 1) - 1
        letters = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64)
        letters[ends] = SEPARATORS + np.arange(len(texts))
        ranks, shared = suffix_ranks(letters, int(self.sizes.max(initial=0)) + 1, length)
        order = np.empty(len(ranks), np.int64)
        order[ranks] = np.arange(len(ranks))

        before = letters[order - 1]
        self.starts = np.flatnonzero(np.diff(before, prepend=-1))
        heads = before[self.starts]
        lengths = np.diff(np.append(self.starts, len(before)))
        # Rows that start with a letter keep the order of the rows it precedes.
        by_letter = np.argsort(heads, kind="stable")
        self.leads_to = np.empty(len(heads), np.int64)
        self.leads_to[by_letter] = np.cumsum(lengths[by_letter]) - lengths[by_letter]

        self.matches = np.flatnonzero(~shared)
        self.earliest = np.minimum.reduceat(order, self.matches)
        self.ends = ends

    def repeats(self) -> list[np.ndarray]:
        """For each text, the starts of its ``length``-byte strings that also start earlier.

        All texts are streamed backwards together, one letter a step: the run that holds a
        suffix's row gives the row of the suffix one letter longer, and that row's matching
        stretch tells where the string occurs first.
        """
        lanes = np.arange(len(self.sizes))
        rows = int(self.sizes.sum()) + lanes
        places, found = self.ends.copy(), []
        while True:
            going = places[lanes] > self.ends[lanes] - self.sizes[lanes]
            lanes, rows = lanes[going], rows[going]
            if not len(lanes):
                break
            run = np.searchsorted(self.starts, rows, side="right") - 1
            rows = self.leads_to[run] + rows - self.starts[run]
            places[lanes] -= 1
            match = np.searchsorted(self.matches, rows, side="right") - 1
            late = self.earliest[match] < places[lanes]
            found.append(np.stack([lanes[late], places[lanes[late]]]))
        lane, place = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        order = np.lexsort([place, lane])
        lane, place = lane[order], place[order] - (self.ends - self.sizes)[lane[order]]
        return np.split(place, np.searchsorted(lane, np.arange(1, len(self.sizes))))
