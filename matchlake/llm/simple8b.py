"""Simple-8b coding: unsigned integers packed into 64-bit words, with array operations throughout.

The top four bits of a word select how many values it holds and how wide they are.
Values are coded in blocks that start at a recorded word, so any block can be read alone.
A value of more than 60 bits is an escape: its word holds its index in a list of full values.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value for selectors 1 to 14.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
COUNTS = np.array([0, *(c for c, _ in SELECTORS), 1], np.int64)
BLOCK = 1024


def widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    high = values >> np.uint64(32)
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return (np.where(high > 0, np.frexp(high.astype(np.float64))[1] + 32, low) if high.any() else low).astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block of ``BLOCK`` values, and the escaped values."""
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    bits = widths(grid)

    # The widest value among the next n, for every position; then the selector that packs most.
    chosen = np.where(bits[:, :BLOCK] > 60, np.uint8(ESCAPE), np.uint8(len(SELECTORS)))
    widest, reach = bits, 1
    for selector, (count, width) in reversed(list(enumerate(SELECTORS, 1))):
        while reach < count:
            step = min(reach, count - reach)
            moved = np.zeros_like(widest)
            moved[:, :-step] = widest[:, step:]
            widest, reach = np.maximum(widest, moved), reach + step
        np.putmask(chosen, widest[:, :BLOCK] <= width, np.uint8(selector))

    # All blocks step from word to word together.
    lanes, at, rows, starts = np.arange(blocks), np.zeros(blocks, np.int64), [], []
    sizes = np.full(blocks, BLOCK)
    if blocks:
        sizes[-1] = len(values) - (blocks - 1) * BLOCK
    while len(lanes):
        rows.append(lanes)
        starts.append(at)
        at = at + COUNTS[chosen[lanes, at]]
        going = at < sizes[lanes]
        lanes, at = lanes[going], at[going]
    row = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    order = np.lexsort([start, row])
    row, start = row[order], start[order]

    selected = chosen[row, start]
    words = selected.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(SELECTORS, 1):
        here = np.flatnonzero(selected == selector)
        for k in range(count if len(here) else 0):
            words[here] |= grid[row[here], start[here] + k] << np.uint64(k * width)
    escaped = np.flatnonzero(selected == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(row, np.arange(blocks)), grid[row[escaped], start[escaped]]


def decode(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values coded in ``words``; ``offsets`` holds the first word of each block."""
    selected = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selected])
    begins = ends - COUNTS[selected]
    # The last word of a block may hold padding, which is left out.
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    starts = begins - begins[offsets][block] + block * BLOCK if len(words) else begins
    out = np.zeros(len(offsets) * BLOCK + 60, np.uint64)
    limit = (block + 1) * BLOCK
    for selector, (count, width) in enumerate(SELECTORS, 1):
        here = np.flatnonzero(selected == selector)
        mask = np.uint64((1 << width) - 1)
        for k in range(count if len(here) else 0):
            at = starts[here] + k
            inside = at < limit[here]
            out[at[inside]] = (words[here[inside]] >> np.uint64(k * width)) & mask
    escaped = np.flatnonzero(selected == ESCAPE)
    out[starts[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:total]
