"""Simple-8b: integers packed into 64-bit words.

The top four bits of a word, its selector, say how many values follow and how
many bits each has.  Selector 15 is an escape: the next word holds one value
too large for 60 bits.  Values are coded in blocks that begin at a word of
their own, so blocks can be coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 1024
_TAKES = np.array([*COUNTS, 0, 1])


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs most values from there on."""
    chosen = np.full(widths.shape, ESCAPE, np.uint8)
    spans = {1: widths}
    reach = 1
    while 2 * reach <= COUNTS[0]:
        wide = spans[reach].copy()
        wide[:, :-reach] = np.maximum(wide[:, :-reach], spans[reach][:, reach:])
        reach *= 2
        spans[reach] = wide
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        half = 1 << (count.bit_length() - 1)
        most = spans[half].copy()
        if count > half:
            most[:, :half - count] = np.maximum(most[:, :half - count], spans[half][:, count - half:])
        chosen[most <= BITS[selector]] = selector
    return chosen


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the coded values, and the word at which each block starts."""
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grid = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:len(values)] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    chosen = _selectors(np.maximum(np.frexp(grid.astype(np.float64))[1], 1).astype(np.uint8))
    stops = np.full(blocks, BLOCK)
    stops[-1] = len(values) - (blocks - 1) * BLOCK
    lanes, at, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(lanes):
        selector = chosen[lanes, at]
        steps.append((lanes, at, selector))
        at = at + _TAKES[selector]
        open_ = at < stops[lanes]
        lanes, at = lanes[open_], at[open_]
    lane, at, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(lane, kind="stable")
    lane, at, selector = lane[order], at[order], selector[order]
    place = np.cumsum(1 + (selector == ESCAPE)) - 1 - (selector == ESCAPE)
    words = np.zeros(len(selector) + int((selector == ESCAPE).sum()), np.uint64)
    for s, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        own = np.flatnonzero(selector == s)
        if len(own):
            taken = grid[lane[own, None], at[own, None] + np.arange(count)]
            shifted = taken << (np.arange(count) * bits).astype(np.uint64)
            words[place[own]] = np.bitwise_or.reduce(shifted, axis=1) | np.uint64(s << 60)
    own = np.flatnonzero(selector == ESCAPE)
    words[place[own]] = np.uint64(ESCAPE << 60)
    words[place[own] + 1] = grid[lane[own], at[own]]
    return words, place[np.searchsorted(lane, np.arange(blocks))]


def decode(words: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values behind ``words``; ``starts`` as ``encode`` gave them.

    Any run of whole blocks can be decoded alone, with starts relative to it.
    """
    out = np.zeros(total, np.uint64)
    if not total:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    # An escaped value may look like an escape, so runs of them alternate.
    marks = np.flatnonzero(selector == ESCAPE)
    if len(marks):
        new = np.ones(len(marks), bool)
        new[1:] = np.diff(marks) > 1
        first = np.maximum.accumulate(np.where(new, np.arange(len(marks)), 0))
        own = marks[(np.arange(len(marks)) - first) % 2 == 0]
        raw[own + 1] = True
    takes = np.where(raw, 0, _TAKES[selector])
    before = np.cumsum(takes) - takes
    block = np.searchsorted(starts, np.arange(len(words)), "right") - 1
    inside = before - before[starts][block]
    target, end = block * BLOCK + inside, np.minimum((block + 1) * BLOCK, total)
    for s, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        own = np.flatnonzero((selector == s) & ~raw)
        if len(own):
            values = (words[own, None] >> (np.arange(count) * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
            places = target[own, None] + np.arange(count)
            valid = places < end[own, None]
            out[places[valid]] = values[valid]
    own = np.flatnonzero((selector == ESCAPE) & ~raw)
    out[target[own]] = words[own + 1]
    return out
