"""Simple-8b coding of token ids: as many ids per 64-bit word as their widths allow.

The top four bits of a word select how many ids share the other sixty.  An id that
leaves no room for a neighbour escapes into a word of its own.  Ids are coded
in blocks of ``BLOCK``; each block starts a new word, so with the blocks' offsets any of them
can be read alone and all of them at once, selector by selector.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Ids per word for each selector; their width is 60 bits divided by it.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS


def _shifts(selector: int) -> np.ndarray:
    return (np.arange(COUNTS[selector]) * WIDTHS[selector]).astype(np.uint64)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ids below 2**60: the words, and where each block begins among them."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    grid = np.zeros((blocks, BLOCK + 60), dtype=np.uint64)
    full = len(ids) // BLOCK
    grid[:full, :BLOCK] = ids[:full * BLOCK].reshape(full, BLOCK)
    grid[full:, :len(ids) - full * BLOCK] = ids[full * BLOCK:]
    flat = grid.ravel()
    best = np.zeros(len(flat), dtype=np.uint8)  # the selector that takes most ids from a position on
    largest, width = flat, 1
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        while width < count:
            step = min(width, count - width)
            largest, width = np.maximum(largest[:-step], largest[step:]), width + step
        fits = largest < np.uint64(1 << bits)
        if not fits.any():
            break
        best[:len(fits)][fits] = selector
    length = np.full(blocks, BLOCK)
    length[full:] = len(ids) - full * BLOCK
    at, row = np.zeros(blocks, dtype=np.int64), np.arange(blocks) * (BLOCK + 60)
    starts, selectors, live = [], [], []
    while (inside := at < length).any():
        chosen = best[row + np.minimum(at, BLOCK)]
        starts.append(row + at)
        selectors.append(chosen)
        live.append(inside)
        at = at + np.where(inside, COUNTS[chosen], 0)
    mask = np.array(live).T
    start, selector = np.array(starts).T[mask], np.array(selectors).T[mask]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector).tolist():
        of = np.flatnonzero(selector == s)
        words[of] |= np.bitwise_or.reduce(flat[start[of, None] + np.arange(COUNTS[s])] << _shifts(s), axis=1)
    return words, np.concatenate([[0], np.cumsum(mask.sum(axis=1))[:-1]]).astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids behind ``words``."""
    if not count:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.repeat(np.arange(len(offsets)), np.diff([*offsets, len(words)]))
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    start = before - before[offsets][block] + block * (BLOCK + 60)
    grid = np.zeros(len(offsets) * (BLOCK + 60), dtype=np.uint64)
    for s in np.unique(selector).tolist():
        of = np.flatnonzero(selector == s)
        grid[start[of, None] + np.arange(COUNTS[s])] = (words[of, None] >> _shifts(s)) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return grid.reshape(len(offsets), BLOCK + 60)[:, :BLOCK].ravel()[:count]
