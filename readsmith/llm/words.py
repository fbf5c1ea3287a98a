"""Words of Arrow text columns as NumPy arrays: where they stand and what they hash to.

A column's texts lie end to end in one UTF-8 buffer, so a whole batch is cut
into words and hashed with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 4 << 20
_SEGMENT = 1 << 17
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

#: For each byte: itself with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that stand in words of digits, letters and anything beyond ASCII, after lower-casing.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Words:
    """``data``: lower-cased bytes; per word its first byte, its end, its document and a 64-bit hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    count: np.ndarray  # words of each document

    def text(self, i: int, j: int) -> list[str]:
        """Words ``i`` to ``j`` (exclusive)."""
        return [self.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.start[i:j].tolist(), self.end[i:j].tolist())]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``len + 1`` offsets into them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds about ``size`` bytes of ``text`` or a single row."""
    for batch in batches:
        at = 0
        _, offsets = utf8(batch.column(text))
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: For each length up to 8, the bytes of a 64-bit integer that a part so long takes up.
_TAKEN = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte on as an integer; zeros follow the last."""
    return np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def first_eight(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first eight bytes of each part; zeros stand for what a shorter part lacks."""
    return eights(data)[start] & _TAKEN[np.minimum(length, 8)]


def both_ends(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first and, of longer parts, the last eight bytes.  With the length they tell parts of up to 16 bytes apart."""
    last, longer = np.zeros(len(start), np.uint64), np.flatnonzero(length > 8)
    last[longer] = eights(data)[start[longer] + length[longer] - 8]
    return np.stack([first_eight(data, start, length), last])


class WordReader:
    """Cuts text columns into words whose bytes (after lower-casing A-Z) are all in ``inside``."""

    def __init__(self, inside: np.ndarray = ALPHANUMERIC):
        self._inside = inside
        self._up, self._down = _powers(_ODD, _SEGMENT), _powers(_INVERSE, _SEGMENT)

    def read(self, column: pa.Array) -> Words:
        data, offsets = utf8(column)
        data = LOWER[data[offsets[0]:offsets[-1]]]
        offsets = offsets - offsets[0]
        inside = self._inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its document
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        doc = np.searchsorted(offsets, start, "right") - 1
        return Words(data, start, end, doc, self.hashes(data, start, end), np.bincount(doc, minlength=len(offsets) - 1))

    def hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each word."""
        out, i = np.empty(len(start), dtype=np.uint64), 0
        while i < len(start):
            j = max(i + 1, int(np.searchsorted(end, start[i] + _SEGMENT, "right")))
            part, a, b = data[start[i]:end[j - 1]], start[i:j] - start[i], end[i:j] - start[i]
            if len(part) >= len(self._up):  # one very long word
                self._up, self._down = _powers(_ODD, 2 * len(part)), _powers(_INVERSE, 2 * len(part))
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum((part + np.uint64(1)) * self._up[:len(part)], out=total[1:])
            out[i:j] = (total[b] - total[a]) * self._down[a]
            i = j
        return mix(out)


def grams(words: Words, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word sequences from each word on, and which of them stay in one document."""
    count = len(words.start) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    h = np.full(count, (seed * 1_000_003 + n) & (2**64 - 1), dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(_ODD) + words.hash[i:i + count]
    return mix(h), words.doc[:count] == words.doc[n - 1:]
