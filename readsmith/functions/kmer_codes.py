"""K-mers as whole numbers: two bits a letter, so that numbers sort like the texts.

All windows of a batch of reads are found at once with NumPy, inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longest k-mer that fits a signed 64-bit number.
MAX_K = 31
#: Bytes of reads whose windows are found together; a longer read is taken alone.
_SLICE = 1 << 16

_LETTERS = np.full(256, 4, np.uint8)
for _i, _pair in enumerate(("Aa", "Cc", "Gg", "Tt")):
    for _c in _pair:
        _LETTERS[ord(_c)] = _i


def kmer_text(code: Column, k: int) -> Column:
    """The letters of a k-mer's number."""
    return F.translate(F.lpad(F.conv(code.cast("string"), 10, 4), k, "0"), "0123", "ACGT")


def _windows(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Canonical codes of all windows of A, C, G and T, and where in ``data`` they start."""
    n = len(data) - k + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = _LETTERS[data]
    bad = np.concatenate([[0], np.cumsum(letters > 3, dtype=np.int32)])
    ok = (bad[k:] == bad[:-k]) & (np.arange(k, k + n) <= np.repeat(ends, lengths)[:n])
    step, size = letters.astype(np.int64) & 3, 1
    back, done = 3 - step, 0
    code = other = None
    while True:  # windows of 1, 2, 4, ... letters, put together to k
        if k & size:
            if code is None:
                code, other = step, back
            else:
                m = len(step) - done
                code, other = code[:m] << 2 * size | step[done:], other[:m] | back[done:] << 2 * done
            done += size
        if done == k:
            break
        step, back = step[:-size] << 2 * size | step[size:], back[:-size] | back[size:] << 2 * size
        size *= 2
    at = np.flatnonzero(ok)
    return np.minimum(code[at], other[at]), at


def canonical_codes(seqs: pa.Array, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Canonical k-mers of reads in any case, some reads at a time: codes, the index of the read, and the start in it.

    Windows with other letters than A, C, G and T are left out.  Starts count characters.
    """
    if not 0 < k <= MAX_K:
        raise ValueError(f"k must be between 1 and {MAX_K}")
    seqs = seqs.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(seqs.buffers()[1], np.int64)[seqs.offset:seqs.offset + len(seqs) + 1] if len(seqs) else np.zeros(1, np.int64)
    data = np.frombuffer(seqs.buffers()[2], np.uint8) if seqs.buffers()[2] is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(seqs):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE, "right")) - 1)
        begin = offsets[first]
        part, bounds = data[begin:offsets[last]], offsets[first:last + 1] - begin
        codes, at = _windows(part, bounds[1:], np.diff(bounds), k)
        row = np.repeat(np.arange(last - first), np.diff(bounds))[at]
        start = at - bounds[row]
        if len(part) and part.max() > 127:  # letters of several bytes count once
            chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
            start = chars[at] - chars[bounds[row]]
        yield codes, row + first, start
        first = last


def mixed(codes: np.ndarray) -> np.ndarray:
    """Well-mixed unsigned 64-bit hashes, different for different codes."""
    x = codes.astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)
