"""Token ids of whole texts, exactly as the tokenizers library gives them, at corpus speed.

Byte-level BPE splits a text into pieces before it merges bytes.  A blank followed by something
other than white space always begins a new piece, whatever stands before it; so do a line feed
after a visible character, what is visible after such a line feed, and a full stop or comma after a letter or digit.  A text may be cut there and its parts
encoded on their own.  Most parts (words) come up again and again: each is
encoded by the library once and its ids are then looked up by its hash, a batch at a time.
Every part found is compared with the one that was encoded; where two share a hash, the library encodes the whole text.

Texts above ``CHUNK`` characters are encoded in overlapping chunks instead.
Both chunks of an overlap report where their tokens begin.  A position where
both have a token boundary in front of a blank that begins a word is a proven
piece boundary: from there on the two encodings are the same text read from
the same state.  The ids are spliced there.  If an overlap holds no such
position, it is widened until one is found or the text ends.
"""

from __future__ import annotations

import os
import sys
from types import ModuleType

import numpy as np
import pyarrow as pa

from readsmith.llm.words import ALPHANUMERIC, WordReader, both_ends, eights, first_eight, utf8

CHUNK = 1 << 16
OVERLAP = 256
#: Slots of the table of known parts; it starts afresh when half of them are taken.
SLOTS = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: Also the first bytes of white space beyond ASCII.
_MAYBE_SPACE = _SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER_OR_DIGIT = ALPHANUMERIC.copy()
_LETTER_OR_DIGIT[65:91] = True
_LETTER_OR_DIGIT[128:] = False


#: What a byte can do for a cut.  After it: line feed 1, full stop or comma 2, surely visible 4.  Before it: the byte that each
#: of these needs there, times 16: visible ASCII, a letter or digit, a blank.
_ROLE = np.zeros(256, dtype=np.uint8)
_ROLE[10] |= 1
_ROLE[[44, 46]] |= 2
_ROLE[~_MAYBE_SPACE] |= 4
_ROLE[:128][~_SPACE[:128]] |= 16
_ROLE[_LETTER_OR_DIGIT] |= 32
_ROLE[32] |= 64


def part_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text surely begin a new piece."""
    starts, role = np.zeros(len(data), dtype=bool), _ROLE[data]
    met = role[1:] & (role[:-1] >> 4)
    starts[1:] = (met & 3) != 0
    starts[:-1] |= (met & 4) != 0
    starts[2:] |= (met[:-1] & (role[2:] >> 2) & 1) != 0
    return starts


def _bytes_of(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of all parts end to end."""
    return data[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]


class _Pool:
    """An array that grows at its end."""

    def __init__(self, kind: str):
        self.data, self.used = np.zeros(1 << 20, kind), 0

    def add(self, values: np.ndarray) -> int:
        """Append ``values``; returns where they begin."""
        at, self.used = self.used, self.used + len(values)
        if self.used > len(self.data):
            self.data = np.concatenate([self.data, np.zeros(max(len(self.data), len(values)), self.data.dtype)])
        self.data[at:self.used] = values
        return at


class PartTable:
    """Ids by the hash of a part: a hash table in NumPy arrays."""

    def __init__(self):
        self.key, self.entry, self.size = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32), 0
        self.start, self.count, self.ids = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64), _Pool("<u4")
        self.ends, self.length = np.zeros((2, SLOTS), np.uint64), np.zeros(SLOTS, np.int64)
        self.text_start, self.text = np.zeros(SLOTS, np.int64), _Pool("u1")  # of parts above 16 bytes

    def find(self, h: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        out, at = np.full(len(h), -1), np.arange(len(h))
        slot = (h & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(at):
            key = self.key[slot]
            hit = key == h[at]
            out[at[hit]] = self.entry[slot[hit]]
            go = ~hit & (key != 0)
            at, slot = at[go], (slot[go] + 1) & (SLOTS - 1)
        return out

    def add(self, h: np.ndarray, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, at: np.ndarray, length: np.ndarray) -> None:
        """Add distinct new hashes with their ids end to end; ``at`` and ``length`` say where the parts stand in ``data``."""
        entry = np.arange(self.size, self.size + len(h))
        self.start[entry], self.count[entry] = self.ids.add(ids) + np.cumsum(counts) - counts, counts
        self.ends[:, entry], self.length[entry] = both_ends(data, at, length), length
        more = np.where(length > 16, length, 0)
        self.text_start[entry] = self.text.add(_bytes_of(data, at, more)) + np.cumsum(more) - more
        self.size += len(h)
        slot = (h & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(h):
            free = self.key[slot] == 0
            self.key[slot[free]] = h[free]
            won = free & (self.key[slot] == h)
            self.entry[slot[won]] = entry[won]
            h, entry, slot = h[~won], entry[~won], (slot[~won] + 1) & (SLOTS - 1)

    def differ(self, found: np.ndarray, data: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Which parts of ``data`` aren't the bytes behind the entries that their hashes led to."""
        out = (self.length[found] != length) | (self.ends[0, found] != first_eight(data, at, length))
        rows = np.flatnonzero(~out & (length > 8))
        out[rows] = self.ends[1, found[rows]] != eights(data)[at[rows] + length[rows] - 8]
        rows = rows[~out[rows] & (length[rows] > 16)]
        if len(rows):
            n = length[rows]
            unlike = _bytes_of(data, at[rows], n) != _bytes_of(self.text.data, self.text_start[found[rows]], n)
            out[rows] = np.add.reduceat(unlike, np.cumsum(n) - n, dtype=np.int64) > 0
        return out


class Encoder:
    """Ids of texts under one byte-level BPE file."""

    def __init__(self, content: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tok = Tokenizer.from_str(content)
        added = self._tok.get_added_tokens_decoder()
        self._added = [t.content.encode() for t in added.values()]
        self._chunk, self._overlap = chunk, overlap
        self._known, self._reader = PartTable(), WordReader()
        #: Bytes of text behind each id: in byte-level BPE one symbol of a token stands for one byte.
        vocab = self._tok.get_vocab(with_added_tokens=False)
        self._width = np.zeros(max([*vocab.values(), *added], default=0) + 1, dtype=np.int64)
        for token, i in vocab.items():
            self._width[i] = len(token)

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        return self.many(pa.array([text]))[0]

    def many(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text of an Arrow column; a null is an empty text."""
        data, offsets = utf8(column)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        apart = np.diff(offsets) > self._chunk  # in chunks; or whole, as an added token changes how blanks before it split
        whole = data.tobytes()
        for token in self._added:
            at = whole.find(token)
            while at >= 0:
                apart[np.searchsorted(offsets, at, "right") - 1] = True
                at = whole.find(token, at + 1)
        starts = part_starts(data)
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(data))
        if apart.any():
            near = ~apart[np.searchsorted(offsets, start, "right") - 1]
            start, end = start[near], end[near]
        found = self._find(data, start, end, self._reader.hashes(data, start, end))
        clash = self._known.differ(found, data, start, end - start)
        apart[np.searchsorted(offsets, start[clash], "right") - 1] = True
        count = self._known.count[found]
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = self._known.ids.data[np.repeat(self._known.start[found] - upto[:-1], count) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(start, offsets)].tolist()
        return [self._long(whole[offsets[i]:offsets[i + 1]].decode()) if far else ids[cuts[i]:cuts[i + 1]] for i, far in enumerate(apart.tolist())]

    def _find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, h: np.ndarray) -> np.ndarray:
        """The entry of each part in the table; the library encodes those not seen before."""
        found = self._known.find(h)
        missing = np.flatnonzero(found < 0)
        if not len(missing):
            return found
        if self._known.size + len(missing) > SLOTS // 2 and self._known.size:
            self._known = PartTable()
            return self._find(data, start, end, h)
        new, first = np.unique(h[missing], return_index=True)
        if len(new) > SLOTS // 2:
            raise ValueError("too many different words in one batch")
        at, to = start[missing[first]], end[missing[first]]
        parts = [data[a:b].tobytes() for a, b in zip(at.tolist(), to.tolist())]
        words = np.array([len(p) > 1 and p[0] == 32 and not _MAYBE_SPACE[p[1]] for p in parts])
        visible = np.array([p[0] not in b" \n" and not (p[:4].decode("utf-8", "ignore")[:1].isspace() or p.decode()[-1].isspace()) for p in parts])
        # Words with their blank, and visible parts on a line each, begin pieces wherever they stand: many go in one text.
        for which, lead in ((words, b""), (visible, b"\n")):
            rows = np.flatnonzero(which)
            for i in range(0, len(rows), 2000):
                some = rows[i:i + 2000]
                ids = np.frombuffer(self._library(b"".join([lead + parts[j] for j in some]).decode()), dtype="<u4")
                ends = np.searchsorted(np.cumsum(self._width[ids]), np.cumsum(to[some] - at[some] + len(lead))) + 1
                counts = np.diff(ends, prepend=0)
                if lead:
                    ids, counts = np.delete(ids, ends - counts), counts - 1
                self._known.add(new[some], ids, counts, data, at[some], (to - at)[some])
        rest = np.flatnonzero(~words & ~visible)
        ids = [np.frombuffer(self._library(parts[j].decode()), dtype="<u4") for j in rest]
        if ids:
            self._known.add(new[rest], np.concatenate(ids), np.array([len(x) for x in ids]), data, at[rest], (to - at)[rest])
        return self._known.find(h)

    def _library(self, text: str) -> bytes:
        return np.array(self._tok.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text[start:end]`` and the position in ``text`` where each begins."""
        e = self._tok.encode(text[start:end], add_special_tokens=False)
        at = np.fromiter((o[0] for o in e.offsets), dtype=np.int64, count=len(e.ids))
        return np.array(e.ids, dtype="<u4"), at + start

    def _long(self, text: str) -> np.ndarray:
        """Ids of a text with added tokens, or of a long one, chunk by chunk."""
        if len(text) <= self._chunk:
            return np.frombuffer(self._library(text), dtype="<u4")
        done: list[np.ndarray] = []
        start, end = 0, min(self._chunk, len(text))
        ids, at = self._encode(text, start, end)
        while end < len(text):
            overlap = self._overlap
            while True:
                begin = max(start, end - overlap)
                stop = min(begin + self._chunk + overlap, len(text))
                more, there = self._encode(text, begin, stop)
                splice = self._common_boundary(text, at, there, begin, end)
                if splice is not None:
                    done.append(ids[: np.searchsorted(at, splice)])
                    keep = np.searchsorted(there, splice)
                    ids, at, start, end = more[keep:], there[keep:], splice, stop
                    break
                if begin == start:  # no boundary in the whole chunk: read it again, twice as long
                    end = min(start + 2 * (end - start), len(text))
                    ids, at = self._encode(text, start, end)
                    if end == len(text):
                        break
                overlap *= 2
        return np.concatenate([*done, ids])

    def _common_boundary(self, text: str, a: np.ndarray, b: np.ndarray, begin: int, end: int) -> int | None:
        """The first position past ``begin`` where both chunks start a word at a single blank, or None."""
        added = [t.decode() for t in self._added]
        for p in np.intersect1d(a[np.searchsorted(a, begin + 1):], b[: np.searchsorted(b, end - 1)]).tolist():
            if text[p] == " " and not text[p + 1].isspace() and not text[p - 1].isspace() and not any(text.startswith(t, p + 1) for t in added):
                return p
        return None


def shared_encoder(content: str) -> Encoder:
    """The encoder of this Python process for a file's ``content``.

    A worker process serves many tasks, and the parts looked up for one serve the next.  They are kept as a module,
    because all other state comes anew with each task.
    """
    kept = vars(sys.modules.setdefault("_readsmith_encoders", ModuleType("_readsmith_encoders")))
    if kept.get("content") != content:
        kept.update(content=content, encoder=Encoder(content))
    return kept["encoder"]


def tokenizer_file(folder: str | None, name: str) -> str:
    """Contents of the tokenizer file ``name`` in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
