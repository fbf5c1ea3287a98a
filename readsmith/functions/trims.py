"""Trim expressions over ``seq`` and ``phred`` columns.

Two families:

* **compat** reproduces the original trimmer value for value, quirks included:
  the trailing trim cuts at the smallest *first* position of each bad character,
  ignoring a character whose first copy sits at position 0; the leading trim
  drops ``h + 1`` bases after the last bad score and pads ``h`` spaces.
* **standard** keeps the longest prefix (or suffix) of ``phred`` free of bad
  characters and cuts ``seq`` and ``phred`` together, giving valid FASTQ.

All builders return Columns of built-in functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readsmith.functions.patterns import DEFAULT_BAD_SCORES, char_class, unique_chars


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compat_trailing_cut(seq, phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """Number of bases the compat trailing trim keeps."""
    seq, phred = _col(seq), _col(phred)
    firsts = [F.nullif(F.greatest(F.instr(phred, ch) - 1, F.lit(0)), F.lit(0)) for ch in unique_chars(bad)]
    cut = F.least(F.length(seq), *firsts) if firsts else F.length(seq)
    return F.when(phred.isNotNull(), cut)


def compat_trailing(seq, phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """Compat trailing trim: ``seq[:cut]``; NULL when either input is NULL."""
    return prefix(seq, compat_trailing_cut(seq, phred, bad))


def last_bad_index(phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """0-based index of the last bad character, or 0 when there is none."""
    phred = _col(phred)
    if not bad:
        return F.when(phred.isNotNull(), F.lit(0))
    return F.length(F.regexp_extract(phred, "(?s)^(.*)" + char_class(bad), 1))


def compat_leading(seq, phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """Compat leading trim: ``h`` spaces followed by ``seq[h+1:]``."""
    seq = _col(seq)
    h = last_bad_index(phred, bad)
    return F.concat(F.repeat(F.lit(" "), h), seq.substr(h + 2, F.lit(1 << 30)))


def standard_prefix_len(phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """Length of the longest prefix of ``phred`` without a bad character."""
    phred = _col(phred)
    if not bad:
        return F.length(phred)
    return F.length(F.regexp_extract(phred, "(?s)^" + char_class(bad, negate=True) + "*", 0))


def standard_suffix_len(phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """Length of the longest suffix of ``phred`` without a bad character."""
    phred = _col(phred)
    if not bad:
        return F.length(phred)
    return F.length(phred) - F.length(F.regexp_extract(phred, "(?s)^.*" + char_class(bad), 0))


def prefix(s, n) -> Column:
    """First ``n`` characters of ``s``."""
    return _col(s).substr(F.lit(1), _col(n))


def suffix(s, n) -> Column:
    """Last ``n`` characters of ``s`` (empty when ``n`` is 0)."""
    s, n = _col(s), _col(n)
    return s.substr(F.length(s) - n + 1, n)


def after_last_bad(s, phred, bad: str = DEFAULT_BAD_SCORES) -> Column:
    """Characters of ``s`` after the position of the last bad score in ``phred`` (positions aligned)."""
    s, phred = _col(s), _col(phred)
    start = F.length(phred) - standard_suffix_len(phred, bad) + 1
    return s.substr(start, F.lit(1 << 30))
