"""Quality-string expressions: decoding Phred characters to integer scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readsmith.functions.dna import chars


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def codes(phred) -> Column:
    """Code points of the characters of ``phred`` as ``array<int>``."""
    return F.transform(chars(phred), lambda c: F.ascii(c))


def scores(phred, offset) -> Column:
    """Decoded quality values ``code(c) - offset`` as ``array<int>``."""
    off = _col(offset) if not isinstance(offset, int) else F.lit(offset)
    return F.transform(chars(phred), lambda c: F.ascii(c) - off)


def score_sum(phred, offset) -> Column:
    """Sum of decoded quality values of ``phred`` (0 for an empty string)."""
    return F.aggregate(scores(phred, offset), F.lit(0).cast("long"), lambda acc, q: acc + q)


def detect_offset(min_char, max_char) -> Column:
    """Encoding guess from the extreme characters: 33 below ';', 64 above 'J', else NULL."""
    min_char, max_char = _col(min_char), _col(max_char)
    return F.when(min_char < 59, F.lit(33)).when(max_char > 74, F.lit(64)).cast("int")
