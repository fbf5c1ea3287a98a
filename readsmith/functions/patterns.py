"""Regular-expression helpers for sets of quality characters."""

from __future__ import annotations

# Default bad-score set of the original trimmer: Phred+33 scores 0 to 5.
DEFAULT_BAD_SCORES = "!\"#$%&"


def unique_chars(chars: str) -> list[str]:
    """Characters of ``chars`` in first-seen order, without repeats."""
    seen: list[str] = []
    for ch in chars:
        if ch not in seen:
            seen.append(ch)
    return seen


def char_class(chars: str, negate: bool = False) -> str:
    """A Java regex character class matching exactly the given characters.

    Every character is written as ``\\x{H..}`` so that ``]``, ``^``, ``-``, ``\\``
    and ``&`` (an operator inside Java classes) are taken literally.
    """
    body = "".join("\\x{%X}" % ord(ch) for ch in unique_chars(chars))
    return "[" + ("^" if negate else "") + body + "]"
