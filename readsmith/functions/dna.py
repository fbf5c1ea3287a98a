"""Nucleotide expressions: reverse complement, canonical k-mers, mismatch counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reverse_complement(seq) -> Column:
    """Reverse complement: A<->T, C<->G; N and any other letter are kept."""
    return F.reverse(F.translate(_col(seq), "ACGT", "TGCA"))


def canonical_kmer(kmer) -> Column:
    """The smaller, in byte order, of a k-mer and its reverse complement."""
    kmer = _col(kmer)
    return F.least(kmer, reverse_complement(kmer))


def is_acgt(s) -> Column:
    """True when ``s`` is non-empty and made only of A, C, G and T."""
    s = _col(s)
    return (F.length(s) > 0) & (F.length(F.translate(s, "ACGT", "")) == 0)


def chars(s) -> Column:
    """The characters of ``s`` as an array (empty array for an empty string)."""
    s = _col(s)
    return F.when(F.length(s) == 0, F.array().cast("array<string>")).otherwise(F.split(s, ""))


def genome_mismatches(read, window) -> Column:
    """Positions where an upper-case read differs from a genome window.

    A position matches only when both letters are equal and the genome letter is
    A, C, G or T, so a read N or an ambiguous genome base is always a mismatch.
    Both strings must have the same length.
    """
    pairs = F.zip_with(chars(read), chars(window),
                       lambda x, y: (x != y) | ~y.isin("A", "C", "G", "T"))
    return F.size(F.filter(pairs, lambda m: m))


def sequence_differences(a, b) -> Column:
    """Positions where two equal-length upper-case reads differ; N differs from everything."""
    pairs = F.zip_with(chars(a), chars(b), lambda x, y: (x != y) | (x == "N"))
    return F.size(F.filter(pairs, lambda m: m))


def kmers(seq, k: int) -> Column:
    """Array of all length-``k`` windows of ``seq`` (empty when shorter than ``k``)."""
    seq = _col(seq)
    n = F.length(seq) - k
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), n), lambda i: seq.substr(i + 1, F.lit(k)))) \
        .otherwise(F.array().cast("array<string>"))
