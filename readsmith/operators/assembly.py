"""Assemble reads into longer sequences without a reference genome.

Frequent k-mers, which are unlikely to be read errors, form a graph: two are joined where one follows the other and
nothing else could stand in the place of either.  Joined k-mers form chains without branches.

Chains are merged in rounds.  Each piece of a chain turns to one of its open ends, the one with the smaller hash, and
is shuffled there; two pieces that turn to the same end become one.  About a third of the open ends close in
each round, so the rows to shuffle dwindle quickly, and a merged piece carries one letter for each k-mer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.functions import ship_with_udfs
from readsmith.functions.dna import canonical_kmer, reverse_complement
from readsmith.tables import checkpointed

ship_with_udfs(__name__)


def _head(seq: Column | str, n: int) -> Column:
    return F.substring(seq, 1, n)


def _tail(seq: Column | str, n: int) -> Column:
    return F.substring(seq, -n, n)


def graph_pieces(kmers: DataFrame, k: int) -> DataFrame:
    """Each k-mer as a piece of a chain: ``seq, total, left, right``; the last two tell whether that end is joined to another.

    ``kmers`` holds distinct canonical k-mers and their ``occurrences``.
    """
    ends = kmers.select("kmer", F.explode(F.array(
        F.struct(F.lit(False).alias("right"), _head("kmer", k - 1).alias("end")), F.struct(F.lit(True).alias("right"), _tail("kmer", k - 1).alias("end")))).alias("e"))
    ends = ends.select("kmer", "e.*").withColumn("at", canonical_kmer("end"))
    # Read so that the end equals its canonical form, a k-mer either stops there or starts there.
    stops = F.col("right") == (F.col("end") == F.col("at"))
    met = ends.where(F.col("end") != reverse_complement("end")).groupBy("at").agg(  # an end that is its own complement joins a k-mer to itself
        F.count_if(stops).alias("stopping"), F.count_if(~stops).alias("starting"),
        F.min(F.struct("kmer", "right")).alias("a"), F.max(F.struct("kmer", "right")).alias("b"))
    joined = met.where("stopping = 1 and starting = 1 and a.kmer != b.kmer").select(F.inline(F.array("a", "b")))
    marks = joined.select("kmer", F.lit(None).cast("long").alias("total"), (~F.col("right")).alias("left"), "right")
    none = F.lit(False)
    return kmers.select("kmer", F.col("occurrences").alias("total"), none.alias("left"), none.alias("right")).unionByName(marks) \
        .groupBy(F.col("kmer").alias("seq")).agg(F.max("total").alias("total"), F.max("left").alias("left"), F.max("right").alias("right"))


def merge_round(pieces: DataFrame, k: int, seed: int) -> DataFrame:
    """Merge open ``pieces`` that turn to the same end; the others stay."""
    n = k - 1
    turn = lambda end: F.xxhash64(canonical_kmer(end), F.lit(seed))
    to_right = F.col("right") & (~F.col("left") | (turn(_tail("seq", n)) < turn(_head("seq", n))))
    turned = pieces.withColumn("to_right", to_right).withColumn("end", F.when(F.col("to_right"), _tail("seq", n)).otherwise(_head("seq", n))) \
        .withColumn("at", canonical_kmer("end")).withColumn("as_is", F.col("end") == F.col("at"))
    piece = F.struct(F.when(F.col("as_is"), F.col("seq")).otherwise(reverse_complement("seq")).alias("seq"), "total",
                     F.when(F.col("to_right"), F.col("left")).otherwise(F.col("right")).alias("open"))
    stops = F.col("to_right") == F.col("as_is")
    met = turned.select("at", stops.alias("stops"), piece.alias("piece")).groupBy("at").agg(
        F.max(F.when(F.col("stops"), F.col("piece"))).alias("a"), F.max(F.when(~F.col("stops"), F.col("piece"))).alias("b"))
    both = F.concat("a.seq", F.substring("b.seq", k, 1 << 30))
    return met.select(
        F.coalesce(both, "a.seq", "b.seq").alias("seq"), (F.coalesce("a.total", F.lit(0)) + F.coalesce("b.total", F.lit(0))).alias("total"),
        F.coalesce("a.open", F.lit(True)).alias("left"), F.coalesce("b.open", F.lit(True)).alias("right"))


def least_rotation(s: str) -> int:
    """Where to cut a ring of letters so that it reads smallest."""
    i, j, same, n = 0, 1, 0, len(s)
    while i < n and j < n and same < n:
        a, b = s[(i + same) % n], s[(j + same) % n]
        if a == b:
            same += 1
            continue
        if a > b:
            i += same + 1
        else:
            j += same + 1
        if i == j:
            j += 1
        same = 0
    return min(i, j)


@F.pandas_udf(T.StringType())
def smallest_cut(rings: pd.Series) -> pd.Series:
    """Each ring of letters cut where it reads smallest."""
    cuts = [least_rotation(s) for s in rings]
    return pd.Series([s[i:] + s[:i] for s, i in zip(rings, cuts)])


def _cut_rings(rings: DataFrame, k: int) -> DataFrame:
    """Rings that came together at their ends, cut where the smaller strand reads smallest."""
    letters = F.substring("seq", F.lit(1), F.length("seq") - (k - 1))
    ring = F.least(smallest_cut(letters), smallest_cut(reverse_complement(letters)))
    again = F.repeat("ring", F.ceil((k - 1) / F.length("ring")).cast("int") + 1)  # a short ring passes its start several times
    return rings.select(ring.alias("ring"), "total").select(F.substring(again, F.lit(1), F.length("ring") + k - 1).alias("seq"), "total")


def assemble(kmers: DataFrame, k: int) -> DataFrame:
    """Unbranched chains of ``kmers`` (distinct canonical ``kmer`` of odd length ``k``, ``occurrences``): ``seq, length, coverage``.

    Every k-mer lies in exactly one chain, on one strand.  ``seq`` is the smaller of both strands in byte order, a closed
    ring is cut where that is smallest, and ``coverage`` is the mean of the k-mers' occurrences.
    """
    if k % 2 == 0:
        raise ValueError("k must be odd, so that no k-mer is its own reverse complement")
    pieces, seed, done = checkpointed(graph_pieces(kmers, k)), 0, []
    is_open, closes = F.col("left") | F.col("right"), F.col("left") & F.col("right") & (_head("seq", k - 1) == _tail("seq", k - 1))
    while True:
        done.append(pieces.where(~is_open).select(F.least("seq", reverse_complement("seq")).alias("seq"), "total"))
        rest = pieces.where(is_open)
        if rest.isEmpty():
            break
        if seed:  # a single k-mer is never joined to itself
            done.append(_cut_rings(rest.where(closes), k))
            rest = rest.where(~closes)
        pieces, seed = checkpointed(merge_round(rest, k, seed)), seed + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    length = F.length("seq").cast("long")
    return out.select("seq", length.alias("length"), (F.col("total") / (length - (k - 1))).alias("coverage"))
